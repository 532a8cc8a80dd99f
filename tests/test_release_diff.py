"""Tests for diffing a candidate star schema against the current release."""

from tests.support import collect_sorted_rows, create_shop, table
from tillstar import cli
from tillstar.operators.fact_diff import find_changed_orders
from tillstar.operators.frames import create_literal_df
from tillstar.operators.star import FACT_TABLE, FACT_COLUMNS, build_star_from_extracts
from tillstar.plans.release_diff import CHANGES_TABLE
from tillstar.plans.star_build import Release
from tillstar.schemas import STAGING_SCHEMAS, to_ddl


def fact(spark, rows_by_order):
    rows = [
        {"OrderID": order_id, **row}
        for order_id, order_rows in rows_by_order.items()
        for row in order_rows
    ]
    return create_literal_df(
        spark,
        [[row.get(name) for name in FACT_COLUMNS] for row in rows],
        to_ddl(FACT_COLUMNS),
    )


def lines(*pairs):
    return [{"ProductID": product, "SellerID": seller} for product, seller in pairs]


def test_diff_detects_value_and_row_count_changes_but_ignores_rounding_error(
    spark, many_partitions
):
    cases = {
        "same": ([{}, {}], [{}, {}]),
        "noise": ([{"PaymentValue": 0.1 + 0.2}], [{"PaymentValue": 0.3}]),
        "cent": ([{"PaymentValue": 1e9}], [{"PaymentValue": 1e9 + 0.01}]),
        "paid": ([{}], [{"PaymentValue": 0.0, "PaymentID": "paid", "OrderStatus": ""}]),
        "copies": ([{}, {}], [{}]),
        "swapped": (lines("ax", "by"), lines("ay", "bx")),
        "grown": (lines("ax"), lines("ax", "bx")),
        "new": ([], [{}]),
        "gone": ([{}], []),
    }
    before_df, after_df = (
        fact(spark, {order_id: versions[side] for order_id, versions in cases.items()})
        for side in (0, 1)
    )
    assert collect_sorted_rows(find_changed_orders(before_df, after_df)) == [
        ("cent", 1, 1, ["PaymentValue"]),
        ("copies", 2, 1, []),
        ("gone", 1, 0, []),
        ("grown", 1, 2, ["ProductID"]),
        ("new", 0, 1, []),
        ("paid", 1, 1, ["OrderStatus", "PaymentID", "PaymentValue"]),
        ("swapped", 2, 2, []),
    ]


def test_candidate_is_published_only_if_key_checks_pass(spark, namespace, tmp_path):
    order = {"order_id": "a", "user_name": "u"}
    shop = create_shop(
        spark,
        order_dataset=[order, order],
        user_dataset=[{"row_id": 1, "user_name": "u"}],
    )
    namespace.replace_all({name: shop.table(name) for name in STAGING_SCHEMAS})
    current_release = Release.write(build_star_from_extracts(shop), namespace)
    current_release.publish()

    def run_propose(user_name):
        update = {
            "update_id": 1,
            "order_id": "b",
            "user_name": user_name,
            "updated_at": "2018-01-01",
        }
        table(spark, "order_updates", [update]).write.parquet(
            updates_path := str(tmp_path / user_name)
        )
        exit_code = cli.main(
            [
                "propose",
                "--staging",
                namespace.name,
                "--star",
                namespace.name,
                "--updates",
                updates_path,
            ]
        )
        return exit_code, collect_sorted_rows(namespace.read(CHANGES_TABLE))

    assert run_propose("unlisted") == (
        cli.EXIT_STAR_NOT_PUBLISHED,
        [("a", 2, 1, [], 0, False, 2), ("b", 0, 1, [], 1, False, 0)],
    )
    assert Release.published(namespace).name == current_release.name
    assert run_propose("u") == (
        0,
        [("a", 2, 1, [], 0, True, 1), ("b", 0, 1, [], 0, True, 1)],
    )
    assert collect_sorted_rows(namespace.read(FACT_TABLE), "OrderID") == [
        ("a",),
        ("b",),
    ]
