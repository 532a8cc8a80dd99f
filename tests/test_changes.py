import random
from datetime import timedelta
from itertools import groupby
from unittest.mock import patch

import pytest

from tests.support import at, collect_sorted_rows, create_shop, table
from tillstar.operators.changes import build_status_history, with_status_as_of
from tillstar.operators.cleaning import clean_users
from tillstar.operators.frames import create_literal_df
from tillstar.operators.star import build_star_from_extracts
from tillstar.plans import merges
from tillstar.plans.change_feed import LiveTables, apply_change_feed
from tillstar.sources.keyed import KeyedTable

START = at("2018-01-01")


def update(update_id, order_id, day, status):
    updated_at = START + timedelta(day)
    return {
        "update_id": update_id,
        "order_id": order_id,
        "user_name": "u",
        "updated_at": updated_at,
        "order_status": status,
    }


@pytest.fixture
def feed():
    """Return updates in the order they take effect, skewed to one order ID, with many ties and null statuses."""
    rng = random.Random(7)
    updates = [
        update(
            n, rng.choice("aaab"), rng.randrange(1, 25), rng.choice(["x", "X", None])
        )
        for n in range(150)
    ]
    return sorted(
        updates, key=lambda row: (row["order_id"], row["updated_at"], row["update_id"])
    )


@pytest.mark.usefixtures("many_partitions")
def test_status_history_matches_sequential_replay(spark, feed):
    expected = []
    for order_id, updates in groupby(feed, key=lambda row: row["order_id"]):
        runs = [
            list(run)
            for _, run in groupby(updates, key=lambda row: row["order_status"])
        ]
        end_times = [*(run[0]["updated_at"] for run in runs[1:]), None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (
                    order_id,
                    version,
                    run[0]["order_status"],
                    run[0]["updated_at"],
                    end_time,
                    end_time is None,
                    len(run),
                )
            )
    assert (
        collect_sorted_rows(
            build_status_history(table(spark, "order_updates", feed[::-1] + feed[::3]))
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_as_of_join_matches_linear_search(spark, feed):
    events = [
        (order_id, event_time)
        for order_id in "abc"
        for event_time in [None, *(START + timedelta(day / 2) for day in range(52))]
    ]
    expected = []
    for order_id, event_time in events:
        prior_updates = [
            row
            for row in feed
            if row["order_id"] == order_id
            and event_time
            and row["updated_at"] <= event_time
        ]
        if order_id != "c":
            expected.append(
                (
                    order_id,
                    event_time,
                    prior_updates[-1]["update_id"] if prior_updates else None,
                )
            )
    events_df = create_literal_df(
        spark, events, "order_id string, moment timestamp_ntz"
    )
    joined_df = with_status_as_of(
        events_df, "moment", table(spark, "order_updates", feed)
    )
    assert collect_sorted_rows(joined_df, "order_id", "moment", "update_id") == expected


def test_order_merge_ignores_stale_updates_and_preserves_inserted_action(
    spark, tmp_path
):
    orders_table = KeyedTable(spark, str(tmp_path), ["order_id"])
    extract = [
        {"order_id": order_id, "order_status": "extracted"}
        for order_id in ["old", "untouched", "untouched"]
    ]
    merges.initialize_orders_table(orders_table, table(spark, "order_dataset", extract))
    first_batch = [update(1, "old", 5, None), update(2, "new", 5, "created")]
    second_batch = [update(3, "old", 4, "stale"), update(4, "new", 5, "shipped")]
    for batch in (first_batch, second_batch, first_batch):
        merges.merge_order_updates(orders_table, table(spark, "order_updates", batch))
    assert collect_sorted_rows(
        orders_table.read(), "order_id", "order_status", "action", "update_id"
    ) == [
        ("new", "shipped", "inserted", 4),
        ("old", None, "updated", 1),
        ("untouched", "extracted", "kept", None),
    ]


def test_held_order_keeps_existing_fact_rows_until_missing_dimension_key_arrives(
    spark, tmp_path
):
    def create_orders_df(status, order_ids):
        return table(
            spark,
            "order_dataset",
            [
                {"order_id": order_id, "user_name": "u", "order_status": status}
                for order_id in order_ids
            ],
        )

    def create_products_df(*product_ids):
        return table(
            spark,
            "products_dataset",
            [{"product_id": product_id} for product_id in product_ids],
        )

    shop = create_shop(
        spark,
        order_item_dataset=[
            {"order_id": "held", "product_id": product_id, "seller_id": "s"}
            for product_id in ("p", "late")
        ],
        feedback_dataset=[
            {"row_id": n, "feedback_id": "f", "order_id": order_id}
            for n, order_id in enumerate(["same", "fine"])
        ],
        user_dataset=[{"row_id": 0, "user_name": "u"}],
        seller_dataset=[{"seller_id": "s"}],
    ).with_tables(
        order_dataset=create_orders_df("old", ["held", "fine", "fine", "same"]),
        products_dataset=create_products_df("p"),
    )
    live_tables = LiveTables.in_folder(spark, str(tmp_path))
    star = build_star_from_extracts(shop)

    updates_df = table(
        spark,
        "order_updates",
        [update(1, "held", 5, "new"), update(2, "fine", 5, "new")],
    )
    apply_change_feed(updates_df, live_tables, shop, star)
    assert collect_sorted_rows(live_tables.held_orders.read()) == [
        ("held", "ProductID", "late")
    ]
    assert collect_sorted_rows(
        live_tables.fact.read(), "OrderID", "OrderStatus", "FeedbackID"
    ) == [
        ("fine", "new", "1_f"),
        ("held", "old", None),
        ("held", "old", None),
        ("same", "old", "0_f"),
    ]

    stale_updates_df = table(spark, "order_updates", [update(3, "fine", 4, "stale")])
    updated_shop = shop.with_tables(products_dataset=create_products_df("p", "late"))
    with patch.object(
        live_tables.fact, "upsert", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        apply_change_feed(stale_updates_df, live_tables, updated_shop, star)
    apply_change_feed(stale_updates_df, live_tables, updated_shop, star)
    assert collect_sorted_rows(live_tables.held_orders.read()) == []
    expected_statuses = [
        ("fine", "new"),
        ("held", "new"),
        ("held", "new"),
        ("same", "old"),
    ]
    assert (
        collect_sorted_rows(live_tables.fact.read(), "OrderID", "OrderStatus")
        == expected_statuses
    )


def test_address_merge_is_order_independent_and_preserves_embedded_commas(
    spark, tmp_path
):
    cities = ["ELM, NORTH", "north", None, "elm, north", "Elm", "NORTH"]
    rows = [
        {"row_id": n, "user_name": "u", "customer_city": city}
        for n, city in enumerate(cities)
    ]
    dimension = KeyedTable(spark, str(tmp_path), ["UserID"])
    for batch in (rows[4:], rows[:2], rows[2:4], rows[:2]):
        merges.merge_users(dimension, table(spark, "user_dataset", batch))
    assert collect_sorted_rows(merges.read_merged_users(dimension)) == [
        ("u", "0", "Elm, North, North, , Elm", "")
    ]
    assert collect_sorted_rows(
        merges.read_merged_users(dimension)
    ) == collect_sorted_rows(clean_users(table(spark, "user_dataset", rows)))
