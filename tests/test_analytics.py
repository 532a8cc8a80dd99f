import pytest

from tests.support import at, collect_sorted_rows, create_shop, table
from tillstar.analytics import audits, buyers, logistics, sales
from tillstar.reports.facts import ExtractFacts


def test_reconciliation_rounds_each_amount_before_summing(spark):
    items = [
        ("even", 1.005),
        ("even", 1.005),
        ("short", 5.0),
        ("twice", 1.0),
        ("unpaid", None),
    ]
    payments = [
        ("even", 2.02),
        ("short", None),
        ("twice", 1.0),
        ("twice", 1.0),
        ("stray", 3.0),
    ]
    reconciled_df = audits.reconcile_payments(
        table(
            spark,
            "order_item_dataset",
            [{"order_id": order_id, "price": price} for order_id, price in items],
        ),
        table(
            spark,
            "payment_dataset",
            [
                {"order_id": order_id, "payment_value": value}
                for order_id, value in payments
            ],
        ),
    )
    assert collect_sorted_rows(reconciled_df) == [
        ("even", 202, 202, 0, "balanced"),
        ("short", 500, 0, -500, "underpaid"),
        ("stray", 0, 300, 300, "no_items"),
        ("twice", 100, 200, 100, "overpaid"),
        ("unpaid", 0, 0, 0, "no_payment"),
    ]


def test_single_timestamp_outside_calendar_is_flagged_despite_nulls(spark):
    order = {
        "order_id": "o",
        "order_status": "DELIVERED",
        "order_date": "2018-01-01",
        "pickup_date": "1970-01-01",
    }
    violations_df = audits.find_timeline_violations(
        table(spark, "order_dataset", [order, order])
    )
    assert collect_sorted_rows(violations_df, "rule") == [
        ("no_delivery_date",),
        ("no_estimate",),
        ("outside_calendar",),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_peak_backlog_treats_adjacent_intervals_as_non_overlapping(spark):
    intervals = {
        "a": (1, 3),
        "b": (3, 6),
        "c": (4, 5),
        "d": (5, 9),
        "backwards": (5, 4),
    }
    orders = [
        {
            "order_id": order_id,
            "order_date": f"2018-01-0{start}",
            "pickup_date": f"2018-01-0{end}",
        }
        for order_id, (start, end) in intervals.items()
    ]
    items = [{"order_id": order_id, "seller_id": "s"} for order_id in [*intervals, "a"]]
    shop = create_shop(spark, order_dataset=orders * 2, order_item_dataset=items)
    assert collect_sorted_rows(
        logistics.compute_seller_peak_backlog(shop.orders, shop.items)
    ) == [("s", 4, 2, at("2018-01-04"))]


def test_correlation_is_null_for_constant_input_and_has_overall_row_for_empty_input(
    spark,
):
    dates = {"delivered_date": "2018-01-13", "estimated_time_delivery": "2018-01-10"}
    scores = [{"order_id": "o", "feedback_score": score} for score in (1, 5, None)]
    constant_delay_shop = create_shop(
        spark, order_dataset=[{"order_id": "o", **dates}], feedback_dataset=scores
    )
    assert collect_sorted_rows(
        logistics.compute_delay_score_correlation(ExtractFacts(constant_delay_shop))
    ) == [(None, 2, None), ("", 2, None)]
    assert collect_sorted_rows(
        logistics.compute_delay_score_correlation(ExtractFacts(create_shop(spark)))
    ) == [(None, 0, None)]


def test_repurchase_must_be_after_first_order_and_within_90_days(spark):
    second_order_dates = {
        "same_moment": "2018-01-01 12:00",
        "just_in": "2018-04-01 12:00",
        "just_out": "2018-04-01 12:00:01",
    }
    orders = [
        {"order_id": f"{user}{index}", "user_name": user, "order_date": order_date}
        for user, second_order_date in second_order_dates.items()
        for index, order_date in enumerate(["2018-01-01 12:00", second_order_date])
    ]
    repurchases_df = buyers.compute_repurchase_after_delay(
        table(spark, "order_dataset", orders)
    )
    assert collect_sorted_rows(repurchases_df) == [(2018, "unknown", 3, 1, 1 / 3)]


def test_tied_buyers_get_equal_rfm_scores(spark):
    amounts = [-5.0, 0.0, 0.0, 0.0, 1.0, 700.0, 700.0, 1e6, 1e9, 1e9]
    orders = [
        {"order_id": str(n), "user_name": str(n), "order_date": "2018-01-01"}
        for n in range(len(amounts))
    ]
    payments = [
        {"order_id": str(n), "payment_value": amount}
        for n, amount in enumerate(amounts)
    ]
    scores_df = buyers.compute_rfm_scores(
        table(spark, "order_dataset", orders), table(spark, "payment_dataset", payments)
    )
    expected = [(1, 1, spend_score) for spend_score in [1, 1, 1, 1, 3, 3, 3, 4, 5, 5]]
    assert (
        collect_sorted_rows(
            scores_df, "recency_score", "frequency_score", "spend_score"
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_abc_classification_breaks_ties_by_id_and_uses_exact_thresholds(spark):
    items_df = table(
        spark,
        "order_item_dataset",
        [{"product_id": f"p{n:03d}", "price": 0.1} for n in range(100)],
    )
    abc_classes = "A" * 80 + "B" * 15 + "C" * 5
    expected = [
        (f"p{n:03d}", 10, n + 1, 10 * (n + 1), abc_class)
        for n, abc_class in enumerate(abc_classes)
    ]
    assert collect_sorted_rows(sales.classify_products_by_revenue(items_df)) == expected


def test_payment_shares_are_null_when_state_total_nets_to_zero(spark):
    payments = [
        {"order_id": "o", "payment_type": payment_type, "payment_value": value}
        for payment_type, value in zip("abc", [0.1, 0.2, -0.3])
    ]
    shop = create_shop(
        spark,
        order_dataset=[{"order_id": "o", "user_name": "unlisted"}],
        payment_dataset=payments,
    )
    assert (
        collect_sorted_rows(
            sales.compute_payment_mix_by_state(shop), "state", "amount_share"
        )
        == [("", None)] * 3
    )
