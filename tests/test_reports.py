"""Report tests with hand-calculated results, run against both the extracts and a star schema built from them."""

import pytest

from tests.support import collect_sorted_rows, create_shop, table
from tillstar.operators.star import build_fact_from_extracts, build_star_from_extracts
from tillstar.reports import panels
from tillstar.reports.facts import ExtractFacts, StarFacts


@pytest.fixture(params=["extracts", "star"])
def facts_of(spark, request):
    def build_facts(**tables):
        shop = create_shop(spark, **tables)
        return (
            ExtractFacts(shop)
            if request.param == "extracts"
            else StarFacts(build_star_from_extracts(shop))
        )

    return build_facts


def order(order_id, user_name="u", **columns):
    return {"order_id": str(order_id), "user_name": user_name, **columns}


def item(order_id, product_id="p", seller_id="s"):
    return {"order_id": str(order_id), "product_id": product_id, "seller_id": seller_id}


def test_delay_is_floored_at_zero_and_null_outside_calendar(spark):
    delivery_dates = [
        "2018-01-08",
        "2018-01-10 23:00",
        "2018-01-13",
        None,
        "2018-10-18 09:30:45",
    ]
    orders = [
        order(
            n,
            delivered_date=day,
            estimated_time_delivery="2018-01-10",
            pickup_date="2018-01-09 23:59",
        )
        for n, day in enumerate(delivery_dates)
    ]
    fact_df = build_fact_from_extracts(create_shop(spark, order_dataset=orders))
    delivery_cols = (
        "DeliveryDelayDays",
        "DeliveryDelayCheck",
        "ShippingDays",
        "DeliveredDateKey",
        "DeliveredTimeKey",
    )
    assert collect_sorted_rows(fact_df, "OrderID", *delivery_cols) == [
        ("0", 0, "FALSE", -1, 20180108, 0),
        ("1", 0, "FALSE", 1, 20180110, 230000),
        ("2", 3, "TRUE", 4, 20180113, 0),
        ("3", None, "FALSE", None, None, None),
        ("4", None, "FALSE", 282, None, 93000),
    ]


def test_payment_is_counted_once_per_fact_row(facts_of):
    facts = facts_of(
        order_dataset=[order(1), order(1), order(2), order("bare")],
        order_item_dataset=[
            item(1, "p"),
            item(1, "p"),
            item(1, "p"),
            item(1, "q"),
            item(2),
        ],
        payment_dataset=[{"order_id": "1", "payment_value": 100.0}],
        feedback_dataset=[
            {"row_id": n, "feedback_id": "f", "order_id": "1"} for n in range(2)
        ],
    )
    assert collect_sorted_rows(panels.kpi_summary(facts)) == [
        (3, 800.0, 17 / 9, 0, "0.00K", "$0.00B", "1.89")
    ]


def test_kpi_summary_defaults_to_zero_for_empty_input(facts_of):
    assert collect_sorted_rows(panels.key_figures(facts_of())) == [(0, None, None, 0)]
    assert collect_sorted_rows(panels.kpi_summary(facts_of())) == [
        (0, 0.0, 0.0, 0, "0.00K", "$0.00B", "0.00")
    ]


def test_kpi_labels_round_exact_value_half_to_even(facts_of):
    items = [item(0, str(product)) for product in [*range(8), 0]]
    facts = facts_of(
        order_dataset=[order(n) for n in range(5)], order_item_dataset=items
    )
    assert collect_sorted_rows(
        panels.kpi_summary(facts), "orders_label", "installments_label"
    ) == [("0.01K", "1.12")]


def test_multiple_payments_and_unknown_types_are_grouped_as_others(facts_of):
    payment_types = [
        (0, "BLIPAY"),
        (1, "Credit Card"),
        (2, "credit_card "),
        (3, "voucher"),
        (3, "voucher"),
        (4, None),
    ]
    payments = [
        {"order_id": str(n), "payment_type": payment_type}
        for n, payment_type in payment_types
    ]
    facts = facts_of(
        order_dataset=[order(n) for n in range(6)], payment_dataset=payments
    )
    assert collect_sorted_rows(panels.payment_distribution(facts)) == [
        ("Blipay", 1, 20.0),
        ("Credit Card", 1, 20.0),
        ("Others", 3, 60.0),
    ]


def test_time_reports_are_sorted_and_only_hourly_includes_dates_outside_calendar(
    facts_of,
):
    order_dates = [
        "2018-01-05 13:45",
        "2017-10-01 00:05",
        "2017-03-31 00:00",
        "2015-01-01 13:00",
        None,
    ]
    facts = facts_of(
        order_dataset=[
            order(n, order_date=timestamp) for n, timestamp in enumerate(order_dates)
        ]
    )
    assert panels.orders_by_month(facts).collect() == [
        ("2017-03", 1),
        ("2017-10", 1),
        ("2018-01", 1),
    ]
    assert panels.peak_month(facts).collect() == [("2017-03", 1)]
    assert panels.orders_by_season(facts).collect() == [
        ("Spring", 1),
        ("Fall", 1),
        ("Winter", 1),
    ]
    assert panels.orders_by_hour(facts).collect() == [(None, 1), (0, 2), (13, 2)]


def test_route_requires_ten_rows_and_excludes_null_delays_from_mean(facts_of):
    delivery_dates = ["2018-01-14", *["2018-01-09"] * 7, None, None]
    qualifying_orders = [
        order(n, delivered_date=day, estimated_time_delivery="2018-01-10")
        for n, day in enumerate(delivery_dates)
    ]
    facts = facts_of(
        order_dataset=[
            *qualifying_orders,
            *(order(n, "quiet") for n in range(10, 19)),
            *(order(n, "unlisted") for n in range(19, 30)),
        ],
        order_item_dataset=[item(n) for n in range(30)],
        user_dataset=[
            {"row_id": 1, "user_name": "u"},
            {"row_id": 2, "user_name": "quiet", "customer_state": "MOR"},
        ],
        seller_dataset=[{"seller_id": "s", "seller_state": "VEL"}],
    )
    assert collect_sorted_rows(panels.route_logistics(facts)) == [
        ("Vel", "", 10, 1, 0.5, None, 10.0)
    ]


def test_state_ranking_breaks_ties_by_name_and_keeps_states_without_coordinates(
    spark, facts_of
):
    users = [
        {"row_id": n, "user_name": state, "customer_state": state}
        for n, state in enumerate(["zed", "fcd a", "île", "b"])
    ]
    facts = facts_of(
        order_dataset=[
            order(name, name) for name in ["zed", "fcd a", "île", "b", "unlisted"]
        ],
        user_dataset=users,
    )
    coordinate_rows = [
        {"state_name": name, "latitude": degrees, "longitude": -degrees}
        for name, degrees in [("Fcd A", 2.0), ("FCD A", 1.0)]
    ]
    geocoded_df = panels.state_frequency_geo(
        facts, table(spark, "state_coordinates", coordinate_rows), count=3
    )
    assert geocoded_df.collect() == [
        (None, 1, None, None),
        ("B", 1, None, None),
        ("Fcd A", 1, 1.0, -1.0),
    ]


def test_explicit_month_overrides_peak_month(spark):
    days = ["2017-11-30", "2018-01-02", "2018-01-03"]
    facts = ExtractFacts(
        create_shop(
            spark, order_dataset=[{"order_id": day, "order_date": day} for day in days]
        )
    )
    assert collect_sorted_rows(panels.peak_month(facts, "2017-11")) == [("2017-11", 1)]
