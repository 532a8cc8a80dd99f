"""Tests for comparing each month with a reference month."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows, create_shop
from tillstar import cli
from tillstar.functions.dates import Calendar
from tillstar.operators.star import build_star_from_extracts
from tillstar.plans.star_build import Release
from tillstar.reports.facts import ExtractFacts
from tillstar.reports.months import compare_with_month

SPRING_CALENDAR = Calendar(date(2017, 3, 31), date(2017, 5, 1))


def test_difference_is_attributed_to_dimension_members_from_either_month(
    spark, namespace, tmp_path
):
    orders = [
        ("a", "n", "2017-03-31"),
        ("b", "s", "2017-04-02"),
        ("b", "s", "2017-04-02"),
        ("c", "x", "2017-04-03"),
    ]
    shop = create_shop(
        spark,
        order_dataset=[
            {"order_id": order_id, "user_name": user, "order_date": day}
            for order_id, user, day in orders
        ],
        user_dataset=[
            {"row_id": 1, "user_name": "n", "customer_state": "north"},
            {"row_id": 2, "user_name": "s", "customer_state": "south"},
        ],
    )
    comparison_df = compare_with_month(
        ExtractFacts(shop, SPRING_CALENDAR), "2017-03", SPRING_CALENDAR
    )
    assert collect_sorted_rows(
        comparison_df.filter("dimension = 'state'").drop("dimension")
    ) == [
        ("2017-03", "North", 1, 1, None),
        ("2017-04", "", 1, 0, 0.5),
        ("2017-04", "North", 0, 1, -0.5),
        ("2017-04", "South", 2, 0, 1.0),
        ("2017-05", "North", 0, 1, 1.0),
    ]
    Release.write(build_star_from_extracts(shop, SPRING_CALENDAR), namespace).publish()
    output_path = str(tmp_path / "months")
    assert (
        cli.main(
            [
                "compare-months",
                "2017-03",
                "--star",
                namespace.name,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        comparison_df
    )


def test_months_without_orders_have_a_total_row(spark):
    comparison_df = compare_with_month(
        ExtractFacts(create_shop(spark), SPRING_CALENDAR), "2020-01", SPRING_CALENDAR
    )
    assert collect_sorted_rows(comparison_df) == [
        (f"2017-0{month}", "total", "", 0, 0, None) for month in (3, 4, 5)
    ]


@pytest.mark.parametrize("month", ["2017-13", "2017-1", "November"])
def test_rejects_invalid_month_format(spark, month):
    with pytest.raises(ValueError, match="yyyy-MM"):
        compare_with_month(ExtractFacts(create_shop(spark)), month)
