from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.support import at
from tillstar.functions.dates import Calendar, hours_between, time_key
from tillstar.functions.geo import great_circle_km
from tillstar.functions.money import money_sum, whole_cents
from tillstar.functions.text import display_name, title_case
from tillstar.operators.frames import create_literal_df


def assert_maps(spark, function, cases, data_type="string"):
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function("value")).collect()) == cases


def test_title_case_matches_python_str_title(spark):
    texts = [
        "KAB.TOLI-TOLI",
        "o'vel 3d",
        "  two  spaces ",
        "ÎLE ÑZÜ",
        "ВЕЛ-зор",
        "港ab港CD",
        "a_b",
        "a\tb\nc",
        "$1 \\x",
        "",
    ]
    assert_maps(spark, title_case, {**{text: text.title() for text in texts}, None: ""})


def test_display_name_replaces_underscores_with_spaces(spark):
    assert_maps(
        spark,
        display_name,
        {"men's_shoes": "Men'S Shoes", "CREDIT_CARD ": "Credit Card ", None: ""},
    )


def test_money_sum_is_exact_regardless_of_row_order(spark):
    rows = [
        (group, value)
        for group, values in enumerate(permutations([0.1, 0.2, 0.3]))
        for value in values
    ]
    sums_df = (
        create_literal_df(spark, rows, "key int, value double")
        .coalesce(1)
        .groupBy("key")
        .agg(money_sum("value"))
    )
    assert {total for _, total in sums_df.collect()} == {0.6}


def test_money_sum_preserves_fractional_cents_and_large_values(spark):
    rows = [(1, 0.001), (1, 0.002), (2, 1e308), (2, 1.0), (3, None)]
    sums_df = (
        create_literal_df(spark, rows, "key int, value double")
        .groupBy("key")
        .agg(money_sum("value"))
    )
    assert dict(sums_df.collect()) == pytest.approx({1: 0.003, 2: 1e308, 3: 0.0})


def test_whole_cents_rounds_decimal_value_half_away_from_zero(spark):
    assert_maps(
        spark,
        whole_cents,
        {1.005: 101, -1.005: -101, 2.675: 268, 0.004: 0, None: 0},
        "double",
    )


def test_date_key_is_null_outside_calendar_and_time_key_truncates_seconds(spark):
    calendar = Calendar(date(2018, 1, 1), date(2018, 1, 31))
    last_in_range = at("2018-01-31 23:59:59")
    out_of_range = at("2018-02-01 00:05:45")
    assert_maps(
        spark,
        calendar.date_key,
        {last_in_range: 20180131, out_of_range: None, None: None},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        time_key,
        {last_in_range: 235900, out_of_range: 500, None: None},
        "timestamp_ntz",
    )


def test_calendar_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after its last day"):
        Calendar(date(2018, 2, 1), date(2018, 1, 1))


def test_hours_between_ignores_daylight_saving(spark):
    df = create_literal_df(
        spark,
        [(at("2018-03-11 01:00"), at("2018-03-11 04:30"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert tuple(
        df.select(hours_between("a", "b"), hours_between("b", "a")).first()
    ) == (3.5, -3.5)


def test_great_circle_distances(spark):
    coordinates = [
        (0.0, 0.0, 0.0, 90.0),
        (-12.0, 10.0, 12.0, -170.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, None, 1.0, 1.0),
    ]
    routes_df = create_literal_df(
        spark, coordinates, "a double, b double, c double, d double"
    ).select(
        F.expr("struct(a AS latitude, b AS longitude) AS here"),
        F.expr("struct(c AS latitude, d AS longitude) AS there"),
    )
    distances = [
        km for (km,) in routes_df.select(great_circle_km("here", "there")).collect()
    ]
    assert distances == pytest.approx([10007.54, 20015.09, 0, None], abs=0.01)
