"""Forecast daily demand per category."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.entities import with_category, join_orders
from tillstar.sources.scratch import materialize
from tillstar.sources.shop import Shop

_LEVEL_WINDOW_DAYS = 28
_WEEKDAY_HALF_LIFE_DAYS = 182
_TREND_HALF_LIFE_DAYS = 90
_SHARE_HALF_LIFE_DAYS = 90
# Cap daily units at this multiple of the four-week median to limit the effect of promotions and bulk orders.
_SPIKE_FACTOR = 2
# Pseudo-count added to every weekday, so that a short history gives flat weekday factors rather than noisy ones.
_WEEKDAY_PRIOR_UNITS = 30


def count_daily_units(shop: Shop) -> DataFrame:
    """Count item rows per ``category`` and order ``day``."""
    orders = shop.orders.filter("order_date IS NOT NULL").selectExpr(
        "order_id", "date(order_date) AS day"
    )
    order_items = with_category(join_orders(shop.items, orders, "day"), shop.products)
    return order_items.groupBy("category", "day").agg(F.expr("count(*) AS units"))


def forecast_demand(
    daily_units: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual units from ``start_date`` on, fitted only on earlier ``count_daily_units`` rows.

    Each forecast is the shop's recent daily level extrapolated along its trend, multiplied by the weekday factor and
    the category's share. Individual categories are too sparse to estimate weekly seasonality or trend, so both are
    pooled across categories. The full history is used, with exponentially decaying weights.
    """
    daily_units = materialize(
        daily_units.selectExpr("*", f"datediff(DATE '{start_date}', day) AS age")
    )
    history = daily_units.filter("age > 0")
    weight = F.expr(f"sum(units * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS})) AS weight")
    forecasts = (
        history.groupBy("category")
        .agg(weight)
        .withColumns(
            {
                "shop": _fit_trend_and_seasonality(history).scalar(),
                "total_weight": history.agg(weight).scalar(),
            }
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .withColumn("day", F.expr(f"date_add(DATE '{start_date}', ahead)"))
    )
    shop_units = "greatest(shop.level + shop.growth * ahead, 0) * coalesce(shop.factors[pmod(-ahead, 7)], 1)"
    return forecasts.join(daily_units, ["category", "day"], "left").selectExpr(
        "category",
        "day AS forecast_day",
        "coalesce(units, 0) AS actual_units",
        f"coalesce({shop_units} * try_divide(weight, total_weight), 0) AS forecast_units",
    )


def _cap_daily_spikes(history: DataFrame) -> DataFrame:
    """Return total ``units`` by ``age`` with spikes capped. Zero-fill days without sales while the shop was active."""
    totals = history.groupBy("age").agg(F.expr("sum(units) AS units"))
    capped_df = totals.selectExpr(
        "age AS sale_age",
        f"least(units, {_SPIKE_FACTOR} * median(units) OVER (PARTITION BY (age - 1) div {_LEVEL_WINDOW_DAYS})) AS units",
        "lag(age, 1, 0) OVER (ORDER BY age) AS next_sale_age",
    )
    was_active = (
        f"sale_age - next_sale_age <= {_LEVEL_WINDOW_DAYS} OR next_sale_age = 0"
    )
    daily_df = capped_df.selectExpr(
        "*",
        f"explode(sequence(if({was_active}, next_sale_age + 1, sale_age), sale_age)) AS age",
    )
    return daily_df.selectExpr("age", "if(age = sale_age, units, 0) AS units")


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Return one struct with the ``level`` at age 0, daily ``growth`` and weekday ``factors`` keyed by age modulo 7."""
    weekday_weight, trend_weight = (
        f"pow(0.5, age / {half_life})"
        for half_life in (_WEEKDAY_HALF_LIFE_DAYS, _TREND_HALF_LIFE_DAYS)
    )
    # Compare each day with its own week's average to keep the trend out of the weekday factors.
    daily_df = _cap_daily_spikes(history).selectExpr(
        "*", "avg(units) OVER (PARTITION BY (age - 1) div 7) AS of_week"
    )
    observed, expected = (
        f"(sum({weekday_weight} * {units_col}) OVER (PARTITION BY age % 7) + {_WEEKDAY_PRIOR_UNITS})"
        for units_col in ("units", "of_week")
    )
    daily_df = daily_df.selectExpr(
        "age",
        f"{trend_weight} AS weight",
        f"{observed} / {expected} AS factor",
        "units / factor AS adjusted",
    )
    daily_df = daily_df.selectExpr(
        "*", "try_divide(sum(weight * age) OVER (), sum(weight) OVER ()) - age AS time"
    )
    fitted_df = daily_df.selectExpr(
        "coalesce(try_divide(sum(weight * time * adjusted), sum(weight * time * time)), 0) AS slope",
        "sum(weight) AS evidence",
        f"avg(adjusted) FILTER (WHERE age <= {_LEVEL_WINDOW_DAYS}) AS recent",
        f"avg(age) FILTER (WHERE age <= {_LEVEL_WINDOW_DAYS}) AS recent_age",
        "map_from_entries(collect_list(struct(age % 7, factor)) FILTER (WHERE age <= 7)) AS factors",
    )
    # Shrink the slope towards zero, since an estimate from a few weeks of history is mostly noise.
    growth = f"slope * pow(evidence, 2) / (pow(evidence, 2) + {_LEVEL_WINDOW_DAYS**2})"
    return fitted_df.selectExpr(
        f"struct(recent + {growth} * recent_age AS level, {growth} AS growth, factors)"
    )
