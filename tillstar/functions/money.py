"""Aggregation and rounding of monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: str, times: str = "1", over: str | None = None) -> Column:
    """Sum the ``amount`` column weighted by ``times``, treating nulls and empty groups as 0.

    A plain sum of doubles depends on row order, and therefore on partitioning. Whole cents sum
    exactly (up to 9e13 currency units), so they are aggregated separately from fractional cents. This
    keeps results reproducible with no precision loss and avoids the cost and overflow risk of wide decimals.
    Pass a SQL window specification as ``over`` to use this as a window function.
    """
    cents = f"if(abs({amount}) < 1e15, rint({amount} * 100), 0)"
    remainder = f"({amount} - {cents} / 100)"
    over_clause = f"OVER ({over})" if over else ""
    return F.expr(
        f"coalesce(sum({cents} * {times}) {over_clause} / 100 + sum({remainder} * {times}) {over_clause}, 0)"
    )


def whole_cents(amount: str) -> Column:
    """Convert to integer cents, rounding the decimal value half away from zero (1.005 -> 101). Null becomes 0."""
    return F.expr(
        f"coalesce(CAST(CAST({amount} AS DECIMAL(19, 2)) * 100 AS BIGINT), 0)"
    )
