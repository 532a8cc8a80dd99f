"""Compare each month with a baseline month to attribute peaks and declines to buyers, products and payments."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_CALENDAR, Calendar
from tillstar.operators.frames import create_literal_df
from tillstar.reports.facts import Facts
from tillstar.sources.scratch import materialize

# Dimensions for the monthly breakdown, each mapped to the column that holds its members.
BREAKDOWNS = {
    "state": "UserState",
    "category": "ProductCategory",
    "payment_method": "PaymentMethod",
}


def compare_with_month(
    facts: Facts, baseline_month: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count fact rows per dimension member and calendar month, with ``named_count`` for ``baseline_month`` (yyyy-MM).

    A member is included if either count is positive; the 'total' dimension is always included. Null members become ''.
    ``gap_share`` is the member's share of the difference between the two monthly totals, or null if they are equal.
    """
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", baseline_month):
        raise ValueError(f"{baseline_month!r} is not a month written as yyyy-MM")
    months_expr = f"sequence(trunc(DATE '{calendar.first_day}', 'month'), DATE '{calendar.last_day}', INTERVAL 1 MONTH)"
    comparison_df = (
        materialize(_count_by_member_and_month(facts))
        .selectExpr("*", f"explode({months_expr}) AS first_day")
        .selectExpr(
            "date_format(first_day, 'yyyy-MM') AS YearMonth",
            "dimension",
            "member",
            "coalesce(counts[year(first_day) * 100L + month(first_day)], 0) AS OrderCount",
            f"coalesce(counts[{baseline_month.replace('-', '')}L], 0) AS named_count",
        )
        .filter("dimension = 'total' OR OrderCount > 0 OR named_count > 0")
    )
    deltas_df = comparison_df.filter("dimension = 'total'").selectExpr(
        "YearMonth", "OrderCount - named_count AS gap"
    )
    # Adding zero normalizes the -0.0 produced by an unchanged member in a month whose total is below the baseline.
    return comparison_df.join(deltas_df, "YearMonth").selectExpr(
        *comparison_df.columns,
        "try_divide(OrderCount - named_count, gap) + 0D AS gap_share",
    )


def _count_by_member_and_month(facts: Facts) -> DataFrame:
    """Return one row per member, with a map from yyyyMM to fact row count. The calendar bounds the map's size."""
    fact_df = facts.rows(*BREAKDOWNS.values(), known=["OrderDateKey"])
    stack_args = ", ".join(
        f"'{dimension}', coalesce({attribute}, '')"
        for dimension, attribute in BREAKDOWNS.items()
    )
    unpivoted_df = fact_df.selectExpr(
        "OrderDateKey div 100 AS month_key",
        "FactRows",
        f"stack({len(BREAKDOWNS) + 1}, 'total', '', {stack_args}) AS (dimension, member)",
    )
    # A zero-count placeholder keeps the 'total' row in the result when the input is empty.
    placeholder_df = create_literal_df(
        unpivoted_df.sparkSession, [(0, 0, "total", "")], unpivoted_df.schema.toDDL()
    )
    return (
        unpivoted_df.unionByName(placeholder_df)
        .groupBy("dimension", "member", "month_key")
        .agg(F.expr("sum(FactRows) AS FactRows"))
        .groupBy("dimension", "member")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_key, FactRows))) AS counts"
            )
        )
    )
