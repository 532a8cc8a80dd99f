"""Compare two versions of the fact table, order by order.

Each version of an order is aggregated map-side into a row count and a 128-bit digest of its values.
Very large orders therefore cause no skew, and only the rows of changed orders are shuffled
and compared column by column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import bitmap_semi_join
from tillstar.operators.star import FACT_COLUMNS
from tillstar.sources.scratch import materialize

_EXACT_COLUMNS = [
    name for name in FACT_COLUMNS if name not in ("OrderID", "PaymentValue")
]
# All rows of an order have the same payment total. Compare with a tolerance, since floating-point sums can vary.
_PAYMENT_DIFFERS = "coalesce(abs(paid_after - paid_before) > 1e-9 + 1e-13 * abs(paid_before), NOT paid_before <=> paid_after)"


def find_changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders whose fact rows differ in values or count, with ``rows_before`` and ``rows_after``.

    ``changed_columns`` is the sorted list of columns whose distinct values differ for the order, compared null-safely.
    It is empty if the order exists in only one version, or if only the number of duplicate rows changed.
    """
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    changed_orders = materialize(_diff_orders(combined))
    updated_orders = changed_orders.filter("rows_before > 0 AND rows_after > 0")
    payment_changes = updated_orders.filter(_PAYMENT_DIFFERS).selectExpr(
        "OrderID", "'PaymentValue' AS column_name"
    )
    changed_columns = (
        _diff_columns(bitmap_semi_join(combined, updated_orders, "OrderID"))
        .unionByName(payment_changes)
        .groupBy("OrderID")
        .agg(F.expr("sort_array(collect_set(column_name)) AS names"))
    )
    return changed_orders.join(changed_columns, "OrderID", "left").selectExpr(
        "OrderID",
        "rows_before",
        "rows_after",
        "coalesce(names, array()) AS changed_columns",
    )


def _diff_orders(combined: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so null flags are hashed too. Sum rather than XOR, so duplicate rows do not cancel out.
    hash_inputs = ", ".join(
        [*(f"isnull({name})" for name in _EXACT_COLUMNS), *_EXACT_COLUMNS]
    )
    digests = (
        f"CAST(xxhash64({seed}, {hash_inputs}) AS DECIMAL(19))" for seed in (0, 1)
    )
    digests_differ = " OR ".join(
        f"sum(if(is_after, {digest}, -{digest})) != 0" for digest in digests
    )
    return (
        combined.groupBy("OrderID")
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
            F.expr("max(PaymentValue) FILTER (WHERE NOT is_after) AS paid_before"),
            F.expr("max(PaymentValue) FILTER (WHERE is_after) AS paid_after"),
            F.expr(f"{digests_differ} AS rows_differ"),
        )
        .filter(f"rows_before != rows_after OR rows_differ OR {_PAYMENT_DIFFERS}")
    )


def _diff_columns(combined: DataFrame) -> DataFrame:
    """Return ``OrderID`` and ``column_name`` for each value that appears in only one version of the order."""
    return (
        combined.selectExpr(
            "OrderID",
            "is_after",
            *(f"string({name}) AS {name}" for name in _EXACT_COLUMNS),
        )
        .unpivot(["OrderID", "is_after"], _EXACT_COLUMNS, "column_name", "value")
        .groupBy("OrderID", "column_name", "value")
        .agg(F.expr("min(is_after) = max(is_after) AS one_sided"))
        .filter("one_sided")
        .select("OrderID", "column_name")
    )
