"""Running aggregates that avoid sorting all rows of a key, or of a table, in a single task.

A window partitioned by key sends all of a key's rows to one task. Instead, the rows are split into consecutive blocks:
one window runs within each block, and a second runs over the block totals and is joined back.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_BLOCK_BITS = 16


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression over all preceding rows, or all following rows if ``after`` is set.

    The current row is excluded. Over an empty frame, a sum is 0 and a maximum or minimum is null.
    """

    function: Literal["sum", "max", "min"]
    value: str
    after: bool = False


def integer_blocks(column: str) -> Column:
    """Assign consecutive integers to blocks. Block size is bounded as long as ``column`` is unique within a key."""
    return F.shiftright(column, _BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add one column per aggregate, partitioned by the non-null ``keys`` and sorted ascending by ``order``.

    ``block`` must be non-decreasing along ``order``. If omitted, the rows are range-partitioned into evenly sized
    blocks. This handles any distribution but materializes the rows, because sampled ranges differ between runs.
    """
    if block is None:
        df = materialize(
            df.repartitionByRange(*keys, *order).withColumn(
                _BLOCK_COLUMN, F.spark_partition_id()
            )
        )
    else:
        df = df.withColumn(_BLOCK_COLUMN, block)
    block_keys = [*keys, _BLOCK_COLUMN]

    block_totals = []
    local_columns = {}
    carry_columns = {}
    combined_columns = {}
    for name, (function, value, after) in aggregates.items():
        carry_name = f"_carried_{name}"
        block_totals.append(F.expr(f"{function}({value}) AS {carry_name}"))
        local_columns[name] = F.expr(f"{function}({value})").over(
            _exclusive_window(block_keys, order, after)
        )
        carry_columns[carry_name] = F.expr(f"{function}({carry_name})").over(
            _exclusive_window(keys, [_BLOCK_COLUMN], after)
        )
        combined_columns[name] = _combine_aggregates(function, name, carry_name)

    # Most keys fit in one block and have no carry-over, which keeps this side of the join small.
    carry_df = (
        df.groupBy(block_keys)
        .agg(*block_totals)
        .withColumns(carry_columns)
        .dropna(how="all", subset=list(carry_columns))
    )
    return (
        df.withColumns(local_columns)
        .join(carry_df, block_keys, "left")
        .withColumns(combined_columns)
        .drop(_BLOCK_COLUMN, *carry_columns)
    )


def _exclusive_window(
    partition_by: Sequence[str], order_by: Sequence[str], after: bool
) -> WindowSpec:
    """Return a window over all preceding or all following rows, excluding the current row."""
    # Spark recomputes a shrinking frame for every row, so reverse the sort order to cover the following rows.
    ordering = [F.desc(name) for name in order_by] if after else order_by
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _combine_aggregates(function: str, local_name: str, carry_name: str) -> Column:
    if function == "sum":
        return F.expr(f"coalesce({local_name}, 0) + coalesce({carry_name}, 0)")
    return (
        F.greatest(local_name, carry_name)
        if function == "max"
        else F.least(local_name, carry_name)
    )
