"""Aggregate expressions for building a comma-separated string of each group's values.

Both expect input pre-aggregated to one row per value, so a group's aggregation state is never larger
than its output, regardless of how many duplicates the source contains.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def sorted_list(value_col: str, count_col: str) -> Column:
    """Concatenate values sorted ascending by their native type (2 before 10), each repeated ``count_col`` times."""
    value_counts = (
        f"sort_array(collect_list(struct({value_col} AS value, {count_col} AS copies)))"
    )
    repeated_value = f"concat(repeat(concat(string(t.value), '{LIST_SEPARATOR}'), int(t.copies - 1)), string(t.value))"
    return F.expr(
        f"array_join(transform({value_counts}, t -> {repeated_value}), '{LIST_SEPARATOR}')"
    )


def collect_by_position(value_col: str, position_col: str, where: str) -> Column:
    """Collect (position, value) pairs from rows matching ``where``, sorted by position."""
    return F.expr(
        f"sort_array(collect_list(struct({position_col}, {value_col})) FILTER (WHERE {where}))"
    )
