"""Recover dates that the loader's default formats cannot parse, and report which formats a table contains.

Each value is parsed with the first format that yields a valid date. The report counts ambiguous values that a later
format would parse differently, such as 03/04/2017, so the format order can be checked before the loader uses it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_spelled
from tillstar.functions.text import quote_identifier
from tillstar.sources.catalog import Namespace

# Default formats in priority order: the loader's four, then minute precision, month first and day first.
COMMON_DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd",
    "MMM d, yyyy",
    "yyyy-MM-dd HH:mm",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)
UNREADABLE = "unreadable"


def recover_dates(
    df: DataFrame,
    columns: Sequence[str],
    target: Namespace,
    table: str,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Write all rows with the string ``columns`` parsed (null if unparseable), and return the date format report."""
    if not columns or not date_formats:
        raise ValueError("name at least one column and one spelling")
    parsed_columns = {
        name: F.coalesce(
            *(parse_spelled(name, date_format) for date_format in date_formats)
        )
        for name in columns
    }
    target.replace(table, df.withColumns(parsed_columns))
    return build_date_format_report(df, columns, date_formats)


def build_date_format_report(
    df: DataFrame,
    columns: Sequence[str],
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Return the non-null and ambiguous value counts and the min and max timestamp per column and date format."""
    parse_results = F.array(
        *(parse_spelled("cell", date_format) for date_format in date_formats)
    )
    matching_formats = [
        F.when(F.col("readings")[index].isNotNull(), date_format)
        for index, date_format in enumerate(date_formats)
    ]
    return (
        df.unpivot(
            [], [quote_identifier(name) for name in columns], "column_name", "cell"
        )
        .filter("cell IS NOT NULL")
        .withColumn("readings", parse_results)
        .withColumn(
            "moment",
            F.coalesce(
                *(F.col("readings")[index] for index in range(len(date_formats)))
            ),
        )
        .groupBy(
            "column_name",
            F.coalesce(*matching_formats, F.lit(UNREADABLE)).alias("spelling"),
        )
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(
                "count_if(array_min(readings) != array_max(readings)) AS ambiguous_cells"
            ),
            F.expr("min(moment) AS earliest"),
            F.expr("max(moment) AS latest"),
        )
    )
