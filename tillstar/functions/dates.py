"""Date keys, time keys and durations for timezone-naive timestamps."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """Inclusive date range for which the warehouse has date keys."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the calendar starts on {self.first_day}, after its last day {self.last_day}"
            )

    def covers(self, *timestamp_cols: str) -> Column:
        """Return whether all columns are within the date range, or null if the result depends on a null value."""
        range_sql = f"BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        return F.expr(
            " AND ".join(
                f"date({timestamp_col}) {range_sql}" for timestamp_col in timestamp_cols
            )
        )

    def date_key(self, timestamp_col: str) -> Column:
        """Return the yyyyMMdd integer date key, or null for dates outside the calendar."""
        key = F.expr(
            f"year({timestamp_col}) * 10000L + month({timestamp_col}) * 100 + day({timestamp_col})"
        )
        return F.when(self.covers(timestamp_col), key)


# Default trading period covered by the warehouse. Jobs can override the bounds.
DEFAULT_CALENDAR = Calendar(date(2016, 4, 9), date(2018, 10, 17))


def time_key(timestamp_col: str) -> Column:
    """Return the HHmm00 integer time key, truncated to the minute."""
    return F.expr(f"hour({timestamp_col}) * 10000L + minute({timestamp_col}) * 100")


def year_month(timestamp_col: Column | str) -> Column:
    """Format a timestamp as a yyyy-MM string."""
    return F.date_format(timestamp_col, "yyyy-MM")


def season(month_col: str) -> Column:
    """Map a month number to its Northern Hemisphere meteorological season."""
    return F.expr(f"""CASE WHEN {month_col} BETWEEN 3 AND 5 THEN 'Spring'
                 WHEN {month_col} BETWEEN 6 AND 8 THEN 'Summer'
                 WHEN {month_col} BETWEEN 9 AND 11 THEN 'Fall'
                 ELSE 'Winter' END""")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return fractional hours from ``start_col`` to ``end_col``, independent of the session time zone."""
    return F.expr(
        f"CAST(CAST({end_col} - {start_col} AS DECIMAL(18, 6)) AS DOUBLE) / 3600"
    )
