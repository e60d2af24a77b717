"""Date keys, period labels and time buckets for ``TIMESTAMP_NTZ`` columns.

``date_format`` is avoided because it converts these timestamps through the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    floor,
    left,
    length,
    lit,
    month,
    quarter,
    trunc,
    year,
)


def to_day(timestamp_col: str) -> Column:
    """Cast a timestamp to a date."""
    return col(timestamp_col).cast("date")


def date_key(timestamp_col: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    return (
        year(timestamp_col) * 10_000
        + month(timestamp_col) * 100
        + dayofmonth(timestamp_col)
    )


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_day(timestamp_col), "month")


def year_label(timestamp_col: str) -> Column:
    """Format the year as a string, such as ``2023``."""
    return _format_date_prefix(timestamp_col, "-MM-dd")


def quarter_label(timestamp_col: str) -> Column:
    """Format the quarter as a string, such as ``2023-Q1``."""
    return concat(
        year_label(timestamp_col), lit("-Q"), quarter(timestamp_col).cast("string")
    )


def month_label(timestamp_col: str) -> Column:
    """Format the month as a string, such as ``2023-01``."""
    return _format_date_prefix(timestamp_col, "-dd")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval of whole seconds, for comparison with timestamp differences."""
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def time_slot(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. The width is in whole seconds.

    Timestamps in the same bucket are less than ``duration`` apart, and timestamps at most ``duration`` apart
    fall in the same or adjacent buckets.
    """
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(elapsed.cast("long") / int(duration.total_seconds()))


def _format_date_prefix(timestamp_col: str, suffix: str) -> Column:
    date_str = to_day(timestamp_col).cast("string")
    return left(date_str, length(date_str) - len(suffix))
