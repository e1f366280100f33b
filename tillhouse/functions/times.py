"""Date and time arithmetic on timezone-naive UTC timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
times near a daylight-saving transition. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    month,
    replace,
    substring_index,
    trunc,
    year,
)


def to_day(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(to_day(timestamp_col), "month")


def diff_months(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def diff_seconds(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end``, in decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def format_iso_seconds(timestamp_col: str) -> Column:
    """Format a timestamp column as ISO 8601 truncated to seconds, e.g. ``2025-03-09T07:05:00Z``."""
    truncated = substring_index(col(timestamp_col).cast("string"), ".", 1)
    return concat(replace(truncated, lit(" "), lit("T")), lit("Z"))
