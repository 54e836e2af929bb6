"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return _epoch() + F.expr("INTERVAL 1 SECOND") * seconds


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add whole 24-hour days to ``timestamp``. ``days`` may be negative."""
    return timestamp + F.expr("INTERVAL 1 DAY") * days


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return _exact_seconds(start, end).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def epoch_micros(timestamp: Column) -> Column:
    """Return the integer number of microseconds since the Unix epoch."""
    return (_exact_seconds(_epoch(), timestamp) * 1_000_000).cast("bigint")


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(day_of(column), "month")


def month_number(column: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(column) * 12 + F.month(column) - 1


def weekday_name(day: Column) -> Column:
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5
