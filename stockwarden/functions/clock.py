"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Values are never converted to zoned timestamps, so results are independent of the session time zone
and its daylight-saving gaps.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwarden.functions.logic import column
from stockwarden.policy import Policy

# Stores use Indian Standard Time; a scanner whose clock battery died falls back to UTC.
UTC_OFFSET = timedelta(hours=5, minutes=30)
LAST_SECOND = timedelta(hours=23, minutes=59, seconds=59)


def midnight(day: str | Column | date) -> Column:
    """Return the start of the day for a date or timestamp."""
    value = F.lit(day) if isinstance(day, date) else column(day)
    return value.cast("date").cast("timestamp_ntz")


def event_date() -> Column:
    """Return the date part of ``event_timestamp``."""
    return F.col("event_timestamp").cast("date")


def clock_time(timestamp: str | Column) -> Column:
    """Return the time of day as an interval since midnight."""
    return column(timestamp) - midnight(timestamp)


def in_first_second(timestamp: str | Column) -> Column:
    """Check whether the time of day is 00:00:00, ignoring fractional seconds."""
    return (
        (F.hour(timestamp) == 0)
        & (F.minute(timestamp) == 0)
        & (F.second(timestamp) == 0)
    )


def in_last_second(timestamp: str | Column) -> Column:
    """Check whether the time of day is 23:59:59, ignoring fractional seconds."""
    return (
        (F.hour(timestamp) == 23)
        & (F.minute(timestamp) == 59)
        & (F.second(timestamp) == 59)
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, including the fractional part."""
    return interval.cast("decimal(18,6)").cast("double")


def year_month(timestamp: str | Column) -> Column:
    """Return the year and month as an integer partition value, such as 202603."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def event_month() -> Column:
    """Return an event's partition value: the ``year_month`` of its timestamp, or 0 if null."""
    return F.zeroifnull(year_month("event_timestamp"))


def before_window(timestamp: str | Column, policy: Policy) -> Column:
    """Check whether a timestamp is before the start of the business window."""
    return column(timestamp) < midnight(policy.window_start)


def is_after_window(timestamp: str | Column, policy: Policy) -> Column:
    """Check whether a timestamp is after the last whole second of the business window."""
    return column(timestamp) > midnight(policy.window_end) + LAST_SECOND


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` through ``end``; null if reversed or a bound is null."""
    return F.when(start <= end, F.sequence(start, end))
