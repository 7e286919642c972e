"""Date and time arithmetic on store-local timestamps without a time zone (`timestamp_ntz`).

Spark's `timestampdiff`, `date_trunc` and `date_format` convert these timestamps through the session time
zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc

SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | None) -> Column:
    """Return a `timestamp_ntz` literal. A date becomes midnight; `None` becomes null and satisfies no comparison."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def subtract_days(value: datetime | None, days: float) -> datetime | None:
    """Subtract `days` days from `value`, propagating `None`."""
    return value and value - timedelta(days=days)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds. Whole seconds are exact, so equal ratios of them yield identical doubles."""
    return (end - start).cast("decimal(18,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days of 86,400 seconds."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    return floor(
        seconds_between(timestamp_literal(_EPOCH), timestamp) / width.total_seconds()
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return an ascending sort key that orders nulls first, then timestamps from latest to earliest."""
    return timestamp_literal(_EPOCH) - timestamp


def period_start(timestamp: Column, unit: str) -> Column:
    """Truncate `timestamp` to the first day of its week, month, quarter or year. Weeks start on Monday."""
    return trunc(timestamp.cast("date"), unit)


def is_in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Return whether `timestamp` falls between `start_date` and `end_date`, including both days in full."""
    return (timestamp >= timestamp_literal(start_date)) & (
        timestamp < timestamp_literal(end_date + timedelta(days=1))
    )
