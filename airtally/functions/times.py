"""Exact arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    substring,
    substring_index,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Time buckets are indexed from 0001-01-01, so bucket indices are never negative.
_ORIGIN = datetime.min
_TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime, interpreted as UTC."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from `duration`."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the clock-aligned time bucket of the given width that contains `timestamp`."""
    return call_function(
        "div", timestamp - timestamp_literal(_ORIGIN), interval_literal(width)
    )


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket indexed by `time_bucket_index`."""
    return timestamp_literal(_ORIGIN) + interval_literal(width) * bucket_index


def floor_time(timestamp: Column, width: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `width`."""
    return time_bucket_start(time_bucket_index(timestamp, width), width)


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from `start` to `end`."""
    return call_function("div", end - start, interval_literal(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6


def combine_date_time(date: Column, time_str: Column) -> Column:
    """Combine a date and an `HH:mm:ss` string into a timestamp; null unless it is a strictly valid 24-hour time."""
    timestamp_str = concat(date.cast("string"), lit(" "), time_str)
    return when(time_str.rlike(_TIME_OF_DAY), timestamp_str.try_cast("timestamp_ntz"))


def time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as `HH:mm:ss`, truncating fractional seconds."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)
