"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps that represent UTC.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` use the session time zone and give incorrect results
around daylight saving time transitions. These expressions are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    regexp_replace,
    trunc,
    unix_micros,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

# JSON serialization truncates timestamps to milliseconds unless a format is specified.
JSON_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}

# A midnight earlier than any stored timestamp, so bucket indexes are never negative.
_ORIGIN = datetime.min
_EPOCH = datetime(1970, 1, 1)

_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_LOCAL_TIME_PATTERN = rf"{_DATETIME_MINUTE_PATTERN}:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d(:?\d\d)?"


def utc_now() -> datetime:
    """Return the current system time as a naive UTC datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def time_literal(value: datetime | date | None) -> Column:
    """Build a timestamp literal that supports Parquet predicate pushdown. Dates are treated as midnight."""
    if isinstance(value, datetime):
        value = as_utc(value)
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return time_literal(_EPOCH) + unix_micros(timestamp) * lit(MICROSECOND)


def parse_iso_time(text: Column, need_seconds: bool = False) -> Column:
    """Parse an ISO 8601 timestamp (Z, offset or no zone) to UTC; return null for other formats and invalid dates."""

    def parse_with_seconds(value: Column) -> Column:
        return when(
            value.rlike(rf"\A{_LOCAL_TIME_PATTERN}Z?\z"),
            value.try_cast("timestamp_ntz"),
        ).when(
            value.rlike(rf"\A{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            to_utc(value.try_cast("timestamp")),
        )

    padded_text = regexp_replace(
        text, rf"\A({_DATETIME_MINUTE_PATTERN})(?![:.])", "$1:00"
    )
    return (
        parse_with_seconds(text)
        if need_seconds
        else parse_with_seconds(text).otherwise(parse_with_seconds(padded_text))
    )


def parse_interval(text: str) -> Column:
    """Parse any duration string that ``window`` accepts, such as ``"3 hours"``. The result collects as a timedelta."""
    return time_literal(_EPOCH) + lit(text).cast("interval") - time_literal(_EPOCH)


def format_interval(duration: timedelta) -> str:
    """Format a timedelta as a duration string for ``window``."""
    return f"{duration // MICROSECOND} microseconds"


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return _count_intervals(end - start, MICROSECOND) / 1e6


def microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, for use in range-based window frames."""
    return _count_intervals(timestamp - time_literal(_EPOCH), MICROSECOND)


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end) / 3600


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the clock-aligned bucket of the given width that contains the timestamp."""
    return _count_intervals(timestamp - time_literal(_ORIGIN), width)


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return time_literal(_ORIGIN) + bucket_index * lit(width)


def week_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the date of the Monday that starts its week."""
    return trunc(timestamp, "week")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of week (Sunday is 1), day of month, month and year from a timestamp."""
    return {
        "hour": hour(timestamp),
        "dayofweek": dayofweek(timestamp),
        "day": dayofmonth(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
    }


def _count_intervals(duration: Column, interval: timedelta) -> Column:
    return call_function("div", duration, lit(interval))
