"""Timestamp parsing and bucketing. All functions use UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    month,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from statefold.interval import as_utc

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time and time zone; return null for other input.

    A plain cast would interpret a short number as a year, a bare time as a time today, and a
    string without a zone as session-local time.
    """
    text_with_zone = (
        when(text.rlike(_DATE_PATTERN + r"[T ][\d:.]++ ?[A-Za-z+-]"), text)
        .when(text.rlike(_DATE_PATTERN + "[T ]"), concat(text, lit("Z")))
        .when(text.rlike(_DATE_PATTERN + "$"), concat(text, lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a date, ignoring any time of day; a bare year or year-month maps to its first day."""
    return when(text.rlike(r"^\s*\d{4}(?!\d)"), text.try_cast("date"))


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return lit(as_utc(moment))


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamped to Python's datetime range."""
    epoch = datetime(1970, 1, 1)
    offset = min(max(micros * MICROSECOND, datetime.min - epoch), datetime.max - epoch)
    return as_utc(epoch + offset)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's epoch-aligned bucket index, for a ``width`` in whole seconds."""
    return floor(unix_seconds(timestamp) / (width // SECOND))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp as a smallint."""
    return year(utc_day(timestamp)).cast("smallint")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight-saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + offset // MICROSECOND)


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)
