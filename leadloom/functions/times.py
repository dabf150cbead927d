"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def now() -> Column:
    """Return the query start time in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days."""
    return F.make_dt_interval(F.lit(num_days))


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def format_to_minute(timestamp: Column) -> Column:
    """Format ``timestamp`` with minute precision, e.g. ``2025-07-04 16:05``."""
    return F.substring_index(timestamp.cast("string"), ":", 2)
