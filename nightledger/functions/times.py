"""Arithmetic on timezone-naive timestamps.

Spark's ``unix_timestamp``, ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts
timestamps around DST transitions. These expressions avoid that conversion, so a day always has 24 hours.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ORIGIN = "0001-01-01 00:00:00"


def timestamp_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date without a time is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01 00:00:00."""
    return (
        (timestamp - timestamp_literal(_ORIGIN)).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def next_listed_day(days: Sequence[date], day: Column) -> Column:
    """Return the date after ``day`` in the sorted ``days``, which must contain it. Null maps to the first date."""
    days_array = F.lit(list(days)).cast("array<date>")
    return F.get(
        days_array, F.coalesce(F.array_position(days_array, day).cast("int"), F.lit(0))
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
