"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert to a time-zone-aware timestamp
first, which shifts values that fall in a daylight saving time gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from repairlens.functions.parsing import parse_duration_seconds

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp + F.make_dt_interval(secs=seconds)


def combine_date_time(day: Column, time_text: Column) -> Column:
    """Add an ``H:mm:ss`` time of day to a date, treating a missing or invalid time as zero."""
    return add_seconds(day, F.coalesce(parse_duration_seconds(time_text), F.lit(0)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from start to end, including fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(
        timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp) * 3600
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")
