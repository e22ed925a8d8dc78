"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and datetime literals all apply a time zone conversion, which shifts
timestamps in the spring DST gap. These helpers avoid it, so results are the same in every session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.values import column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
_EPOCH = datetime(1970, 1, 1)


def at(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def duration_interval(length: timedelta) -> Column:
    """Convert a timedelta to a day-time interval literal."""
    return F.expr(
        f"make_dt_interval({length.days}, 0, 0, {length.seconds}.{length.microseconds:06d})"
    )


def month_interval(months: Column | int) -> Column:
    """Return an interval of calendar months. Adding it clamps to the last day of a shorter month."""
    return F.make_ym_interval(F.lit(0), F.lit(months).cast("int"))


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date. Midnight belongs to the day it starts."""
    return column(timestamp).cast("date")


def epoch_days(timestamp: Column | str) -> Column:
    """Return whole days since the Unix epoch, negative before 1970."""
    return F.unix_date(date_of(timestamp)).cast("long")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch, negative before 1970."""
    return epoch_days(timestamp) * 24 + F.hour(timestamp)


def epoch_microseconds(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch, negative before 1970."""
    return (seconds_between(at(_EPOCH), timestamp) * 10**6).cast("long")


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return at(_EPOCH) + duration_interval(HOUR) * column(epoch_hour)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal."""
    return (column(end) - column(start)).cast("decimal(20, 6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600
