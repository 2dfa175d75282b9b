"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

import math
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, to_date, unix_date

DAYS_PER_YEAR = 365.25

_EPOCH = date(1970, 1, 1)


def time_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain literal would be interpreted in the Python process's time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01. Counting from year 1 makes pre-epoch timestamps round down too."""
    return seconds_between(time_literal(date.min), timestamp) - int(
        (_EPOCH - date.min).total_seconds()
    )


def epoch_days(timestamp: Column | str) -> Column:
    """Return whole days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def epoch_periods(timestamp: Column | str, days: int) -> Column:
    """Return whole periods of ``days`` days since 1970-01-01."""
    return floor(epoch_days(timestamp) / days).cast("int")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since 1970-01-01."""
    return epoch_days(timestamp) * 24 + hour(timestamp)


def from_epoch_hours(epoch_hour: Column) -> Column:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return time_literal(_EPOCH) + epoch_hour.cast("interval hour")


def hours(count: float) -> Column:
    """Return an interval literal of ``count`` hours, to add to a timestamp or compare with a timestamp difference."""
    return lit(timedelta(hours=count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("long")


def yearly_angle(date_col: Column | str) -> Column:
    """Encode a date as an angle in radians with a period of one year."""
    return unix_date(date_col) * (2 * math.pi / DAYS_PER_YEAR)
