"""Epoch time buckets.

Hours, days and weeks are counted from the epoch by integer floor division,
not by calendar: days are UTC days and week 0 began on Thursday 1970-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def floor_div(value: Column | str, divisor: int) -> Column:
    """Exact floor division of an integer column; null stays null."""
    v = as_column(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def epoch_hour(ts: Column | str) -> Column:
    """Hours since the epoch of a time in epoch seconds."""
    return floor_div(ts, SECONDS_PER_HOUR)


def epoch_day_of_hour(hour: Column | str) -> Column:
    """Epoch day of an epoch hour."""
    return floor_div(hour, HOURS_PER_DAY)


def epoch_week_of_day(day: Column | str) -> Column:
    """Epoch week (starting on Thursday) of an epoch day."""
    return floor_div(day, DAYS_PER_WEEK)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of a timestamp, fractions kept, independent of the session time zone."""
    return F.unix_micros(as_column(ts)) / F.lit(1_000_000)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(floor_div(F.unix_micros(as_column(ts)), micros_per_day).cast("int"))
