"""UTC calendar buckets computed from microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(x: Column, unit: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return ((x - F.pmod(x, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(floor_div(us, MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def lag_micros(later: str | Column, earlier: str | Column) -> Column:
    later_c = F.col(later) if isinstance(later, str) else later
    earlier_c = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(later_c) - F.unix_micros(earlier_c)
