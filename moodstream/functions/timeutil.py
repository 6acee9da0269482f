"""Time bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch."""
    secs = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(secs - F.pmod(secs, F.lit(step)))


def utc_hour(ts) -> Column:
    return floor_seconds(ts, 3600)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
