"""Time buckets.  The session zone is UTC, so these are UTC buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minute_of(ts="timestamp") -> Column:
    return F.date_trunc("minute", _c(ts))


def utc_day(ts="timestamp") -> Column:
    return F.to_date(_c(ts))


def epoch_bucket(ts, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket aligned to the Unix epoch."""
    width = minutes * 60 * 1_000_000
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def seconds_between(later, earlier) -> Column:
    """Exact seconds between two timestamps (microsecond precision)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for a timezone-aware datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
