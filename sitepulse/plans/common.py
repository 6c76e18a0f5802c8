"""Scope filters shared by the queries."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import ts_lit
from sitepulse.scope import Scope
from sitepulse.sources.schemas import DATE_PARTITION


def in_range(df: DataFrame, scope: Scope, time: str = "timestamp") -> DataFrame:
    """Time range, both ends inclusive (pushed into the Parquet scan).

    On a table partitioned by ``date`` the same bounds are put on the
    partition column, so whole days outside the range are never listed.
    """
    partitioned = DATE_PARTITION in df.columns
    if scope.start is not None:
        df = df.where(F.col(time) >= ts_lit(scope.start))
        if partitioned:
            df = df.where(F.col(DATE_PARTITION) >= F.lit(scope.start.astimezone(dt.timezone.utc).date()))
    if scope.end is not None:
        df = df.where(F.col(time) <= ts_lit(scope.end))
        if partitioned:
            df = df.where(F.col(DATE_PARTITION) <= F.lit(scope.end.astimezone(dt.timezone.utc).date()))
    return df


def up_to_now(df: DataFrame, scope: Scope, time: str = "timestamp") -> DataFrame:
    """Ignore facts after ``as_of`` so a replay never sees later data."""
    return in_range(df, Scope(end=scope.as_of), time)


def overlapping(df: DataFrame, scope: Scope, start: str, end: str) -> DataFrame:
    """Intervals touching the range: ``s <= range end and coalesce(e, s) >= range start``."""
    if scope.end is not None:
        df = df.where(F.col(start) <= ts_lit(scope.end))
    if scope.start is not None:
        df = df.where(F.coalesce(F.col(end), F.col(start)) >= ts_lit(scope.start))
    return df


def in_sites(df: DataFrame, scope: Scope, site: str = "site") -> DataFrame:
    if scope.sites is not None:
        df = df.where(F.col(site).isin(list(scope.sites)))
    return df


def in_sources(df: DataFrame, scope: Scope, source: str = "source") -> DataFrame:
    if scope.sources is not None:
        df = df.where(F.col(source).isin(list(scope.sources)))
    return df


def local_day_bounds(as_of: dt.datetime, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start and end of the local calendar day holding ``as_of``.

    A local day lasts 23 or 25 hours across a DST change.
    """
    zone = ZoneInfo(tz)
    local = as_of.astimezone(zone)
    start = dt.datetime(local.year, local.month, local.day, tzinfo=zone)
    nxt = (start + dt.timedelta(days=1)).date()
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def utc_day_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    return local_day_bounds(as_of, "UTC")


def utc_month_start(as_of: dt.datetime) -> dt.datetime:
    a = as_of.astimezone(dt.timezone.utc)
    return dt.datetime(a.year, a.month, 1, tzinfo=dt.timezone.utc)
