"""Propane tank queries over the normalised tank readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import ts_lit
from sitepulse.operators.latest import newest_row
from sitepulse.plans.common import in_range, in_sites, up_to_now
from sitepulse.plans.ingest import INGEST_PROPANE_SQL, ingest_propane
from sitepulse.scope import DEFAULT_SCOPE, Scope
from sitepulse.sources.tables import Tables

NOW = Scope(as_of=DEFAULT_SCOPE.as_of)
# Gauge defaults when no tank has reported: empty tank of the common 500 gal size.
DEFAULT_CAPACITY_GALLONS = 500.0


def _readings(spark: SparkSession, root: str, scope: Scope) -> DataFrame:
    r = up_to_now(ingest_propane(spark, root), scope)
    return in_sites(r.join(Tables(spark, root).sites, "location_id"), scope)


def propane_current(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """The single latest tank reading (site name first, then greatest payload id); defaults 0, 0, 500."""
    r = _readings(spark, root, scope)
    top = r.orderBy(F.col("timestamp").desc(), F.col("site").asc(), F.col("payload_id").desc()).limit(1)
    return top.agg(
        F.coalesce(F.first("tank_level_percent"), F.lit(0.0)).alias("percent"),
        F.coalesce(F.first("tank_level_gallons"), F.lit(0.0)).alias("gallons"),
        F.coalesce(F.first("capacity_gallons"), F.lit(DEFAULT_CAPACITY_GALLONS)).alias("capacity"),
    )


def level_series(spark: SparkSession, root: str, measure: str, scope: Scope) -> DataFrame:
    """A tank-level series per ``site - tank``, extended to ``as_of`` with each tank's latest value, in the range or not."""
    r = _readings(spark, root, scope).where(F.col(measure).isNotNull())
    metric = F.concat(F.col("site"), F.lit(" - "), F.coalesce(F.col("device_id"), F.lit("Tank")))
    points = in_range(r, scope).select(F.col("timestamp").alias("time"), metric.alias("metric"), F.col(measure).alias("value"))
    latest = newest_row(r, ["location_id", "device_id"], [F.col("timestamp").desc(), F.col("payload_id").desc()])
    now = latest.select(ts_lit(scope.as_of).alias("time"), metric.alias("metric"), F.col(measure).alias("value"))
    return points.unionByName(now)


def propane_percent_series(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """Tank level in percent per site and tank, extended to the present."""
    return level_series(spark, root, "tank_level_percent", scope)


def propane_gallons_series(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """Tank level in gallons per site and tank, extended to the present."""
    return level_series(spark, root, "tank_level_gallons", scope)


# ---------------------------------------------------------------- reference SQL

_TANK = '(SELECT r.*, l.name AS site FROM (' + INGEST_PROPANE_SQL + ') r JOIN locations l ON l.id = r.location_id WHERE r."timestamp" <= TIMESTAMP \'2026-04-04 18:00:00\')'

PROPANE_CURRENT_SQL = f"""
SELECT coalesce(max(tank_level_percent), 0.0) AS percent, coalesce(max(tank_level_gallons), 0.0) AS gallons,
       coalesce(max(capacity_gallons), 500.0) AS capacity
FROM (SELECT * FROM {_TANK} ORDER BY "timestamp" DESC, site COLLATE "C" ASC, payload_id DESC LIMIT 1)"""


def _series_sql(measure: str) -> str:
    return f"""
SELECT "timestamp" AS time, site || ' - ' || coalesce(device_id, 'Tank') AS metric, {measure} AS value FROM {_TANK} WHERE {measure} IS NOT NULL
UNION ALL
SELECT TIMESTAMP '2026-04-04 18:00:00', site || ' - ' || coalesce(device_id, 'Tank'), {measure}
FROM (SELECT * FROM {_TANK} WHERE {measure} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id, device_id ORDER BY "timestamp" DESC, payload_id DESC) = 1)"""


PROPANE_PERCENT_SERIES_SQL = _series_sql("tank_level_percent")
PROPANE_GALLONS_SERIES_SQL = _series_sql("tank_level_gallons")
