"""Pool controller queries over the normalised pool readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators.reshape import melt
from sitepulse.plans.common import in_range, in_sites
from sitepulse.plans.ingest import INGEST_POOL_SQL, ingest_pool
from sitepulse.scope import Scope
from sitepulse.sources.tables import Tables

ALL = Scope()


def _readings(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    return in_sites(in_range(ingest_pool(spark, root), scope).join(Tables(spark, root).sites, "location_id"), scope)


def pool_current(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """The single latest pool reading (site name first, then greatest payload id)."""
    r = _readings(spark, root, scope)
    top = r.orderBy(F.col("timestamp").desc(), F.col("site").asc(), F.col("payload_id").desc()).limit(1)
    return top.select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("pool_temp", "spa_temp", "air_temp")],
        "pool_pump", "spa_pump", "pool_heater", "spa_heater",
    )


def pool_temperatures(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Pool, spa and air temperature series per site."""
    r = _readings(spark, root, scope)
    return melt(
        r, F.col("timestamp"), F.col("site"),
        [(" - Pool", F.col("pool_temp")), (" - Spa", F.col("spa_temp")), (" - Air", F.col("air_temp"))],
        value_type="int",
    )


def _switch_series(spark: SparkSession, root: str, pairs: list[tuple[str, str]], scope: Scope) -> DataFrame:
    r = _readings(spark, root, scope)

    def on(c: str) -> F.Column:
        return F.when(F.col(c), F.lit(1)).otherwise(F.lit(0))

    return melt(r, F.col("timestamp"), F.col("site"), [(suffix, on(c)) for suffix, c in pairs], value_type="int")


def pool_pumps(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Pool and spa pump on/off (1/0) series per site."""
    return _switch_series(spark, root, [(" - Pool Pump", "pool_pump"), (" - Spa Pump", "spa_pump")], scope)


def pool_heaters(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Pool and spa heater on/off (1/0) series per site."""
    return _switch_series(spark, root, [(" - Pool Heater", "pool_heater"), (" - Spa Heater", "spa_heater")], scope)


# ---------------------------------------------------------------- reference SQL

_POOL = "(SELECT r.*, l.name AS site FROM (" + INGEST_POOL_SQL + ") r JOIN locations l ON l.id = r.location_id)"

POOL_CURRENT_SQL = f"""
SELECT coalesce(pool_temp, 0) AS pool_temp, coalesce(spa_temp, 0) AS spa_temp, coalesce(air_temp, 0) AS air_temp,
       pool_pump, spa_pump, pool_heater, spa_heater
FROM {_POOL} ORDER BY "timestamp" DESC, site COLLATE "C" ASC, payload_id DESC LIMIT 1"""
POOL_TEMPERATURES_SQL = f"""
SELECT "timestamp" AS time, site || ' - Pool' AS metric, pool_temp AS value FROM {_POOL} WHERE pool_temp IS NOT NULL
UNION ALL SELECT "timestamp", site || ' - Spa', spa_temp FROM {_POOL} WHERE spa_temp IS NOT NULL
UNION ALL SELECT "timestamp", site || ' - Air', air_temp FROM {_POOL} WHERE air_temp IS NOT NULL"""


def _switch_sql(first: str, second: str, a: str, b: str) -> str:
    return f"""
SELECT "timestamp" AS time, site || '{first}' AS metric, CASE WHEN {a} THEN 1 ELSE 0 END AS value FROM {_POOL}
UNION ALL SELECT "timestamp", site || '{second}', CASE WHEN {b} THEN 1 ELSE 0 END FROM {_POOL}"""


POOL_PUMPS_SQL = _switch_sql(" - Pool Pump", " - Spa Pump", "pool_pump", "spa_pump")
POOL_HEATERS_SQL = _switch_sql(" - Pool Heater", " - Spa Heater", "pool_heater", "spa_heater")
