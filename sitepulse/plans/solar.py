"""Solar yield against irradiance: theoretical output beside actual production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.plans.common import in_range, in_sites
from sitepulse.plans.ingest import INGEST_IRRADIANCE_SQL, ingest_irradiance
from sitepulse.plans.power import POWER_PRODUCTION_SQL, power_production
from sitepulse.scope import Scope
from sitepulse.sources.tables import Tables

ALL = Scope()

# Standard test irradiance: a panel rated at capacity produces it at 1000 W/m².
STANDARD_IRRADIANCE_W_M2 = 1000.0


def actual_vs_theoretical(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Theoretical kW (station GHI / 1000 x capacity) and actual production, as one series set."""
    t = Tables(spark, root)
    loc = t.locations.select(F.col("id").alias("location_id"), F.col("name").alias("site"), "capacity_kw")
    irr = (
        in_range(ingest_irradiance(spark, root), scope)
        .where((F.col("source") == "tempest") & F.col("ghi_cloudy_sky").isNotNull())
        .join(loc, "location_id")
        .where(F.col("capacity_kw") > 0)
    )
    theoretical = in_sites(irr, scope).select(
        F.col("timestamp").alias("time"),
        F.concat(F.lit("Theoretical: "), F.col("site"), F.lit(" (tempest)")).alias("metric"),
        (F.col("ghi_cloudy_sky") / STANDARD_IRRADIANCE_W_M2 * F.col("capacity_kw")).alias("value"),
    )
    actual = power_production(spark, root, scope).select("time", F.concat(F.lit("Actual: "), F.col("metric")).alias("metric"), "value")
    return theoretical.unionByName(actual)


# ---------------------------------------------------------------- reference SQL

ACTUAL_VS_THEORETICAL_SQL = f"""
SELECT r."timestamp" AS time, 'Theoretical: ' || l.name || ' (tempest)' AS metric, r.ghi_cloudy_sky / 1000.0 * l.capacity_kw AS value
FROM ({INGEST_IRRADIANCE_SQL}) r JOIN locations l ON l.id = r.location_id
WHERE r.source = 'tempest' AND r.ghi_cloudy_sky IS NOT NULL AND l.capacity_kw > 0
UNION ALL
SELECT time, 'Actual: ' || metric, value FROM ({POWER_PRODUCTION_SQL})"""
