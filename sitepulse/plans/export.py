"""All dashboard series of chosen sites and times as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.plans import battery, circuit, gateway, host, panel, pool, power, propane, solar, water
from sitepulse.scope import DEFAULT_SCOPE, Scope, utc

WEEK = Scope(start=utc(2026, 3, 1), end=utc(2026, 3, 8), sites=("Harbor Works Campus",), as_of=DEFAULT_SCOPE.as_of)
SERIES = (
    power.power_production, power.power_consumption, power.grid_import_export, battery.battery_flow, battery.battery_soc_series,
    solar.actual_vs_theoretical, gateway.gateway_power, gateway.gateway_voltage, panel.panel_grid_power, circuit.total_circuit_power,
    water.water_daily_series, propane.propane_percent_series, pool.pool_temperatures, pool.pool_pumps, pool.pool_heaters,
    water.sprinkler_edges, host.host_usage,
)


def dashboard_export(spark: SparkSession, root: str, scope: Scope = WEEK) -> DataFrame:
    """Every dashboard series of the scope's sites and time range, named by its query.

    Host samples belong to no site, so only the range limits them.
    """
    parts = [series(spark, root, scope).select(F.lit(series.__name__).alias("query"), "time", "metric", F.col("value").cast("double").alias("value"))
             for series in SERIES]
    return reduce(DataFrame.unionByName, parts)
