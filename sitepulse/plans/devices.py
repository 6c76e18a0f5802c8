"""Device activity across every reading table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.sources.tables import Tables

# reading table -> expression naming the device within a site
DEVICE_OF = {
    "power_readings": "source",
    "battery_readings": "CAST(battery_bank_id AS STRING)",
    "gateway_readings": "gateway_serial",
    "panel_readings": "panel_serial",
    "circuit_readings": "panel_serial",
    "water_readings": "source",
}


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each device of each site last reported, and how many readings it sent.

    Each table is reduced by its own partial aggregate before the union, so
    only one row per device and table crosses the final stage.
    """
    t = Tables(spark, root)
    parts = [
        t.read(name)
        .groupBy("location_id", F.expr(device).alias("device"))
        .agg(F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("readings"))
        .select("location_id", F.lit(name).alias("reading_table"), "device", "last_seen", "readings")
        for name, device in DEVICE_OF.items()
    ]
    return reduce(DataFrame.unionByName, parts)


DEVICE_LAST_SEEN_SQL = "\nUNION ALL\n".join(
    f"""SELECT location_id, '{name}' AS reading_table, CAST({device.replace('STRING', 'VARCHAR')} AS VARCHAR) AS device,
       timezone('UTC', max("timestamp")) AS last_seen, count(*) AS readings FROM {name} GROUP BY 1, 3"""
    for name, device in DEVICE_OF.items()
)
