"""Circuit queries over ``circuit_readings``.

A panel reports all its circuits in one snapshot sharing one timestamp, so
"latest" means all rows tied at the panel's newest time.  Circuit energy
columns are lifetime counters, read as ``max - min``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.display import decode
from sitepulse.functions.timeutil import utc_day
from sitepulse.operators.aggregate import counter_delta
from sitepulse.operators.integrate import round_half_up
from sitepulse.operators.latest import latest_rows
from sitepulse.plans.common import in_range, in_sites
from sitepulse.plans.panel import with_panel_label
from sitepulse.scope import Scope
from sitepulse.sources.tables import Tables

ALL = Scope()
TOP_N = 10

# Display labels of circuit relay and priority codes (exact, case-sensitive).
RELAY_LABELS = {"CLOSED": "ON", "OPEN": "OFF"}
PRIORITY_LABELS = {"MUST_HAVE": "Must Have", "NICE_TO_HAVE": "Nice to Have", "NON_ESSENTIAL": "Not Essential"}


def _known(t: Tables, scope: Scope) -> DataFrame:
    c = in_range(t.circuit_readings, scope)
    return in_sites(c.join(t.sites, "location_id"), scope)


def latest_snapshots(t: Tables, scope: Scope = ALL) -> DataFrame:
    """Each panel's newest snapshot: all its rows at its greatest timestamp."""
    c = in_sites(t.recent("circuit_readings").join(t.sites, "location_id"), scope)
    return latest_rows(c, ["panel_serial"], "timestamp")


def circuit_table(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Every circuit of each panel's latest snapshot, by power (nulls first)."""
    snap = latest_snapshots(Tables(spark, root), scope)
    return snap.orderBy(F.abs("instant_power_w").desc_nulls_first()).select(
        F.col("circuit_name").alias("circuit"),
        round_half_up(F.abs("instant_power_w"), 1).alias("power_w"),
        round_half_up(F.col("import_energy_wh") / 1000.0, 2).alias("import_kwh"),
        round_half_up(F.col("export_energy_wh") / 1000.0, 2).alias("export_kwh"),
        F.col("relay_state").alias("relay"),
        "priority",
    )


def top_circuits_by_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """The ten circuits drawing the most power across the panels' latest snapshots."""
    snap = latest_snapshots(Tables(spark, root), scope)
    order = [F.abs("instant_power_w").desc_nulls_first(), F.col("id").asc()]
    top = snap.orderBy(*order).limit(TOP_N)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("circuit_name").alias("metric"),
        F.abs("instant_power_w").alias("power_w"),
    )


def circuit_state_labels(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Latest snapshot with relay and priority codes shown as labels."""
    snap = latest_snapshots(Tables(spark, root), scope)
    return snap.select(
        "panel_serial",
        "circuit_id",
        "circuit_name",
        decode(F.col("relay_state"), RELAY_LABELS).alias("relay"),
        decode(F.col("priority"), PRIORITY_LABELS).alias("priority"),
    )


def circuit_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Raw signed W per circuit name; nulls kept, same names share a metric."""
    c = _known(Tables(spark, root), scope)
    return c.select(F.col("timestamp").alias("time"), F.col("circuit_name").alias("metric"), F.col("instant_power_w").alias("value"))


def total_circuit_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Total signed kW per panel and snapshot."""
    t = Tables(spark, root)
    sums = _known(t, scope).groupBy("panel_serial", "timestamp").agg(F.sum("instant_power_w").alias("w"))
    return with_panel_label(sums, t.panels).select(
        F.col("timestamp").alias("time"), F.col("panel_label").alias("metric"), (F.col("w") / 1000.0).alias("value")
    )


def circuit_energy_daily(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Daily imported kWh per circuit name (merged across panels) from the counter."""
    c = _known(Tables(spark, root), scope)
    d = counter_delta(c, [utc_day("timestamp").alias("time"), F.col("circuit_name").alias("metric")], "import_energy_wh", "wh")
    return d.select("time", "metric", (F.col("wh") / 1000.0).alias("value"))


def top_energy_consumers(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """The ten circuits with the greatest imported energy over the range."""
    c = _known(Tables(spark, root), scope)
    d = counter_delta(c, ["circuit_id", "circuit_name"], "import_energy_wh", "wh").where(F.col("wh") > 0)
    order = [F.col("wh").desc(), F.col("circuit_id").asc_nulls_first(), F.col("circuit_name").asc_nulls_first()]
    top = d.orderBy(*order).limit(TOP_N)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("circuit_name").alias("metric"),
        (F.col("wh") / 1000.0).alias("value"),
    )


def circuit_energy_by_circuit(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Daily imported and exported kWh per physical circuit from its counters."""
    c = in_range(Tables(spark, root).circuit_readings, scope)
    return c.groupBy("panel_serial", "circuit_id", utc_day("timestamp").alias("day")).agg(
        ((F.max("import_energy_wh") - F.min("import_energy_wh")) / 1000.0).alias("import_kwh"),
        ((F.max("export_energy_wh") - F.min("export_energy_wh")) / 1000.0).alias("export_kwh"),
        F.count(F.lit(1)).alias("readings"),
    )


def circuit_share_of_panel(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Each circuit's share of its panel's absolute power in every snapshot.

    The window partition is one snapshot, a panel's circuits at one time.
    """
    c = in_range(Tables(spark, root).circuit_readings, scope).where(F.col("instant_power_w").isNotNull())
    total = F.sum(F.abs("instant_power_w")).over(Window.partitionBy("panel_serial", "timestamp"))
    return c.withColumn("__total", total).select(
        "id",
        "panel_serial",
        "timestamp",
        "circuit_id",
        F.try_divide(F.abs("instant_power_w"), F.nullif(F.col("__total"), F.lit(0.0))).alias("share"),
    )


# ---------------------------------------------------------------- reference SQL

_C = """(SELECT c.*, timezone('UTC', c."timestamp") AS ts FROM circuit_readings c JOIN locations l ON l.id = c.location_id)"""
_SNAP = f"""(SELECT * FROM {_C} x WHERE x."timestamp" = (SELECT max(q."timestamp") FROM circuit_readings q
             JOIN locations l2 ON l2.id = q.location_id WHERE q.panel_serial = x.panel_serial))"""

CIRCUIT_TABLE_SQL = f"""
SELECT circuit_name AS circuit,
       CAST(round(CAST(abs(instant_power_w) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS power_w,
       CAST(round(CAST(import_energy_wh / 1000.0 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS import_kwh,
       CAST(round(CAST(export_energy_wh / 1000.0 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS export_kwh,
       relay_state AS relay, priority
FROM {_SNAP} ORDER BY abs(instant_power_w) DESC NULLS FIRST"""

TOP_CIRCUITS_BY_POWER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(instant_power_w) DESC NULLS FIRST, id) AS INTEGER) AS rank,
       circuit_name AS metric, abs(instant_power_w) AS power_w
FROM {_SNAP} ORDER BY abs(instant_power_w) DESC NULLS FIRST, id LIMIT 10"""

CIRCUIT_STATE_LABELS_SQL = f"""
SELECT panel_serial, circuit_id, circuit_name,
       CASE relay_state WHEN 'CLOSED' THEN 'ON' WHEN 'OPEN' THEN 'OFF' ELSE relay_state END AS relay,
       CASE priority WHEN 'MUST_HAVE' THEN 'Must Have' WHEN 'NICE_TO_HAVE' THEN 'Nice to Have'
                     WHEN 'NON_ESSENTIAL' THEN 'Not Essential' ELSE priority END AS priority
FROM {_SNAP}"""

CIRCUIT_POWER_SQL = f"SELECT ts AS time, circuit_name AS metric, instant_power_w AS value FROM {_C}"

TOTAL_CIRCUIT_POWER_SQL = f"""
SELECT c.ts AS time, coalesce(n.panel_name, c.panel_serial) AS metric, sum(c.instant_power_w) / 1000.0 AS value
FROM {_C} c LEFT JOIN panels n ON n.panel_serial = c.panel_serial
GROUP BY c.panel_serial, c.ts, n.panel_name"""

CIRCUIT_ENERGY_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS time, circuit_name AS metric, (max(import_energy_wh) - min(import_energy_wh)) / 1000.0 AS value
FROM {_C} GROUP BY 1, 2"""

TOP_ENERGY_CONSUMERS_SQL = f"""
WITH d AS (SELECT circuit_id, circuit_name, max(import_energy_wh) - min(import_energy_wh) AS wh FROM {_C} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY wh DESC, circuit_id COLLATE "C" NULLS FIRST, circuit_name COLLATE "C" NULLS FIRST) AS INTEGER) AS rank,
       circuit_name AS metric, wh / 1000.0 AS value
FROM d WHERE wh > 0 ORDER BY rank LIMIT 10"""

CIRCUIT_ENERGY_BY_CIRCUIT_SQL = """
SELECT panel_serial, circuit_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       (max(import_energy_wh) - min(import_energy_wh)) / 1000.0 AS import_kwh,
       (max(export_energy_wh) - min(export_energy_wh)) / 1000.0 AS export_kwh, count(*) AS readings
FROM circuit_readings GROUP BY 1, 2, 3"""

CIRCUIT_SHARE_OF_PANEL_SQL = """
SELECT id, panel_serial, timezone('UTC', "timestamp") AS "timestamp", circuit_id,
       abs(instant_power_w) / nullif(sum(abs(instant_power_w)) OVER (PARTITION BY panel_serial, "timestamp"), 0) AS share
FROM circuit_readings QUALIFY instant_power_w IS NOT NULL"""
