"""Electrical-panel queries over ``panel_readings`` and the ``panels`` dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.operators.latest import latest_rows
from sitepulse.plans.common import in_range, in_sites
from sitepulse.scope import Scope
from sitepulse.sources.tables import Tables

ALL = Scope()


def with_panel_label(df: DataFrame, panels: DataFrame) -> DataFrame:
    """Left lookup of the panel name; the label is the name, else the serial."""
    names = panels.select("panel_serial", F.col("panel_name").alias("__name"))
    return df.join(names, "panel_serial", "left").withColumn(
        "panel_label", F.coalesce(F.col("__name"), F.col("panel_serial"))
    ).drop("__name")


def _readings(t: Tables, scope: Scope) -> DataFrame:
    p = in_range(t.panel_readings, scope)
    return with_panel_label(in_sites(p.join(t.sites, "location_id"), scope), t.panels)


def _series(df: DataFrame, value: Column) -> DataFrame:
    return df.select(F.col("timestamp").alias("time"), F.col("panel_label").alias("metric"), value.alias("value"))


def panel_grid_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Raw grid kW per panel; nulls kept, repeated readings stay repeated."""
    return _series(_readings(Tables(spark, root), scope), F.col("instant_grid_power_w") / 1000.0)


def panel_feedthrough_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Raw feedthrough kW per panel; nulls kept."""
    return _series(_readings(Tables(spark, root), scope), F.col("feedthrough_power_w") / 1000.0)


def _latest(t: Tables, scope: Scope) -> DataFrame:
    p = in_sites(t.recent("panel_readings").join(t.sites, "location_id"), scope)
    return with_panel_label(latest_rows(p, ["panel_serial"], "timestamp"), t.panels)


def panel_current_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Latest grid kW of every panel (all rows tied at its newest time)."""
    return _series(_latest(Tables(spark, root), scope), F.col("instant_grid_power_w") / 1000.0)


def network_label() -> Column:
    """First live link: Ethernet, WiFi, Cellular, else None (null counts as down)."""
    return (
        F.when(F.col("eth0_link"), F.lit("Ethernet"))
        .when(F.col("wlan_link"), F.lit("WiFi"))
        .when(F.col("wwan_link"), F.lit("Cellular"))
        .otherwise(F.lit("None"))
    )


def uptime_days() -> Column:
    """Uptime as days with one decimal (half up), e.g. ``1.0 days``."""
    days = F.round(F.col("uptime_seconds").cast("decimal(20,6)") / F.lit(86400), 1).cast("decimal(20,1)")
    return F.concat(days.cast("string"), F.lit(" days"))


def panel_status(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Latest relay, grid, door, network, firmware and uptime of every panel."""
    latest = _latest(Tables(spark, root), scope)
    return latest.select(
        F.col("panel_label").alias("panel"),
        F.col("main_relay_state").alias("main_relay"),
        F.col("dsm_grid_state").alias("grid_state"),
        F.col("door_state").alias("door"),
        network_label().alias("network"),
        F.col("firmware_version").alias("firmware"),
        uptime_days().alias("uptime"),
    )


def panel_battery_soc(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Latest panel-battery state of energy of every panel, ranked by serial."""
    latest = _latest(Tables(spark, root), scope)
    w = Window.orderBy(F.col("panel_serial"), F.col("id").desc())
    return latest.select(
        F.row_number().over(w).alias("panel_rank"),
        F.col("timestamp").alias("time"),
        F.col("panel_label").alias("metric"),
        F.col("battery_soe_percent").alias("value"),
    )


def outages(readings: DataFrame) -> DataFrame:
    """Unbroken series of grid-down readings of each panel, with the next grid-up reading as their end.

    Readings in any other grid state are ignored.  Of several readings at one
    time the one with the greatest id counts.
    """
    state = F.upper("dsm_grid_state")
    known = readings.where(state.isin("DSM_GRID_DOWN", "DSM_GRID_UP")).groupBy("panel_serial", "timestamp").agg(
        F.max_by(F.struct((state == "DSM_GRID_DOWN").alias("down"), "location_id"), "id").alias("r"))
    in_order = Window.partitionBy("panel_serial").orderBy("timestamp")
    ups_before = F.count(F.when(~F.col("r.down"), 1)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Readings up to and including an up reading belong together.
    series = known.withColumn("series", ups_before).groupBy("panel_serial", "series").agg(
        F.min(F.when(F.col("r.down"), F.col("timestamp"))).alias("began_at"),
        F.max(F.when(~F.col("r.down"), F.col("timestamp"))).alias("ended_at"),
        F.min_by("r.location_id", "timestamp").alias("location_id"),
        F.count(F.when(F.col("r.down"), 1)).alias("readings"))
    minutes = (F.unix_micros("ended_at") - F.unix_micros("began_at")) / 60e6
    return series.where("began_at is not null").select("panel_serial", "began_at", "location_id", "ended_at", minutes.alias("minutes"), "readings")


def power_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every grid outage that a panel saw: when it began and ended, and how long it took."""
    return outages(Tables(spark, root).panel_readings.select("id", "panel_serial", "location_id", "timestamp", "dsm_grid_state"))


# ---------------------------------------------------------------- reference SQL

_P = """(SELECT p.*, coalesce(n.panel_name, p.panel_serial) AS label, timezone('UTC', p."timestamp") AS ts
         FROM panel_readings p JOIN locations l ON l.id = p.location_id
         LEFT JOIN panels n ON n.panel_serial = p.panel_serial)"""
_LATEST = f"""(SELECT * FROM {_P} x WHERE x.ts = (SELECT max(timezone('UTC', q."timestamp")) FROM panel_readings q
              JOIN locations l2 ON l2.id = q.location_id WHERE q.panel_serial = x.panel_serial))"""

PANEL_GRID_POWER_SQL = f"SELECT ts AS time, label AS metric, instant_grid_power_w / 1000.0 AS value FROM {_P}"
PANEL_FEEDTHROUGH_POWER_SQL = f"SELECT ts AS time, label AS metric, feedthrough_power_w / 1000.0 AS value FROM {_P}"
PANEL_CURRENT_POWER_SQL = f"SELECT ts AS time, label AS metric, instant_grid_power_w / 1000.0 AS value FROM {_LATEST}"
PANEL_STATUS_SQL = f"""
SELECT label AS panel, main_relay_state AS main_relay, dsm_grid_state AS grid_state, door_state AS door,
       CASE WHEN eth0_link THEN 'Ethernet' WHEN wlan_link THEN 'WiFi' WHEN wwan_link THEN 'Cellular' ELSE 'None' END AS network,
       firmware_version AS firmware,
       CAST(round(CAST(uptime_seconds AS DECIMAL(20, 6)) / 86400, 1) AS DECIMAL(20, 1)) || ' days' AS uptime
FROM {_LATEST}"""
PANEL_BATTERY_SOC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY panel_serial COLLATE "C", id DESC) AS INTEGER) AS panel_rank,
       ts AS time, label AS metric, battery_soe_percent AS value
FROM {_LATEST}"""
