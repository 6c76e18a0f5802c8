"""Table maintenance: circuit compaction and snapshot throttling.

Rewritten tables are published as versions (see ``sitepulse.sources.versions``).
Compaction reads only days before the cutoff and rewrites only those with
something to compact: epoch-aligned buckets that divide a day never cross a
UTC date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import epoch_bucket, ts_lit
from sitepulse.operators.aggregate import downsample
from sitepulse.operators.throttle import throttle_rows
from sitepulse.scope import utc
from sitepulse.sources.schemas import DATE_PARTITION
from sitepulse.sources.tables import Tables
from sitepulse.sources.versions import TableStore, Version, Written, loaded, published, store_at

CIRCUITS = "circuit_readings"

# Compaction defaults: rows older than 30 days before as_of, 30-minute buckets.
COMPACT_AS_OF = utc(2026, 4, 5)
COMPACT_LAST_DAYS = 30
COMPACT_BUCKET_MINUTES = 30
# Minimum time between kept circuit snapshots of one panel.
SNAPSHOT_GAP_SECONDS = 900

CIRCUIT_LATEST = ["location_id", "circuit_name", "tabs", "relay_state", "priority",
                  "is_user_controllable", "is_sheddable", "is_never_backup", "source"]
CIRCUIT_COLUMNS = ["id", "location_id", "timestamp", "source", "panel_serial", "circuit_id", "circuit_name", "tabs",
                   "instant_power_w", "import_energy_wh", "export_energy_wh", "relay_state", "priority",
                   "is_user_controllable", "is_sheddable", "is_never_backup", "raw_data", "created_at"]


def compaction_cutoff(as_of: dt.datetime, last_days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=last_days)


def compacted_buckets(readings: DataFrame, cutoff: dt.datetime, bucket_minutes: int) -> DataFrame:
    """One aggregated row per (panel, circuit, bucket) of two or more rows before ``cutoff``.

    Power is the mean of non-null values; the energy counters are summed as
    the readings store them; descriptive columns come from the newest row.
    """
    old = readings.where(F.col("timestamp") < ts_lit(cutoff))
    return downsample(
        old,
        ["panel_serial", "circuit_id"],
        bucket_minutes,
        means=["instant_power_w"],
        sums=["import_energy_wh", "export_energy_wh"],
        latest=CIRCUIT_LATEST,
    ).withColumnRenamed("row_count", "original_count")


def compact_days(store: TableStore, cutoff: dt.datetime, bucket_minutes: int = COMPACT_BUCKET_MINUTES) -> DataFrame:
    """Compact the stored ``circuit_readings`` before ``cutoff``; the rows that were inserted.

    Days without a bucket of two or more rows keep their files, so a second
    pass publishes nothing.  Readings added to a day meanwhile are not lost:
    the pass then starts anew from the version that has them.
    """
    inserted = None

    def compacted(version: Version) -> Version:
        nonlocal inserted
        last = cutoff.astimezone(dt.timezone.utc).date().isoformat()
        old = store.read(CIRCUITS, version, [day for day in version.days(CIRCUITS) if day <= last]).where(F.col("timestamp") < ts_lit(cutoff))
        buckets = old.groupBy(DATE_PARTITION, "panel_serial", "circuit_id", epoch_bucket("timestamp", bucket_minutes)).count()
        days = [row[0].isoformat() for row in buckets.where("count > 1").select(DATE_PARTITION).distinct().collect()]
        kept, new = compacted_parts(store.read(CIRCUITS, version, days), cutoff, bucket_minutes)
        inserted = store.write(CIRCUITS, new, "timestamp") if days else Written(CIRCUITS, version.tables[CIRCUITS]["schema"], {})
        return version.replacing(store.write(CIRCUITS, kept, "timestamp"), days).adding(inserted) if days else version

    store.update(compacted)
    return store.rows(inserted)


def compact_circuits(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = COMPACT_AS_OF,
    last_days: int = COMPACT_LAST_DAYS,
    bucket_minutes: int = COMPACT_BUCKET_MINUTES,
    base: str | None = None,
) -> DataFrame:
    """The rows compaction inserts: one per old multi-row (panel, circuit, 30-minute bucket).

    The readings are kept as versions below ``base`` (a new folder in the
    shared work folder by default), where they are loaded first if it has none.
    """
    store = store_at(spark, base, "compacted")
    loaded(store, CIRCUITS, Tables(spark, root).read(CIRCUITS), "timestamp")
    new = compact_days(store, compaction_cutoff(as_of, last_days), bucket_minutes)
    return new.select(
        "panel_serial", "circuit_id", epoch_bucket("timestamp", bucket_minutes).alias("bucket_start"), "timestamp", "location_id", "circuit_name",
        "instant_power_w", "import_energy_wh", "export_energy_wh", "relay_state", "priority",
        F.get_json_object("raw_data", "$.original_count").cast("bigint").alias("original_count"),
    )


def compacted_parts(readings: DataFrame, cutoff: dt.datetime, bucket_minutes: int) -> tuple[DataFrame, DataFrame]:
    """The rows that compaction keeps as they are, and those that it inserts.

    Inserted rows are tagged in ``raw_data`` with the number of rows they
    replace and have a deterministic id.  Compacting the result again with the
    same parameters inserts nothing, because every old bucket then holds a
    single row.
    """
    keyed = readings.withColumn("bucket_start", epoch_bucket("timestamp", bucket_minutes))
    old = keyed.where(F.col("timestamp") < ts_lit(cutoff))
    counts = old.groupBy("panel_serial", "circuit_id", "bucket_start").agg(F.count(F.lit(1)).alias("__n"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("panel_serial", "circuit_id", "bucket_start")]
    untouched = keyed.alias("k").join(counts.where("__n > 1").alias("r"), reduce(and_, same), "left_anti").select(*CIRCUIT_COLUMNS)
    inserted = compacted_buckets(readings, cutoff, bucket_minutes).select(
        F.xxhash64("panel_serial", "circuit_id", "bucket_start").alias("id"),
        "location_id", "timestamp", "source", "panel_serial", "circuit_id", "circuit_name", "tabs",
        "instant_power_w", "import_energy_wh", "export_energy_wh", "relay_state", "priority",
        "is_user_controllable", "is_sheddable", "is_never_backup",
        F.to_json(F.struct(F.lit(True).alias("aggregated"), F.col("original_count"))).alias("raw_data"),
        F.col("timestamp").alias("created_at"),
    )
    return untouched, inserted


def throttle_circuit_snapshots(spark: SparkSession, root: str, gap_seconds: int = SNAPSHOT_GAP_SECONDS, base: str | None = None) -> DataFrame:
    """Circuit rows of the snapshots kept when a panel's snapshot is accepted only
    ``gap_seconds`` after the last accepted one.

    The thinned table is published below ``base`` (a new folder in the shared
    work folder by default); thinning it again keeps every row.
    """
    thinned = throttle_rows(Tables(spark, root).read(CIRCUITS), ["panel_serial"], "timestamp", gap_seconds)
    return published(store_at(spark, base, "throttled"), CIRCUITS, thinned, "timestamp").select("id", "panel_serial", "timestamp", "circuit_id")


# ---------------------------------------------------------------- reference SQL

COMPACT_CIRCUITS_SQL = """
WITH b AS (SELECT *, to_timestamp((epoch_us("timestamp") - (epoch_us("timestamp") % 1800000000)) / 1e6) AS bucket
           FROM circuit_readings WHERE "timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00')
SELECT panel_serial, circuit_id, timezone('UTC', bucket) AS bucket_start, timezone('UTC', max("timestamp")) AS "timestamp",
       arg_max_null(location_id, ("timestamp", id)) AS location_id, arg_max_null(circuit_name, ("timestamp", id)) AS circuit_name,
       avg(instant_power_w) AS instant_power_w, sum(import_energy_wh) AS import_energy_wh, sum(export_energy_wh) AS export_energy_wh,
       arg_max_null(relay_state, ("timestamp", id)) AS relay_state, arg_max_null(priority, ("timestamp", id)) AS priority,
       count(*) AS original_count
FROM b GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

THROTTLE_CIRCUIT_SNAPSHOTS_SQL = """
WITH RECURSIVE snaps AS (SELECT DISTINCT panel_serial, "timestamp" AS t FROM circuit_readings),
kept(panel_serial, t) AS (
  SELECT panel_serial, min(t) FROM snaps GROUP BY 1
  UNION ALL
  SELECT k.panel_serial, (SELECT min(s.t) FROM snaps s WHERE s.panel_serial = k.panel_serial AND s.t >= k.t + INTERVAL 900 SECOND)
  FROM kept k WHERE k.t IS NOT NULL
)
SELECT c.id, c.panel_serial, timezone('UTC', c."timestamp") AS "timestamp", c.circuit_id
FROM circuit_readings c JOIN (SELECT DISTINCT panel_serial, t FROM kept WHERE t IS NOT NULL) k
  ON k.panel_serial = c.panel_serial AND k.t = c."timestamp\""""


def compaction_report(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = COMPACT_AS_OF,
    last_days: int = COMPACT_LAST_DAYS,
    bucket_minutes: int = COMPACT_BUCKET_MINUTES,
) -> DataFrame:
    """What a compaction pass reports: rows deleted and inserted, buckets, net reduction."""
    c = Tables(spark, root).read(CIRCUITS)
    return compacted_buckets(c, compaction_cutoff(as_of, last_days), bucket_minutes).agg(
        F.coalesce(F.sum("original_count"), F.lit(0)).alias("rows_deleted"),
        F.count(F.lit(1)).alias("rows_inserted"),
        F.count(F.lit(1)).alias("buckets"),
    ).withColumn("net_reduction", F.col("rows_deleted") - F.col("rows_inserted"))

COMPACTION_REPORT_SQL = f"""
SELECT coalesce(sum(original_count), 0) AS rows_deleted, count(*) AS rows_inserted, count(*) AS buckets,
       coalesce(sum(original_count), 0) - count(*) AS net_reduction
FROM ({COMPACT_CIRCUITS_SQL})"""
