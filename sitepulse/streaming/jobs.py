"""Continuous versions of the ingest, minute-power and latest-state jobs.

Each job is a Structured Streaming query over newly landed files with its
progress in a checkpoint, writing through an idempotent ``foreachBatch``
sink, and a reader that returns the job's current result.  Given the same
input, the result equals the batch job's, whatever the batch boundaries,
arrival order or number of restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import minute_of
from sitepulse.plans.cycle import run_ingest_cycle, stored_run_summaries
from sitepulse.streaming.runner import batch_partitions_sink, fresh_dir, run_until_caught_up, start, stream_table

# ---------------------------------------------------------------- ingest


def start_stream_ingest(
    spark: SparkSession, root: str, warehouse: str, checkpoint: str, trigger: str = "availableNow", interval: str = "5 minutes",
    max_files_per_trigger: int | None = None, landing: str | None = None,
):
    """Ingest each micro-batch of landed payloads with the batch ingest job.

    With trigger ``processingTime`` the job wakes every ``interval`` and takes
    what has landed since; started again with the same checkpoint, it goes on
    where it stopped.  Payloads land below ``landing``, by default below
    ``root`` like the other tables.  The run summaries can be read at any time.

    Appends are keyed by natural keys and summaries are recomputed per
    affected day, so a replayed batch (after a failure) writes nothing new.
    """
    payloads = stream_table(spark, landing or root, "payloads", max_files_per_trigger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        run_ingest_cycle(spark, root, warehouse, payloads=batch)

    return start(payloads, ingest_batch, checkpoint, trigger, interval)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed payloads as a stream until caught up; the run summaries."""
    base = fresh_dir(spark, "ingest")
    run_until_caught_up(start_stream_ingest(spark, root, f"{base}/warehouse", f"{base}/checkpoint"))
    return stored_run_summaries(spark, f"{base}/warehouse")


# ---------------------------------------------------------------- minute power


def start_minute_power(spark: SparkSession, root: str, sink: str, checkpoint: str, trigger: str = "availableNow",
                       max_files_per_trigger: int | None = None):
    """Per micro-batch, partial minute sums of produced and consumed power.

    Sums and counts add across batches, so each batch appends its own partial
    aggregate and no late row is ever dropped; the state is the partials
    table, not an ever-growing state store.
    """
    readings = stream_table(spark, root, "power_readings", max_files_per_trigger)
    store = batch_partitions_sink(sink)

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(minute_of("timestamp").alias("minute"), "location_id", "source").agg(
            F.sum("power_produced").alias("produced_w"),
            F.sum("power_consumed").alias("consumed_w"),
            F.count(F.lit(1)).alias("rows"),
        )
        store(partial, batch_id)

    return start(readings, write_partial, checkpoint, trigger)


def minute_power_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current minute sums: the partials of all batches added up."""
    return spark.read.parquet(sink).groupBy("minute", "location_id", "source").agg(
        F.sum("produced_w").alias("produced_w"), F.sum("consumed_w").alias("consumed_w"), F.sum("rows").alias("rows")
    )


def stream_minute_power(spark: SparkSession, root: str) -> DataFrame:
    """Live minute sums of produced and consumed power per site and source."""
    base = fresh_dir(spark, "minute_power")
    run_until_caught_up(start_minute_power(spark, root, f"{base}/partials", f"{base}/checkpoint"))
    return minute_power_result(spark, f"{base}/partials")


def live_minute_power(readings: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Windowed minute sums for a live view that finalises each minute after
    ``watermark``; rows later than that are left to the exact job above."""
    return (
        readings.withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", "1 minute"), "location_id", "source")
        .agg(F.sum("power_produced").alias("produced_w"), F.sum("power_consumed").alias("consumed_w"), F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------- latest panel state

# Newest first by time, then id; the other columns ride along in the struct.
STATE_COLUMNS = ["timestamp", "id", "location_id", "instant_grid_power_w", "main_relay_state", "dsm_grid_state", "battery_soe_percent"]
STATE_OUTPUT = ["id", "timestamp", "location_id", "instant_grid_power_w", "main_relay_state", "dsm_grid_state", "battery_soe_percent"]


def start_latest_state(spark: SparkSession, root: str, sink: str, checkpoint: str, trigger: str = "availableNow",
                       max_files_per_trigger: int | None = None):
    """Keep the newest reading per panel (greatest time, then id).

    The streaming aggregate's state is one row per panel, bounded by the
    number of panels; each batch writes the panels it changed.
    """
    readings = stream_table(spark, root, "panel_readings", max_files_per_trigger)
    newest = readings.groupBy("panel_serial").agg(F.max(F.struct(*STATE_COLUMNS)).alias("s"))
    return start(newest, batch_partitions_sink(sink), checkpoint, trigger, mode="update")


def latest_state_result(spark: SparkSession, sink: str) -> DataFrame:
    """Current state per panel; an older late reading never replaces a newer one."""
    s = spark.read.parquet(sink).groupBy("panel_serial").agg(F.max("s").alias("s"))
    return s.select("panel_serial", *[F.col(f"s.{c}").alias(c) for c in STATE_OUTPUT])


def stream_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Live current state of every panel."""
    base = fresh_dir(spark, "latest_state")
    run_until_caught_up(start_latest_state(spark, root, f"{base}/state", f"{base}/checkpoint"))
    return latest_state_result(spark, f"{base}/state")


# ---------------------------------------------------------------- reference SQL

STREAM_MINUTE_POWER_SQL = """
SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS minute, location_id, source,
       sum(power_produced) AS produced_w, sum(power_consumed) AS consumed_w, count(*) AS rows
FROM power_readings GROUP BY 1, 2, 3"""

STREAM_LATEST_STATE_SQL = """
SELECT panel_serial, id, timezone('UTC', "timestamp") AS "timestamp", location_id, instant_grid_power_w, main_relay_state,
       dsm_grid_state, battery_soe_percent
FROM panel_readings QUALIFY row_number() OVER (PARTITION BY panel_serial ORDER BY "timestamp" DESC, id DESC) = 1"""
