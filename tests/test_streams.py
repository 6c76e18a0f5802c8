"""Streams equal their batch jobs over several micro-batches, with input out of
time order and a restart from the checkpoint half way."""

import os

import pytest
from pyspark.sql import functions as F
from sitepulse.plans.maintenance import throttle_circuit_snapshots
from sitepulse.sources.tables import Tables, read_table
from sitepulse.streaming import jobs, ordered
from sitepulse.streaming.runner import run_until_caught_up
from tests.oracle import rows_of_spark

DIMENSIONS = ["locations", "battery_banks", "panels", "site_docs"]


def bag(df, cols=None):
    return sorted(rows_of_spark(df.select(*(cols or df.columns))), key=repr)


def land(spark, src_root, dst_root, table, parts, seed, first_half=True):
    """Write ``table`` below ``dst_root`` as shuffled files; the first or the second half of them."""
    df = read_table(spark, src_root, table).withColumn("__part", (F.rand(seed) * parts).cast("int"))
    chosen = F.col("__part") < parts // 2 if first_half else F.col("__part") >= parts // 2
    out = df.where(chosen).repartition(parts, "__part").drop("__part")
    out.write.mode("append").parquet(f"{dst_root}/{table}.parquet")


@pytest.fixture()
def landing(spark, tmp_path, data_root):
    root = str(tmp_path / "landing")
    for name in DIMENSIONS:
        read_table(spark, data_root, name).write.parquet(f"{root}/{name}.parquet")
    return root


def test_minute_power_and_latest_state(spark, landing, data_root, tmp_path):
    for half in (True, False):
        land(spark, data_root, landing, "power_readings", 6, 3, half)
        land(spark, data_root, landing, "panel_readings", 6, 5, half)
        run_until_caught_up(jobs.start_minute_power(spark, landing, str(tmp_path / "mp"), str(tmp_path / "ck1"), max_files_per_trigger=1))
        run_until_caught_up(jobs.start_latest_state(spark, landing, str(tmp_path / "ls"), str(tmp_path / "ck2"), max_files_per_trigger=1))
    t = Tables(spark, data_root)
    want = t.power_readings.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "location_id", "source").agg(
        F.sum("power_produced").alias("produced_w"), F.sum("power_consumed").alias("consumed_w"), F.count(F.lit(1)).alias("rows")
    )
    assert bag(jobs.minute_power_result(spark, str(tmp_path / "mp"))) == bag(want)
    newest = t.panel_readings.groupBy("panel_serial").agg(F.max(F.struct("timestamp", "id")).alias("s")).select("panel_serial", "s.id")
    assert bag(jobs.latest_state_result(spark, str(tmp_path / "ls")), ["panel_serial", "id"]) == bag(newest)


def test_throttle_stream_out_of_order(spark, landing, data_root, tmp_path):
    for half in (True, False):
        land(spark, data_root, landing, "circuit_readings", 6, 13, half)
        run_until_caught_up(ordered.start_throttle(spark, landing, str(tmp_path / "kept"), str(tmp_path / "ck"), max_files_per_trigger=1))
    got = ordered.throttled_rows(spark, read_table(spark, landing, "circuit_readings"), str(tmp_path / "kept"))
    assert bag(got) == bag(throttle_circuit_snapshots(spark, data_root))


def test_live_minute_power_window_matches_batch_sums(spark, landing, data_root):
    land(spark, data_root, landing, "power_readings", 2, 17, True)
    land(spark, data_root, landing, "power_readings", 2, 17, False)
    from sitepulse.streaming.runner import stream_table

    live = jobs.live_minute_power(stream_table(spark, landing, "power_readings"), watermark="1000 days")
    q = live.writeStream.outputMode("update").format("memory").queryName("live_minutes").trigger(availableNow=True).start()
    run_until_caught_up(q)
    got = spark.table("live_minutes").select(
        F.col("window.start").alias("minute"), "location_id", "source", "produced_w", "consumed_w", "rows"
    )
    want = read_table(spark, data_root, "power_readings").groupBy(
        F.date_trunc("minute", "timestamp").alias("minute"), "location_id", "source"
    ).agg(F.sum("power_produced").alias("produced_w"), F.sum("power_consumed").alias("consumed_w"), F.count(F.lit(1)).alias("rows"))
    assert bag(got) == bag(want)
