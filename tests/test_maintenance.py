"""Idempotence of the maintenance jobs and of the ingest job."""

import datetime as dt
import os

import pytest
from sitepulse.sources.sinks import append_new
from tests.oracle import rows_of_spark

def bag(df):
    return sorted(rows_of_spark(df), key=repr)


def test_append_new_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    assert append_new(spark, df, path, ["k"]) == 2
    assert append_new(spark, df, path, ["k"]) == 0
    more = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    assert append_new(spark, more, path, ["k"]) == 1
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_append_new_writes_one_file_a_day_from_many_tasks(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    rows = spark.range(600).selectExpr("id", "date_add(date'2026-03-01', cast(id % 3 as int)) AS day").repartition(6)
    assert append_new(spark, rows, path, ["id", "day"], ["day"]) == 600
    assert sorted(len([f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]) for d in os.listdir(path) if d.startswith("day=")) == [1, 1, 1]


def test_usage_rollup_units_and_buckets(spark):
    from sitepulse.plans.water import usage_rollup

    made_up = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 8, 4, 30, tzinfo=dt.timezone.utc), 10.0), (1, dt.datetime(2026, 3, 8, 5, 30, tzinfo=dt.timezone.utc), 20.0)],
        "location_id long, timestamp timestamp, usage_gallons double",
    )
    zones = spark.createDataFrame([(1, "America/New_York")], "location_id long, zone string")
    days = {r["bucket_start"].date().isoformat(): r["value"] for r in usage_rollup(made_up, zones, "day", "SUM", "litres").collect()}
    assert days == {"2026-03-07": 37.85411784, "2026-03-08": 75.70823568}
    count = usage_rollup(made_up, zones, "month", "CNT", "gallons").first()
    assert count["value"] == 2 and count["readings"] == 2
