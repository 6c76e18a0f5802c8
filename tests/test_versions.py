"""Tables kept as versions, and the jobs that rewrite them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import config, rawfields
from sitepulse.sources.sinks import with_declared_columns
from sitepulse.sources.tables import Tables
from tests.oracle import rows_of_spark

CUTOFF = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def bag(df):
    return sorted(rows_of_spark(df), key=repr)


def readings(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, day, 12), v) for i, (day, v) in enumerate(rows)], "id long, at timestamp, v string")


def read_table_of(spark, *rows):
    return spark.createDataFrame([(7 + i, name, None, None, "UTC", size, None, None) for i, (name, size) in enumerate(rows)],
                                 "id long, name string, latitude double, longitude double, timezone string, capacity_kw double, created_at timestamp, updated_at timestamp")


def configured(spark, *rows):
    return spark.createDataFrame([(name, None, None, size) for name, size in rows], "name string, n_lat double, n_lon double, n_cap double")


def read_recent(spark, root, name):
    return Tables(spark, root).recent(name).select("panel_serial").distinct().collect()


def test_drift_of_batches_adds_up_to_that_of_all_payloads(spark, tmp_path):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour)

    rows = [("1", "flume", at(3), '{"a": {"b": 1}, "c": 2}'), ("2", "flume", at(1), '{"a": {"b": 5}}'), ("3", "flume", at(5), '{"c": 3}')]
    expected = {("a_b", 2, at(1), at(3)), ("c", 2, at(3), at(5))}
    for order in ((0, 1, 2), (2, 0, 1)):
        base = f"{tmp_path}/{order[0]}"
        for i in order:
            root = f"{base}/{i}"
            df = spark.createDataFrame([rows[i]], "payload_id string, integration string, fetched_at timestamp, body string")
            with_declared_columns(df.withColumn("kind", F.lit("current")), "payloads").write.parquet(f"{root}/payloads.parquet")
            stored = rawfields.schema_drift(spark, root, base=f"{base}/store")
        got = {(r["path"], r["payloads"], r["first_seen"], r["last_seen"]) for r in stored.collect()}
        assert got == expected
