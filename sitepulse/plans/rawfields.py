"""Raw-field storage of vendor payloads: flattened paths and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.flatten import column_name, flatten_json, promoted
from sitepulse.plans.ingest import water_usage
from sitepulse.sources.payloads import distinct_payloads, payloads_of
from sitepulse.sources.tables import Tables
from sitepulse.sources.versions import TableStore, Version, store_at
from sitepulse.streaming.runner import ship_package

# The raw fields that water readings store as columns of their own.
WATER_FIELDS = (
    "raw_data_current_flow_rate", "raw_data_current_flow_rate_value",
    "raw_data_daily_usage", "raw_data_daily_usage_datetime", "raw_data_daily_usage_value",
    "raw_data_hourly_usage", "raw_data_hourly_usage_datetime", "raw_data_hourly_usage_value",
)
DRIFT = "schema_drift"
DECLARED_SCHEMA = T.StructType([T.StructField("integration", T.StringType()), T.StructField("column", T.StringType())])


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every payload body flattened into (payload_id, path, value) rows."""
    p = distinct_payloads(Tables(spark, root).read("payloads").select("payload_id", "body"))
    return flatten_json(spark, p, "payload_id", "body")


def drift_report(flat: DataFrame, payloads: DataFrame, declared: DataFrame) -> DataFrame:
    """Paths whose storage column is not declared for the payload's integration,
    with how many payloads carry them and when they were first and last seen."""
    env = distinct_payloads(payloads).select("payload_id", "integration", "kind", "fetched_at")
    rows = flat.join(env, "payload_id").withColumn("column", column_name())
    undeclared = rows.join(declared, ["integration", "column"], "left_anti")
    return undeclared.groupBy("integration", "kind", "path").agg(
        F.count_distinct("payload_id").alias("payloads"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def add_drift(store: TableStore, report: DataFrame) -> DataFrame:
    """Add the report over a batch of new payloads to the stored one; the stored report.

    Counts add up and times widen, so batches in any order give the same as
    one report over them all.
    """
    keys = ["integration", "kind", "path"]

    def add(version: Version) -> Version:
        known = [store.read(DRIFT, version)] if DRIFT in version.tables else []
        total = reduce(DataFrame.unionByName, known, report).groupBy(*keys).agg(
            F.sum("payloads").alias("payloads"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        return version.replacing(store.write(DRIFT, total))

    return store.read(DRIFT, store.update(add))


def schema_drift(spark: SparkSession, root: str, declared: DataFrame | None = None, base: str | None = None) -> DataFrame:
    """Undeclared payload paths per integration and kind.

    ``declared`` lists (integration, column) pairs the reading tables store;
    by default none are, so every path is reported.  The report is added to
    the one stored below ``base`` (a new folder in the shared work folder by
    default).
    """
    t = Tables(spark, root)
    if declared is None:
        declared = spark.createDataFrame([], DECLARED_SCHEMA)
    return add_drift(store_at(spark, base, "drift"), drift_report(flatten_payloads(spark, root), t.read("payloads"), declared))


def promote_raw_fields(spark: SparkSession, root: str, names: Sequence[str] = WATER_FIELDS) -> DataFrame:
    """The declared raw fields of every water reading as text columns; ``schema_drift`` reports the undeclared ones."""
    ship_package(spark)
    readings = water_usage(payloads_of(Tables(spark, root), "flume", "current"))
    return readings.select("payload_id", "location_id", "timestamp", promoted(F.col("raw_data"), names).alias("fields")).select(
        "payload_id", "location_id", "timestamp", "fields.*")
