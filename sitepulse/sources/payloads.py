"""Landed vendor responses: one row per poll of one device.

A payload row carries the envelope (run, site, integration, kind, device,
fetch time, call outcome) and the raw JSON body.  Repeated rows of one
``payload_id`` are copies and count once.  Bodies are parsed once into a
VARIANT column ``v``; payloads that cannot be normalised are set aside with a
reason instead of stopping the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources.tables import Tables, read_table

# Envelope of a landed payload; used when reading landed JSON-lines files.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("site", T.StringType()),
        T.StructField("integration", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("device_id", T.StringType()),
        T.StructField("app_index", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

ENVELOPE = ["payload_id", "run_id", "site", "integration", "kind", "device_id", "app_index", "fetched_at", "ok", "error"]

# Rejection reasons, tested in this order.
CALL_FAILED = "call_failed"
EMPTY_BODY = "empty_body"
INVALID_JSON = "invalid_json"
NULL_BODY = "null_body"


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The payloads table below ``root``."""
    return read_table(spark, root, "payloads")


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed payload files (JSON lines with the envelope and a ``body`` string)."""
    return spark.read.schema(PAYLOAD_SCHEMA).json(path)


def distinct_payloads(p: DataFrame) -> DataFrame:
    """One row per payload_id (repeated rows are exact copies)."""
    return p.dropDuplicates(["payload_id"])


def parsed(p: DataFrame) -> DataFrame:
    """Add the parsed body ``v`` (null when missing or invalid JSON)."""
    return p.withColumn("v", F.try_parse_json(F.col("body")))


def _blank(body: Column) -> Column:
    """Nothing but white space."""
    return F.btrim(body, F.lit(" \t\n\x0b\x0c\r")) == ""


def _empty_object(body: Column) -> Column:
    """An empty object, told from the text of a valid body: its VARIANT type would be spelt out in full for that."""
    return body.rlike(r"^\s*\{\s*\}")


def rejection_reason(body: str = "body", ok: str = "ok", v: str = "v") -> Column:
    """First reason that applies, else null: failed call, empty body, invalid JSON,
    JSON null / empty object.  An empty array is an answer without items."""
    body, ok, v = F.col(body), F.col(ok), F.col(v)
    return (
        F.when(~ok, F.lit(CALL_FAILED))
        .when(body.isNull() | _blank(body), F.lit(EMPTY_BODY))
        .when(v.isNull(), F.lit(INVALID_JSON))
        .when(F.is_variant_null(v) | _empty_object(body), F.lit(NULL_BODY))
    )


def is_failed_call(body: str = "body", ok: str = "ok", v: str = "v") -> Column:
    """A failed ingest call: not ok, or a null, empty, invalid, JSON-null or empty-object body.

    An empty list is a successful call that returned nothing.
    """
    body, ok, v = F.col(body), F.col(ok), F.col(v)
    return (
        ~ok
        | body.isNull()
        | _blank(body)
        | v.isNull()
        | F.coalesce(F.is_variant_null(v), F.lit(False))
        | _empty_object(body)
    )


def classify(p: DataFrame) -> DataFrame:
    """Distinct payloads with ``v`` and ``reason`` (null for accepted ones)."""
    return parsed(distinct_payloads(p)).withColumn("reason", rejection_reason())


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The rejected rows of ``classify`` output, in the quarantine table's columns."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "run_id", "site", "integration", "kind", "fetched_at", "reason", "error"
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The accepted rows of ``classify`` output, with the parsed body ``v``."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def quarantine(p: DataFrame) -> DataFrame:
    """Rejected payloads with the first reason that applies."""
    return rejected_rows(classify(p))


def accepted(p: DataFrame) -> DataFrame:
    """Payloads that pass every test, with the parsed body ``v``."""
    return accepted_rows(classify(p))


def with_known_site(p: DataFrame, tables: Tables) -> DataFrame:
    """Keep payloads whose site names a known location; add its ``location_id``."""
    return p.join(tables.sites, "site")


def payloads_of(tables: Tables, integration: str, kind: str, source: DataFrame | None = None) -> DataFrame:
    """Accepted payloads of one integration and kind from known sites.

    The integration filter is applied to the raw scan so it reaches Parquet.
    """
    p = source if source is not None else tables.read("payloads")
    p = p.where((F.col("integration") == integration) & (F.col("kind") == kind))
    return with_known_site(accepted(p), tables)
