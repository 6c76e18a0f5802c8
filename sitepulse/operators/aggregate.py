"""Aggregations with partial (map-side) combining.

All of these are plain ``groupBy().agg()`` so Spark splits them into partial
and final stages; a hot key is pre-aggregated in every map task before the
shuffle and never arrives whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import epoch_bucket, minute_of


def minute_sum(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], time: str = "timestamp") -> DataFrame:
    """Sum (not mean) of each measure per UTC minute and key; empty minutes are absent.

    ``measures`` maps output name to input column.  A sum over only nulls is null.
    """
    return df.groupBy(minute_of(time).alias("minute"), *keys).agg(
        *[F.sum(src).alias(out) for out, src in measures.items()]
    )


def counter_delta(df: DataFrame, keys: Sequence, counter: str, alias: str) -> DataFrame:
    """``max - min`` of a cumulative counter per key; no reset handling."""
    return df.groupBy(*keys).agg((F.max(counter) - F.min(counter)).alias(alias))


def last_per_group(df: DataFrame, keys: Sequence, value: str, order: Sequence[str], alias: str) -> DataFrame:
    """The ``value`` of the greatest ``order`` tuple in each group (kept even if null)."""
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(F.col(value), ordering).alias(alias))


def downsample(
    df: DataFrame,
    keys: Sequence[str],
    minutes: int,
    means: Sequence[str],
    sums: Sequence[str],
    latest: Sequence[str],
    time: str = "timestamp",
    tiebreak: str = "id",
    min_rows: int = 2,
) -> DataFrame:
    """Epoch-aligned buckets per key with two or more rows.

    Means and sums skip nulls; ``latest`` columns come from the newest row of
    the bucket (ties by greater ``tiebreak``), even where that value is null;
    ``timestamp`` is the newest time; ``row_count`` the rows replaced.
    """
    newest = F.max(F.struct(F.col(time), F.col(tiebreak), *[F.col(c) for c in latest])).alias("__newest")
    out = (
        df.groupBy(*keys, epoch_bucket(time, minutes).alias("bucket_start"))
        .agg(
            newest,
            *[F.avg(c).alias(c) for c in means],
            *[F.sum(c).alias(c) for c in sums],
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("row_count") >= min_rows)
    )
    return out.select(
        *keys,
        "bucket_start",
        F.col(f"__newest.{time}").alias(time),
        *[F.col(f"__newest.{c}").alias(c) for c in latest],
        *means,
        *sums,
        "row_count",
    )
