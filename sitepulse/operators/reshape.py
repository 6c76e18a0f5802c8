"""Reshaping: columns to series, series to columns, intervals to edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    time: Column,
    label: Column,
    measures: Sequence[tuple[str, Column]],
    drop_nulls: bool = True,
    value_type: str = "double",
) -> DataFrame:
    """One ``(time, metric, value)`` row per input row and measure.

    ``measures`` pairs a metric suffix with its value column; the metric is
    ``label || suffix``.  One scan feeds every measure (``unpivot`` via
    ``inline``), unlike a union of one scan per column.
    """
    entries = F.array(
        *[
            F.struct(F.lit(suffix).alias("suffix"), value.cast(value_type).alias("value"))
            for suffix, value in measures
        ]
    )
    out = df.select(
        time.alias("time"), label.alias("__label"), F.inline(entries)
    ).select(
        "time", F.concat(F.col("__label"), F.col("suffix")).alias("metric"), "value"
    )
    return out.where(F.col("value").isNotNull()) if drop_nulls else out


def combine_scalars(*dfs: DataFrame) -> DataFrame:
    """Put one-row results side by side as one row.

    The rows are stacked (missing columns null) and folded by a single global
    aggregate, so the plan holds no cross join.  Column names must differ.
    """
    stacked = dfs[0]
    for d in dfs[1:]:
        stacked = stacked.unionByName(d, allowMissingColumns=True)
    cols = [c for d in dfs for c in d.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
