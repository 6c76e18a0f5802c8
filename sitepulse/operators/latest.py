""""Latest" selections.

Both forms are window ranks filtered to the top, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps only its
own top rows per key, so even a key holding a third of all rows ships a
handful of rows, not its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_rows(df: DataFrame, keys: Sequence, time: Column | str) -> DataFrame:
    """All rows tied at each key's greatest ``time`` (``rank() == 1``).

    With no keys, the rows tied at the global maximum.
    """
    t = F.col(time) if isinstance(time, str) else time
    w = Window.partitionBy(*_cols(keys)).orderBy(t.desc()) if keys else Window.orderBy(t.desc())
    return df.withColumn("__rk", F.rank().over(w)).where("__rk = 1").drop("__rk")


def newest_row(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first by ``order`` (``row_number() == 1``)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def nth_rows(df: DataFrame, keys: Sequence, order: Sequence[Column], n_col: str = "__n") -> DataFrame:
    """Number rows 1.. within each key by ``order`` into ``n_col``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(n_col, F.row_number().over(w))
