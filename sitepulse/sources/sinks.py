"""Writers for the telemetry tables.

Tables are Parquet folders.  Appends are idempotent: rows whose natural key
is already stored are dropped before writing, so re-running a job or
replaying a micro-batch adds nothing.  Tables that are rewritten are kept as
versions (see ``sitepulse.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.operators.latest import newest_row
from sitepulse.sources.schemas import TABLES


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_table(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The table at ``path``, which may be empty; None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = (),
               earliest_by: Sequence[str] = ()) -> int:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    With ``earliest_by``, a row is also new when it comes before the stored
    rows of its key in that order, so that readers who take the first row of
    each key get the same one whatever the order of appends.

    Returns how many rows were new, counted by an observation during the write
    itself (a second action would see the rows just written).  Of a table
    partitioned by key columns, only the partitions that the new rows fall in
    are read for the check: their values, such as days, are few.
    """
    rows = newest_row(df, keys, [F.col(c).asc() for c in earliest_by]) if earliest_by else df.dropDuplicates(list(keys))
    stored = stored_table(spark, path, df.schema)
    if stored is not None:
        for column in (c for c in partition_by if c in keys):
            values = [row[0] for row in df.select(column).distinct().collect()]
            found = F.col(column).isin([v for v in values if v is not None])
            stored = stored.where(found | F.col(column).isNull() if None in values else found)
        old = stored.select(*[F.col(c).alias(f"__{c}") for c in dict.fromkeys([*keys, *earliest_by])])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])
        if earliest_by:
            same &= F.struct(*[F.col(f"__{c}").alias(c) for c in earliest_by]) <= F.struct(*earliest_by)
        rows = rows.join(old, same, "left_anti")
    rows = rows.select(*df.columns)
    if partition_by:  # else every task writes a file into every partition
        rows = rows.hint("rebalance", *partition_by)
    counted = Observation()
    writer = rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(counted.get["rows"])


def with_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """``df`` with every declared column of table ``name``, null where it lacks one, before its other columns."""
    declared = T.StructType.fromDDL(TABLES[name])
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared]
    return df.select(*cols, *[c for c in df.columns if c not in declared.names])


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Used for per-batch folders of a stream, so replaying a batch rewrites
    exactly that batch's partition.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
