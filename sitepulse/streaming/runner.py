"""Running continuous jobs: sources, idempotent batch sinks, triggers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitepulse.session import ensure_utc, is_local_path, work_path
from sitepulse.sources.sinks import write_partitions
from sitepulse.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table below ``root`` read as a stream of newly landed files.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table folder is streamed as it is.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local_path(path) and os.path.isfile(path.replace("file://", "")):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
    return reader.parquet(path)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared checkpoint folder."""
    return work_path(spark, "streams", job, uuid.uuid4().hex)


def batch_partitions_sink(path: str):
    """A ``foreachBatch`` writer that stores each micro-batch in its own
    ``batch_id`` partition; a replayed batch rewrites only its partition."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])

    return write


def start(df: DataFrame, sink, checkpoint: str, trigger: str = "availableNow", interval: str = "1 minute", mode: str = "append") -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with progress kept at ``checkpoint``.

    ``trigger`` is ``availableNow`` (process what has landed, then stop) or
    ``processingTime`` (every ``interval``).
    """
    w = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=interval)
    return w.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_when_idle(query: StreamingQuery) -> None:
    """Stop a timed query once it has processed what has landed; re-raise its failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# Applications whose Python workers already received the package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sitepulse`` importable by the Python workers of a local session.

    Stateful stream steps run Python on executors.  On a cluster the package
    is installed there or passed with ``--py-files``; a local session started
    from another folder gets a zip of the package through ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import sitepulse

    pkg = os.path.dirname(os.path.abspath(sitepulse.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sitepulse-py-"), "sitepulse.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
