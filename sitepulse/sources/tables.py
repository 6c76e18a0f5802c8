"""Typed access to the telemetry tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files,
optionally partitioned), or among the versions published below ``<root>``,
which come first.  Reads are lazy; Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import ensure_utc
from sitepulse.sources.recent import recent_days
from sitepulse.sources.schemas import TABLES
from sitepulse.sources.versions import TableStore

# Dimensions are broadcast only after their row count is checked against
# this bound; a larger one falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000
DIMENSIONS = ("locations", "battery_banks", "panels")
# (application id, table path) -> passed the broadcast size check
_SMALL_DIMENSIONS: dict[tuple[str, str], bool] = {}
FACTS = (
    "power_readings",
    "battery_readings",
    "gateway_readings",
    "panel_readings",
    "circuit_readings",
    "water_readings",
    "sprinkler_runs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table by its declared columns; those that old files lack read as null."""
    store = TableStore(spark, root)
    version = store.newest()
    if name in version.tables:
        return store.read(name, version)
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(root, name))


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows of a small relation; anything
    larger keeps the regular shuffle join so executors never receive an
    unbounded build side.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


class Tables:
    """Lazy handles on the tables below ``root``.

    Dimensions come back already marked for broadcast when their size check
    passes, so joins against them are map-side.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in DIMENSIONS:
            return self._dimension(name)
        return self.read(name)

    def _small(self, name: str) -> bool:
        """Whether dimension ``name`` passed the broadcast size check.

        The check runs once per application and table path; dimensions grow
        with new sites, not with readings, so the answer holds for the run.
        """
        key = (self.spark.sparkContext.applicationId, table_path(self.root, name))
        if key not in _SMALL_DIMENSIONS:
            _SMALL_DIMENSIONS[key] = self.read(name).limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
        return _SMALL_DIMENSIONS[key]

    def recent(self, name: str, as_of: dt.datetime | None = None) -> DataFrame:
        """Readings among which are every device's newest ones, up to ``as_of`` if it is given.

        Of a published table with a list of device days, only the days are
        read on which some device was last seen; of others, everything.
        """
        store = TableStore(self.spark, self.root)
        version = store.newest()
        days = recent_days(store, version, name, as_of)
        return self.read(name) if days is None else store.read(name, version, days)

    def _dimension(self, name: str) -> DataFrame:
        df = self.read(name)
        return F.broadcast(df) if self._small(name) else df

    @cached_property
    def sites(self) -> DataFrame:
        """(location_id, site) for every known site, broadcast-ready."""
        df = self.read("locations").select(F.col("id").alias("location_id"), F.col("name").alias("site"))
        return F.broadcast(df) if self._small("locations") else df
