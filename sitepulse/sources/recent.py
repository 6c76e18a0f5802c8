"""Which days hold the newest readings of every device.

Dashboards ask for the latest reading of each device, also of one that has
been silent for months.  For a published table, a small table lists the
devices seen on each day, so such a query reads the newest days and the few
older ones on which a device was last seen, not the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitepulse.functions.timeutil import ts_lit
from sitepulse.sources.schemas import DATE_PARTITION
from sitepulse.sources.versions import UNDATED, TableStore, Version

# What tells the devices of a table apart; queries may select by any of these columns.
DEVICE_KEYS = {
    "power_readings": ("location_id", "source"),
    "gateway_readings": ("location_id", "gateway_serial"),
    "panel_readings": ("location_id", "panel_serial"),
    "circuit_readings": ("location_id", "panel_serial"),
    "water_readings": ("location_id", "source", "usage_period"),
}


def list_device_days(store: TableStore, table: str) -> Version:
    """Bring the list of device days of ``table`` up to date; only days that changed are read."""
    name = f"{table}_device_days"

    def refresh(version: Version) -> Version:
        news = version.news(name, table)
        if not news and name in version.tables:
            return version
        rows = store.read(table, version, news).groupBy(*DEVICE_KEYS[table], DATE_PARTITION).agg(F.min("timestamp").alias("first_seen"))
        return version.replacing(store.write(name, rows, "first_seen"), news).made_from(name, table)

    return store.update(refresh)


def recent_days(store: TableStore, version: Version, table: str, as_of: dt.datetime | None = None) -> list[str] | None:
    """Days that hold every device's newest reading up to ``as_of``; None if the table has no list of device days.

    Days that changed since the list was made are all among them, so an old
    list costs reading, never a device.
    """
    name = f"{table}_device_days"
    if name not in version.tables:
        return None
    news = version.news(name, table)
    seen = store.read(name, version, [day for day in version.days(name) if day not in news])
    if as_of is not None:
        seen = seen.where(F.col("first_seen") <= ts_lit(as_of))
    newest = seen.groupBy(*DEVICE_KEYS[table]).agg(F.max(DATE_PARTITION).alias("day")).select("day").distinct()
    return sorted({row["day"].isoformat() for row in newest.where("day IS NOT NULL").collect()} | {*news, UNDATED})
