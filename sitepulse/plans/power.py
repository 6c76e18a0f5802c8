"""Power-flow queries over ``power_readings``: minute series, current gauges,
net power, integrated energy and the maintenance of the readings table.

Sources: ``tesla`` (storage gateway, every 5 min) and ``enphase`` (solar
cloud, every 15 min).  Gauges (W) add up across devices within a minute and
integrate over time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.display import band
from sitepulse.functions.labels import site_source_label
from sitepulse.functions.timeutil import minute_of, ts_lit, utc_day
from sitepulse.operators.aggregate import minute_sum
from sitepulse.operators.integrate import JOULES_PER_KWH, trapezoid
from sitepulse.operators.latest import latest_rows, newest_row
from sitepulse.operators.reshape import combine_scalars, melt
from sitepulse.plans.common import in_range, in_sites, in_sources, local_day_bounds, up_to_now
from sitepulse.scope import DEFAULT_SCOPE, Scope, utc
from sitepulse.sources.schemas import DATE_PARTITION
from sitepulse.sources.tables import Tables
from sitepulse.sources.versions import TableStore, Version, published, store_at

ALL = Scope()
NOW = Scope(as_of=DEFAULT_SCOPE.as_of, tz=DEFAULT_SCOPE.tz)

# Gauge maxima of the current-power dashboard: the default when no site has a
# capacity, and the headroom factor of the consumption gauge.
DEFAULT_GAUGE_MAX_KW = 20.0
CONSUMPTION_HEADROOM = 1.15
EXPORT_GAUGE_MAX_KWH = 80.0

# Production bands as a percentage of site capacity (lower bound, colour).
PRODUCTION_BANDS = [(None, "red"), (10, "orange"), (25, "yellow"), (50, "green")]


def minute_series(t: Tables, scope: Scope, measures: list[tuple[str, str, float]]) -> DataFrame:
    """Per (minute, site, source) sums of several measures, melted to series.

    ``measures`` holds (metric suffix, column, scale).  One scan and one
    partial aggregation serve every measure; a null sum gives no row.
    """
    p = in_sources(in_range(t.power_readings, scope), scope)
    sums = minute_sum(p, ["location_id", "source"], {f"m{i}": c for i, (_, c, _) in enumerate(measures)})
    named = in_sites(sums.join(t.sites, "location_id"), scope)
    return melt(
        named,
        F.col("minute"),
        site_source_label(),
        [(suffix, F.col(f"m{i}") / scale) for i, (suffix, _, scale) in enumerate(measures)],
    )


def power_production(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute series of produced kW per ``site (source)``; sums, not means."""
    return minute_series(Tables(spark, root), scope, [("", "power_produced", 1000.0)])


def power_consumption(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute series of consumed kW per ``site (source)``."""
    return minute_series(Tables(spark, root), scope, [("", "power_consumed", 1000.0)])


def solar_cloud_production(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute series of solar-cloud production kW per site, ``site (enphase) - Production``."""
    return minute_series(
        Tables(spark, root), scope.with_(sources=("enphase",)), [(" - Production", "power_produced", 1000.0)]
    )


def grid_import_export(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute kW of grid import and export, both positive."""
    return minute_series(
        Tables(spark, root),
        scope,
        [(" - Grid Import", "power_imported", 1000.0), (" - Grid Export", "power_exported", 1000.0)],
    )


def production_vs_consumption(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute kW of production and consumption per ``site (source)``."""
    return minute_series(
        Tables(spark, root),
        scope,
        [(" - Production", "power_produced", 1000.0), (" - Consumption", "power_consumed", 1000.0)],
    )


def energy_import_export(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Minute sums of imported and exported kWh, not rescaled."""
    return minute_series(
        Tables(spark, root),
        scope,
        [(" - Energy Imported", "energy_imported_kwh", 1.0), (" - Energy Exported", "energy_exported_kwh", 1.0)],
    )


def power_wide(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Production and consumption minute sums side by side, one row per (time, label)."""
    t = Tables(spark, root)
    p = in_sources(in_range(t.power_readings, scope), scope)
    sums = minute_sum(p, ["location_id", "source"], {"p": "power_produced", "c": "power_consumed"})
    return (
        in_sites(sums.join(t.sites, "location_id"), scope)
        .where(F.col("p").isNotNull() | F.col("c").isNotNull())
        .select(
            F.col("minute").alias("time"),
            site_source_label().alias("label"),
            (F.col("p") / 1000.0).alias("production_kw"),
            (F.col("c") / 1000.0).alias("consumption_kw"),
        )
    )


def power_series_summary(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Legend figures per production series: last, min, max, mean, total, points."""
    series = power_production(spark, root, scope)
    return series.groupBy("metric").agg(
        F.max_by("value", "time").alias("last"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("points"),
    )


# ---------------------------------------------------------------- current state


def _latest_minute_rows(p: DataFrame, keys: list[str]) -> DataFrame:
    """All rows in each key's latest UTC minute (chosen before any null filter)."""
    return latest_rows(p.withColumn("minute", minute_of("timestamp")), keys, "minute")


def current_gauges(t: Tables, scope: Scope, measures: dict[str, float]) -> DataFrame:
    """One row with the sum of each measure over the latest minute of every (site, source), in kW,
    and its gauge maximum (``<measure>_max``) from the greatest site capacity (default 20).

    ``measures`` holds the factor on the capacity by column; one scan serves them all.
    """
    p = in_sources(up_to_now(t.recent("power_readings", scope.as_of), scope), scope)
    rows = _latest_minute_rows(p, ["location_id", "source"])
    rows = in_sites(rows.join(t.locations.select(F.col("id").alias("location_id"), F.col("name").alias("site"), "capacity_kw"), "location_id"), scope)
    sizes = {m: F.when(F.col(m).isNotNull(), F.col("capacity_kw") * headroom) for m, headroom in measures.items()}
    return rows.agg(
        *[F.coalesce(F.sum(m) / 1000.0, F.lit(0.0)).alias(m) for m in measures],
        *[F.coalesce(F.max(size), F.lit(DEFAULT_GAUGE_MAX_KW)).alias(f"{m}_max") for m, size in sizes.items()],
    )


def current_production(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Current production kW over all selected sites and sources, with gauge maximum."""
    g = current_gauges(Tables(spark, root), scope, {"power_produced": 1.0})
    return g.select(F.col("power_produced").alias("production_kw"), F.col("power_produced_max").alias("max_kw"))


def current_consumption(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Current consumption kW, gauge maximum capacity x 1.15."""
    g = current_gauges(Tables(spark, root), scope, {"power_consumed": CONSUMPTION_HEADROOM})
    return g.select(F.col("power_consumed").alias("consumption_kw"), F.col("power_consumed_max").alias("max_kw"))


def net_power(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Produced minus consumed kW per ``site (source)`` in each site's latest minute.

    The latest minute is per site across its sources, so a slower source that
    did not report in that minute is absent.
    """
    t = Tables(spark, root)
    p = in_sources(up_to_now(t.recent("power_readings", scope.as_of), scope), scope)
    rows = _latest_minute_rows(p, ["location_id"]).where(
        F.col("power_produced").isNotNull() | F.col("power_consumed").isNotNull()
    )
    rows = in_sites(rows.join(t.sites, "location_id"), scope)
    return rows.groupBy("site", "source").agg(
        (
            (F.sum(F.coalesce("power_produced", F.lit(0.0))) - F.sum(F.coalesce("power_consumed", F.lit(0.0))))
            / 1000.0
        ).alias("net_kw")
    ).select(site_source_label().alias("name"), "net_kw")


def production_bands(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Each site's current production as a share of its capacity, with its colour band."""
    t = Tables(spark, root)
    p = in_sources(up_to_now(t.power_readings, scope), scope)
    latest = _latest_minute_rows(p, ["location_id", "source"])
    per_site = latest.groupBy("location_id").agg(
        F.coalesce(F.sum("power_produced") / 1000.0, F.lit(0.0)).alias("production_kw")
    )
    loc = t.locations.select(F.col("id").alias("location_id"), F.col("name").alias("site"), "capacity_kw")
    out = in_sites(per_site.join(loc, "location_id"), scope)
    pct = F.try_divide(F.col("production_kw"), F.nullif(F.col("capacity_kw"), F.lit(0.0))) * 100
    return out.select(
        F.col("site").alias("name"),
        "production_kw",
        pct.alias("percent"),
        band(pct, PRODUCTION_BANDS).alias("band"),
    )


# ---------------------------------------------------------------- energy today


def today_integrals(t: Tables, scope: Scope, measures: list[str], source: str = "tesla") -> DataFrame:
    """One row with the kWh of each measure in the local day of ``as_of`` (zone ``scope.tz``), summed over sites.

    Per site, readings are summed per minute with nulls as 0 and integrated
    by trapezoid; the last minute point is held until ``least(as_of, day end)``.
    """
    day_start, day_end = local_day_bounds(scope.as_of, scope.tz)
    until = min(scope.as_of, day_end)
    today = in_range(t.power_readings, Scope(start=day_start, end=until)).where(F.col("timestamp") < ts_lit(day_end))
    p = in_sites(today.where(F.col("source") == source).join(t.sites, "location_id"), scope)
    pts = p.groupBy("location_id", minute_of("timestamp").alias("minute")).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in measures]
    )
    per_site = trapezoid(pts, ["location_id"], "minute", measures, ts_lit(until))
    return per_site.agg(*[F.coalesce(F.sum(m) / JOULES_PER_KWH, F.lit(0.0)).alias(m) for m in measures])


def exported_today(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """Energy exported to the grid so far today (storage-gateway readings)."""
    e = today_integrals(Tables(spark, root), scope, ["power_exported"])
    return e.select(F.col("power_exported").alias("exported_kwh"), F.lit(EXPORT_GAUGE_MAX_KWH).alias("max_kwh"))


def energy_overview(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """One row: current production and consumption, imported and exported kWh today, gauge max."""
    t = Tables(spark, root)
    now = current_gauges(t, scope, {"power_produced": 1.0, "power_consumed": CONSUMPTION_HEADROOM})
    today = today_integrals(t, scope, ["power_imported", "power_exported"])
    return combine_scalars(now, today).select(
        F.col("power_produced").alias("production_kw"),
        F.col("power_consumed").alias("consumption_kw"),
        F.col("power_imported").alias("imported_kwh"),
        F.col("power_exported").alias("exported_kwh"),
        F.greatest("power_produced_max", "power_consumed_max").alias("max_kw"),
    )


def daily_energy(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Produced, consumed, imported and exported kWh per site and UTC day.

    Minute sums (nulls as 0) across sources, trapezoid-integrated within each
    day; the day's last point is held until the next midnight.  The window
    partition is one site-day, bounded whatever the history length.
    """
    measures = {"produced": "power_produced", "consumed": "power_consumed", "imported": "power_imported", "exported": "power_exported"}
    pts = readings.groupBy("location_id", utc_day("timestamp").alias("day"), minute_of("timestamp").alias("minute")).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(k) for k, c in measures.items()]
    )
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    per_day = trapezoid(pts, ["location_id", "day"], "minute", list(measures), day_end)
    return per_day.join(sites, "location_id").select(
        "location_id",
        "day",
        F.col("site").alias("name"),
        *[(F.col(k) / JOULES_PER_KWH).alias(f"{k}_kwh") for k in measures],
    )


def site_daily_energy(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Daily produced, consumed, imported and exported kWh per site over the whole history."""
    t = Tables(spark, root)
    return in_sites(daily_energy(in_sources(in_range(t.power_readings, scope), scope), t.sites), scope, "name")


READINGS, DAILY_ENERGY = "power_readings", "daily_energy"
# Readings inserted from then on count as arriving after the daily table was first stored.
REFRESH_SINCE = utc(2026, 3, 20)


def refresh_stored_energy(store: TableStore, sites: DataFrame) -> DataFrame:
    """Bring the stored daily energy up to date with the stored readings; the daily table.

    Only days with new folders of readings are looked at, and of those only
    the sites with new readings are worked out anew, however late these came;
    other days keep their files.  ``renewed`` tells which rows a later refresh
    than the first made.  Without new readings nothing is written.
    """

    def refresh(version: Version) -> Version:
        news = version.news(DAILY_ENERGY, READINGS)
        if not news and DAILY_ENERGY in version.tables:
            return version
        first = DAILY_ENERGY not in version.tables
        readings = store.read(READINGS, version, news)
        if first:
            written = store.write(DAILY_ENERGY, daily_energy(readings, sites).withColumn("renewed", F.lit(False)), "day")
        else:
            arrived = store.folders(READINGS, version, [folder for folders in news.values() for folder in folders])
            touched = arrived.select("location_id", F.col(DATE_PARTITION).alias("day")).distinct()
            renewed = daily_energy(readings.join(touched.withColumnRenamed("day", DATE_PARTITION), ["location_id", DATE_PARTITION], "left_semi"), sites)
            kept = store.read(DAILY_ENERGY, version, set(news) - set(version.rewritten(DAILY_ENERGY, READINGS))).drop(DATE_PARTITION).join(touched, ["location_id", "day"], "left_anti")
            written = store.write(DAILY_ENERGY, kept.unionByName(renewed.withColumn("renewed", F.lit(True))), "day")
        return version.replacing(written, news).made_from(DAILY_ENERGY, READINGS)

    return store.read(DAILY_ENERGY, store.update(refresh)).drop(DATE_PARTITION)


def refresh_daily_energy(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE, base: str | None = None) -> DataFrame:
    """The stored daily energy of every site after readings inserted from ``since`` on have arrived.

    Readings and daily table are kept below ``base`` (a new folder in the
    shared work folder by default).
    """
    t, store = Tables(spark, root), store_at(spark, base, "daily_energy")
    late = F.coalesce(F.col("created_at") >= ts_lit(since), F.lit(False))
    for arriving in (~late, late):
        written = store.write(READINGS, t.power_readings.where(arriving), "timestamp")
        store.update(lambda version: version.adding(written))
        stored = refresh_stored_energy(store, t.sites)
    return stored


def production_share(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Each site's share of all production per UTC day.

    Day totals are one row per day, joined back to the site-day sums.
    """
    t = Tables(spark, root)
    p = in_sources(in_range(t.power_readings, scope), scope).where(F.col("power_produced").isNotNull())
    per_site = p.groupBy(utc_day("timestamp").alias("day"), "location_id").agg(F.sum("power_produced").alias("produced_w"))
    per_day = per_site.groupBy("day").agg(F.sum("produced_w").alias("__day"))
    return per_site.join(per_day, "day").select(
        "day",
        "location_id",
        "produced_w",
        F.try_divide(F.col("produced_w"), F.nullif(F.col("__day"), F.lit(0.0))).alias("share"),
    )


def solar_cloud_energy_today(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """The solar cloud's energy-today counter (raw payload field) in kWh per site."""
    t = Tables(spark, root)
    p = in_range(t.power_readings.where(F.col("source") == "enphase"), scope)
    v = F.try_variant_get(F.try_parse_json(F.col("raw_data")), "$.energy_today", "double")
    out = in_sites(p.join(t.sites, "location_id"), scope).select(
        F.col("timestamp").alias("time"),
        F.concat(F.col("site"), F.lit(" (enphase)")).alias("metric"),
        (v / 1000.0).alias("value"),
    )
    return out.where(F.col("value").isNotNull())


def power_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct power sources, sorted, for the source selector."""
    return Tables(spark, root).power_readings.select("source").distinct().orderBy("source")


# ---------------------------------------------------------------- maintenance

POWER_COLUMNS = [
    "id", "location_id", "source", "timestamp", "power_produced", "power_consumed", "power_exported",
    "power_imported", "energy_imported_kwh", "energy_exported_kwh", "raw_data", "created_at",
]


def dedupe_readings(p: DataFrame) -> DataFrame:
    """Keep exactly one row per (location_id, source, timestamp): the newest insert
    (greatest created_at, then greatest id)."""
    return newest_row(p, ["location_id", "source", "timestamp"], [F.col("created_at").desc(), F.col("id").desc()])


def dedupe_power_readings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Remove repeated polls from power_readings (see ``dedupe_readings``).

    The table is published below ``base`` (a new folder in the shared work
    folder by default).
    """
    rows = dedupe_readings(Tables(spark, root).power_readings)
    return published(store_at(spark, base, "deduplicated"), READINGS, rows, "timestamp").select(*POWER_COLUMNS)


def downsample_readings(p: DataFrame, minutes: int = 30) -> DataFrame:
    from sitepulse.operators.aggregate import downsample

    return downsample(
        p,
        ["location_id", "source"],
        minutes,
        means=["power_produced", "power_consumed", "power_exported", "power_imported"],
        sums=["energy_imported_kwh", "energy_exported_kwh"],
        latest=["raw_data"],
    )


def downsample_power(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """30-minute epoch-aligned buckets per site and source (buckets of two or more rows)."""
    out = downsample_readings(Tables(spark, root).power_readings, minutes)
    return out.select(
        "location_id", "source", "bucket_start", "timestamp", "power_produced", "power_consumed",
        "power_exported", "power_imported", "energy_imported_kwh", "energy_exported_kwh", "raw_data", "row_count",
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the queries above
# return; the tests compare each query with its statement.  They are written
# in a different form from the Spark plans (joins to MAX instead of ranks,
# unions instead of unpivots) so that the comparison checks something.

_MINUTE = "date_trunc('minute', timezone('UTC', p.\"timestamp\"))"
_LABEL = "l.name || ' (' || p.source || ')'"


def _minute_sum_sql(column: str, suffix: str = "", scale: str = "1000.0", where: str = "") -> str:
    return f"""
SELECT {_MINUTE} AS time, {_LABEL} || '{suffix}' AS metric, sum(p.{column}) / {scale} AS value
FROM power_readings p JOIN locations l ON l.id = p.location_id
WHERE p.{column} IS NOT NULL {where}
GROUP BY 1, 2"""


POWER_PRODUCTION_SQL = _minute_sum_sql("power_produced")
POWER_CONSUMPTION_SQL = _minute_sum_sql("power_consumed")
SOLAR_CLOUD_PRODUCTION_SQL = _minute_sum_sql("power_produced", " - Production", where="AND p.source = 'enphase'")
GRID_IMPORT_EXPORT_SQL = (
    _minute_sum_sql("power_imported", " - Grid Import") + "\nUNION ALL" + _minute_sum_sql("power_exported", " - Grid Export")
)
PRODUCTION_VS_CONSUMPTION_SQL = (
    _minute_sum_sql("power_produced", " - Production") + "\nUNION ALL" + _minute_sum_sql("power_consumed", " - Consumption")
)
ENERGY_IMPORT_EXPORT_SQL = (
    _minute_sum_sql("energy_imported_kwh", " - Energy Imported", "1.0")
    + "\nUNION ALL"
    + _minute_sum_sql("energy_exported_kwh", " - Energy Exported", "1.0")
)

POWER_WIDE_SQL = f"""
SELECT {_MINUTE} AS time, {_LABEL} AS label,
       sum(p.power_produced) / 1000.0 AS production_kw, sum(p.power_consumed) / 1000.0 AS consumption_kw
FROM power_readings p JOIN locations l ON l.id = p.location_id
GROUP BY 1, 2
HAVING count(p.power_produced) > 0 OR count(p.power_consumed) > 0"""

POWER_SERIES_SUMMARY_SQL = f"""
WITH s AS ({POWER_PRODUCTION_SQL})
SELECT metric, arg_max(value, time) AS last, min(value) AS min, max(value) AS max,
       avg(value) AS mean, sum(value) AS total, count(*) AS points
FROM s GROUP BY metric"""


def _current_sql(measure: str, alias: str, headroom: str) -> str:
    return f"""
WITH p AS (SELECT *, date_trunc('minute', timezone('UTC', "timestamp")) AS m FROM power_readings),
     last_minute AS (SELECT location_id, source, max(m) AS m FROM p GROUP BY 1, 2),
     r AS (SELECT p.{measure} AS v, l.capacity_kw
           FROM p JOIN last_minute USING (location_id, source, m) JOIN locations l ON l.id = p.location_id
           WHERE p.{measure} IS NOT NULL)
SELECT coalesce(sum(v) / 1000.0, 0.0) AS {alias}, coalesce(max(capacity_kw * {headroom}), 20.0) AS max_kw FROM r"""


CURRENT_PRODUCTION_SQL = _current_sql("power_produced", "production_kw", "1.0")
CURRENT_CONSUMPTION_SQL = _current_sql("power_consumed", "consumption_kw", "1.15")

PRODUCTION_BANDS_SQL = """
WITH p AS (SELECT *, date_trunc('minute', timezone('UTC', "timestamp")) AS m FROM power_readings),
     last_minute AS (SELECT location_id, source, max(m) AS m FROM p GROUP BY 1, 2),
     s AS (SELECT p.location_id, coalesce(sum(p.power_produced) / 1000.0, 0.0) AS production_kw
           FROM p JOIN last_minute USING (location_id, source, m) GROUP BY 1),
     x AS (SELECT l.name, s.production_kw,
                  CASE WHEN l.capacity_kw IS NULL OR l.capacity_kw = 0 THEN NULL
                       ELSE s.production_kw / l.capacity_kw * 100 END AS percent
           FROM s JOIN locations l ON l.id = s.location_id)
SELECT name, production_kw, percent,
       CASE WHEN percent IS NULL THEN NULL WHEN percent >= 50 THEN 'green' WHEN percent >= 25 THEN 'yellow'
            WHEN percent >= 10 THEN 'orange' ELSE 'red' END AS band
FROM x"""


SITE_DAILY_ENERGY_SQL = """
WITH pts AS (
  SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
         date_trunc('minute', timezone('UTC', "timestamp")) AS t,
         sum(coalesce(power_produced, 0)) AS p, sum(coalesce(power_consumed, 0)) AS c,
         sum(coalesce(power_imported, 0)) AS i, sum(coalesce(power_exported, 0)) AS e
  FROM power_readings GROUP BY 1, 2, 3),
seg AS (
  SELECT *, coalesce(lead(t) OVER w, CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) AS t2,
         lead(p) OVER w AS p2, lead(c) OVER w AS c2, lead(i) OVER w AS i2, lead(e) OVER w AS e2
  FROM pts WINDOW w AS (PARTITION BY location_id, day ORDER BY t)),
j AS (
  SELECT location_id, day, (epoch_us(t2) - epoch_us(t)) / 1e6 AS dt,
         CASE WHEN p2 IS NULL THEN p ELSE (p + p2) / 2 END AS p, CASE WHEN c2 IS NULL THEN c ELSE (c + c2) / 2 END AS c,
         CASE WHEN i2 IS NULL THEN i ELSE (i + i2) / 2 END AS i, CASE WHEN e2 IS NULL THEN e ELSE (e + e2) / 2 END AS e
  FROM seg)
SELECT j.location_id, j.day, l.name, sum(dt * p) / 3.6e6 AS produced_kwh, sum(dt * c) / 3.6e6 AS consumed_kwh,
       sum(dt * i) / 3.6e6 AS imported_kwh, sum(dt * e) / 3.6e6 AS exported_kwh
FROM j JOIN locations l ON l.id = j.location_id
GROUP BY 1, 2, 3"""

PRODUCTION_SHARE_SQL = """
WITH s AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, location_id, sum(power_produced) AS produced_w
           FROM power_readings WHERE power_produced IS NOT NULL GROUP BY 1, 2)
SELECT day, location_id, produced_w,
       produced_w / nullif(sum(produced_w) OVER (PARTITION BY day), 0) AS share
FROM s"""

SOLAR_CLOUD_ENERGY_TODAY_SQL = """
SELECT timezone('UTC', p."timestamp") AS time, l.name || ' (enphase)' AS metric,
       TRY_CAST(json_extract_string(p.raw_data, '$.energy_today') AS DOUBLE) / 1000.0 AS value
FROM power_readings p JOIN locations l ON l.id = p.location_id
WHERE p.source = 'enphase' AND TRY_CAST(json_extract_string(p.raw_data, '$.energy_today') AS DOUBLE) IS NOT NULL"""

POWER_SOURCES_SQL = "SELECT DISTINCT source FROM power_readings ORDER BY source"

DEDUPE_POWER_READINGS_SQL = """
SELECT id, location_id, source, timezone('UTC', "timestamp") AS "timestamp", power_produced, power_consumed,
       power_exported, power_imported, energy_imported_kwh, energy_exported_kwh, raw_data,
       timezone('UTC', created_at) AS created_at
FROM power_readings p
WHERE NOT EXISTS (
  SELECT 1 FROM power_readings q
  WHERE q.location_id = p.location_id AND q.source = p.source AND q."timestamp" = p."timestamp"
    AND (q.created_at > p.created_at OR (q.created_at = p.created_at AND q.id > p.id)))"""

DOWNSAMPLE_POWER_SQL = """
WITH b AS (
  SELECT *, to_timestamp((epoch_us("timestamp") - (epoch_us("timestamp") % 1800000000)) / 1e6) AS bucket
  FROM power_readings)
SELECT location_id, source, timezone('UTC', bucket) AS bucket_start, timezone('UTC', max("timestamp")) AS "timestamp",
       avg(power_produced) AS power_produced, avg(power_consumed) AS power_consumed,
       avg(power_exported) AS power_exported, avg(power_imported) AS power_imported,
       sum(energy_imported_kwh) AS energy_imported_kwh, sum(energy_exported_kwh) AS energy_exported_kwh,
       arg_max_null(raw_data, ("timestamp", id)) AS raw_data, count(*) AS row_count
FROM b GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
