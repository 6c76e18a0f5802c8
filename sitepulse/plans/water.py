"""Water-meter and irrigation-run queries.

``day`` water rows hold gallons so far in the local day (a daily-reset
counter: take the last reading per day, then sum); ``hour`` rows hold one
hour's gallons (increments: sum them).
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.labels import site_source_label, zone_label
from sitepulse.functions.timeutil import ts_lit, utc_day
from sitepulse.operators.aggregate import last_per_group
from sitepulse.operators.latest import latest_rows
from sitepulse.operators.reshape import combine_scalars
from sitepulse.plans.common import in_range, in_sites, overlapping, utc_day_bounds, utc_month_start
from sitepulse.scope import DEFAULT_SCOPE, Scope
from sitepulse.sources.tables import Tables

ALL = Scope()
NOW = Scope(as_of=DEFAULT_SCOPE.as_of)
RANGE = Scope(start=DEFAULT_SCOPE.start, end=DEFAULT_SCOPE.end)


def _day_rows(t: Tables, scope: Scope, readings: DataFrame | None = None) -> DataFrame:
    w = (t.water_readings if readings is None else readings).where(F.col("usage_period") == "day")
    return in_sites(w.join(t.sites, "location_id"), scope)


def daily_totals(day_rows: DataFrame) -> DataFrame:
    """Gallons per (site, UTC day): the value of the day's newest row (ties by id), kept even if null."""
    return last_per_group(
        day_rows.withColumn("day", utc_day("timestamp")), ["location_id", "day"], "usage_gallons", ["timestamp", "id"], "gallons"
    )


def water_daily_series(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Raw daily-total gallons per ``site (source)``."""
    w = in_range(_day_rows(Tables(spark, root), scope), scope).where(F.col("usage_gallons").isNotNull())
    return w.select(F.col("timestamp").alias("time"), site_source_label().alias("metric"), F.col("usage_gallons").alias("value"))


def water_current(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Sum over sites of each site's latest daily-total reading, however old; 0 when none."""
    t = Tables(spark, root)
    latest = latest_rows(_day_rows(t, scope, t.recent("water_readings")), ["location_id"], "timestamp")
    return latest.agg(F.coalesce(F.sum("usage_gallons"), F.lit(0.0)).alias("gallons"))


def water_daily_by_site(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Daily water use per site from the daily-reset counter."""
    w = in_range(Tables(spark, root).water_readings.where(F.col("usage_period") == "day"), scope)
    return daily_totals(w)


def water_stats(spark: SparkSession, root: str, scope: Scope = NOW) -> DataFrame:
    """Gallons today, gallons this month (UTC) and sprinkler days this month, as of ``as_of``."""
    t = Tables(spark, root)
    day0, _ = utc_day_bounds(scope.as_of)
    month0 = utc_month_start(scope.as_of)
    rows = in_range(_day_rows(t, scope), Scope(start=month0, end=scope.as_of))
    totals = daily_totals(rows)
    water = totals.agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(day0.date()), F.coalesce("gallons", F.lit(0.0)))), F.lit(0.0)).alias("gallons_today"),
        F.coalesce(F.sum(F.coalesce("gallons", F.lit(0.0))), F.lit(0.0)).alias("gallons_month"),
    )
    runs = in_sites(t.sprinkler_runs.join(t.sites, "location_id"), scope)
    runs = runs.where(F.col("start_time") >= ts_lit(month0)).where(F.col("start_time") <= ts_lit(scope.as_of))
    days = runs.agg(F.count_distinct(utc_day("start_time")).alias("sprinkler_days"))
    return combine_scalars(water, days)


def water_cumulative(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Running total of daily gallons over all sites.

    The running sum runs over one row per day (days are few), after the daily
    totals were reduced by partial aggregation.
    """
    totals = daily_totals(in_range(_day_rows(Tables(spark, root), scope), scope))
    per_day = totals.groupBy("day").agg(F.sum(F.coalesce("gallons", F.lit(0.0))).alias("v"))
    w = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(F.col("day").alias("time"), F.sum("v").over(w).alias("value"))


def valid_zone(tz: F.Column) -> F.Column:
    """The zone name when it is a known IANA zone, else UTC."""
    zones = sorted(available_timezones())
    return F.when(tz.isin(zones), tz).otherwise(F.lit("UTC"))


# Volume of one US gallon in the units a rollup can report.
GALLON_IN = {"gallons": 1.0, "litres": 3.785411784, "cubic_feet": 0.133680556, "cubic_metres": 0.003785411784}
ROLLUP_BUCKETS = ("minute", "hour", "day", "month", "year")
ROLLUP_OPS = {"SUM": F.sum, "AVG": F.avg, "MIN": F.min, "MAX": F.max, "CNT": F.count}


def usage_rollup(increments: DataFrame, zones: DataFrame, bucket: str = "day", op: str = "SUM", unit: str = "gallons") -> DataFrame:
    """Roll water increments up into local-time buckets per site.

    ``increments`` holds (location_id, timestamp, usage_gallons); ``zones``
    (location_id, zone) names each site's zone (unknown zones read as UTC).
    ``bucket_start`` is the local wall-clock start of the bucket; ``value``
    is the operation over the increments converted to ``unit``.
    """
    if bucket not in ROLLUP_BUCKETS or op not in ROLLUP_OPS or unit not in GALLON_IN:
        raise ValueError(f"unsupported rollup {bucket}/{op}/{unit}")
    local = F.from_utc_timestamp(F.col("timestamp"), F.col("zone"))
    volume = F.col("usage_gallons") * F.lit(GALLON_IN[unit])
    return (
        increments.join(zones, "location_id")
        .groupBy("location_id", F.date_trunc(bucket, local).alias("bucket_start"))
        .agg(ROLLUP_OPS[op](volume).alias("value"), F.count(F.lit(1)).alias("readings"))
    )


def site_zones(t: Tables) -> DataFrame:
    return t.locations.select(F.col("id").alias("location_id"), valid_zone(F.col("timezone")).alias("zone"))


def water_usage_rollup(spark: SparkSession, root: str, scope: Scope = ALL) -> DataFrame:
    """Hourly increments summed per site and local day (site zone; unknown zone is UTC)."""
    t = Tables(spark, root)
    h = in_range(t.water_readings, scope).where((F.col("usage_period") == "hour") & F.col("usage_gallons").isNotNull())
    r = usage_rollup(h, site_zones(t), "day", "SUM", "gallons")
    return r.select("location_id", F.to_date("bucket_start").alias("day"), F.col("value").alias("gallons"), "readings")


# ---------------------------------------------------------------- sprinkler runs


def _runs(t: Tables, scope: Scope) -> DataFrame:
    r = overlapping(t.sprinkler_runs, scope, "start_time", "end_time")
    return in_sites(r.join(t.sites, "location_id"), scope)


def sprinkler_annotations(spark: SparkSession, root: str, scope: Scope = RANGE) -> DataFrame:
    """Dashboard annotations for runs overlapping the range (intervals not clipped)."""
    r = _runs(Tables(spark, root), scope)
    zone = zone_label()
    minutes = F.coalesce(F.expr("duration_seconds div 60"), F.lit(0))
    text = F.concat(
        F.lit("Sprinkler: "), zone, F.lit("\n"), F.col("site"), F.lit(" - "), zone, F.lit(" ("), minutes.cast("string"), F.lit(" min)")
    )
    return r.select(
        F.col("start_time").alias("time"),
        F.col("end_time").alias("timeend"),
        text.alias("text"),
        F.concat(F.lit("sprinkler,"), F.col("schedule_type")).alias("tags"),
    )


def sprinkler_edges(spark: SparkSession, root: str, scope: Scope = RANGE) -> DataFrame:
    """Start (1) and end (0) edges of runs per ``site - zone``."""
    r = _runs(Tables(spark, root), scope)
    base = F.concat(F.col("site"), F.lit(" - "), zone_label())
    edges = F.array(
        F.struct(F.col("start_time").alias("time"), F.concat(base, F.lit(" (Start)")).alias("metric"), F.lit(1).alias("value")),
        F.struct(F.col("end_time").alias("time"), F.concat(base, F.lit(" (End)")).alias("metric"), F.lit(0).alias("value")),
    )
    return r.select(F.inline(edges))


# ---------------------------------------------------------------- reference SQL

WATER_DAILY_SERIES_SQL = """
SELECT timezone('UTC', w."timestamp") AS time, l.name || ' (' || w.source || ')' AS metric, w.usage_gallons AS value
FROM water_readings w JOIN locations l ON l.id = w.location_id
WHERE w.usage_period = 'day' AND w.usage_gallons IS NOT NULL"""

WATER_CURRENT_SQL = """
SELECT coalesce(sum(w.usage_gallons), 0.0) AS gallons
FROM water_readings w JOIN locations l ON l.id = w.location_id
WHERE w.usage_period = 'day'
  AND w."timestamp" = (SELECT max(q."timestamp") FROM water_readings q WHERE q.location_id = w.location_id AND q.usage_period = 'day')"""

_DAILY = """(SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                    arg_max_null(usage_gallons, ("timestamp", id)) AS gallons
             FROM water_readings WHERE usage_period = 'day' {where} GROUP BY 1, 2)"""

WATER_DAILY_BY_SITE_SQL = "SELECT location_id, day, gallons FROM " + _DAILY.format(where="")

WATER_STATS_SQL = """
WITH d AS (SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  arg_max_null(usage_gallons, ("timestamp", id)) AS gallons
           FROM water_readings w WHERE usage_period = 'day' AND "timestamp" <= TIMESTAMPTZ '2026-04-04 18:00:00+00'
             AND location_id IN (SELECT id FROM locations) GROUP BY 1, 2)
SELECT coalesce((SELECT sum(coalesce(gallons, 0)) FROM d WHERE day = DATE '2026-04-04'), 0.0) AS gallons_today,
       coalesce((SELECT sum(coalesce(gallons, 0)) FROM d WHERE day >= DATE '2026-04-01'), 0.0) AS gallons_month,
       (SELECT count(DISTINCT CAST(timezone('UTC', start_time) AS DATE)) FROM sprinkler_runs
        WHERE start_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND start_time <= TIMESTAMPTZ '2026-04-04 18:00:00+00'
          AND location_id IN (SELECT id FROM locations)) AS sprinkler_days"""

WATER_CUMULATIVE_SQL = """
WITH d AS (SELECT location_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                  arg_max_null(usage_gallons, ("timestamp", id)) AS gallons
           FROM water_readings WHERE usage_period = 'day' AND location_id IN (SELECT id FROM locations) GROUP BY 1, 2),
     s AS (SELECT day, sum(coalesce(gallons, 0)) AS v FROM d GROUP BY 1)
SELECT day AS time, sum(v) OVER (ORDER BY day) AS value FROM s"""

WATER_USAGE_ROLLUP_SQL = """
SELECT w.location_id,
       CAST(timezone(CASE WHEN l.timezone IN (SELECT name FROM pg_timezone_names()) THEN l.timezone ELSE 'UTC' END,
                     w."timestamp") AS DATE) AS day,
       sum(w.usage_gallons) AS gallons, count(*) AS readings
FROM water_readings w JOIN locations l ON l.id = w.location_id
WHERE w.usage_period = 'hour' AND w.usage_gallons IS NOT NULL
GROUP BY 1, 2"""

_RUNS = """(SELECT r.*, l.name AS site, coalesce(r.zone_name, 'Zone ' || r.zone_number) AS zone
            FROM sprinkler_runs r JOIN locations l ON l.id = r.location_id
            WHERE r.start_time <= TIMESTAMPTZ '2026-04-05 00:00:00+00'
              AND coalesce(r.end_time, r.start_time) >= TIMESTAMPTZ '2026-01-05 00:00:00+00')"""

SPRINKLER_ANNOTATIONS_SQL = f"""
SELECT timezone('UTC', start_time) AS time, timezone('UTC', end_time) AS timeend,
       'Sprinkler: ' || zone || chr(10) || site || ' - ' || zone || ' (' || CAST(coalesce(CAST(trunc(duration_seconds / 60) AS BIGINT), 0) AS VARCHAR) || ' min)' AS text,
       'sprinkler,' || schedule_type AS tags
FROM {_RUNS}"""

SPRINKLER_EDGES_SQL = f"""
SELECT timezone('UTC', start_time) AS time, site || ' - ' || zone || ' (Start)' AS metric, 1 AS value FROM {_RUNS}
UNION ALL
SELECT timezone('UTC', end_time), site || ' - ' || zone || ' (End)', 0 FROM {_RUNS}"""
