"""Reports over several tables: monthly statements and the production forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.timeutil import seconds_between, ts_lit, utc_day
from sitepulse.plans.power import site_daily_energy
from sitepulse.plans.water import water_daily_by_site
from sitepulse.sources.tables import Tables

ENERGY = ["produced_kwh", "consumed_kwh", "imported_kwh", "exported_kwh"]
FORECAST_START, FORECAST_DAYS = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc), 7
# A day's weight in the forecast halves with every so many days of age.
HALF_LIFE_DAYS = 30.0


def covered_hours(runs: DataFrame) -> DataFrame:
    """Hours per site and UTC day in which at least one run was under way; days without any give no row.

    Runs are split at midnight, so a window holds one day of one site.
    """
    days = runs.where("end_time > start_time").withColumn("day", F.explode(F.sequence(utc_day("start_time"), utc_day("end_time"))))
    pieces = days.select("location_id", "day", F.greatest("start_time", F.col("day").cast("timestamp")).alias("begin"),
                         F.least("end_time", F.date_add("day", 1).cast("timestamp")).alias("end")).where("end > begin")
    earlier = Window.partitionBy("location_id", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("begin", F.max("end").over(earlier))  # what earlier runs cover counts once
    return pieces.withColumn("new_from", new_from).groupBy("location_id", "day").agg(
        (F.sum(F.greatest(seconds_between("end", "new_from"), F.lit(0.0))) / 3600).alias("watering_hours"))


def site_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Energy, water use and hours of watering per site and UTC month; a measure without any row is null."""
    t = Tables(spark, root)
    parts = [site_daily_energy(spark, root).select("location_id", "day", *ENERGY),
             water_daily_by_site(spark, root).select("location_id", "day", F.col("gallons").alias("water_gallons")),
             covered_hours(t.read("sprinkler_runs"))]
    days = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    measures = [*ENERGY, "water_gallons", "watering_hours"]
    months = days.groupBy("location_id", F.trunc("day", "month").alias("month")).agg(*[F.sum(m).alias(m) for m in measures])
    return months.where(F.coalesce(*measures).isNotNull()).join(t.sites, "location_id").select(
        "location_id", "month", F.col("site").alias("name"), *measures)


def forecast_production(spark: SparkSession, root: str, start: dt.datetime = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Each series' production per hour for the days from ``start``, beside what was measured.

    An hour is forecast as the mean of the same hour of earlier days, recent
    days counting more; an hour of the day never seen takes the series' mean.
    """
    series, first = ["location_id", "source"], ts_lit(start)
    hourly = Tables(spark, root).power_readings.where(F.col("power_produced").isNotNull() & ~F.isnan("power_produced")).groupBy(
        *series, F.date_trunc("hour", "timestamp").alias("hour")).agg((F.avg("power_produced") / 1000.0).alias("kw"))
    past = hourly.where(F.col("hour") < first).withColumn(
        "weight", F.pow(F.lit(0.5), seconds_between(first, "hour") / (86_400 * HALF_LIFE_DAYS)))
    mean = F.sum(F.col("kw") * F.col("weight")) / F.sum("weight")
    by_hour = past.groupBy(*series, F.hour("hour").alias("of_day")).agg(mean.alias("hour_kw"))
    overall = past.groupBy(*series).agg(F.avg("kw").alias("mean_kw"))
    ahead = overall.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1)))).withColumn(
        "hour", F.timestamp_micros(F.unix_micros(first) + F.col("n") * F.lit(3_600_000_000))).withColumn("of_day", F.hour("hour"))
    measured = hourly.where(F.col("hour") >= first).withColumnRenamed("kw", "actual_kw")
    forecast = F.round(F.greatest(F.coalesce("hour_kw", "mean_kw"), F.lit(0.0)), 6)
    return ahead.join(by_hour, [*series, "of_day"], "left").join(measured, [*series, "hour"], "left").select(
        *series, "hour", forecast.alias("forecast_kw"), "actual_kw")
