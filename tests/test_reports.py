"""Reports and repairs on small made-up tables with expected rows worked out by hand."""

import datetime as dt

import pytest

from sitepulse.operators.flatten import promoted
from sitepulse.plans.reports import covered_hours, forecast_production
from sitepulse.sources.sinks import with_declared_columns


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def test_watering_hours_count_overlaps_once_and_split_at_midnight(spark):
    rows = [(1, at(1, 22), at(2, 1)), (1, at(1, 23), at(1, 23, 30)), (1, at(2, 0, 30), at(2, 2)), (1, at(3, 5), at(3, 5)), (2, at(1, 3), at(1, 2))]
    hours = covered_hours(spark.createDataFrame(rows, "location_id long, start_time timestamp, end_time timestamp"))
    assert sorted(tuple(r) for r in hours.collect()) == [(1, dt.date(2026, 3, 1), 2.0), (1, dt.date(2026, 3, 2), 2.0)]


def test_forecast_ignores_later_readings_and_is_never_null(spark, tmp_path):
    start = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    past = [(1, "tesla", at(day, hour), 1000.0 * hour) for day in range(1, 10) for hour in (0, 6, 12)] + [(2, "tesla", at(1, 1), None)]
    tables = []
    for n, later in enumerate(([], [(1, "tesla", at(10, 6), 9e9), (3, "tesla", at(10, 6), 1.0)])):
        rows = spark.createDataFrame(past + later, "location_id long, source string, timestamp timestamp, power_produced double")
        with_declared_columns(rows, "power_readings").write.parquet(f"{tmp_path}/{n}/power_readings.parquet")
        tables.append({(r["location_id"], r["hour"]): r["forecast_kw"] for r in forecast_production(spark, f"{tmp_path}/{n}", start, 2).collect()})
    assert tables[0] == tables[1] and len(tables[0]) == 48
    assert [tables[0][1, at(11, hour)] for hour in (0, 6, 12, 3)] == [0.0, 6.0, 12.0, 6.0]


def test_promoted_fields_keep_their_text_and_the_greatest_key_wins(spark):
    bodies = ['{"a b": 1, "a-b": 2, "A": {"b": " X "}, "n": 10.0, "list": [{"v": 1.50}], "none": null}', "[]", None]
    names = ["raw_data_a_b", "raw_data_n", "raw_data_list", "raw_data_list_v", "raw_data_none", "raw_data_absent"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [tuple(r["f"]) for r in df.select(promoted(df["body"], names).alias("f")).collect()] == [
        ("2", "10.0", '[{"v":1.50}]', "1.50", None, None), (None,) * 6, (None,) * 6]
