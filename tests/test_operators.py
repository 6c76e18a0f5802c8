"""Generic operators against hand-computed cases and brute-force versions."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from sitepulse.operators.flatten import flatten_json
from sitepulse.operators.throttle import throttle_times
from sitepulse.plans.common import local_day_bounds

UTC = dt.timezone.utc


def ts(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def greedy(times, gap):
    kept, last = [], None
    for t in sorted(set(times)):
        if last is None or (t - last).total_seconds() >= gap:
            kept.append(t)
            last = t
    return kept


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_throttle_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    data = []
    for key in ("a", "b", "c"):
        t = 0.0
        for _ in range(rnd.randint(50, 300)):
            t += rnd.choice([1, 3, 5, 7, 14, 15, 16, 29, 200, 1439, 1441])
            data.append((key, ts(t)))
        data.append((key, ts(rnd.uniform(0, t))))
    df = spark.createDataFrame(data, "k string, t timestamp")
    got = {(r["k"], r["t"].replace(tzinfo=None)) for r in throttle_times(df, ["k"], "t", 900).collect()}
    want = {(k, t.astimezone(UTC).replace(tzinfo=None)) for k in ("a", "b", "c") for t in greedy([x for kk, x in data if kk == k], 900)}
    assert got == want


def event(eid, minute, sub, sched="FIXED", stated=None):
    return ("dev", 1, 5, eid, ts(minute), sub, stated, sched)


EVENT_SCHEMA = "device_id string, zone_number int, location_id long, event_id string, event_time timestamp, sub_type string, stated_minutes int, schedule_type string"


def test_flatten_json_paths_values_and_collisions(spark):
    docs = spark.createDataFrame(
        [
            ("1", json.dumps({"a": {"b.c": 1.0, "d": [{"e": "x"}, {"e": "y"}]}, "a_b_c": 2, "n": None, "t": True})),
            ("2", json.dumps([{"k": 1}, 2])),
            ("3", "not json"),
            ("4", None),
        ],
        "id string, doc string",
    )
    got = {(r["id"], r["path"]): r["value"] for r in flatten_json(spark, docs, "id", "doc").collect()}
    assert got == {
        ("1", "a_b_c"): "2",
        ("1", "a_d"): '[{"e":"x"},{"e":"y"}]',
        ("1", "a_d_e"): "x",
        ("1", "n"): None,
        ("1", "t"): "true",
        ("2", ""): '[{"k":1},2]',
        ("2", "k"): "1",
    }


def test_local_day_bounds_across_dst():
    start, end = local_day_bounds(dt.datetime(2026, 3, 8, 18, tzinfo=UTC), "America/New_York")
    assert start == dt.datetime(2026, 3, 8, 5, tzinfo=UTC)
    assert end == dt.datetime(2026, 3, 9, 4, tzinfo=UTC)
    assert (end - start) == dt.timedelta(hours=23)


def test_config_blocks_lose_credentials_at_any_depth(spark):
    from sitepulse.functions.jsontext import without_keys
    from sitepulse.plans.config import CREDENTIAL_KEYS

    # Made-up configuration block with fake credentials at several depths.
    block = {
        "token": "fake-token", "host": "10.0.0.2",
        "gateways": [{"serial": "1", "password": "fake", "auth": {"secret": "x", "user": "u"}}, {"serial": "2"}],
        "nested": {"api_key": "k", "z": 1, "a": [1, 2]},
    }
    df = spark.createDataFrame([(json.dumps(block),)], "doc string")
    got = df.select(without_keys(F.to_json(F.try_parse_json("doc")), CREDENTIAL_KEYS).alias("j")).first()["j"]
    assert json.loads(got) == {
        "host": "10.0.0.2",
        "gateways": [{"serial": "1", "auth": {"user": "u"}}, {"serial": "2"}],
        "nested": {"z": 1, "a": [1, 2]},
    }
    assert got.index('"gateways"') < got.index('"host"') < got.index('"nested"')


@pytest.mark.parametrize("block,rule", [
    ({"capacity_kw": 5}, None),
    ({"capacity_kw": 5.5, "timezone": "America/Denver", "location": {"latitude": 1, "longitude": 2},
      "tesla": {"site_ids": ["1"]}, "span": {"panels": [{"host": "h"}]}, "enphase_local": {"gateways": [{"serial": "s"}]}}, None),
    ("not an object", "not_object"),
    ({}, "capacity"),
    ({"capacity_kw": "10"}, "capacity"),
    ({"capacity_kw": -10}, "capacity"),
    ({"capacity_kw": 1, "timezone": 123}, "timezone"),
    ({"capacity_kw": 1, "location": {"latitude": "40.1", "longitude": 2}}, "location"),
    ({"capacity_kw": 1, "openweather": {"longitude": 2}}, "openweather"),
    ({"capacity_kw": 1, "tempest": {}}, "tempest"),
    ({"capacity_kw": 1, "tesla": {"site_ids": []}}, "tesla"),
    ({"capacity_kw": 1, "tesla": {"site_ids": "1"}}, "tesla"),
    ({"capacity_kw": 1, "enphase_local": {"gateways": [{"host": "h"}]}}, "enphase_local"),
    ({"capacity_kw": 1, "span": {"panels": [{"name": "n"}]}}, "span"),
    ({"capacity_kw": -1, "timezone": 5}, "capacity"),
])
def test_site_rules_in_order(spark, block, rule):
    from sitepulse.plans.config import first_broken_rule

    # Made-up site blocks, one per rule.
    df = spark.createDataFrame([(json.dumps(block),)], "doc string")
    assert df.select(first_broken_rule(F.try_parse_json("doc")).alias("r")).first()["r"] == rule


def test_annotation_resolution(spark, tmp_path):
    from sitepulse.plans.config import annotation_skips, load_annotations

    # Made-up annotations document.
    doc = {
        "all_day_timezone": "America/Chicago",
        "annotations": [
            {"title": "Owner's trip", "all_day": True, "date_start": "2026-03-07", "date_end": "2026-03-08", "locations": ["A", "B"]},
            {"title": "Outage", "time": "2026-03-01T10:00:00", "text": "grid down", "tags": "outage"},
            {"title": "Berlin day", "all_day": True, "date": "2026-03-10", "timezone": "Europe/Berlin", "locations": []},
            {"time": "2026-03-01T10:00:00"},
            {"title": "No date", "all_day": True},
            "not an object",
        ],
    }
    rows = [(1, "annotations", 1, dt.datetime(2026, 3, 1, tzinfo=UTC), json.dumps(doc))]
    spark.createDataFrame(rows, "doc_id long, kind string, version int, loaded_at timestamp, body string").write.parquet(
        str(tmp_path / "site_docs.parquet")
    )
    got = sorted(tuple(r) for r in load_annotations(spark, str(tmp_path)).collect())
    assert got == [
        (0, "A", dt.datetime(2026, 3, 7, 6), dt.datetime(2026, 3, 9, 5), "Owner's trip\n", ""),
        (0, "B", dt.datetime(2026, 3, 7, 6), dt.datetime(2026, 3, 9, 5), "Owner's trip\n", ""),
        (1, None, dt.datetime(2026, 3, 1, 10), None, "Outage\ngrid down", "outage"),
        (2, None, dt.datetime(2026, 3, 9, 23), dt.datetime(2026, 3, 10, 23), "Berlin day\n", ""),
    ]
    skips = sorted((r["position"], r["skip_reason"]) for r in annotation_skips(spark, str(tmp_path)).collect())
    assert skips == [(3, "no_title"), (4, "no_date"), (5, "not_object")]
