"""Results worked out by hand on small tables that the tests make up."""

import datetime as dt
import json

import pytest

from sitepulse.functions.jsontext import compact, parse
from sitepulse.operators.flatten import flat_fields, flatten_json
from sitepulse.plans import panel, power
from sitepulse.scope import Scope, utc
from sitepulse.sources.payloads import quarantine

NOON = dt.datetime(2026, 3, 10, 12, tzinfo=dt.timezone.utc)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


@pytest.fixture()
def root(spark, tmp_path):
    """Two sites; one storage gateway, one solar cloud account and two batteries."""

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    save("locations", [(1, "Mill", 10.0, "UTC"), (2, "Barn", None, None)], "id long, name string, capacity_kw double, timezone string")
    save("battery_banks", [(7, 1, "e", 0), (8, 1, "e", 1)], "id long, location_id long, energy_site_id string, battery_index int")
    save("power_readings", [
        (1, 1, "tesla", at(-60), 1000.0, 500.0, 600.0, None), (2, 1, "tesla", at(0), 3000.0, 500.0, 1200.0, None),
        (3, 2, "enphase", at(-5), 200.0, None, None, None), (4, 2, "enphase", at(0), None, 50.0, None, None),
    ], "id long, location_id long, source string, timestamp timestamp, power_produced double, power_consumed double, power_exported double, power_imported double")
    save("battery_readings", [(1, 1, 7, at(-5), 40.0, None), (2, 1, 7, at(0), 50.0, None), (3, 1, 8, at(-5), 60.0, None)],
         "id long, location_id long, battery_bank_id long, timestamp timestamp, state_of_charge double, raw_data string")
    return str(tmp_path)


def test_net_power_of_the_latest_minute(spark, root):
    got = {r["name"]: r["net_kw"] for r in power.net_power(spark, root).collect()}
    assert got == {"Mill (tesla)": pytest.approx(2.5), "Barn (enphase)": pytest.approx(-0.05)}


def test_exported_today_joins_readings_by_straight_lines(spark, root):
    scope = Scope(as_of=utc(2026, 3, 10, 12), tz="UTC")
    assert power.exported_today(spark, root, scope).first()["exported_kwh"] == pytest.approx(0.9)
    assert power.energy_overview(spark, root, scope).first()["exported_kwh"] == pytest.approx(0.9)


def test_outages_end_at_the_next_up_reading(spark):
    down, up = "dsm_grid_down", "DSM_GRID_UP"
    rows = [(1, "p", 1, at(0), up), (2, "p", 1, at(5), down), (3, "p", 1, at(10), None), (4, "p", 1, at(15), down),
            (5, "p", 1, at(20), down), (6, "p", 1, at(20), up), (7, "p", 1, at(30), down)]
    df = spark.createDataFrame(rows, "id long, panel_serial string, location_id long, timestamp timestamp, dsm_grid_state string")
    got = sorted((r["minutes"], r["readings"]) for r in panel.outages(df).collect() if r["ended_at"])
    assert got == [(15.0, 2)] and panel.outages(df).where("ended_at is null").first()["readings"] == 1


def test_bodies_of_white_space_are_empty_and_empty_lists_are_answers(spark):
    bodies = {"tabs": " \t\n\r", "broken": "{", "null": "null", "object": "{}", "list": "[]"}
    rows = [(k, "r", None, "i", "k", NOON, True, None, body) for k, body in bodies.items()]
    df = spark.createDataFrame(rows, "payload_id string, run_id string, site string, integration string, kind string, fetched_at timestamp, ok boolean, error string, body string")
    assert {r["payload_id"]: r["reason"] for r in quarantine(df).collect()} == {
        "tabs": "empty_body", "broken": "invalid_json", "null": "null_body", "object": "null_body"}


def nested(depth, leaf):
    return leaf if not depth else {"k": nested(depth - 1, leaf)}


def test_secrets_ten_levels_deep_are_removed():
    text = json.dumps(nested(10, {"token": "made up", "host": 1.50}))
    assert compact(parse(text), ["token"]) == json.dumps(nested(10, {"host": 1.5}), separators=(",", ":"))


def test_lists_thousands_of_levels_deep_are_written():
    deep = "[" * 3000 + '{"a":[1.50,"x",null],"b":{}}' + "]" * 3000
    assert compact(parse(deep)) == deep
    assert flat_fields(f'{{"k":{deep}}}') == {"k": deep}


def test_documents_forty_levels_deep_are_flattened(spark):
    assert flat_fields(json.dumps(nested(40, 1))) == {"_".join("k" * 40): "1"}
    assert flat_fields('{"a": [10005911.5, 1.0]}') == {"a": "[10005911.5,1.0]"}
    many = spark.range(1_100).selectExpr("id", "concat('{', array_join(transform(sequence(1, 1000), i -> concat('\"', i, '\":', i)), ','), '}') AS doc")
    assert flatten_json(spark, many, "id", "doc").count() == 1_100_000
