"""Payload normalisers on small payloads built here.

All payload bodies below are made up for these tests; they imitate the
vendors' shapes, including the odd ones (strings for numbers, lists or
objects for the same field, missing keys).
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import ingest
from sitepulse.sources.payloads import classify, parsed, quarantine

T0 = dt.datetime(2026, 3, 1, 14, 30, tzinfo=dt.timezone.utc)
SCHEMA = "payload_id string, run_id string, site string, integration string, kind string, device_id string, app_index int, fetched_at timestamp, ok boolean, error string, body string"


def payloads(spark, rows, integration="x", kind="y"):
    data = []
    for i, r in enumerate(rows):
        body = r.get("body")
        if body is not None and not isinstance(body, str):
            body = json.dumps(body)
        data.append(
            (r.get("id", f"p{i}"), r.get("run", "r1"), r.get("site", "Site A"), integration, kind, r.get("device", "dev1"),
             r.get("app"), r.get("at", T0), r.get("ok", True), r.get("error"), body)
        )
    return spark.createDataFrame(data, SCHEMA)


def ready(df):
    return parsed(df).withColumn("location_id", F.lit(1).cast("bigint"))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("payload_id").collect()]


def test_quarantine_reasons_in_order(spark):
    p = payloads(spark, [
        {"id": "a", "ok": False, "error": "timeout", "body": None},
        {"id": "b", "body": "   "},
        {"id": "c", "body": '{"truncated": '},
        {"id": "d", "body": "null"},
        {"id": "e", "body": "{}"},
        {"id": "f", "body": "[]"},
        {"id": "g", "body": {"fine": 1}},
        {"id": "g", "body": {"fine": 1}},
    ])
    q = {r["payload_id"]: (r["reason"], r["error"]) for r in quarantine(p).collect()}
    assert q == {
        "a": ("call_failed", "timeout"), "b": ("empty_body", None), "c": ("invalid_json", None),
        "d": ("null_body", None), "e": ("null_body", None),
    }
    assert classify(p).count() == 7


def test_storage_power_grid_sign(spark):
    p = ready(payloads(spark, [
        {"id": "1", "body": {"response": {"solar_power": 100.0, "load_power": 50, "grid_power": 25.5}}},
        {"id": "2", "body": {"response": {"solar_power": "10", "load_power": None, "grid_power": -7}}},
        {"id": "3", "body": {"response": {"solar_power": 1, "grid_power": 0}}},
        {"id": "4", "body": {"response": {"grid_power": 5}}},
        {"id": "5", "body": {"response": {"load_power": 3}}},
    ]))
    out = rows(ingest.storage_power(p), "payload_id", "power_produced", "power_consumed", "power_exported", "power_imported")
    assert out == [
        ("1", 100.0, 50.0, None, 25.5),
        ("2", 10.0, None, 7.0, None),
        ("3", 1.0, None, 0.0, None),
        ("5", None, 3.0, None, None),
    ]


def test_storage_batteries_list_and_aggregate(spark):
    banks = spark.createDataFrame([(7, "dev1", 1)], "id long, energy_site_id string, battery_index int")
    p = ready(payloads(spark, [
        {"id": "1", "body": {"response": {"batteries": [
            {"index": "1", "percentage_charged": 50, "energy_left": 100, "battery_power": 300},
            {"index": "junk", "percentage_charged": 40, "battery_power": -200},
            {"percentage_charged": 30, "battery_power": 0},
            {"percentage_charged": 20},
        ]}}},
        {"id": "2", "body": {"response": {"percentage_charged": 60, "energy_left": 9, "battery_power": -50}}},
        {"id": "3", "body": {"response": {"batteries": [], "battery_power": 5}}},
    ]))
    out = ingest.storage_batteries(p, banks)
    got = sorted(
        (r["payload_id"], r["battery_index"], r["battery_bank_id"], r["state_of_charge"], r["power_charging"], r["power_discharging"])
        for r in out.collect()
    )
    assert got == sorted([
        ("1", 1, 7, 50.0, 300.0, None),
        ("1", 1, 7, 40.0, None, 200.0),
        ("1", 2, None, 30.0, None, None),
        ("1", 3, None, 20.0, None, None),
        ("2", 0, None, 60.0, 50.0, None),
    ])


def test_solar_cloud_shapes(spark):
    p = ready(payloads(spark, [
        {"id": "1", "body": {"production": [{"wNow": 100}, {"wNow": 50.5}], "consumption": [{"wNow": 20}]}},
        {"id": "2", "body": {"production": [{"wNow": 0}], "current_power": 7, "consumption": {"wNow": 0}}},
        {"id": "3", "body": {"production": {"wNow": 0}, "power_production": 9}},
        {"id": "4", "body": {"energy_import_telemetry": {"intervals": [{"wh_imported": 5}, {"wh_imported": 0, "wh_del": 1500}]},
                             "energy_export_telemetry": {"items": [{"intervals": [{"wh_exported": 2}]}, {"intervals": [[{"whDel": 3000}]]}]}}},
        {"id": "5", "body": {"energy_import_telemetry": [[{"energy": 250}]], "energy_export_telemetry": {"intervals": []}}},
        {"id": "6", "body": {"production": [{"wNow": 0}]}},
    ]))
    out = rows(ingest.solar_cloud(p), "payload_id", "power_produced", "power_consumed", "energy_imported_kwh", "energy_exported_kwh")
    assert out == [
        ("1", 150.5, 20.0, None, None),
        ("2", 7.0, 0.0, None, None),
        ("3", 0.0, None, None, None),
        ("4", None, None, 1.5, 3.0),
        ("5", None, None, 0.25, None),
    ]


def test_irradiance_model_and_station(spark):
    def ivl(start, ghi):
        return {"start": start, "avg_irradiance": {"clear_sky": {"ghi": ghi + 1, "dni": 2, "dhi": 3}, "cloudy_sky": {"ghi": ghi, "dni": 4, "dhi": 5}}}

    model = ready(payloads(spark, [
        {"id": "1", "body": {"intervals": [ivl("13:00", 10), ivl("14:00", 20), ivl("15:00", 30)]}},
        {"id": "2", "body": {"intervals": [ivl("09:00", 10), ivl("10:00", 40)]}},
        {"id": "3", "body": {"intervals": []}},
    ]))
    assert rows(ingest.irradiance_model(model), "payload_id", "ghi_cloudy_sky", "ghi_clear_sky") == [("1", 20.0, 21.0), ("2", 40.0, 41.0)]
    stats = [float(i) for i in range(20)]
    station = ready(payloads(spark, [
        {"id": "1", "body": {"obs": [{"solar_radiation": 300}], "stats_day": stats}},
        {"id": "2", "body": {"obs": [{"irradiance": 200}], "stats_day": stats}},
        {"id": "3", "body": {"obs": [{"air_temperature": 1}], "stats_day": stats}},
        {"id": "4", "body": {"obs": [{}], "stats_day": [stats]}},
        {"id": "5", "body": {"obs": [{"solar_rad": None}], "stats_day": [1.0]}},
    ]))
    assert rows(ingest.irradiance_station(station), "payload_id", "ghi_cloudy_sky") == [("1", 300.0), ("2", 200.0), ("3", 15.0), ("4", 15.0)]


def test_water_usage_periods(spark):
    p = ready(payloads(spark, [
        {"id": "1", "body": {"current_flow_rate": {"value": 0.0}, "daily_usage": [{"value": 12.5}]}},
        {"id": "2", "body": {"current_flow_rate": {"flow_rate": 2}, "daily_usage": [], "hourly_usage": [{"value": 3}]}},
        {"id": "3", "body": {"current_flow_rate": {"value": 1}}},
    ]))
    assert rows(ingest.water_usage(p), "payload_id", "flow_rate_gpm", "usage_gallons", "usage_period") == [
        ("1", 0.0, 12.5, "day"), ("2", 2.0, 3.0, "hour"),
    ]


def test_propane_time_fallbacks(spark):
    p = ready(payloads(spark, [
        {"id": "1", "body": {"device": {"capacity": 500, "lastReading": {"tank": 50, "time_iso": "2026-01-06T17:13:45.000Z"}}}},
        {"id": "2", "body": {"device": {"capacity": 0, "lastReading": {"tank": 40, "time_iso": "not-a-date", "time": 1767718425000}}}},
        {"id": "3", "body": {"device": {"lastReading": {"tank": 30}, "battery_level": "low", "battery_warn": True}}},
        {"id": "4", "body": {"device": {"lastReading": {"temperature": 3}}}},
    ]))
    out = rows(ingest.propane_level(p), "payload_id", "timestamp", "tank_level_gallons", "battery_status", "battery_warn", "battery_crit")
    assert out[0][1] == dt.datetime(2026, 1, 6, 17, 13, 45) and out[0][2] == 250.0
    assert out[1][1] == dt.datetime(2026, 1, 6, 16, 53, 45) and out[1][2] is None
    assert out[2][1:] == (dt.datetime(2026, 3, 1, 14, 30), None, "low", True, False)
    assert len(out) == 3


def test_pool_state_folding(spark):
    p = ready(payloads(spark, [
        {"id": "1", "body": {"home_screen": [{"pool_temp": "70"}, {"spa_temp": "-50"}, {"air_temp": "abc"}, {"pool_temp": "72"},
                                             {"pool_pump": "1"}, {"spa_pump": 1}, {"pool_heater": True}, {"spa_heater": "3"}]}},
        {"id": "2", "body": {"home_screen": [{"status": "Online"}, {"pool_pump": "1"}]}},
        {"id": "3", "body": {"home_screen": [{"spa_set_point": 99}, {"spa_heater": "1"}]}},
    ]))
    out = rows(ingest.pool_state(p), "payload_id", "pool_temp", "spa_temp", "air_temp", "spa_set_point", "pool_pump", "spa_pump", "pool_heater", "spa_heater")
    assert out == [("1", 72, None, None, None, True, True, True, False), ("3", None, None, None, 99, False, False, False, True)]


def test_panel_serial_fallback_and_circuits(spark):
    panel = ready(payloads(spark, [
        {"id": "1", "device": "env-serial", "body": {"status": {"system": {"serial": "sys-serial", "uptime": 86400}}, "panel": {"instantGridPowerW": 5}}},
        {"id": "2", "device": "env-serial", "body": {"status": {"system": {}}, "storage": {"soe": {"percentage": 40}}}},
        {"id": "3", "device": None, "body": {"status": {"system": {}}}},
    ]))
    assert rows(ingest.panel_state(panel), "payload_id", "panel_serial", "uptime_seconds", "battery_soe_percent") == [
        ("1", "sys-serial", 86400, None), ("2", "env-serial", None, 40.0),
    ]
    circuits = ready(payloads(spark, [
        {"id": "1", "body": {"circuits": {"c1": {"name": "Oven", "tabs": [], "instantPowerW": 5, "consumedEnergyWh": 10, "producedEnergyWh": 1}}}},
        {"id": "2", "body": {"circuits": {}, "spaces": {"s1": {"name": "Spare", "tabs": [3, 4]}}}},
    ]))
    out = sorted((r["payload_id"], r["circuit_id"], r["tabs"], r["import_energy_wh"]) for r in ingest.circuit_snapshots(circuits).collect())
    assert out == [("1", "c1", None, 10.0), ("2", "s1", [3, 4], None)]


def test_bank_discovery_items_and_placeholders(spark):
    p = ready(payloads(spark, [
        {"id": "1", "device": "es1", "body": {"response": {"battery_count": 2, "nameplate_energy": 27000, "components": {"batteries": [
            {"part_name": "Powerwall 2", "serial_number": "A", "nameplate_energy": 13500}, {"part_name": "", "serial_number": "B"}]}}}},
        {"id": "2", "device": "es2", "body": {"response": {"battery_count": 1, "nameplate_energy": 10000, "components": {"gateways": [
            {"part_type": 2, "part_name": "Powerwall+"}, {"part_type": 1, "part_name": "Powerwall"}, {"part_type": 4, "part_name": "Gateway"}]}}}},
        {"id": "3", "device": "es3", "body": {"response": {"battery_count": 2}}},
        {"id": "4", "device": "es4", "body": {"response": {"battery_count": 1, "components": {"batteries": {"serial_number": "Z"}}}}},
    ]))
    got = sorted(tuple(r) for r in ingest.battery_banks_from_site_info(p).select("energy_site_id", "battery_index", "name", "capacity_kwh", "serial_number").collect())
    assert got == [
        ("es1", 0, "Powerwall 2", 13.5, "A"),
        ("es1", 1, "B", 13.5, "B"),
        ("es2", 0, "Powerwall+", 10.0, None),
        ("es3", 0, "Battery 0", None, None),
        ("es3", 1, "Battery 1", None, None),
        ("es4", 0, "Z", 13.5, "Z"),
    ]


def test_solar_gateway_merge(spark):
    body = {
        "production": {"wattsNow": 500, "wattHoursToday": 100, "wattHoursLifetime": 9000},
        "production_json": {
            "production": [{"type": "inverters", "wNow": 1}, {"type": "eim", "wNow": 2, "whToday": 3}],
            "consumption": [{"measurementType": "total-consumption", "wNow": 300, "whToday": 9000, "whLifetime": 9000},
                            {"measurementType": "total-consumption", "wNow": 301, "whToday": 50}],
        },
        "consumption_report": [{"reportType": "total-consumption", "cumulative": {"currW": 1, "freqHz": 60.0}, "lines": [{"rmsVoltage": 120}]}],
        "grid_reading": {"channels": [{"phase": "L2", "voltage": 119}, {"phase": "L1", "voltage": 121}]},
    }
    p = ready(payloads(spark, [{"id": "1", "body": body}, {"id": "2", "body": {"production_json": {"production": [{"type": "inverters", "wNow": 7}]}}}]))
    out = rows(ingest.solar_gateway(p), "payload_id", "power_produced", "power_consumed", "power_net", "grid_voltage_l1",
               "grid_voltage_l2", "grid_frequency", "energy_produced_today_wh", "energy_consumed_today_wh", "energy_lifetime_wh")
    assert out == [
        ("1", 500.0, 300.0, -200.0, 121.0, 119.0, 60.0, 100.0, 50.0, 9000.0),
        ("2", 7.0, None, None, None, None, None, None, None, None),
    ]


def test_landed_json_files_read_with_the_envelope_schema(spark, tmp_path):
    from sitepulse.sources.payloads import read_landed_json

    # Made-up landed responses, one JSON object per line.
    lines = [
        {"payload_id": "p1", "run_id": "r1", "site": "Site A", "integration": "flume", "kind": "current", "device_id": "d1",
         "fetched_at": "2026-03-01T14:30:00Z", "ok": True, "body": json.dumps({"daily_usage": [{"value": 3}]})},
        {"payload_id": "p2", "run_id": "r1", "site": None, "integration": "system", "kind": "host", "fetched_at": "2026-03-01T14:31:00Z",
         "ok": False, "error": "timeout", "body": None, "unexpected": 1},
    ]
    path = tmp_path / "landed.jsonl"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    df = read_landed_json(spark, str(path))
    got = {r["payload_id"]: (r["ok"], r["error"], r["app_index"], r["fetched_at"]) for r in df.collect()}
    assert got == {"p1": (True, None, None, dt.datetime(2026, 3, 1, 14, 30)), "p2": (False, "timeout", None, dt.datetime(2026, 3, 1, 14, 31))}
    assert "unexpected" not in df.columns


def test_merge_banks_keeps_known_values_and_ids(spark):
    from sitepulse.sources.schemas import TABLES

    then, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1)
    current = spark.createDataFrame(
        [(1, 10, "es1", 0, "Old name", 13.5, "S1", "P1", None, then, then), (2, 10, "es1", 1, "Other", None, None, None, None, then, then)],
        TABLES["battery_banks"],
    )
    found = spark.createDataFrame(
        [("es1", 1, 10, "Powerwall", 13.5, "S2", None), ("es2", 0, 11, "Battery 0", None, None, None)],
        "energy_site_id string, battery_index int, location_id long, name string, capacity_kwh double, serial_number string, part_number string",
    )
    merged = ingest.merge_banks(current, found, now)
    assert sorted(tuple(r) for r in merged.drop("raw_data").collect()) == [
        (1, 10, "es1", 0, "Old name", 13.5, "S1", "P1", then, then),
        (2, 10, "es1", 1, "Powerwall", 13.5, "S2", None, then, now),
        (3, 11, "es2", 0, "Battery 0", None, None, None, now, now),
    ]
    again = ingest.merge_banks(merged, found, dt.datetime(2026, 4, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_power_of_batteries_and_solar_cloud(spark):
    p = ready(payloads(spark, [
        {"id": "1", "device": "es1", "body": {"response": {"batteries": [
            {"index": "3", "battery_power": 5, "energy_left": 1}, {"battery_power": -7}, {"battery_power": 0}]}}},
        {"id": "2", "device": "es1", "body": {"response": {"energy_left": 2, "battery_power": -9}}},
        {"id": "3", "device": "es1", "body": {"response": {"energy_left": 2, "battery_power": 0}}},
    ]))
    banks = spark.createDataFrame([(1, "es1", 0)], "id long, energy_site_id string, battery_index int")
    assert rows(ingest.storage_batteries(p, banks), "payload_id", "battery_index", "power_charging", "power_discharging") == [
        ("1", 3, 5.0, None), ("1", 1, None, 7.0), ("1", 2, None, None), ("2", 0, 9.0, None), ("3", 0, None, None)]
    clouds = ready(payloads(spark, [
        {"id": "1", "body": {"production": {"wNow": 0}, "current_power": 8}},
        {"id": "2", "body": {"production": [{"wNow": 0}], "current_power": 8}},
        {"id": "3", "body": {"current_power": None, "power_production": 9, "consumption": [{"wNow": 4}]}},
        {"id": "4", "body": {"power_production": 9}},
    ]))
    assert rows(ingest.solar_cloud(clouds), "payload_id", "power_produced", "power_consumed") == [
        ("1", 0.0, None), ("2", 8.0, None), ("3", None, 4.0), ("4", 9.0, None)]
