"""Payload normalisation: vendor JSON to typed reading rows.

Every normaliser is a projection over a DataFrame of accepted payloads (the
parsed body in ``v``, the site's ``location_id``), built from VARIANT access
and higher-order array functions that run inside the JVM.  The reading time is
the fetch time unless stated.  Jobs named ``ingest_*`` read the payloads table
below ``root`` and return the rows they would append.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.jsonpath import is_array, is_number, is_object, is_string
from sitepulse.functions.timeutil import ts_lit
from sitepulse.operators.latest import newest_row
from sitepulse.sources.payloads import payloads_of
from sitepulse.sources.tables import Tables
from sitepulse.sources.versions import loaded, merged, store_at


def _g(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, path, typ)


def _num(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def _arr(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0.0))


# ---------------------------------------------------------------- storage gateway


def storage_power(p: DataFrame) -> DataFrame:
    """Storage-gateway live status to power readings.

    Solar is produced, load consumed; grid > 0 is import, otherwise its
    absolute value is export and import stays null.  Kept when produced or
    consumed is set.
    """
    r = _g(F.col("v"), "$.response")
    grid = _num(r, "$.grid_power")
    out = p.select(
        "payload_id",
        "location_id",
        F.col("fetched_at").alias("timestamp"),
        F.lit("tesla").alias("source"),
        _num(r, "$.solar_power").alias("power_produced"),
        _num(r, "$.load_power").alias("power_consumed"),
        F.when(grid <= 0, F.abs(grid)).alias("power_exported"),
        F.when(grid > 0, grid).alias("power_imported"),
        F.col("body").alias("raw_data"),
    )
    return out.where(F.col("power_produced").isNotNull() | F.col("power_consumed").isNotNull())


def storage_batteries(p: DataFrame, banks: DataFrame) -> DataFrame:
    """Storage-gateway live status to one battery reading per battery.

    With a non-empty ``batteries`` list, one row per item (index from the item
    when it reads as an integer, else its position); power > 0 is charging,
    < 0 discharging, and the idle direction stays null.  Without the list, one aggregate row at index 0 when
    energy or charge is set, its power taken as charging (absolute value).
    The bank id is looked up by (energy site, index).
    """
    r = _g(F.col("v"), "$.response")
    items = _arr(r, "$.batteries")
    base = p.select("payload_id", "location_id", "device_id", "fetched_at", r.alias("r"), items.alias("items"))

    listed = base.where(F.size("items") > 0).select(
        "payload_id", "location_id", "device_id", "fetched_at", F.posexplode("items").alias("pos", "b")
    )
    w = _num(F.col("b"), "$.battery_power")
    per_item = listed.select(
        "payload_id",
        F.coalesce(_g(F.col("b"), "$.index", "int"), F.col("pos")).alias("battery_index"),
        "location_id",
        "device_id",
        F.col("fetched_at").alias("timestamp"),
        _num(F.col("b"), "$.percentage_charged").alias("state_of_charge"),
        _num(F.col("b"), "$.energy_left").alias("energy_charged"),
        F.when(w > 0, w).alias("power_charging"),
        F.when(w < 0, -w).alias("power_discharging"),
    )

    agg = base.where(F.coalesce(F.size("items"), F.lit(0)) <= 0)
    soc = _num(F.col("r"), "$.percentage_charged")
    energy = _num(F.col("r"), "$.energy_left")
    single = agg.where(soc.isNotNull() | energy.isNotNull()).select(
        "payload_id",
        F.lit(0).alias("battery_index"),
        "location_id",
        "device_id",
        F.col("fetched_at").alias("timestamp"),
        soc.alias("state_of_charge"),
        energy.alias("energy_charged"),
        F.abs(_nonzero(_num(F.col("r"), "$.battery_power"))).alias("power_charging"),
        F.lit(None).cast("double").alias("power_discharging"),
    )
    lookup = banks.select(
        F.col("energy_site_id").alias("device_id"), "battery_index", F.col("id").alias("battery_bank_id")
    )
    return (
        per_item.unionByName(single)
        .join(lookup, ["device_id", "battery_index"], "left")
        .select(
            "payload_id", "battery_index", "location_id", "timestamp", "battery_bank_id", "state_of_charge",
            "energy_charged", "power_charging", "power_discharging",
            F.to_json(F.struct(
                F.col("device_id").alias("energy_site_id"),
                F.struct(F.col("battery_index").alias("index"), F.col("state_of_charge").alias("percentage_charged")).alias("battery"),
            )).alias("raw_data"),
        )
    )


def ingest_storage_power(spark: SparkSession, root: str) -> DataFrame:
    """Storage-gateway live status payloads as power readings."""
    return storage_power(payloads_of(Tables(spark, root), "tesla", "live_status")).drop("raw_data")


def ingest_storage_batteries(spark: SparkSession, root: str) -> DataFrame:
    """Storage-gateway live status payloads as battery readings."""
    t = Tables(spark, root)
    return storage_batteries(payloads_of(t, "tesla", "live_status"), t.battery_banks).drop("raw_data")


# ---------------------------------------------------------------- solar cloud


def _wnow_total(x: Column) -> Column:
    """Sum of ``wNow`` over a list (a zero sum is null), or ``wNow`` of an object."""
    total = F.aggregate(
        F.transform(_arr(x), lambda i: F.coalesce(_num(i, "$.wNow"), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b
    )
    return F.when(is_array(x), _nonzero(total)).when(is_object(x), _num(x, "$.wNow"))


def _last_interval_wh(t: Column, field: str) -> Column:
    """Wh of the last interval of a telemetry block (``intervals``, else
    ``items[].intervals``, else a bare list; nested lists flattened one level)."""
    direct = _arr(t, "$.intervals")
    from_items = F.flatten(
        F.transform(_arr(t, "$.items"), lambda i: F.coalesce(_arr(i, "$.intervals"), F.array().cast("array<variant>")))
    )
    intervals = (
        F.when(is_object(t), F.when(F.size(direct) > 0, direct).otherwise(F.coalesce(from_items, F.array().cast("array<variant>"))))
        .when(is_array(t), _arr(t))
    )
    flat = F.flatten(
        F.transform(
            intervals,
            lambda i: F.when(is_array(i), _arr(i))
            .when(is_object(i), F.array(i))
            .otherwise(F.array().cast("array<variant>")),
        )
    )
    last = F.try_element_at(flat, F.lit(-1))
    wh = F.coalesce(
        _nonzero(_num(last, f"$.{field}")),
        _nonzero(_num(last, "$.wh_del")),
        _nonzero(_num(last, "$.whDel")),
        _nonzero(_num(last, "$.energy")),
    )
    return F.when(is_object(last), wh)


def solar_cloud(p: DataFrame) -> DataFrame:
    """Solar-cloud summaries to power readings with production, consumption and
    the last interval's imported and exported energy."""
    v = F.col("v")
    reported = F.when(_g(v, "$.current_power").isNotNull(), _num(v, "$.current_power")).otherwise(_num(v, "$.power_production"))
    produced = F.coalesce(_wnow_total(_g(v, "$.production")), reported)
    out = p.select(
        "payload_id",
        "location_id",
        F.col("fetched_at").alias("timestamp"),
        F.lit("enphase").alias("source"),
        produced.alias("power_produced"),
        _wnow_total(_g(v, "$.consumption")).alias("power_consumed"),
        (_last_interval_wh(_g(v, "$.energy_import_telemetry"), "wh_imported") / 1000.0).alias("energy_imported_kwh"),
        (_last_interval_wh(_g(v, "$.energy_export_telemetry"), "wh_exported") / 1000.0).alias("energy_exported_kwh"),
        F.col("body").alias("raw_data"),
    )
    measures = ["power_produced", "power_consumed", "energy_imported_kwh", "energy_exported_kwh"]
    return out.where(F.greatest(*[F.col(m).isNotNull() for m in measures]))


def ingest_solar_cloud(spark: SparkSession, root: str) -> DataFrame:
    """Solar-cloud summary payloads as power readings."""
    return solar_cloud(payloads_of(Tables(spark, root), "enphase", "summary")).drop("raw_data")


# ---------------------------------------------------------------- irradiance

IRRADIANCE_COLUMNS = ["ghi_clear_sky", "ghi_cloudy_sky", "dni_clear_sky", "dni_cloudy_sky", "dhi_clear_sky", "dhi_cloudy_sky"]


def irradiance_model(p: DataFrame) -> DataFrame:
    """Weather-model intervals: the first interval starting in the fetch hour, else the last."""
    items = _arr(F.col("v"), "$.intervals")
    hour = F.hour("fetched_at")
    starts_now = F.filter(
        items, lambda i: F.split(_g(i, "$.start", "string"), ":").getItem(0).try_cast("int") == hour
    )
    chosen = F.coalesce(F.try_element_at(starts_now, F.lit(1)), F.try_element_at(items, F.lit(-1)))
    cols = {}
    for sky in ("clear_sky", "cloudy_sky"):
        for m in ("ghi", "dni", "dhi"):
            cols[f"{m}_{sky}"] = _num(chosen, f"$.avg_irradiance.{sky}.{m}")
    out = p.select(
        "payload_id", "location_id", F.col("fetched_at").alias("timestamp"), F.lit("openweather").alias("source"),
        *[cols[c].alias(c) for c in IRRADIANCE_COLUMNS],
    )
    return out.where(F.col("ghi_cloudy_sky").isNotNull() | F.col("dni_clear_sky").isNotNull())


def irradiance_station(p: DataFrame) -> DataFrame:
    """Weather-station observation: solar radiation (first present of three keys),
    else item 15 of the day statistics (nested or flat); stored as cloudy-sky GHI."""
    v = F.col("v")
    obs = _g(v, "$.obs[0]")
    first_key = F.coalesce(
        F.when(_g(obs, "$.solar_radiation").isNotNull(), _num(obs, "$.solar_radiation")),
        F.when(_g(obs, "$.solar_radiation").isNull() & _g(obs, "$.irradiance").isNotNull(), _num(obs, "$.irradiance")),
        F.when(
            _g(obs, "$.solar_radiation").isNull() & _g(obs, "$.irradiance").isNull(), _num(obs, "$.solar_rad")
        ),
    )
    stats = _g(v, "$.stats_day")
    from_stats = F.when(is_array(_g(stats, "$[0]")), _num(stats, "$[0][15]")).otherwise(_num(stats, "$[15]"))
    ghi = F.coalesce(first_key, from_stats)
    out = p.select(
        "payload_id", "location_id", F.col("fetched_at").alias("timestamp"), F.lit("tempest").alias("source"),
        *[(ghi if c == "ghi_cloudy_sky" else F.lit(None).cast("double")).alias(c) for c in IRRADIANCE_COLUMNS],
    )
    return out.where(F.col("ghi_cloudy_sky").isNotNull())


def ingest_irradiance(spark: SparkSession, root: str) -> DataFrame:
    """Weather-model and weather-station payloads as irradiance readings."""
    t = Tables(spark, root)
    return irradiance_model(payloads_of(t, "openweather", "intervals")).unionByName(
        irradiance_station(payloads_of(t, "tempest", "current"))
    )


# ---------------------------------------------------------------- water, propane, pool


def water_usage(p: DataFrame) -> DataFrame:
    """Water-meter polls: flow rate, and today's total (``day``) else the hour's (``hour``)."""
    v = F.col("v")
    daily, hourly = _arr(v, "$.daily_usage"), _arr(v, "$.hourly_usage")
    flow = F.coalesce(_num(v, "$.current_flow_rate.value"), _num(v, "$.current_flow_rate.flow_rate"))
    period = F.when(F.size(daily) > 0, F.lit("day")).when(F.size(hourly) > 0, F.lit("hour"))
    usage = F.when(F.size(daily) > 0, _num(daily[0], "$.value")).when(F.size(hourly) > 0, _num(hourly[0], "$.value"))
    out = p.select(
        "payload_id", "location_id", F.col("fetched_at").alias("timestamp"), F.lit("flume").alias("source"),
        flow.alias("flow_rate_gpm"), usage.alias("usage_gallons"), period.alias("usage_period"), F.col("body").alias("raw_data"),
    )
    return out.where(F.col("usage_period").isNotNull())


def ingest_water(spark: SparkSession, root: str) -> DataFrame:
    """Water-meter payloads as water readings."""
    return water_usage(payloads_of(Tables(spark, root), "flume", "current")).drop("raw_data")


def propane_level(p: DataFrame) -> DataFrame:
    """Tank-monitor polls.  Time: ISO text, else epoch ms, else fetch time (UTC)."""
    d = _g(F.col("v"), "$.device")
    last = _g(d, "$.lastReading")
    pct = _num(last, "$.tank")
    cap = _num(d, "$.capacity")
    ms = _nonzero(_num(last, "$.time"))
    ts = F.coalesce(
        F.try_to_timestamp(_g(last, "$.time_iso", "string")),
        F.when(ms.isNotNull(), F.timestamp_millis(ms.cast("bigint"))),
        F.col("fetched_at"),
    )
    out = p.select(
        "payload_id", "location_id", "device_id", ts.alias("timestamp"), pct.alias("tank_level_percent"),
        (pct / 100.0 * _nonzero(cap)).alias("tank_level_gallons"), cap.alias("capacity_gallons"),
        _num(last, "$.temperature").alias("temperature_f"),
        F.coalesce(_g(d, "$.battery_level", "string"), F.lit("unknown")).alias("battery_status"),
        F.coalesce(_g(d, "$.battery_warn", "boolean"), F.lit(False)).alias("battery_warn"),
        F.coalesce(_g(d, "$.battery_crit", "boolean"), F.lit(False)).alias("battery_crit"),
        _g(d, "$.fuel_type", "string").alias("fuel_type"),
    )
    return out.where(F.col("tank_level_percent").isNotNull())


def ingest_propane(spark: SparkSession, root: str) -> DataFrame:
    """Tank-monitor payloads as propane readings."""
    return propane_level(payloads_of(Tables(spark, root), "tankutility", "device"))


POOL_TEMPERATURES = ["pool_temp", "spa_temp", "air_temp", "pool_set_point", "spa_set_point"]
POOL_SWITCHES = ["pool_pump", "spa_pump", "pool_heater", "spa_heater"]
# Readings at or below this are sensor error codes, not temperatures.
POOL_MIN_VALID_F = -50


def _last_holding(items: Column, key: str) -> Column:
    """Value of ``key`` in the last list item that holds it (JSON null included)."""
    held = F.filter(F.transform(items, lambda i: _g(i, f"$.{key}")), lambda x: x.isNotNull())
    return F.try_element_at(held, F.lit(-1))


def _temperature(x: Column) -> Column:
    t = F.when(is_string(x), F.trim(_g(x, "$", "string")).try_cast("int")).when(is_number(x), _g(x, "$", "int"))
    return F.when(t > POOL_MIN_VALID_F, t)


def _switch(x: Column) -> Column:
    on = (
        (is_number(x) & (_num(x, "$") == 1))
        | (is_string(x) & (_g(x, "$", "string") == "1"))
        | (F.schema_of_variant(x) == "BOOLEAN") & _g(x, "$", "boolean")
    )
    return F.coalesce(on, F.lit(False))


def pool_state(p: DataFrame) -> DataFrame:
    """Pool-controller home screens: fold the one-key items (last wins), parse
    temperatures as integers and switches as on/off."""
    items = _arr(F.col("v"), "$.home_screen")
    out = p.select(
        "payload_id", "location_id", F.col("device_id").alias("serial_number"), F.col("fetched_at").alias("timestamp"),
        *[_temperature(_last_holding(items, k)).alias(k) for k in POOL_TEMPERATURES],
        *[_switch(_last_holding(items, k)).alias(k) for k in POOL_SWITCHES],
    )
    return out.where(F.greatest(*[F.col(k).isNotNull() for k in POOL_TEMPERATURES]))


def ingest_pool(spark: SparkSession, root: str) -> DataFrame:
    """Pool-controller payloads as pool readings."""
    return pool_state(payloads_of(Tables(spark, root), "iaqualink", "home"))


# ---------------------------------------------------------------- electrical panel


def panel_state(p: DataFrame) -> DataFrame:
    """Panel status polls: serial from the status, else the envelope; no row without either."""
    v = F.col("v")

    def s(path: str, typ: str = "string") -> Column:
        return _g(v, path, typ)

    out = p.select(
        "payload_id", "location_id",
        F.coalesce(s("$.status.system.serial"), F.col("device_id")).alias("panel_serial"),
        F.col("fetched_at").alias("timestamp"),
        s("$.panel.instantGridPowerW", "double").alias("instant_grid_power_w"),
        s("$.panel.feedthroughPowerW", "double").alias("feedthrough_power_w"),
        s("$.panel.mainRelayState").alias("main_relay_state"),
        s("$.panel.dsmGridState").alias("dsm_grid_state"),
        s("$.panel.dsmState").alias("dsm_state"),
        s("$.panel.currentRunConfig").alias("current_run_config"),
        s("$.status.system.doorState").alias("door_state"),
        s("$.status.software.firmwareVersion").alias("firmware_version"),
        s("$.status.system.uptime", "int").alias("uptime_seconds"),
        s("$.storage.soe.percentage", "double").alias("battery_soe_percent"),
        s("$.status.network.eth0Link", "boolean").alias("eth0_link"),
        s("$.status.network.wlanLink", "boolean").alias("wlan_link"),
        s("$.status.network.wwanLink", "boolean").alias("wwan_link"),
    )
    return out.where(F.col("panel_serial").isNotNull())


def ingest_panel_state(spark: SparkSession, root: str) -> DataFrame:
    """Panel status payloads as panel readings."""
    return panel_state(payloads_of(Tables(spark, root), "span", "panel"))


def circuit_snapshots(p: DataFrame) -> DataFrame:
    """Panel circuit polls: one row per entry of ``circuits`` (else ``spaces``); all
    entries of one payload share its fetch time."""
    v = F.col("v")
    circuits = _g(v, "$.circuits", "map<string,variant>")
    spaces = _g(v, "$.spaces", "map<string,variant>")
    entries = F.when(F.coalesce(F.size(circuits), F.lit(0)) > 0, circuits).otherwise(spaces)
    rows = p.select(
        "payload_id", "location_id", F.col("device_id").alias("panel_serial"), F.col("fetched_at").alias("timestamp"),
        F.explode(entries).alias("circuit_id", "c"),
    )
    c = F.col("c")
    tabs = _g(c, "$.tabs", "array<int>")
    return rows.select(
        "payload_id", "circuit_id", "location_id", "panel_serial", "timestamp",
        _g(c, "$.name", "string").alias("circuit_name"),
        F.when(F.size(tabs) > 0, tabs).alias("tabs"),
        _num(c, "$.instantPowerW").alias("instant_power_w"),
        _num(c, "$.consumedEnergyWh").alias("import_energy_wh"),
        _num(c, "$.producedEnergyWh").alias("export_energy_wh"),
        _g(c, "$.relayState", "string").alias("relay_state"),
        _g(c, "$.priority", "string").alias("priority"),
        _g(c, "$.isUserControllable", "boolean").alias("is_user_controllable"),
        _g(c, "$.isSheddable", "boolean").alias("is_sheddable"),
        _g(c, "$.isNeverBackup", "boolean").alias("is_never_backup"),
    )


def ingest_circuit_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Panel circuit payloads as circuit readings."""
    return circuit_snapshots(payloads_of(Tables(spark, root), "span", "circuits"))


# ---------------------------------------------------------------- collector host


def host_samples(p: DataFrame) -> DataFrame:
    """Collector host samples: CPU, memory and disk use."""
    v = F.col("v")
    return p.select(
        "payload_id", F.col("fetched_at").alias("timestamp"), F.col("device_id").alias("host"),
        _num(v, "$.cpu_percent").alias("cpu_percent"),
        _num(v, "$.memory.percent").alias("memory_percent"),
        _num(v, "$.memory.used_mb").alias("memory_used_mb"),
        _num(v, "$.memory.total_mb").alias("memory_total_mb"),
        _num(v, "$.disk.percent").alias("disk_percent"),
        _num(v, "$.disk.used_gb").alias("disk_used_gb"),
        _num(v, "$.disk.total_gb").alias("disk_total_gb"),
        F.lit("psutil").alias("source"),
    )


def ingest_host_samples(spark: SparkSession, root: str) -> DataFrame:
    """Collector host payloads as system readings (host samples name no site)."""
    from sitepulse.sources.payloads import accepted

    t = Tables(spark, root)
    p = t.read("payloads").where((F.col("integration") == "system") & (F.col("kind") == "host"))
    return host_samples(accepted(p))


# ---------------------------------------------------------------- battery banks

# Nameplate energy assumed for a battery whose size is not reported (Wh).
DEFAULT_BANK_WH = 13500
# Gateway part types that denote a battery unit.
BATTERY_PART_TYPES = [2, 4]
BANK_COLUMNS = ["energy_site_id", "battery_index", "location_id", "name", "capacity_kwh", "serial_number", "part_number"]


def battery_banks_from_site_info(p: DataFrame) -> DataFrame:
    """Banks listed by site-info payloads (one payload per energy site).

    Items: ``components.batteries`` (a list, or one object); without that key,
    gateway components of battery part types named Powerwall; with no items,
    ``battery_count`` placeholders of unknown size.
    """
    r = _g(F.col("v"), "$.response")
    comps = _g(r, "$.components")
    batteries = _g(comps, "$.batteries")
    gateways = F.filter(
        F.coalesce(_arr(comps, "$.gateways"), F.array().cast("array<variant>")),
        lambda g: _g(g, "$.part_type", "int").isin(BATTERY_PART_TYPES)
        & F.coalesce(_g(g, "$.part_name", "string").contains("Powerwall"), F.lit(False)),
    )
    items = (
        F.when(batteries.isNotNull(), F.when(is_array(batteries), _arr(batteries)).when(is_object(batteries) & (F.schema_of_variant(batteries) != "OBJECT<>"), F.array(batteries)).otherwise(F.array().cast("array<variant>")))
        .otherwise(gateways)
    )
    base = p.select(
        F.col("device_id").alias("energy_site_id"), "location_id", items.alias("items"),
        F.coalesce(_g(r, "$.battery_count", "int"), F.lit(0)).alias("count"),
        _nonzero(_num(r, "$.nameplate_energy")).alias("site_wh"),
    )
    listed = base.where(F.size("items") > 0).select("*", F.posexplode("items").alias("battery_index", "b"))
    b = F.col("b")
    share = F.floor(F.col("site_wh") / F.nullif(F.col("count"), F.lit(0)))
    banks = listed.select(
        "energy_site_id", "battery_index", "location_id",
        F.coalesce(
            F.nullif(_g(b, "$.part_name", "string"), F.lit("")),
            F.nullif(_g(b, "$.serial_number", "string"), F.lit("")),
            F.concat(F.lit("Battery "), F.col("battery_index").cast("string")),
        ).alias("name"),
        (F.coalesce(_nonzero(_num(b, "$.nameplate_energy")), _nonzero(share.cast("double")), F.lit(float(DEFAULT_BANK_WH))) / 1000.0).alias("capacity_kwh"),
        F.nullif(_g(b, "$.serial_number", "string"), F.lit("")).alias("serial_number"),
        F.nullif(_g(b, "$.part_number", "string"), F.lit("")).alias("part_number"),
    )
    placeholders = base.where((F.size("items") == 0) & (F.col("count") > 0)).select(
        "energy_site_id", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("battery_index"), "location_id",
    ).select(
        "energy_site_id", "battery_index", "location_id",
        F.concat(F.lit("Battery "), F.col("battery_index").cast("string")).alias("name"),
        F.lit(None).cast("double").alias("capacity_kwh"),
        F.lit(None).cast("string").alias("serial_number"),
        F.lit(None).cast("string").alias("part_number"),
    )
    return banks.unionByName(placeholders).select(*BANK_COLUMNS)


def found_banks(t: Tables, known: DataFrame) -> DataFrame:
    """Banks of energy sites that ``known`` has none of, from each site's latest site-info payload."""
    landed = t.read("payloads").unionByName(t.read("site_info_payloads"))
    p = payloads_of(t, "tesla", "site_info", landed).where(is_object(F.col("v")) & F.col("device_id").isNotNull()).join(
        known.select(F.col("energy_site_id").alias("device_id")), "device_id", "left_anti"
    )
    return battery_banks_from_site_info(newest_row(p, ["device_id"], [F.col("fetched_at").desc(), F.col("payload_id").desc()]))


def discover_battery_banks(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Find the banks of energy sites that have none yet, and merge them into ``battery_banks``; the new banks.

    The table is published below ``base`` (a new folder in the shared work
    folder by default), where it is loaded first if the folder has none.
    """
    t, store, now = Tables(spark, root), store_at(spark, base, "banks"), dt.datetime.now(dt.timezone.utc)
    loaded(store, "battery_banks", t.read("battery_banks"))
    before, after = merged(store, "battery_banks", lambda banks: merge_banks(banks, found_banks(t, banks), now))
    return after.join(before, "id", "left_anti").select(*BANK_COLUMNS)


def merge_banks(current: DataFrame, found: DataFrame, now: dt.datetime) -> DataFrame:
    """The bank table with ``found`` merged in by (energy site, index).

    A missing new value keeps the known one.  Known banks keep their id and
    creation time; new ones are numbered after the greatest id, in the order of
    their keys.  ``updated_at`` changes only with the other values, so merging
    the same banks again changes nothing.
    """
    keys = ["energy_site_id", "battery_index"]
    cols = [c for c in BANK_COLUMNS if c not in keys]
    greatest = current.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    fresh = found.join(current, keys, "left_anti").select(*BANK_COLUMNS)
    stamp = ts_lit(now)
    added = fresh.withColumns({
        "id": F.lit(greatest) + F.row_number().over(Window.orderBy(*keys)),  # new banks of one merge: a few rows
        "raw_data": F.lit(None).cast("string"), "created_at": stamp, "updated_at": stamp,
    })
    new = found.select(*keys, *[F.col(c).alias(f"__n_{c}") for c in cols])
    merged = {c: F.coalesce(F.col(f"__n_{c}"), F.col(c)) for c in cols}
    changed = F.greatest(*[~value.eqNullSafe(F.col(c)) for c, value in merged.items()])
    known = current.join(new, keys, "left").select(
        *[(merged[c] if c in merged else F.when(changed, stamp).otherwise(F.col(c)) if c == "updated_at" else F.col(c)).alias(c)
          for c in current.columns])
    return known.unionByName(added.select(*current.columns))


# ---------------------------------------------------------------- local solar gateway

# A consumed-today counter above this (Wh) is a meter fault, not a day's use.
MAX_CONSUMED_TODAY_WH = 200000.0
GATEWAY_COLUMNS = [
    "payload_id", "location_id", "gateway_serial", "timestamp", "power_produced", "power_consumed", "power_net",
    "grid_voltage_l1", "grid_voltage_l2", "grid_frequency", "energy_produced_today_wh", "energy_consumed_today_wh",
    "energy_lifetime_wh",
]


def _as_list(x: Column) -> Column:
    """A list as it is, an object as a list of one, anything else as empty."""
    return F.when(is_array(x), _arr(x)).when(is_object(x), F.array(x)).otherwise(F.array().cast("array<variant>"))


def solar_gateway(p: DataFrame) -> DataFrame:
    """Local solar-gateway polls: merge four endpoint responses field by field.

    Endpoints are read in order (production, production_json,
    consumption_report, grid_reading); within each list the first usable item
    fills a field and later ones never overwrite it.  A consumed-today value
    equal to the lifetime counter or above 200 kWh is rejected; report
    voltages need two lines; net falls back to consumed minus produced.
    Every payload gives a row.  Each endpoint is read into a column of its own,
    as the next ones use it several times.
    """
    v = F.col("v")
    prod = _g(v, "$.production")
    has_watts = is_object(prod) & _g(prod, "$.wattsNow").isNotNull()
    nul = F.lit(None).cast("double")
    init = F.struct(
        F.when(has_watts, _num(prod, "$.wattsNow")).alias("p"),
        F.when(has_watts, _num(prod, "$.wattHoursToday")).alias("t"),
        F.when(has_watts, _num(prod, "$.wattHoursLifetime")).alias("l"),
    )

    def production_item(acc: Column, i: Column) -> Column:
        kind = _g(i, "$.type", "string")
        fill = (kind == "eim") | ((kind == "inverters") & acc["p"].isNull())
        return F.when(
            is_object(i) & F.coalesce(fill, F.lit(False)),
            F.struct(
                F.coalesce(acc["p"], _num(i, "$.wNow")).alias("p"),
                F.coalesce(acc["t"], _num(i, "$.whToday")).alias("t"),
                F.coalesce(acc["l"], _num(i, "$.whLifetime")).alias("l"),
            ),
        ).otherwise(acc)

    produced = F.aggregate(_as_list(_g(v, "$.production_json.production")), init, production_item)

    def consumption_item(acc: Column, i: Column) -> Column:
        m = _g(i, "$.measurementType", "string")
        today, life = _num(i, "$.whToday"), _num(i, "$.whLifetime")
        ok_today = F.when(
            life.isNotNull(), F.when((today != life) & (today <= MAX_CONSUMED_TODAY_WH), today)
        ).otherwise(F.when(today <= MAX_CONSUMED_TODAY_WH, today))
        total = F.struct(
            F.coalesce(acc["c"], _num(i, "$.wNow")).alias("c"),
            F.coalesce(acc["ct"], ok_today).alias("ct"),
            acc["net"].alias("net"),
        )
        net = F.struct(acc["c"].alias("c"), acc["ct"].alias("ct"), F.coalesce(acc["net"], _num(i, "$.wNow")).alias("net"))
        return F.when(is_object(i) & (m == "total-consumption"), total).when(is_object(i) & (m == "net-consumption"), net).otherwise(acc)

    consumed = F.aggregate(
        _as_list(_g(v, "$.production_json.consumption")),
        F.struct(nul.alias("c"), nul.alias("ct"), nul.alias("net")),
        consumption_item,
    )
    p = p.withColumns({"__produced": produced, "__consumed": consumed})
    produced, consumed = F.col("__produced"), F.col("__consumed")

    def report_item(acc: Column, r: Column) -> Column:
        kind = F.coalesce(_g(r, "$.reportType", "string"), F.lit(""))
        cum = _g(r, "$.cumulative")
        cum_set = is_object(cum) & (F.size(_g(cum, "$", "map<string,variant>")) > 0)
        lines = _arr(r, "$.lines")
        two = F.coalesce(F.size(lines) >= 2, F.lit(False))
        total = F.struct(
            F.coalesce(acc["c"], F.when(is_object(cum), _num(cum, "$.currW"))).alias("c"),
            F.coalesce(acc["f"], F.when(is_object(cum), _num(cum, "$.freqHz"))).alias("f"),
            F.coalesce(acc["v1"], F.when(two, _num(F.element_at(lines, 1), "$.rmsVoltage"))).alias("v1"),
            F.coalesce(acc["v2"], F.when(two, _num(F.element_at(lines, 2), "$.rmsVoltage"))).alias("v2"),
            acc["net"].alias("net"),
        )
        net = acc.withField("net", F.coalesce(acc["net"], F.when(is_object(cum), _num(cum, "$.currW"))))
        return (
            F.when(~is_object(r), acc)
            .when((kind == "total-consumption") | ((kind == "") & cum_set), total)
            .when(kind == "net-consumption", net)
            .otherwise(acc)
        )

    start = F.struct(
        consumed["c"].alias("c"), nul.alias("f"), nul.alias("v1"), nul.alias("v2"), consumed["net"].alias("net")
    )
    p = p.withColumn("__report", F.aggregate(_as_list(_g(v, "$.consumption_report")), start, report_item))
    report = F.col("__report")

    channels = F.flatten(F.transform(_as_list(_g(v, "$.grid_reading")), lambda r: F.coalesce(_arr(r, "$.channels"), F.array().cast("array<variant>"))))

    def channel(acc: Column, c: Column) -> Column:
        phase = _g(c, "$.phase", "string")
        return F.when(~is_object(c), acc).otherwise(
            F.struct(
                F.when((phase == "L1") & acc["v1"].isNull(), _num(c, "$.voltage")).otherwise(acc["v1"]).alias("v1"),
                F.when((phase == "L2") & acc["v2"].isNull(), _num(c, "$.voltage")).otherwise(acc["v2"]).alias("v2"),
                F.coalesce(acc["f"], _num(c, "$.freq")).alias("f"),
            )
        )

    grid = F.aggregate(channels, F.struct(report["v1"].alias("v1"), report["v2"].alias("v2"), report["f"].alias("f")), channel)
    p, grid = p.withColumn("__grid", grid), F.col("__grid")
    out = p.select(
        "payload_id", "location_id", F.col("device_id").alias("gateway_serial"), F.col("fetched_at").alias("timestamp"),
        produced["p"].alias("power_produced"), report["c"].alias("power_consumed"), report["net"].alias("__net"),
        grid["v1"].alias("grid_voltage_l1"), grid["v2"].alias("grid_voltage_l2"), grid["f"].alias("grid_frequency"),
        produced["t"].alias("energy_produced_today_wh"), consumed["ct"].alias("energy_consumed_today_wh"),
        produced["l"].alias("energy_lifetime_wh"),
    )
    net = F.coalesce(F.col("__net"), F.col("power_consumed") - F.col("power_produced"))
    return out.withColumn("power_net", net).select(*GATEWAY_COLUMNS)


def ingest_solar_gateway(spark: SparkSession, root: str) -> DataFrame:
    """Local solar-gateway payloads as gateway readings."""
    return solar_gateway(payloads_of(Tables(spark, root), "enphase_local", "current"))


# ---------------------------------------------------------------- reference SQL


def _accepted_ctes(integration: str, kind: str, name: str = "a", known_site: bool = True) -> str:
    """CTEs ``<name>_d`` (one row per payload id) and ``<name>`` (accepted payloads with ``j``)."""
    site = "JOIN locations l ON l.name = d.site" if known_site else ""
    loc = "l.id" if known_site else "CAST(NULL AS BIGINT)"
    return f"""
{name}_d AS (SELECT * FROM payloads WHERE integration = '{integration}' AND kind = '{kind}'
             QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY run_id) = 1),
{name} AS (SELECT d.*, {loc} AS location_id, TRY_CAST(d.body AS JSON) AS j FROM {name}_d d {site}
      WHERE d.ok AND d.body IS NOT NULL AND trim(d.body) <> ''
        AND json_valid(d.body) AND json_type(TRY_CAST(d.body AS JSON)) <> 'NULL'
        AND CAST(json(TRY_CAST(d.body AS JSON)) AS VARCHAR) NOT IN ('{{}}', '[]'))"""


def _accepted_sql(integration: str, kind: str, known_site: bool = True) -> str:
    return "WITH " + _accepted_ctes(integration, kind, "a", known_site)


INGEST_STORAGE_POWER_SQL = _accepted_sql("tesla", "live_status") + """
SELECT payload_id, location_id, timezone('UTC', fetched_at) AS "timestamp", 'tesla' AS source,
       TRY_CAST(j->>'$.response.solar_power' AS DOUBLE) AS power_produced,
       TRY_CAST(j->>'$.response.load_power' AS DOUBLE) AS power_consumed,
       CASE WHEN g <= 0 THEN abs(g) END AS power_exported, CASE WHEN g > 0 THEN g END AS power_imported
FROM (SELECT *, TRY_CAST(j->>'$.response.grid_power' AS DOUBLE) AS g FROM a)
WHERE TRY_CAST(j->>'$.response.solar_power' AS DOUBLE) IS NOT NULL OR TRY_CAST(j->>'$.response.load_power' AS DOUBLE) IS NOT NULL"""

INGEST_WATER_SQL = _accepted_sql("flume", "current") + """
SELECT payload_id, location_id, timezone('UTC', fetched_at) AS "timestamp", 'flume' AS source,
       coalesce(TRY_CAST(j->>'$.current_flow_rate.value' AS DOUBLE), TRY_CAST(j->>'$.current_flow_rate.flow_rate' AS DOUBLE)) AS flow_rate_gpm,
       CASE WHEN coalesce(json_array_length(j, '$.daily_usage'), 0) > 0 THEN TRY_CAST(j->>'$.daily_usage[0].value' AS DOUBLE)
            ELSE TRY_CAST(j->>'$.hourly_usage[0].value' AS DOUBLE) END AS usage_gallons,
       CASE WHEN coalesce(json_array_length(j, '$.daily_usage'), 0) > 0 THEN 'day' ELSE 'hour' END AS usage_period
FROM a WHERE coalesce(json_array_length(j, '$.daily_usage'), 0) > 0 OR coalesce(json_array_length(j, '$.hourly_usage'), 0) > 0"""

INGEST_HOST_SAMPLES_SQL = _accepted_sql("system", "host", known_site=False) + """
SELECT payload_id, timezone('UTC', fetched_at) AS "timestamp", device_id AS host,
       TRY_CAST(j->>'$.cpu_percent' AS DOUBLE) AS cpu_percent,
       TRY_CAST(j->>'$.memory.percent' AS DOUBLE) AS memory_percent, TRY_CAST(j->>'$.memory.used_mb' AS DOUBLE) AS memory_used_mb,
       TRY_CAST(j->>'$.memory.total_mb' AS DOUBLE) AS memory_total_mb, TRY_CAST(j->>'$.disk.percent' AS DOUBLE) AS disk_percent,
       TRY_CAST(j->>'$.disk.used_gb' AS DOUBLE) AS disk_used_gb, TRY_CAST(j->>'$.disk.total_gb' AS DOUBLE) AS disk_total_gb,
       'psutil' AS source
FROM a"""

INGEST_PANEL_STATE_SQL = _accepted_sql("span", "panel") + """
SELECT * FROM (
SELECT payload_id, location_id, coalesce(j->>'$.status.system.serial', device_id) AS panel_serial,
       timezone('UTC', fetched_at) AS "timestamp",
       TRY_CAST(j->>'$.panel.instantGridPowerW' AS DOUBLE) AS instant_grid_power_w,
       TRY_CAST(j->>'$.panel.feedthroughPowerW' AS DOUBLE) AS feedthrough_power_w,
       j->>'$.panel.mainRelayState' AS main_relay_state, j->>'$.panel.dsmGridState' AS dsm_grid_state,
       j->>'$.panel.dsmState' AS dsm_state, j->>'$.panel.currentRunConfig' AS current_run_config,
       j->>'$.status.system.doorState' AS door_state, j->>'$.status.software.firmwareVersion' AS firmware_version,
       TRY_CAST(j->>'$.status.system.uptime' AS INTEGER) AS uptime_seconds,
       TRY_CAST(j->>'$.storage.soe.percentage' AS DOUBLE) AS battery_soe_percent,
       TRY_CAST(j->>'$.status.network.eth0Link' AS BOOLEAN) AS eth0_link,
       TRY_CAST(j->>'$.status.network.wlanLink' AS BOOLEAN) AS wlan_link,
       TRY_CAST(j->>'$.status.network.wwanLink' AS BOOLEAN) AS wwan_link
FROM a) WHERE panel_serial IS NOT NULL"""

INGEST_CIRCUIT_SNAPSHOTS_SQL = _accepted_sql("span", "circuits") + """,
m AS (SELECT *, CASE WHEN len(coalesce(json_keys(j, '$.circuits'), [])) > 0 THEN '$.circuits' ELSE '$.spaces' END AS root FROM a),
e AS (SELECT *, unnest(json_keys(j, root)) AS circuit_id FROM m)
SELECT payload_id, circuit_id, location_id, device_id AS panel_serial, timezone('UTC', fetched_at) AS "timestamp",
       c->>'$.name' AS circuit_name,
       CASE WHEN json_array_length(c, '$.tabs') > 0 THEN CAST(c->'$.tabs' AS INTEGER[]) END AS tabs,
       TRY_CAST(c->>'$.instantPowerW' AS DOUBLE) AS instant_power_w,
       TRY_CAST(c->>'$.consumedEnergyWh' AS DOUBLE) AS import_energy_wh,
       TRY_CAST(c->>'$.producedEnergyWh' AS DOUBLE) AS export_energy_wh,
       c->>'$.relayState' AS relay_state, c->>'$.priority' AS priority,
       TRY_CAST(c->>'$.isUserControllable' AS BOOLEAN) AS is_user_controllable,
       TRY_CAST(c->>'$.isSheddable' AS BOOLEAN) AS is_sheddable,
       TRY_CAST(c->>'$.isNeverBackup' AS BOOLEAN) AS is_never_backup
FROM (SELECT *, json_extract(j, root || '."' || circuit_id || '"') AS c FROM e)"""

INGEST_STORAGE_BATTERIES_SQL = _accepted_sql("tesla", "live_status") + """,
b AS (SELECT *, json_extract(j, '$.response') AS r, json_extract(j, '$.response.batteries') AS bl FROM a),
listed AS (
  SELECT payload_id, location_id, device_id, fetched_at, i AS pos, json_extract(bl, '$[' || i || ']') AS it
  FROM b CROSS JOIN LATERAL range(CAST(json_array_length(bl) AS BIGINT)) t(i)
  WHERE json_type(bl) = 'ARRAY' AND json_array_length(bl) > 0),
rows AS (
  SELECT payload_id, coalesce(TRY_CAST(it->>'$.index' AS INTEGER), CAST(pos AS INTEGER)) AS battery_index, location_id, device_id, fetched_at,
         TRY_CAST(it->>'$.percentage_charged' AS DOUBLE) AS state_of_charge, TRY_CAST(it->>'$.energy_left' AS DOUBLE) AS energy_charged,
         CASE WHEN w > 0 THEN w END AS power_charging,
         CASE WHEN w < 0 THEN -w END AS power_discharging
  FROM (SELECT *, TRY_CAST(it->>'$.battery_power' AS DOUBLE) AS w FROM listed)
  UNION ALL
  SELECT payload_id, 0, location_id, device_id, fetched_at, TRY_CAST(r->>'$.percentage_charged' AS DOUBLE), TRY_CAST(r->>'$.energy_left' AS DOUBLE),
         abs(nullif(TRY_CAST(r->>'$.battery_power' AS DOUBLE), 0)), NULL
  FROM b WHERE NOT (coalesce(json_type(bl) = 'ARRAY', false) AND coalesce(json_array_length(bl), 0) > 0)
    AND (TRY_CAST(r->>'$.percentage_charged' AS DOUBLE) IS NOT NULL OR TRY_CAST(r->>'$.energy_left' AS DOUBLE) IS NOT NULL))
SELECT rows.payload_id, rows.battery_index, rows.location_id, timezone('UTC', rows.fetched_at) AS "timestamp", bb.id AS battery_bank_id,
       rows.state_of_charge, rows.energy_charged, rows.power_charging, rows.power_discharging
FROM rows LEFT JOIN battery_banks bb ON bb.energy_site_id = rows.device_id AND bb.battery_index = rows.battery_index"""

INGEST_PROPANE_SQL = _accepted_sql("tankutility", "device") + """
SELECT payload_id, location_id, device_id,
       coalesce(timezone('UTC', TRY_CAST(j->>'$.device.lastReading.time_iso' AS TIMESTAMPTZ)),
                CASE WHEN TRY_CAST(j->>'$.device.lastReading.time' AS DOUBLE) <> 0
                     THEN timezone('UTC', to_timestamp(TRY_CAST(j->>'$.device.lastReading.time' AS DOUBLE) / 1000)) END,
                timezone('UTC', fetched_at)) AS "timestamp",
       TRY_CAST(j->>'$.device.lastReading.tank' AS DOUBLE) AS tank_level_percent,
       TRY_CAST(j->>'$.device.lastReading.tank' AS DOUBLE) / 100.0 * nullif(TRY_CAST(j->>'$.device.capacity' AS DOUBLE), 0) AS tank_level_gallons,
       TRY_CAST(j->>'$.device.capacity' AS DOUBLE) AS capacity_gallons,
       TRY_CAST(j->>'$.device.lastReading.temperature' AS DOUBLE) AS temperature_f,
       coalesce(j->>'$.device.battery_level', 'unknown') AS battery_status,
       coalesce(TRY_CAST(j->>'$.device.battery_warn' AS BOOLEAN), false) AS battery_warn,
       coalesce(TRY_CAST(j->>'$.device.battery_crit' AS BOOLEAN), false) AS battery_crit,
       j->>'$.device.fuel_type' AS fuel_type
FROM a WHERE TRY_CAST(j->>'$.device.lastReading.tank' AS DOUBLE) IS NOT NULL"""

INGEST_IRRADIANCE_SQL = "WITH " + _accepted_ctes("openweather", "intervals", "a") + "," + _accepted_ctes("tempest", "current", "t") + """,
iv AS (SELECT a.*, i, json_extract(j, '$.intervals[' || i || ']') AS it
       FROM a CROSS JOIN LATERAL range(CAST(coalesce(json_array_length(j, '$.intervals'), 0) AS BIGINT)) r(i)),
pick AS (SELECT * FROM iv QUALIFY row_number() OVER (
           PARTITION BY payload_id
           ORDER BY CASE WHEN TRY_CAST(split_part(it->>'$.start', ':', 1) AS INTEGER) = hour(timezone('UTC', fetched_at)) THEN 0 ELSE 1 END,
                    CASE WHEN TRY_CAST(split_part(it->>'$.start', ':', 1) AS INTEGER) = hour(timezone('UTC', fetched_at)) THEN i ELSE -i END) = 1),
model AS (
  SELECT payload_id, location_id, timezone('UTC', fetched_at) AS "timestamp", 'openweather' AS source,
         TRY_CAST(it->>'$.avg_irradiance.clear_sky.ghi' AS DOUBLE) AS ghi_clear_sky, TRY_CAST(it->>'$.avg_irradiance.cloudy_sky.ghi' AS DOUBLE) AS ghi_cloudy_sky,
         TRY_CAST(it->>'$.avg_irradiance.clear_sky.dni' AS DOUBLE) AS dni_clear_sky, TRY_CAST(it->>'$.avg_irradiance.cloudy_sky.dni' AS DOUBLE) AS dni_cloudy_sky,
         TRY_CAST(it->>'$.avg_irradiance.clear_sky.dhi' AS DOUBLE) AS dhi_clear_sky, TRY_CAST(it->>'$.avg_irradiance.cloudy_sky.dhi' AS DOUBLE) AS dhi_cloudy_sky
  FROM pick),
station AS (
  SELECT payload_id, location_id, timezone('UTC', fetched_at) AS "timestamp", 'tempest' AS source, CAST(NULL AS DOUBLE) AS ghi_clear_sky,
         coalesce(CASE WHEN json_extract(j, '$.obs[0].solar_radiation') IS NOT NULL THEN TRY_CAST(j->>'$.obs[0].solar_radiation' AS DOUBLE)
                       WHEN json_extract(j, '$.obs[0].irradiance') IS NOT NULL THEN TRY_CAST(j->>'$.obs[0].irradiance' AS DOUBLE)
                       ELSE TRY_CAST(j->>'$.obs[0].solar_rad' AS DOUBLE) END,
                  CASE WHEN json_type(j, '$.stats_day[0]') = 'ARRAY' THEN TRY_CAST(j->>'$.stats_day[0][15]' AS DOUBLE)
                       ELSE TRY_CAST(j->>'$.stats_day[15]' AS DOUBLE) END) AS ghi_cloudy_sky,
         CAST(NULL AS DOUBLE) AS dni_clear_sky, CAST(NULL AS DOUBLE) AS dni_cloudy_sky, CAST(NULL AS DOUBLE) AS dhi_clear_sky, CAST(NULL AS DOUBLE) AS dhi_cloudy_sky
  FROM t)
SELECT * FROM model WHERE ghi_cloudy_sky IS NOT NULL OR dni_clear_sky IS NOT NULL
UNION ALL
SELECT * FROM station WHERE ghi_cloudy_sky IS NOT NULL"""


def _pool_value(key: str) -> str:
    return f"json_extract(list_filter(coalesce(json_extract(j, '$.home_screen[*]'), []), lambda x: json_extract(x, '$.{key}') IS NOT NULL)[-1], '$.{key}')"


def _pool_temp(key: str) -> str:
    raw = f"TRY_CAST(trim(json_extract_string({_pool_value(key)}, '$')) AS INTEGER)"
    return f"CASE WHEN {raw} > -50 THEN {raw} END"


def _pool_switch(key: str) -> str:
    v = _pool_value(key)
    s = f"json_extract_string({v}, '$')"
    return (f"coalesce((json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({s} AS DOUBLE) = 1)"
            f" OR (json_type({v}) = 'VARCHAR' AND {s} = '1') OR (json_type({v}) = 'BOOLEAN' AND {s} = 'true'), false)")


INGEST_POOL_SQL = _accepted_sql("iaqualink", "home") + f"""
SELECT * FROM (
SELECT payload_id, location_id, device_id AS serial_number, timezone('UTC', fetched_at) AS "timestamp",
       {_pool_temp('pool_temp')} AS pool_temp, {_pool_temp('spa_temp')} AS spa_temp, {_pool_temp('air_temp')} AS air_temp,
       {_pool_temp('pool_set_point')} AS pool_set_point, {_pool_temp('spa_set_point')} AS spa_set_point,
       {_pool_switch('pool_pump')} AS pool_pump, {_pool_switch('spa_pump')} AS spa_pump,
       {_pool_switch('pool_heater')} AS pool_heater, {_pool_switch('spa_heater')} AS spa_heater
FROM a)
WHERE pool_temp IS NOT NULL OR spa_temp IS NOT NULL OR air_temp IS NOT NULL OR pool_set_point IS NOT NULL OR spa_set_point IS NOT NULL"""


def _wnow_sql(path: str) -> str:
    total = f"list_sum(list_transform(json_extract(j, '{path}[*]'), lambda x: coalesce(TRY_CAST(json_extract_string(x, '$.wNow') AS DOUBLE), 0.0)))"
    return (f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN nullif({total}, 0.0)"
            f" WHEN json_type(j, '{path}') = 'OBJECT' THEN TRY_CAST(json_extract_string(j, '{path}.wNow') AS DOUBLE) END")


def _last_wh_sql(path: str, field: str) -> str:
    t = f"json_extract(j, '{path}')"
    intervals = (
        f"CASE WHEN json_type({t}) = 'OBJECT' THEN CASE WHEN coalesce(json_array_length({t}, '$.intervals'), 0) > 0"
        f" THEN json_extract({t}, '$.intervals[*]')"
        f" ELSE flatten(list_transform(coalesce(json_extract({t}, '$.items[*]'), []), lambda i: coalesce(json_extract(i, '$.intervals[*]'), []))) END"
        f" WHEN json_type({t}) = 'ARRAY' THEN json_extract({t}, '$[*]') END"
    )
    flat = (f"flatten(list_transform(coalesce({intervals}, []), lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_extract(x, '$[*]')"
            f" WHEN json_type(x) = 'OBJECT' THEN [x] ELSE [] END))")
    last = f"({flat})[-1]"

    def num(k: str) -> str:
        return f"nullif(TRY_CAST(json_extract_string({last}, '$.{k}') AS DOUBLE), 0.0)"

    return f"CASE WHEN json_type({last}) = 'OBJECT' THEN coalesce({num(field)}, {num('wh_del')}, {num('whDel')}, {num('energy')}) END"


INGEST_SOLAR_CLOUD_SQL = _accepted_sql("enphase", "summary") + f"""
SELECT * FROM (
SELECT payload_id, location_id, timezone('UTC', fetched_at) AS "timestamp", 'enphase' AS source,
       coalesce({_wnow_sql('$.production')},
                TRY_CAST(json_extract_string(j, CASE WHEN json_exists(j, '$.current_power') THEN '$.current_power' ELSE '$.power_production' END) AS DOUBLE)) AS power_produced,
       {_wnow_sql('$.consumption')} AS power_consumed,
       {_last_wh_sql('$.energy_import_telemetry', 'wh_imported')} / 1000.0 AS energy_imported_kwh,
       {_last_wh_sql('$.energy_export_telemetry', 'wh_exported')} / 1000.0 AS energy_exported_kwh
FROM a)
WHERE power_produced IS NOT NULL OR power_consumed IS NOT NULL OR energy_imported_kwh IS NOT NULL OR energy_exported_kwh IS NOT NULL"""


def _first(items: str, cond: str, value: str) -> str:
    """First non-null ``value`` over ``items`` (in order) whose ``cond`` holds; ``x`` is the item."""
    return f"list_filter(list_transform(coalesce({items}, []), lambda x: CASE WHEN {cond} THEN {value} END), lambda v: v IS NOT NULL)[1]"


def _num_at(path: str) -> str:
    return f"TRY_CAST(json_extract_string(x, '{path}') AS DOUBLE)"


def _as_list_sql(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'ARRAY' THEN json_extract(j, '{path}[*]')"
            f" WHEN json_type(j, '{path}') = 'OBJECT' THEN [json_extract(j, '{path}')] END")


_PROD = "json_extract(j, '$.production_json.production[*]')"
_TYPE = "json_extract_string(x, '$.type')"
_FIRST_POWER_INDEX = (
    f"list_filter(list_transform(coalesce({_PROD}, []), lambda x, i: CASE WHEN json_type(x) = 'OBJECT' AND {_TYPE} IN ('eim', 'inverters')"
    f" AND {_num_at('$.wNow')} IS NOT NULL THEN i END), lambda v: v IS NOT NULL)[1]"
)


def _production_field(endpoint_key: str, item_key: str) -> str:
    eligible = (f"json_type(x) = 'OBJECT' AND ({_TYPE} = 'eim' OR ({_TYPE} = 'inverters' AND NOT has_watts"
                f" AND i <= coalesce({_FIRST_POWER_INDEX}, 1000000)))")
    first = (f"list_filter(list_transform(coalesce({_PROD}, []), lambda x, i: CASE WHEN {eligible} THEN {_num_at('$.' + item_key)} END),"
             f" lambda v: v IS NOT NULL)[1]")
    return f"coalesce(CASE WHEN has_watts THEN TRY_CAST(json_extract_string(j, '$.production.{endpoint_key}') AS DOUBLE) END, {first})"


_TOTAL_REPORT = ("json_type(x) = 'OBJECT' AND (coalesce(json_extract_string(x, '$.reportType'), '') = 'total-consumption'"
                 " OR (coalesce(json_extract_string(x, '$.reportType'), '') = '' AND json_type(x, '$.cumulative') = 'OBJECT'"
                 " AND len(json_keys(x, '$.cumulative')) > 0))")
_TWO_LINES = "coalesce(json_array_length(x, '$.lines'), 0) >= 2"
_CONS = "json_extract(j, '$.production_json.consumption[*]')"
_CONS_KIND = "json_type(x) = 'OBJECT' AND json_extract_string(x, '$.measurementType')"
_OK_TODAY = (f"CASE WHEN {_num_at('$.whLifetime')} IS NOT NULL THEN CASE WHEN {_num_at('$.whToday')} <> {_num_at('$.whLifetime')}"
             f" AND {_num_at('$.whToday')} <= 200000 THEN {_num_at('$.whToday')} END"
             f" ELSE CASE WHEN {_num_at('$.whToday')} <= 200000 THEN {_num_at('$.whToday')} END END")
_CHANNELS = f"flatten(list_transform(coalesce({_as_list_sql('$.grid_reading')}, []), lambda r: coalesce(json_extract(r, '$.channels[*]'), [])))"

INGEST_SOLAR_GATEWAY_SQL = _accepted_sql("enphase_local", "current") + f""",
w AS (SELECT *, coalesce(json_type(j, '$.production') = 'OBJECT' AND json_extract(j, '$.production.wattsNow') IS NOT NULL, false) AS has_watts FROM a),
v AS (
  SELECT payload_id, location_id, device_id AS gateway_serial, timezone('UTC', fetched_at) AS "timestamp",
         {_production_field('wattsNow', 'wNow')} AS power_produced,
         coalesce({_first(_CONS, _CONS_KIND + " = 'total-consumption'", _num_at('$.wNow'))},
                  {_first(_as_list_sql('$.consumption_report'), _TOTAL_REPORT, "CASE WHEN json_type(x, '$.cumulative') = 'OBJECT' THEN " + _num_at('$.cumulative.currW') + " END")}) AS power_consumed,
         coalesce({_first(_CONS, _CONS_KIND + " = 'net-consumption'", _num_at('$.wNow'))},
                  {_first(_as_list_sql('$.consumption_report'), "json_type(x) = 'OBJECT' AND json_extract_string(x, '$.reportType') = 'net-consumption'", "CASE WHEN json_type(x, '$.cumulative') = 'OBJECT' THEN " + _num_at('$.cumulative.currW') + " END")}) AS net,
         coalesce({_first(_as_list_sql('$.consumption_report'), _TOTAL_REPORT + " AND " + _TWO_LINES, "TRY_CAST(json_extract_string(x, '$.lines[0].rmsVoltage') AS DOUBLE)")},
                  {_first(_CHANNELS, "json_type(x) = 'OBJECT' AND json_extract_string(x, '$.phase') = 'L1'", _num_at('$.voltage'))}) AS grid_voltage_l1,
         coalesce({_first(_as_list_sql('$.consumption_report'), _TOTAL_REPORT + " AND " + _TWO_LINES, "TRY_CAST(json_extract_string(x, '$.lines[1].rmsVoltage') AS DOUBLE)")},
                  {_first(_CHANNELS, "json_type(x) = 'OBJECT' AND json_extract_string(x, '$.phase') = 'L2'", _num_at('$.voltage'))}) AS grid_voltage_l2,
         coalesce({_first(_as_list_sql('$.consumption_report'), _TOTAL_REPORT, "CASE WHEN json_type(x, '$.cumulative') = 'OBJECT' THEN " + _num_at('$.cumulative.freqHz') + " END")},
                  {_first(_CHANNELS, "json_type(x) = 'OBJECT'", _num_at('$.freq'))}) AS grid_frequency,
         {_production_field('wattHoursToday', 'whToday')} AS energy_produced_today_wh,
         {_first(_CONS, _CONS_KIND + " = 'total-consumption'", _OK_TODAY)} AS energy_consumed_today_wh,
         {_production_field('wattHoursLifetime', 'whLifetime')} AS energy_lifetime_wh
  FROM w)
SELECT payload_id, location_id, gateway_serial, "timestamp", power_produced, power_consumed,
       coalesce(net, power_consumed - power_produced) AS power_net, grid_voltage_l1, grid_voltage_l2, grid_frequency,
       energy_produced_today_wh, energy_consumed_today_wh, energy_lifetime_wh
FROM v"""
