"""The declared columns of every stored table, so that reads need no file footers and empty tables stay readable."""

from __future__ import annotations

# Partition column of tables kept by day (UTC day of the reading).
DATE_PARTITION = "date"

TABLES = {
    "locations": (
        "id bigint, name string, latitude double, longitude double, timezone string, capacity_kw double, created_at timestamp, "
        "updated_at timestamp"
    ),
    "battery_banks": (
        "id bigint, location_id bigint, energy_site_id string, battery_index int, name string, capacity_kwh double, "
        "serial_number string, part_number string, raw_data string, created_at timestamp, updated_at timestamp"
    ),
    "panels": "panel_serial string, panel_name string, location_id bigint, updated_at timestamp",
    "site_docs": "doc_id bigint, kind string, version int, loaded_at timestamp, body string",
    "payloads": (
        "payload_id string, run_id string, site string, integration string, kind string, device_id string, app_index int, "
        "fetched_at timestamp, ok boolean, error string, body string"
    ),
    "site_info_payloads": (
        "payload_id string, run_id string, site string, integration string, kind string, device_id string, app_index int, "
        "fetched_at timestamp, ok boolean, error string, body string"
    ),
    "power_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, power_produced double, power_consumed double, "
        "power_exported double, power_imported double, energy_imported_kwh double, energy_exported_kwh double, raw_data string, "
        "created_at timestamp"
    ),
    "battery_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, battery_bank_id bigint, energy_charged double, "
        "energy_discharged double, power_charging double, power_discharging double, state_of_charge double, raw_data string, "
        "created_at timestamp"
    ),
    "gateway_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, gateway_serial string, power_produced double, "
        "power_consumed double, power_net double, grid_voltage_l1 double, grid_voltage_l2 double, grid_frequency double, "
        "energy_produced_today_wh double, energy_consumed_today_wh double, energy_lifetime_wh double, raw_data string, "
        "created_at timestamp"
    ),
    "panel_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, panel_serial string, instant_grid_power_w double, "
        "feedthrough_power_w double, main_relay_state string, dsm_grid_state string, dsm_state string, current_run_config "
        "string, door_state string, firmware_version string, uptime_seconds int, battery_soe_percent double, eth0_link boolean, "
        "wlan_link boolean, wwan_link boolean, raw_data string, created_at timestamp"
    ),
    "circuit_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, panel_serial string, circuit_id string, "
        "circuit_name string, tabs array<int>, instant_power_w double, import_energy_wh double, export_energy_wh double, "
        "relay_state string, priority string, is_user_controllable boolean, is_sheddable boolean, is_never_backup boolean, "
        "raw_data string, created_at timestamp"
    ),
    "water_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, flow_rate_gpm double, usage_gallons double, "
        "usage_period string, raw_data string, created_at timestamp"
    ),
    "sprinkler_runs": (
        "id bigint, location_id bigint, device_id string, zone_id string, zone_name string, zone_number int, start_time "
        "timestamp, end_time timestamp, duration_seconds int, schedule_type string, source string, raw_data string, created_at "
        "timestamp"
    ),
    "irradiance_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, ghi_clear_sky double, ghi_cloudy_sky double, "
        "dni_clear_sky double, dni_cloudy_sky double, dhi_clear_sky double, dhi_cloudy_sky double, raw_data string, created_at "
        "timestamp"
    ),
    "propane_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, device_id string, tank_level_percent double, "
        "tank_level_gallons double, capacity_gallons double, temperature_f double, battery_status string, battery_warn boolean, "
        "battery_crit boolean, fuel_type string, raw_data string, created_at timestamp"
    ),
    "pool_readings": (
        "id bigint, location_id bigint, timestamp timestamp, source string, serial_number string, pool_temp int, spa_temp int, "
        "air_temp int, pool_set_point int, spa_set_point int, pool_pump boolean, spa_pump boolean, pool_heater boolean, "
        "spa_heater boolean, raw_data string, created_at timestamp"
    ),
    "system_readings": (
        "id bigint, timestamp timestamp, source string, host string, cpu_percent double, memory_percent double, memory_used_mb "
        "double, memory_total_mb double, disk_percent double, disk_used_gb double, disk_total_gb double, raw_data string, "
        "created_at timestamp"
    ),
    "irrigation_events": (
        "id bigint, device_id string, event_id string, location_id bigint, event_time timestamp, sub_type string, schedule_type "
        "string, summary string, payload_id string, fetched_at timestamp, created_at timestamp"
    ),
    "irrigation_zones": "device_id string, payload_id string, fetched_at timestamp, zones array<struct<name: string, number: int>>",
    "fetch_run_summaries": (
        "run_id string, started_at timestamp, completed_at timestamp, status string, total_calls int, failed int, integrations "
        "map<string, struct<calls: int, success: int, failed: int>>, error_message string"
    ),
}
