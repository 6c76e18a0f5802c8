"""Plan shape: filters reach the scan, dimensions are broadcast, no Python in batch plans."""

import contextlib
import io

from sitepulse.plans import circuit, power, water
from sitepulse.scope import Scope, utc


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_range_is_pushed_to_the_scan(spark, data_root):
    df = power.power_production(spark, data_root, Scope(start=utc(2026, 3, 1), end=utc(2026, 3, 2)))
    text = plan_text(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(timestamp" in text


def test_site_dimension_is_broadcast(spark, data_root):
    assert "BroadcastHashJoin" in plan_text(power.power_consumption(spark, data_root))


def test_latest_snapshot_uses_group_limit(spark, data_root):
    assert "WindowGroupLimit" in plan_text(circuit.circuit_table(spark, data_root))


def test_batch_plans_run_no_python(spark, data_root):
    for df in (power.energy_overview(spark, data_root), water.water_stats(spark, data_root), circuit.top_energy_consumers(spark, data_root)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_time_range_prunes_date_partitions(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from sitepulse.sources.tables import read_table

    root = str(tmp_path)
    read_table(spark, data_root, "locations").write.parquet(f"{root}/locations.parquet")
    readings = read_table(spark, data_root, "power_readings").withColumn("date", F.to_date("timestamp"))
    readings.write.partitionBy("date").parquet(f"{root}/power_readings.parquet")
    scope = Scope(start=utc(2026, 3, 1), end=utc(2026, 3, 2))
    text = plan_text(power.power_production(spark, root, scope))
    assert "PartitionFilters: [isnotnull(date" in text and "2026-03-01" in text
    full = power.power_production(spark, data_root, scope)
    assert sorted(map(tuple, power.power_production(spark, root, scope).collect())) == sorted(map(tuple, full.collect()))
