"""Order-dependent continuous jobs: irrigation events and runs, snapshot throttling.

Pairing start/end events and thinning snapshots depend on event order, not
arrival order.  The stateful step (``applyInPandasWithState`` per device-zone
or per panel) buffers input until the watermark passes it, then processes the
settled prefix in event order and emits:

* results (runs, or kept snapshot times),
* an acknowledgement per processed item,
* the key's frontier: the last processed item and the state carried past it.

The reader adds, per key, the results of the items after the frontier (the
tail still buffered when the stream stopped) using the same batch operator
with the carried state, and recomputes from scratch any key that received an
item behind its frontier (which no acknowledgement covers).  The result is
therefore exact for any arrival order while the state holds only the
unsettled window.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sitepulse.operators.latest import newest_row
from sitepulse.operators.throttle import throttle_times
from sitepulse.plans import irrigation
from sitepulse.plans.maintenance import SNAPSHOT_GAP_SECONDS
from sitepulse.sources.payloads import parsed, rejection_reason
from sitepulse.sources.tables import Tables
from sitepulse.sources.sinks import table_exists, write_partitions
from sitepulse.streaming.runner import batch_partitions_sink, fresh_dir, run_until_caught_up, ship_package, start, stream_table

# How long the pairing step holds events before their order counts as settled.
EVENT_WATERMARK = "72 hours"
SNAPSHOT_WATERMARK = "2 hours"


# ---------------------------------------------------------------- irrigation events


def _accepted_stream(payloads: DataFrame, t: Tables, integration: str, kind: str) -> DataFrame:
    """Accepted payloads of known sites, without a cross-batch payload dedupe
    (event dedupe below is keyed on the events themselves)."""
    p = payloads.where((F.col("integration") == integration) & (F.col("kind") == kind))
    p = parsed(p).withColumn("reason", rejection_reason()).where(F.col("reason").isNull()).drop("reason")
    return p.join(t.sites, "site")


def start_dedupe_events(spark: SparkSession, root: str, events_sink: str, zones_sink: str, checkpoint: str,
                        trigger: str = "availableNow", max_files_per_trigger: int | None = None):
    """Land distinct zone events and the controllers' zone lists, per micro-batch.

    A repeated event carries the same event time, so a batch is checked
    against landed events of its own event days only (partition pruning on
    ``event_day``).  Arrival order does not matter and no event is dropped
    for being late; the batch's own earlier attempt is excluded from the
    check, so a replayed batch rewrites the same rows.
    """
    t = Tables(spark, root)
    payloads = stream_table(spark, root, "payloads", max_files_per_trigger)
    keys = ["device_id", "event_id"]

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("integration") == "rachio").persist()
        firsts = None
        try:
            events = irrigation.explode_events(_accepted_stream(batch, t, "rachio", "events"))
            firsts = newest_row(events, keys, [F.col("fetched_at").asc(), F.col("payload_id").asc()]).withColumn(
                "event_day", F.to_date(F.timestamp_millis("__ms"))
            ).persist()
            events = firsts
            if table_exists(spark, events_sink) and events.take(1):
                days = [r["event_day"] for r in events.select("event_day").distinct().collect()]
                landed = spark.read.parquet(events_sink).where(F.col("event_day").isin(days) & (F.col("batch_id") != batch_id))
                events = events.join(landed.select(*keys), keys, "left_anti")
            write_partitions(events.withColumn("batch_id", F.lit(batch_id)), events_sink, ["batch_id"])
            lists = irrigation.zone_lists(_accepted_stream(batch, t, "rachio", "device"))
            write_partitions(lists.withColumn("batch_id", F.lit(batch_id)), zones_sink, ["batch_id"])
        finally:
            batch.unpersist()
            if firsts is not None:
                firsts.unpersist()

    return (start(payloads, land_batch, checkpoint, trigger),)


def landed_events(spark: SparkSession, events_sink: str, zones_sink: str) -> DataFrame:
    """The distinct zone events landed so far, with zones resolved as in the batch job."""
    events = spark.read.parquet(events_sink).drop("batch_id", "event_day")
    first_seen = newest_row(events, ["device_id", "event_id"], [F.col("fetched_at").asc(), F.col("payload_id").asc()])
    zones = irrigation.latest_zones(spark.read.parquet(zones_sink).drop("batch_id"))
    return irrigation.finish_events(irrigation.resolve_zone(first_seen, zones))


def stream_dedupe_irrigation_events(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation events deduplicated as a stream and landed before pairing."""
    base = fresh_dir(spark, "irrigation_events")
    for q in start_dedupe_events(spark, root, f"{base}/events", f"{base}/zones", f"{base}/checkpoint"):
        run_until_caught_up(q)
    return landed_events(spark, f"{base}/events", f"{base}/zones").select(*irrigation.EVENT_COLUMNS)


# ---------------------------------------------------------------- run pairing

PAIR_OUTPUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("zone_number", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("duration_seconds", T.IntegerType()),
        T.StructField("schedule_type", T.StringType()),
        T.StructField("prev_sub_type", T.StringType()),
        T.StructField("prev_ms", T.LongType()),
        T.StructField("prev_schedule", T.StringType()),
    ]
)
PAIR_STATE = T.StructType(
    [
        T.StructField("buffer", T.StringType()),
        T.StructField("prev_sub_type", T.StringType()),
        T.StructField("prev_ms", T.LongType()),
        T.StructField("prev_schedule", T.StringType()),
        T.StructField("frontier_ms", T.LongType()),
        T.StructField("frontier_id", T.StringType()),
    ]
)


def _pair_group(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pair the settled events of one device-zone in event order (see ``pair_runs``)."""
    device_id, zone_number = key
    buf, prev_t, prev_ms, prev_s, f_ms, f_id = state.get if state.exists else ("[]", None, None, None, None, None)
    events = json.loads(buf)
    for pdf in batches:
        events.extend(pdf[["event_id", "ms", "sub_type", "schedule_type", "stated_minutes", "location_id"]].astype(object).where(pdf.notna(), None).to_dict("records"))
    events.sort(key=lambda e: (e["ms"], e["event_id"]))
    wm = state.getCurrentWatermarkMs()
    rows = []
    cut = 0
    for e in events:
        if e["ms"] >= wm:
            break
        cut += 1
        stated = e["stated_minutes"]
        if e["sub_type"] in irrigation.ENDS:
            if prev_t == irrigation.START:
                dur = stated * 60 if stated is not None else int((e["ms"] - prev_ms) / 1000)
                rows.append(("run", e["location_id"], device_id, zone_number, e["event_id"], prev_ms, e["ms"], int(dur), prev_s))
            elif stated:
                rows.append(("run", e["location_id"], device_id, zone_number, e["event_id"], e["ms"] - stated * 60_000, e["ms"], int(stated * 60), irrigation.BACKFILL_SCHEDULE))
        prev_t, prev_ms, prev_s = e["sub_type"], e["ms"], e["schedule_type"]
        f_ms, f_id = e["ms"], e["event_id"]
        rows.append(("ack", e["location_id"], device_id, zone_number, e["event_id"], None, None, None, None))
    rest = events[cut:]
    if cut:
        rows.append(("frontier", None, device_id, zone_number, f_id, None, f_ms, None, None, prev_t, prev_ms, prev_s))
    state.update((json.dumps(rest), prev_t, prev_ms, prev_s, f_ms, f_id))
    if rest:
        state.setTimeoutTimestamp(max(rest[0]["ms"], wm) + 1)
    cols = [f.name for f in PAIR_OUTPUT.fields]
    if rows:
        yield pd.DataFrame([r + (None,) * (len(cols) - len(r)) for r in rows], columns=cols)


def start_pair_runs(spark: SparkSession, events_sink: str, zones_sink: str, runs_sink: str, checkpoint: str,
                    trigger: str = "availableNow"):
    """Pair the landed events as a stream, keeping open starts in state across batches and restarts."""
    ship_package(spark)
    schema = spark.read.parquet(events_sink).schema
    events = spark.readStream.schema(schema).parquet(events_sink).drop("batch_id", "event_day")
    zones = irrigation.latest_zones(spark.read.parquet(zones_sink).drop("batch_id"))
    resolved = irrigation.finish_events(irrigation.resolve_zone(events, zones)).where(
        F.col("sub_type").isin(irrigation.START, *irrigation.ENDS)
    )
    keyed = (
        resolved.withWatermark("event_time", EVENT_WATERMARK)
        .dropDuplicatesWithinWatermark(["device_id", "event_id"])
        .withColumn("ms", F.unix_millis("event_time"))
    )
    pairs = keyed.groupBy("device_id", "zone_number").applyInPandasWithState(
        _pair_group, PAIR_OUTPUT, PAIR_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return start(pairs, batch_partitions_sink(runs_sink), checkpoint, trigger)


def _ms(c: str) -> F.Column:
    return F.timestamp_millis(F.col(c))


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with null-safe equality (a null device is a key of its own)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"__r_{k}" for k in keys])


def paired_runs(spark: SparkSession, events: DataFrame, runs_sink: str, zones: DataFrame) -> DataFrame:
    """Runs emitted by the stream, completed with the unsettled tail of each device-zone."""
    out = spark.read.parquet(runs_sink)
    keys = ["device_id", "zone_number"]
    ev = events.where(F.col("sub_type").isin(irrigation.START, *irrigation.ENDS))
    frontier = newest_row(out.where(F.col("kind") == "frontier"), keys, [F.col("batch_id").desc()]).select(
        *keys, F.col("event_id").alias("f_id"), F.col("end_ms").alias("f_ms"), "prev_sub_type", "prev_ms", "prev_schedule"
    )
    acks = out.where(F.col("kind") == "ack").select(*keys, "event_id").distinct()
    pos = F.struct(F.unix_millis("event_time"), F.col("event_id"))
    behind = _join_keys(ev, frontier, keys, "inner").where(pos <= F.struct(F.col("f_ms"), F.col("f_id")))
    late_keys = _join_keys(behind, acks, [*keys, "event_id"], "left_anti").select(*keys).distinct()

    emitted = _join_keys(out.where(F.col("kind") == "run"), late_keys, keys, "left_anti").select(
        "location_id", *keys, _ms("start_ms").alias("start_time"), _ms("end_ms").alias("end_time"), "duration_seconds", "schedule_type"
    )
    ok = _join_keys(_join_keys(ev, late_keys, keys, "left_anti"), frontier, keys, "left")
    tail = ok.where(F.col("f_ms").isNull() | (pos > F.struct(F.col("f_ms"), F.col("f_id")))).select(*ev.columns, F.lit(False).alias("__carry"))
    sites = ev.select(*keys, "location_id").distinct()
    carry = _join_keys(_join_keys(frontier, late_keys, keys, "left_anti"), sites, keys, "inner").select(
        *keys, "location_id", F.lit("").alias("event_id"), _ms("prev_ms").alias("event_time"),
        F.col("prev_sub_type").alias("sub_type"), F.lit(None).cast("int").alias("stated_minutes"),
        F.col("prev_schedule").alias("schedule_type"), F.lit(True).alias("__carry"),
    )
    tail_runs = irrigation.pair_runs(tail.unionByName(carry, allowMissingColumns=True), carry_col="__carry").drop("end_event_id")
    redo = irrigation.pair_runs(_join_keys(ev, late_keys, keys, "left_semi")).drop("end_event_id")
    runs = emitted.unionByName(tail_runs).unionByName(redo)
    return irrigation.with_zone_names(runs, zones).select(*irrigation.RUN_COLUMNS)


def stream_pair_runs(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation runs paired by a stateful stream over the deduplicated events."""
    base = fresh_dir(spark, "pair_runs")
    for q in start_dedupe_events(spark, root, f"{base}/events", f"{base}/zones", f"{base}/checkpoint/dedupe"):
        run_until_caught_up(q)
    run_until_caught_up(start_pair_runs(spark, f"{base}/events", f"{base}/zones", f"{base}/runs", f"{base}/checkpoint/pairs"))
    zones = irrigation.latest_zones(spark.read.parquet(f"{base}/zones").drop("batch_id"))
    return paired_runs(spark, landed_events(spark, f"{base}/events", f"{base}/zones"), f"{base}/runs", zones)


# ---------------------------------------------------------------- snapshot throttling

THROTTLE_OUTPUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("panel_serial", T.StringType()),
        T.StructField("us", T.LongType()),
        T.StructField("last_kept_us", T.LongType()),
    ]
)
THROTTLE_STATE = T.StructType(
    [T.StructField("buffer", T.StringType()), T.StructField("last_kept_us", T.LongType()), T.StructField("frontier_us", T.LongType())]
)


def _throttle_group(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Greedy minimum-gap thinning of one panel's settled snapshot times."""
    (panel,) = key
    buf, last, frontier = state.get if state.exists else ("[]", None, None)
    times = set(json.loads(buf))
    for pdf in batches:
        times.update(int(x) for x in pdf["us"])
    wm_us = state.getCurrentWatermarkMs() * 1000
    gap = SNAPSHOT_GAP_SECONDS * 1_000_000
    rows = []
    ordered = sorted(times)
    settled = [x for x in ordered if x < wm_us]
    for x in settled:
        if last is None or x >= last + gap:
            last = x
            rows.append(("kept", panel, x, None))
        rows.append(("ack", panel, x, None))
        frontier = x
    rest = [x for x in ordered if x >= wm_us]
    if settled:
        rows.append(("frontier", panel, frontier, last))
    state.update((json.dumps(rest), last, frontier))
    if rest:
        state.setTimeoutTimestamp(max(rest[0] // 1000, state.getCurrentWatermarkMs()) + 1)
    if rows:
        yield pd.DataFrame(rows, columns=[f.name for f in THROTTLE_OUTPUT.fields])


def start_throttle(spark: SparkSession, root: str, sink: str, checkpoint: str, trigger: str = "availableNow",
                   max_files_per_trigger: int | None = None):
    """Thin each panel's snapshots as a stream, holding them until their order is settled."""
    ship_package(spark)
    rows = stream_table(spark, root, "circuit_readings", max_files_per_trigger)
    times = rows.select("panel_serial", "timestamp").withWatermark("timestamp", SNAPSHOT_WATERMARK).withColumn(
        "us", F.unix_micros("timestamp")
    )
    kept = times.groupBy("panel_serial").applyInPandasWithState(
        _throttle_group, THROTTLE_OUTPUT, THROTTLE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return start(kept, batch_partitions_sink(sink), checkpoint, trigger)


def throttled_rows(spark: SparkSession, readings: DataFrame, sink: str) -> DataFrame:
    """Rows of the kept snapshots: stream output plus the completed tail."""
    out = spark.read.parquet(sink)
    gap = SNAPSHOT_GAP_SECONDS * 1_000_000
    snaps = readings.select("panel_serial", F.unix_micros("timestamp").alias("us")).distinct()
    frontier = newest_row(out.where(F.col("kind") == "frontier"), ["panel_serial"], [F.col("batch_id").desc()]).select(
        "panel_serial", F.col("us").alias("f_us"), "last_kept_us"
    )
    acks = out.where(F.col("kind") == "ack").select("panel_serial", "us").distinct()
    late = snaps.join(frontier, "panel_serial").where(F.col("us") <= F.col("f_us")).join(acks, ["panel_serial", "us"], "left_anti")
    late_panels = late.select("panel_serial").distinct()
    emitted = out.where(F.col("kind") == "kept").select("panel_serial", "us").join(late_panels, "panel_serial", "left_anti")
    tail = (
        snaps.join(late_panels, "panel_serial", "left_anti")
        .join(frontier, "panel_serial", "left")
        .where(F.col("f_us").isNull() | (F.col("us") > F.col("f_us")))
        .where(F.col("last_kept_us").isNull() | (F.col("us") >= F.col("last_kept_us") + F.lit(gap)))
    )
    tail_kept = throttle_times(tail.select("panel_serial", F.timestamp_micros("us").alias("timestamp")), ["panel_serial"], "timestamp", SNAPSHOT_GAP_SECONDS)
    redo = throttle_times(
        readings.join(late_panels, "panel_serial", "left_semi").select("panel_serial", "timestamp"), ["panel_serial"], "timestamp", SNAPSHOT_GAP_SECONDS
    )
    kept = emitted.select("panel_serial", F.timestamp_micros("us").alias("timestamp")).unionByName(tail_kept).unionByName(redo)
    return readings.join(kept, ["panel_serial", "timestamp"], "left_semi").select("id", "panel_serial", "timestamp", "circuit_id")


def stream_throttle_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Circuit snapshots thinned to one per 15 minutes per panel, as a stream."""
    base = fresh_dir(spark, "throttle")
    run_until_caught_up(start_throttle(spark, root, f"{base}/kept", f"{base}/checkpoint"))
    return throttled_rows(spark, Tables(spark, root).read("circuit_readings"), f"{base}/kept")
