"""Thin a series of snapshot times: keep a time only when at least ``gap`` has
passed since the last *kept* time (not merely the previous one).

That rule is sequential, so a plain ``lag`` cannot express it.  To keep every
group bounded, the times of each key are cut into UTC days:

1. per (key, day), the sorted distinct times (bounded by the poll rate);
2. the first time kept in a day depends only on the last kept time before
   it, which can only select a time inside the first ``gap`` of the day or
   the first one after it - a handful of candidates.  For each candidate the
   greedy pass over the day is run once, giving the day's last kept time;
3. per key, the day summaries (a few numbers per day) are folded in day
   order to pick each day's actual entry candidate;
4. the chosen pass per (key, day) is replayed and joined back to the rows.

No step gathers a key's rows; the fold sees one small struct per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def _greedy(ts: Column, start: Column, gap: int) -> Column:
    """Kept times (and the last kept) of a greedy pass over sorted ``ts`` from ``start``."""
    init = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast("array<bigint>").alias("kept"))

    def step(acc: Column, t: Column) -> Column:
        take = (t >= start) & (acc["last"].isNull() | (t >= acc["last"] + F.lit(gap)))
        return F.when(take, F.struct(t.alias("last"), F.concat(acc["kept"], F.array(t)).alias("kept"))).otherwise(acc)

    return F.aggregate(ts, init, step)


def throttle_times(times: DataFrame, keys: Sequence[str], time: str, gap_seconds: int) -> DataFrame:
    """Kept ``(keys..., time)`` pairs of the greedy minimum-gap rule per key."""
    gap = gap_seconds * MICROS
    k = list(keys)
    days = (
        times.select(*k, F.col(time).alias("__t"))
        .distinct()
        .select(*k, F.to_date("__t").alias("__day"), F.unix_micros("__t").alias("__us"))
        .groupBy(*k, "__day")
        .agg(F.array_sort(F.collect_list("__us")).alias("ts"))
    )
    day_start = F.unix_micros(F.to_timestamp("__day"))
    early = F.filter("ts", lambda t: t < day_start + F.lit(gap))
    after = F.try_element_at(F.filter("ts", lambda t: t >= day_start + F.lit(gap)), F.lit(1))
    cands = F.when(after.isNull(), early).otherwise(F.concat(early, F.array(after)))
    summary = days.withColumn(
        "cands",
        F.transform(cands, lambda c: F.struct(c.alias("c"), _greedy(F.col("ts"), c, gap)["last"].alias("exit"))),
    )

    def fold(acc: Column, d: Column) -> Column:
        pick = F.try_element_at(
            F.filter(d["cands"], lambda x: acc["last"].isNull() | (x["c"] >= acc["last"] + F.lit(gap))), F.lit(1)
        )
        return F.when(
            pick.isNull(), acc
        ).otherwise(
            F.struct(
                pick["exit"].alias("last"),
                F.concat(acc["chosen"], F.array(F.struct(d["__day"].alias("day"), pick["c"].alias("c")))).alias("chosen"),
            )
        )

    init = F.struct(
        F.lit(None).cast("bigint").alias("last"),
        F.array().cast("array<struct<day:date,c:bigint>>").alias("chosen"),
    )
    per_key = summary.groupBy(*k).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__day"), F.col("cands")))).alias("days")
    )
    chosen = per_key.select(*k, F.inline(F.aggregate("days", init, fold)["chosen"])).withColumnRenamed("day", "__day")
    replay = chosen.join(days, [*k, "__day"]).select(
        *k, F.explode(_greedy(F.col("ts"), F.col("c"), gap)["kept"]).alias("__us")
    )
    return replay.select(*k, F.timestamp_micros("__us").alias(time))


def throttle_rows(rows: DataFrame, keys: Sequence[str], time: str, gap_seconds: int) -> DataFrame:
    """Rows whose (keys, time) survives the minimum-gap rule; all rows of a kept snapshot stay."""
    kept = throttle_times(rows.select(*keys, time), keys, time, gap_seconds)
    return rows.join(kept, [*keys, time], "left_semi").select(*rows.columns)
