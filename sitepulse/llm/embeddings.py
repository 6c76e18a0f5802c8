"""Links between embeddings of nearly the same direction, by sorted projection passes.

In each pass every vector gets a code: the sides of several random hyperplanes
on which it lies, one bit after the other.  Vectors are put in the order of
their codes, so that close ones tend to be neighbours, and the order is cut
into windows of bounded size.  All vectors of a window are compared, and the
pairs found in different passes are united.

Windows are cut between codes only: vectors with the same code always meet.
Where one code fills more than a window, its vectors are dealt into several
blocks, and each block meets each.  Close vectors often share a code, however
the others lie, so the number of passes follows from the share of links that
may be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitepulse.llm.common import prepared, stored
from sitepulse.llm.components import connected_components

MIN_COSINE = 0.95
BLOCK = 2048
MAX_MISSED = 1e-5
_ROUGH = 1e-4  # more than single precision can err


def passes_needed(vectors: int, min_cosine: float, block: int, max_missed: float) -> tuple[int, int]:
    """(signs of a code, passes), so that a pair at the threshold never shares a code with at most this probability.

    Codes of evenly spread vectors would be shared by at most half a block;
    vectors that fit into one block need no codes.
    """
    signs = math.ceil(math.log2(vectors / block) + 1) if vectors > block else 0
    together = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(max_missed) / math.log1p(-together))) if together < 1 else 1


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def unit_vector(vectors: pa.Array) -> pa.Array:
    """Each vector scaled to length 1, or null where it has no direction."""
    out = []
    for vector in vectors:
        unit = None
        if vector.is_valid and len(vector.values) and not vector.values.null_count:
            values = vector.values.to_numpy()
            largest = np.abs(values).max()
            if 0 < largest < np.inf:
                unit = values / largest
                unit /= np.sqrt(unit @ unit)
        out.append(unit)
    return pa.array(out, pa.list_(pa.float64()))


def _codes(signs: int, passes: int):
    """Unit vectors to their codes, one a pass."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def codes(units: pa.Array) -> pa.Array:
        widths, out = np.diff(units.offsets.to_numpy()), np.zeros((len(units), passes), np.int64)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            vectors = np.array(units.take(pa.array(at)).flatten()).reshape(-1, width)
            planes = np.random.default_rng(width).standard_normal((width, passes * signs))
            out[at] = (vectors @ planes > 0).reshape(len(at), passes, signs) @ (1 << np.arange(signs, dtype=np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(units) + 1) * passes, pa.int32()), pa.array(out.ravel()))

    return codes


def _windows(places: DataFrame, signs: int, block: int) -> DataFrame:
    """The window of each code of each pass (``pass``, ``code``), and how many blocks its vectors are dealt into.

    A code with more than ``block`` vectors has a window of its own.  Of those
    vectors, the largest group that also shared its code in the first pass was
    compared there (``met``), so its blocks only meet the others.
    """
    before = F.when(F.col("pass") > 0, F.col("first_code"))
    codes = places.groupBy("pass", "code", before.alias("before")).count().groupBy("pass", "code").agg(
        F.sum("count").alias("n"), F.max_by("before", "count").alias("met"), F.max("count").alias("most"))
    # The vectors before a code are those before its leading half, and those between: no window function sees more than the root of all codes.
    codes = codes.withColumn("lead", F.shiftright("code", signs // 2))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    leads = codes.groupBy("pass", "lead").agg(F.sum("n").alias("n")).select(
        "pass", "lead", F.coalesce(F.sum("n").over(earlier("pass").orderBy("lead")), F.lit(0)).alias("before_lead"))
    codes = codes.withColumn("within", F.coalesce(F.sum("n").over(earlier("pass", "lead").orderBy("code")), F.lit(0))).join(leads, ["pass", "lead"])
    crowded, n_met = F.col("n") > block, F.when(F.col("met").isNull(), 0).otherwise(F.col("most"))
    return codes.select(
        "pass", "code", "met",
        F.when(crowded, -1 - F.col("code")).otherwise(F.floor((F.col("before_lead") + F.col("within")) / block)).alias("window"),
        F.when(crowded, F.ceil(n_met / block)).otherwise(0).alias("met_blocks"),
        F.when(crowded, F.ceil((F.col("n") - n_met) / block)).otherwise(1).alias("other_blocks"))


def _paired_blocks(coded: DataFrame, signs: int, block: int) -> DataFrame:
    """Every vector once for each pass and pair of blocks (``low``, ``high``) of its window that it is compared in; ``own`` is its block."""
    places = coded.select("id", F.col("codes")[0].alias("first_code"), F.posexplode("codes").alias("pass", "code"))
    place, has_met = F.xxhash64("id"), (F.col("other_blocks") + F.col("met_blocks") > 1) & F.col("first_code").eqNullSafe(F.col("met"))
    own = F.when(has_met, F.pmod(place, F.greatest("met_blocks", F.lit(1)))).otherwise(
        F.col("met_blocks") + F.pmod(place, F.greatest("other_blocks", F.lit(1))))
    # Vectors stay out of the shuffles that find their windows.
    windows = places.join(_windows(places, signs, block), ["pass", "code"]).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pass", "window", own.alias("own"), F.when(has_met, F.col("met_blocks")).otherwise(0).alias("first"),
                                             (F.col("met_blocks") + F.col("other_blocks")).alias("blocks")))).alias("places"))
    return coded.join(windows, "id").select("id", "size", "unit", F.col("places.window").alias("windows"), F.explode("places").alias("at")).select(
        "id", "size", "unit", "windows", "at.pass", "at.window", "at.own",
        F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("at.blocks") - 1), lambda x: x >= F.col("at.first"))).alias("partner")).select(
        "id", "size", "unit", "windows", "pass", "window", "own", F.least("own", "partner").alias("low"), F.greatest("own", "partner").alias("high"))


def _cosines(units: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The products of many pairs of unit vectors, some at a time."""
    parts = [np.einsum("ij,ij->i", units[a[i : i + 8192]], units[b[i : i + 8192]]) for i in range(0, len(a), 8192)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of every vector's group, once each ``a`` is linked to its ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] < root).any():
            root = root[root]


def _compare(min_cosine: float):
    """A pair of blocks to links: counts by vector, and pairs that connect the groups within the two.

    A pair that shared a window in an earlier pass was counted there.
    """

    def links_of_width(ids: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, units: np.ndarray, lower: int, same: bool) -> pa.Table:
        """Compares the first ``lower`` vectors with the others, or all of them with each other."""
        rough = units.astype(np.float32)
        links, root, step = np.zeros(len(ids), np.int64), np.arange(len(ids)), 256
        for begin in range(0, lower, step):
            end, first = min(begin + step, lower), begin if same else lower
            # Single precision rules out all but the pairs near or over the threshold; double precision decides.
            a, b = np.nonzero(rough[begin:end] @ rough[first:].T >= min_cosine - _ROUGH)
            a, b = a + begin, b + first
            a, b = a[b > a], b[b > a]
            for windows in earlier:
                new = windows[a] != windows[b]
                a, b = a[new], b[new]
            close = _cosines(units, a, b) >= min_cosine
            a, b = a[close], b[close]
            root = _unite(root, a, b)
            links += np.bincount(a, sizes[b], len(ids)).astype(np.int64) + np.bincount(b, sizes[a], len(ids)).astype(np.int64)
        out = np.flatnonzero(links)
        return pa.table({"id": ids[out], "other": ids[root[out]], "links": links[out]})

    def group(table: pa.Table) -> pa.Table:
        number, low, high = (table.column(c)[0].as_py() for c in ("pass", "low", "high"))
        own, vectors = table.column("own").to_numpy(), table.column("unit").combine_chunks()
        ids, sizes = table.column("id").to_numpy(), table.column("size").to_numpy()
        earlier = np.array(table.column("windows").combine_chunks().flatten()).reshape(len(table), -1)[:, :number].T
        widths, out = np.diff(vectors.offsets.to_numpy()), []
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            at = at[np.argsort(own[at], kind="stable")]
            units = np.array(vectors.take(pa.array(at)).flatten()).reshape(-1, width)
            out.append(links_of_width(ids[at], sizes[at], earlier[:, at], units, int(np.count_nonzero(own[at] == low)), low == high))
        return pa.concat_tables(out)

    return group


def link_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE,
                    block: int = BLOCK, max_missed: float = MAX_MISSED) -> DataFrame:
    """(id, n_links, component_id) for every row.

    ``n_links`` is the number of other rows whose cosine is at least
    ``min_cosine``, and ``component_id`` the smallest id reachable over
    links, itself included.  Rows with the same vector are compared once.
    Vectors that are null, empty or zero, or hold null or non-finite
    components, and vectors of different length, link with nothing.
    """
    rows = prepared(vectors).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    units = stored(rows.select("id", unit_vector("v").alias("unit")))
    sound = F.col("unit").isNotNull() & F.col("id").isNotNull()
    sound_rows = units.where(sound)
    distinct = stored(sound_rows.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("size")))
    signs, passes = passes_needed(distinct.count(), min_cosine, block, max_missed)
    blocks = _paired_blocks(stored(distinct.withColumn("codes", _codes(signs, passes)("unit"))), signs, block)
    found = stored(blocks.groupBy("pass", "window", "low", "high").applyInArrow(_compare(min_cosine), "id bigint, other bigint, links bigint"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    linked = sound_rows.join(groups, "unit").select("id", "n_links", "component_id")
    alone = units.where(~sound).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone)


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept."""
    links = link_embeddings(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
