"""Connected components of a graph given as pairs of ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step over pairs (a, b) with a > b.

    Every node links its neighbours to the smallest id among them and itself:
    its larger neighbours in a large step, itself and its smaller ones in a
    small step.  The smallest neighbour is an aggregate, so a node with very
    many neighbours is reduced before the shuffle, and is split by the
    adaptive join after it.
    """
    if large:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    else:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    lowest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("root"))
    joined = both.join(lowest, "node")
    if large:
        out = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        out = joined.select(F.col("other").alias("a"), F.col("root").alias("b")).union(lowest.select("node", "root"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every id in the pairs (a, b): root is the smallest id reachable.

    ``edges`` holds two columns of the same ordered type.  Null ids and pairs
    of an id with itself are ignored; ids without a pair are not returned.
    Steps repeat until the pairs no longer change, which takes about the
    logarithm of the longest path.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    pairs, before = stored(pairs), None
    while True:
        state = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or state["n"] == 0:
            break
        before = state
        pairs = stored(_star(_star(pairs, large=True), large=False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
