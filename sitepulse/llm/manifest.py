"""A manifest of a dataset as a tree of SHA-256 digests, which shows whether single rows are as they were.

Each row is a leaf.  The leaves of a group, in order, are hashed by threes
until one digest is left, and the digests of the groups likewise give the
root.  A parent keeps its hash state before each child; to try another
version of a child, that state is copied and continued with the new digest
and the siblings to its right, and nothing to the left is hashed again.

The trees are built in blocks of 3^6 neighbours, each a task's work of
bounded size, also in a group that holds most rows: the digests of the blocks
are the nodes of the next, much smaller table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.common import prepared, stored

FAN_OUT, BLOCK_LEVELS = 3, 6
BLOCK = FAN_OUT**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree string, pos bigint, n bigint, digest string"
_PATHS = "tree string, pos bigint, root string, before array<string>, after array<string>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Levels:
    """The part of a tree above up to ``BLOCK`` neighbouring nodes.

    ``n`` is the number of nodes of the whole tree on the lowest level.
    ``states`` holds, for each node, its parent's hash state before it.
    """

    def __init__(self, digests: list[bytes], n: int):
        self.nodes, self.states = [digests], []
        while n > 1 and len(self.states) < BLOCK_LEVELS:
            digests, states, parents = self.nodes[-1], [], []
            for begin in range(0, len(digests), FAN_OUT):
                state = hashlib.sha256()
                for child in digests[begin : begin + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.nodes.append(parents)
            self.states.append(states)
            n = -(-n // FAN_OUT)

    @property
    def top(self) -> bytes:
        return self.nodes[-1][0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """Per level, the digests before and after the node on the way up from ``place``."""
        found = []
        for nodes in self.nodes[:-1]:
            begin = place - place % FAN_OUT
            found.append((b"".join(nodes[begin:place]), b"".join(nodes[place + 1 : begin + FAN_OUT])))
            place //= FAN_OUT
        return found

    def fold(self, place: int, digest: bytes) -> bytes:
        """The top if the node at ``place`` were ``digest``."""
        for nodes, states in zip(self.nodes, self.states):
            digest = resumed(states[place], digest, b"".join(nodes[place + 1 : place - place % FAN_OUT + FAN_OUT]))
            place //= FAN_OUT
        return digest


def resumed(state, digest: bytes, after: bytes) -> bytes:
    """The parent's digest, from its state before the child, the child and what follows."""
    state = state.copy()
    state.update(digest + after)
    return state.hexdigest().encode()


def _levels(nodes: pa.Table) -> tuple[pa.Table, Levels]:
    nodes = nodes.sort_by("pos")
    return nodes, Levels([d.encode() for d in nodes["digest"].to_pylist()], nodes["n"][0].as_py())


def _block_top(nodes: pa.Table) -> pa.Table:
    _, levels = _levels(nodes)
    first = nodes.slice(0, 1)
    return pa.table({"tree": first["tree"], "pos": [first["pos"][0].as_py() // BLOCK], "n": [-(-first["n"][0].as_py() // BLOCK)],
                     "digest": [levels.top.decode()]})


def _block_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, levels = _levels(nodes)
    up = above.to_pylist()[0]
    ways = [levels.siblings(place) for place in range(len(nodes))]
    texts = pa.list_(pa.string())
    return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "root": [up["root"]] * len(nodes),
                     "before": pa.array([[b.decode() for b, _ in way] + up["before"] for way in ways], texts),
                     "after": pa.array([[a.decode() for _, a in way] + up["after"] for way in ways], texts)})


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"pos div {BLOCK}"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The digest of each block, as the nodes of the level table above."""
    return stored(_by_block(nodes).applyInArrow(_block_top, _NODES))


def paths(nodes: DataFrame) -> DataFrame:
    """For each node its tree's root, and per level up to it the digests before and after the node's own ancestor."""
    if (nodes.agg(F.max("n")).first()[0] or 1) == 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "pos", F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    above = paths(_parents(nodes))
    return _by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInArrow(_block_paths, _PATHS)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 within their ``tree`` by ``order``, and ``n``, the size of the tree.

    Rows are sorted over all tasks by ranges, and the ranges' sizes added up,
    so a tree of any size is numbered without being gathered.  Rows equal in
    ``order`` are told apart by where they were read.
    """
    placed = rows.withColumn("read", F.monotonically_increasing_id())
    by = ["tree", *order, "read"]
    placed = stored(placed.repartitionByRange(*by).sortWithinPartitions(*by).drop("read").withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    parts = parts.selectExpr("tree", "part", "first", "sum(size) OVER (PARTITION BY tree) AS n",
                             "sum(size) OVER (PARTITION BY tree ORDER BY part) - size AS earlier")
    return placed.join(parts, ["tree", "part"]).withColumn("pos", F.expr("at - first + earlier")).drop("part", "at", "first", "earlier")


def _checked(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Each row's proof, and the root that follows from the row as it was received."""
    leaves, levels = _levels(leaves)
    up = above.to_pylist()[0]
    further = [(before.encode(), after.encode()) for before, after in zip(up["before"], up["after"])]
    states = [hashlib.sha256(before) for before, _ in further]
    rest = b"".join(before + after for before, after in further)
    proofs, roots = [], []
    for place, digest in enumerate(leaves["received"].to_pylist()):
        proofs.append(hashlib.sha256(b"".join(b + a for b, a in levels.siblings(place)) + rest).hexdigest())
        digest = levels.fold(place, digest.encode())
        for state, (_, after) in zip(states, further):
            digest = resumed(state, digest, after)
        roots.append(digest.decode())
    n = len(leaves)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [up["subroot"]] * n, "root": [up["root"]] * n,
                     "proof_sha256": proofs, "folded_root": roots, "verified": [r == up["root"] for r in roots]})


def verified_rows(documents: DataFrame, received: Mapping[str, Column] | None = None, id_col: str = "doc_id", group_col: str = "source",
                  fields: Sequence[str] = FIELDS) -> DataFrame:
    """The manifest of ``documents``, and whether each row still fits it as it was received.

    ``received`` gives the fields that may have changed on the way, as
    columns; without it, every row is checked against itself.  Returns doc_id,
    leaf (the row's digest), subroot (its group's), root, proof_sha256 (digest
    of all siblings from the leaf up to the root), folded_root (the root that
    follows from the received row and those siblings) and verified.

    Rows are ordered by id, nulls first, and by digest where ids are equal;
    a row given twice is two leaves.  Groups are ordered by name, the null
    group first.  Other columns are not read.  No rows give no rows.
    """
    now = {name: F.col(name) for name in fields} | dict(received or {})
    leaves = prepared(documents).select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"), F.col(id_col).alias("doc_id"),
        row_digest([F.col(name) for name in fields]).alias("digest"), row_digest([now[name] for name in fields]).alias("received"))
    leaves = numbered(leaves, ["doc_id", "digest"])
    blocks = paths(_parents(leaves.select("tree", "pos", "n", "digest")))
    groups = blocks.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    groups = numbered(groups, ["name"])
    top = groups.join(paths(groups.select("tree", "pos", "n", "digest")), ["tree", "pos"])
    top = top.select(F.col("name").alias("tree"), "root", F.col("before").alias("b"), F.col("after").alias("a"))
    above = blocks.withColumnRenamed("root", "subroot").join(top, "tree").select(
        "tree", "pos", "subroot", "root", F.concat("before", "b").alias("before"), F.concat("after", "a").alias("after"))
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return _by_block(leaves).cogroup(above.groupBy("tree", "pos")).applyInArrow(
        _checked, f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
