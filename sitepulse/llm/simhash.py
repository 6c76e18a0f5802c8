"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by meeting in the middle:
each emits every value within half of the allowed distance, so two close
fingerprints share at least one value, and only values are shuffled.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.common import prepared, read_documents, stored, text_bytes
from sitepulse.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at once, so that memory does not grow with a text.
_BLOCK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The SimHash of one text: a bit is set when over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    while block := b"".join(islice(digests, _BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def fingerprint_column(text, words_per_shingle: int = SHINGLE_WORDS):
    """A column with the fingerprint of the text column as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t, words_per_shingle) for t in text_bytes(texts)), pa.int64())

    return of(text)


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints (column ``fp``) at most ``max_bits`` apart.

    All fingerprints that meet at one value are within half the distance of
    it, so there are few of them whatever the data, and any two of them are
    close enough; the pairs link each to the next.  ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of it")
    flips = [sum(1 << i for i in at) for n in range(max_bits // 2 + 1) for at in combinations(range(64), n)]
    masks = F.array(*[F.lit(f - (1 << 64) if f >= 1 << 63 else f) for f in flips])
    met = fingerprints.select("fp", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fp")))).alias("value"))
    before = F.lag("fp").over(Window.partitionBy("value").orderBy("fp"))
    pairs = met.select(F.col("fp").alias("a"), before.alias("b")).where("b is not null").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fp, component_id) for every row: groups of texts whose fingerprints are linked.

    ``component_id`` is the smallest id reachable over links, itself included.
    A null text counts as empty; texts without a word share fingerprint zero
    and are linked like any others.  Repeated rows come back as often as they
    are given; a null id is never the smallest unless its group has no other.
    """
    texts = prepared(documents).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.select("id", fingerprint_column(F.col("text"), words_per_shingle).alias("fp")))
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(firsts.select("fp"), max_bits))
    placed = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    placed = placed.select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("id", "fp", "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_documents(spark, root))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with its columns, and only the row with the smallest id of each near-duplicate group.

    Rows without an id stay.
    """
    first = simhash_groups(documents, id_col, text_col).where("id = component_id").select("id").distinct()
    same = F.col(f"document.`{id_col}`") == F.col("first.id")
    kept = documents.alias("document").join(first.hint("shuffle_hash").alias("first"), same, "left_semi")
    return kept.union(documents.where(F.col(id_col).isNull()))
