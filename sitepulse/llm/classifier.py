"""A quality classifier for documents: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector.  A text's score adds the
weights of its features and the products of all pairs of their vectors; the
pairs are never listed, as twice their sum is the square of the sum less the
sum of the squares.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import prepared, read_documents, text_bytes

WORD_SLOTS, STEPS = 1 << 15, 16
FACTORS = 8
#: The model is fitted on about this many labelled documents, drawn by a hash of their id.
TRAINING_DOCUMENTS = 6_000
EPOCHS, BATCH, LEARNING_RATE, DECAY = 12, 64, 0.05, 1e-5
#: Documents with this score or more are taken for good ones.
MIN_SCORE = 0.3
# One document in FOLDS, with remainder 0, is never learned from.
FOLDS = 5

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _share(part: float, whole: float) -> float:
    """A share as a number of steps."""
    return (STEPS - 1) * part / max(whole, 1)


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


#: Each measures (text, hash of each word, number of different words); whole steps from 0 to STEPS - 1 become features.
STATISTICS: dict[str, Callable[[bytes, np.ndarray, int], float]] = {
    "words": lambda text, words, kinds: np.log2(1 + len(words)),
    "variety": lambda text, words, kinds: _share(kinds, len(words)),
    "new pairs": lambda text, words, kinds: _share(len(np.unique(words[1:] * np.uint32(31) + words[:-1])), len(words) - 1),
    "word length": lambda text, words, kinds: len(text) / max(len(words), 1),
    "marks": lambda text, words, kinds: 4 * np.log2(1 + _count(text, _MARKS) / max(len(words), 1)),
    "capitals": lambda text, words, kinds: _share(_count(text, _CAPITALS), len(text)),
    "digits": lambda text, words, kinds: _share(_count(text, _DIGITS), len(text)),
    "line length": lambda text, words, kinds: np.log2(1 + len(words) / (1 + text.count(b"\n"))),
}
SLOTS = WORD_SLOTS + STEPS * (len(STATISTICS) + 1)


def features(text: bytes, size: int | None) -> np.ndarray:
    """The slots of a text's features, each once: its words, then its statistics, then the stated size."""
    found = text.lower().split()
    words = np.fromiter(map(crc32, found), np.uint32, len(found))
    kinds = np.unique(words)
    measured = [measure(text, words, len(kinds)) for measure in STATISTICS.values()]
    measured.append(0 if size is None else 1 + np.log2(1 + max(size, 0)) / 2)
    steps = np.clip(np.array(measured), 0, STEPS - 1).astype(np.int64) + STEPS * np.arange(len(measured))
    return np.concatenate([np.unique(kinds % WORD_SLOTS).astype(np.int64), WORD_SLOTS + steps]).astype(np.uint32)


def values(slots: np.ndarray) -> np.ndarray:
    """The words of a text weigh as much together as one statistic."""
    words = np.count_nonzero(slots < WORD_SLOTS)
    return np.where(slots < WORD_SLOTS, 1 / np.sqrt(max(words, 1)), 1.0).astype(np.float32)


class FactorisationMachine:
    """``bias``, and for each slot a row of ``table``: its weight, then its vector."""

    def __init__(self, bias: float, table: np.ndarray):
        self.bias, self.table = bias, table

    def score(self, slots: np.ndarray) -> float:
        """The probability of label 1."""
        rows = self.table[slots] * values(slots)[:, None]
        total = rows.sum(axis=0)
        pairs = (total[1:] ** 2).sum() - (rows[:, 1:] ** 2).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + total[0] + pairs / 2, -30, 30))))


def fit(examples: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """Fitted by adaptive gradient steps on small batches.

    If only one label occurs, every text gets a score near it; without
    examples, every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (SLOTS, 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    if not examples:
        return FactorisationMachine(0.0, table * 0)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias, seen = float(np.log(share / (1 - share))), np.full(table.shape, 1e-6, np.float32)
    weights = [values(slots)[:, None] for slots in examples]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(examples)), -(-len(examples) // BATCH)):
            slots, x = np.concatenate([examples[i] for i in batch]), np.concatenate([weights[i] for i in batch])
            sizes = np.array([len(examples[i]) for i in batch])
            begins = np.cumsum(sizes) - sizes
            rows = table[slots] * x
            total = np.add.reduceat(rows, begins)
            pairs = (total[:, 1:] ** 2).sum(axis=1) - np.add.reduceat((rows[:, 1:] ** 2).sum(axis=1), begins)
            error = 1 / (1 + np.exp(-np.clip(bias + total[:, 0] + pairs / 2, -30, 30))) - labels[batch]
            slope = np.repeat(total, sizes, axis=0) - rows  # of the pairs by each vector, over x
            slope[:, 0] = 1
            slope *= x * np.repeat(error, sizes)[:, None].astype(np.float32)
            used, place = np.unique(slots, return_inverse=True)
            gradient = np.zeros((len(used), 1 + FACTORS), np.float32)
            np.add.at(gradient, place, slope)
            gradient = gradient / len(batch) + DECAY * table[used]
            seen[used] += gradient**2
            table[used] -= LEARNING_RATE * gradient / np.sqrt(seen[used])
    return FactorisationMachine(bias, table)


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def _features(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([features(text, size).tobytes() for text, size in zip(text_bytes(texts), sizes.to_pylist())], pa.binary())


def learn(documents: DataFrame, labels: DataFrame, label_col: str = "quality", training_documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """A model of ``label_col`` from about ``training_documents`` labelled documents outside the held-out fold.

    ``documents`` has doc_id, text and n_chars, ``labels`` has doc_id and the
    label, 0 or 1.  Null labels are left out; of several labels of one id the
    greatest counts.  What comes to the driver is bounded: per document at
    most one number for each slot.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    share = min(1.0, training_documents / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = F.arrow_udf(_features, "binary")("text", F.col("n_chars").cast("bigint"))
    rows = prepared(documents).join(F.broadcast(drawn), "doc_id").select("doc_id", found.alias("f"), "label")
    rows = sorted(rows.collect(), key=lambda row: (row["doc_id"], row["f"]))
    return fit([np.frombuffer(row["f"], np.uint32) for row in rows], np.array([row["label"] for row in rows], np.float32))


@lru_cache(maxsize=2)
def _model(shared) -> FactorisationMachine:
    return FactorisationMachine(*shared.value)


def score_column(spark: SparkSession, text: Column, size: Column, model: FactorisationMachine) -> Column:
    """The probability that a text is of good quality; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast((model.bias, model.table))  # bounded by the number of slots

    @F.arrow_udf("double")
    def scored(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        machine = _model(shared)
        return pa.array([machine.score(features(t, n)) for t, n in zip(text_bytes(texts), sizes.to_pylist())], pa.float64())

    return scored(text, size.cast("bigint"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, by a model that is fitted on the labelled ones outside the held-out fold."""
    documents = prepared(read_documents(spark, root).select("doc_id", "text", "n_chars"))
    model = learn(documents, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(spark, F.col("text"), F.col("n_chars"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
