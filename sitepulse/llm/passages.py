"""Removal of long passages that already occurred earlier in the corpus.

A passage is repeated when ``length`` bytes in a row also start earlier.  To
find all of them, suffixes are ordered only through their first ``length``
bytes, most significant digit first, and only groups of two or more go on to
the next digit:

1. Every window of ``length`` bytes contains one *anchor*: its smallest hash
   of ``GRAM`` bytes.  Equal windows have equal anchors, so the anchors, one
   in about 27 positions, stand for all suffixes.  Their grams are the first
   digit.
2. Consecutive windows with the same anchor form a run, and the bytes of a
   whole run are the second digit.  A run that occurred earlier is repeated
   throughout; a run whose gram occurs nowhere else is not repeated at all.
3. Only the windows of the remaining runs, at the edges of repeated passages,
   are compared one by one.

Before each shuffle a batch keeps one row for each key, so a passage that a
third of all documents share sends a few rows to the task that compares it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.common import flat_bytes, prepared, read_documents, text_bytes

LENGTH = 100
GRAM = 48
# Bytes of text whose suffixes are compared at a time, and how many such buckets a task takes one after the other.
BUCKET_BYTES = 2 << 20
BUCKETS_PER_TASK = 32
# Odd 64-bit multipliers that mix keys.
_MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_HIGH = np.uint64(0xFFFFFFFF00000000)
_BLOCK = 1 << 18

_BUCKETS = "bucket bigint, size int, rows binary"
_RUN_ROW = ("<u8", "<u8", "<i8", "<i4", "<i4", "<i1")  # gram, content, id, start, size, kind
_WINDOW_ROW = ("<u8", "<u4", "<i8", "<i4", "<i4")  # hash in two parts, id, start, size
# Kinds of rows: a run to compare, the same where its gram is known to have several runs, a sign of that, covered bytes.
_RUN, _KNOWN, _SIGN, _COVERED = 0, 1, 2, 3


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    step, out = 1, values
    while step * 2 <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - step : width - step + n]) if step < width else out


def _gram_hashes(data: bytes, n: int) -> np.ndarray:
    """A 64-bit hash of the gram at each of the first ``n`` positions."""
    hashes = np.zeros(n, np.uint64)
    for word in range(0, GRAM, 8):
        hashes *= _MIX[0]
        hashes += np.ndarray((n,), "<u8", data, offset=word, strides=(1,))
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX[1]


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram hash, first, size) of each run of windows that lie in one text and share their anchor."""
    width, found = length - GRAM + 1, []
    for begin in range(0, len(data) - length + 1, _BLOCK):
        n = min(_BLOCK, len(data) - length + 1 - begin)
        grams = _gram_hashes(data[begin : begin + n + length - 1].tobytes(), n + width - 1)
        ranked = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_smallest(ranked, width) & ~_HIGH).astype(np.int64)
        text = np.searchsorted(offsets, (begin, begin + n), side="right")
        ends = offsets[text[0] : text[1] + 1]
        inside = np.repeat(ends, np.diff(np.minimum(np.r_[begin, ends], begin + n)))[:n]
        at = np.flatnonzero(np.arange(begin, begin + n) + length <= inside)
        if len(at):
            cuts = np.r_[0, np.flatnonzero((np.diff(anchor[at]) != 0) | (np.diff(at) != 1)) + 1]
            found.append((grams[anchor[at[cuts]]], at[cuts] + begin, np.diff(np.r_[cuts, len(at)])))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _later(keys: list[np.ndarray], ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """In sorted rows, which lie behind the first place of their key.

    A row equal to the first in id and start is the same text given twice, not a repeat.
    """
    if not len(ids):
        return np.zeros(0, bool)
    new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (ids != ids[first]) | (start != start[first])


def _repeats(keys: list[np.ndarray], ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows, in order of id and start, repeat an earlier place, and which are the first of their key."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = [key[order] for key in keys]
    later, first = np.zeros(len(order), bool), np.ones(len(order), bool)
    later[order] = _later(keys, ids[order], start[order])
    first[order[1:]] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return later, first


def _merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order of text and start, whose ends rise too, joined where they touch."""
    if not len(text):
        return text, start, end
    cuts = np.r_[0, np.flatnonzero((text[1:] != text[:-1]) | (start[1:] > end[:-1])) + 1]
    return text[cuts], start[cuts], end[np.r_[cuts[1:], len(text)] - 1]


def _by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch.column(0).to_numpy()
    return batch if (ids[1:] >= ids[:-1]).all() else batch.take(pa.array(np.argsort(ids, kind="stable")))


def _spread(*parts: np.ndarray) -> np.ndarray:
    """Keys that deal rows evenly over tasks."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part, factor in zip(parts, _MIX):
        out = (out ^ part.astype(np.uint64)) * factor
    return (out ^ (out >> np.uint64(29))) * _MIX[2]


def _bucketed(columns: list[np.ndarray], kinds: tuple[str, ...], buckets: int) -> pa.RecordBatch:
    """Rows as one compressed block for each bucket of their first column."""
    pack, bucket = zstandard.ZstdCompressor(level=1).compress, columns[0] % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    columns = [column.astype(kind)[order] for column, kind in zip(columns, kinds)]
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)] if len(order) else np.zeros(1, int)
    blocks = [pack(b"".join(column[a:b].tobytes() for column in columns)) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts[:-1]].astype(np.int64)), pa.array(np.diff(cuts).astype(np.int32)),
                                       pa.array(blocks, pa.binary())], names=["bucket", "size", "rows"])


def _sorted_rows(table: pa.Table, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The rows of one bucket as columns, in the order of their first four."""
    unpack, blocks = zstandard.ZstdDecompressor().decompress, []
    for size, packed in zip(table.column("size").to_pylist(), table.column("rows")):
        data, at, block = unpack(packed.as_py()), 0, []
        for kind in kinds:
            block.append(np.frombuffer(data, kind, size, at))
            at += block[-1].nbytes
        blocks.append(block)
    columns = [np.concatenate(parts) for parts in zip(*blocks)]
    order = np.lexsort(columns[3::-1])
    return [column[order] for column in columns]


def _runs(length: int, buckets: int):
    """Batches of (id, text) to runs, one for each distinct content, and to bytes already known to be repeated."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_id, batches):
            ids = batch.column(0).to_numpy()
            data, offsets = flat_bytes(batch.column(1))
            gram, first, size = window_runs(data, offsets, length)
            if not len(gram):
                continue
            view = memoryview(data)
            spans = zip(first.tolist(), (first + size + length - 1).tolist())
            content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64, len(gram))
            text = np.searchsorted(offsets, first, side="right") - 1
            again, new = _repeats([gram, content], ids[text], first - offsets[text])
            c_text, c_start, c_end = _merged(text[again], first[again], (first + size + length - 1)[again])
            gram, content, text, first, size = (x[new] for x in (gram, content, text, first, size))
            order = np.argsort(gram, kind="stable")
            ordered = gram[order]
            several = np.zeros(len(gram), bool)
            pair = ordered[1:] == ordered[:-1]
            several[order[1:][pair]] = several[order[:-1][pair]] = True
            signs = np.unique(gram[several])
            k1 = np.concatenate([np.where(several, _spread(gram, content), gram), signs, _spread(c_text, c_start)])
            k2 = np.concatenate([content, np.zeros(len(signs) + len(c_text), np.uint64)])
            owner = np.concatenate([ids[text], np.zeros(len(signs), np.int64), ids[c_text]])
            start = np.concatenate([first - offsets[text], np.zeros(len(signs), np.int64), c_start - offsets[c_text]])
            width = np.concatenate([size, np.zeros(len(signs), np.int64), c_end - c_start])
            kind = np.repeat([_RUN, _SIGN, _COVERED], [len(gram), len(signs), len(c_text)])
            kind[: len(gram)][several] = _KNOWN
            yield _bucketed([k1, k2, owner, start, width, kind], _RUN_ROW, buckets)

    return rows


def _compare_runs(length: int):
    """One bucket of runs to bytes that are repeated (``open`` false) and to runs whose windows must be compared."""

    def compare(table: pa.Table) -> pa.Table:
        gram, content, ids, start, size, kind = _sorted_rows(table, _RUN_ROW)
        group = np.cumsum(np.r_[0, gram[1:] != gram[:-1]])
        new = np.r_[True, (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])]
        several = (np.bincount(group, new) > 1) | (np.bincount(group, kind == _KNOWN) > 0)
        run = kind <= _KNOWN
        later = np.zeros(len(gram), bool)
        later[run] = _later([gram[run], content[run]], ids[run], start[run])
        open_ = run & ~later & several[group]
        out = open_ | later | (kind == _COVERED)
        return pa.table({"id": ids[out], "start": start[out], "size": np.where(later, size + length - 1, size)[out].astype(np.int32), "open": open_[out]})

    return compare


def _windows(length: int, buckets: int):
    """Batches of (id, packed text, runs) to single windows and to repeated bytes (``size`` over 0)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in map(_by_id, batches):
            ids, packed, runs = batch.columns
            parts, digests, covered = [], [], []
            for n, (text, found) in enumerate(zip(packed, runs)):
                start, size, open_ = (found.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
                open_ = open_.astype(bool)
                if not open_.all():
                    order = np.argsort(start[~open_], kind="stable")
                    covered.append((np.full(len(order), n), start[~open_][order], np.maximum.accumulate((start + size)[~open_][order])))
                if open_.any():
                    view = memoryview(unpack(text.as_py()))
                    at = np.unique(np.concatenate([np.arange(a, a + s) for a, s in zip(start[open_], size[open_])]))
                    at = at[at + length <= len(view)]
                    parts.append((np.full(len(at), n), at))
                    digests.extend(xxhash.xxh3_128_digest(view[a : a + length]) for a in at.tolist())
            none = np.zeros(0, np.int64)
            text, start = (np.concatenate(x) for x in zip(*parts)) if parts else (none, none)
            hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
            owner = ids.to_numpy()
            again, alone = _repeats([hashes[:, 0]], owner[text], start)
            spans = [_merged(text[again], start[again], start[again] + length)]
            spans += [_merged(*(np.concatenate(x) for x in zip(*covered)))] if covered else []
            c_text, c_start, c_end = (np.concatenate(x) for x in zip(*spans))
            yield _bucketed(
                [np.concatenate([hashes[alone, 0], _spread(c_text, c_start)]),
                 np.concatenate([hashes[alone, 1] & ~_HIGH, np.zeros(len(c_text), np.uint64)]),
                 owner[np.concatenate([text[alone], c_text]).astype(np.int64)],
                 np.concatenate([start[alone], c_start]),
                 np.concatenate([np.zeros(alone.sum(), np.int64), c_end - c_start])], _WINDOW_ROW, buckets)

    return rows


def _compare_windows(length: int):
    """One bucket of windows and spans to repeated bytes."""

    def compare(table: pa.Table) -> pa.Table:
        k1, k2, ids, start, size = _sorted_rows(table, _WINDOW_ROW)
        out = size > 0
        window = ~out
        out[window] = _later([k1[window], k2[window]], ids[window], start[window])
        return pa.table({"id": ids[out], "start": start[out], "size": np.where(size > 0, size, length)[out].astype(np.int32)})

    return compare


@F.arrow_udf(T.BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    """Compressed texts, for shuffles."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array((pack(t) if v.is_valid else None for t, v in zip(text_bytes(texts), texts)), pa.binary())


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, spans) for every document that repeats earlier bytes: all (start, size) covered by repeated windows.

    Spans may overlap and come in no order.  "Earlier" is by id, then by
    position; ``length`` is at least ``GRAM`` + 1.  Rows without an id or a
    text take no part.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    texts = prepared(documents).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # Both follow the size of the corpus, so that neither a bucket nor a task grows with it.
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * partitions, total // BUCKET_BYTES)
    tasks = max(partitions, buckets // BUCKETS_PER_TASK)
    runs = texts.mapInArrow(_runs(length, buckets), _BUCKETS).repartition(tasks, "bucket")
    found = runs.groupBy("bucket").applyInArrow(_compare_runs(length), "id bigint, start int, size int, open boolean")
    wanted = found.groupBy("id").agg(F.collect_list(F.struct("start", "size", "open")).alias("runs"))
    packed = texts.select("id", packed_text("text").alias("packed"))
    joined = packed.join(wanted.hint("shuffle_hash"), "id").select("id", "packed", "runs")
    windows = joined.mapInArrow(_windows(length, buckets), _BUCKETS).repartition(tasks, "bucket")
    spans = windows.groupBy("bucket").applyInArrow(_compare_windows(length), "id bigint, start int, size int")
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def _cut(text: bytes, spans: pa.Scalar) -> tuple[int, int, bytes]:
    """The number of removed bytes and of removed runs of a text, and the bytes that stay."""
    if not spans.is_valid or not len(spans.values):
        return 0, 0, text
    start, size = (spans.values.field(i).to_numpy().astype(np.int64) for i in range(2))
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, np.minimum(start, len(text)), 1)
    np.add.at(change, np.minimum(start + size, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
    return int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _unpacked(packed: pa.Array) -> Iterator[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(p.as_py()) if p.is_valid else b"" for p in packed)


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``documents`` with its columns and rows, without passages that occurred earlier.

    A character that loses some of its bytes goes entirely.  Null texts stay
    null, rows without an id keep their text, and a row given twice does not
    count as a repeat of itself.
    """

    @F.arrow_udf("string")
    def apply(packed: pa.Array, spans: pa.Array) -> pa.Array:
        kept = (_cut(t, s)[2].decode("utf-8", "ignore") if p.is_valid else None for t, s, p in zip(_unpacked(packed), spans, packed))
        return pa.array(kept, pa.string())

    found = repeated_passages(documents, id_col, text_col, length).select(F.col("id").alias("spans_of"), "spans")
    source = documents.select(F.struct(*[F.col(c) for c in documents.columns if c != text_col]).alias("other"),
                              F.col(id_col).cast("bigint").alias("id"), packed_text(text_col).alias("packed"))
    out = source.join(found.hint("shuffle_hash"), source["id"] == F.col("spans_of"), "left").select("other", apply("packed", "spans").alias("kept"))
    return out.select(*[F.col("kept").alias(c) if c == text_col else F.col("other")[c].alias(c) for c in documents.columns])


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and runs of bytes removed from every document, with a digest of the bytes that stay."""

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def report(packed: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [(len(t), *_cut(t, s)) for t, s in zip(_unpacked(packed), spans)]
        n, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        return pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(digests, pa.string())],
                                          names=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    documents = read_documents(spark, root)
    # The same texts as in the search, so that their shuffle is used again.
    source = documents.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text")).where("id is not null").select("id", packed_text("text").alias("packed"))
    out = source.join(repeated_passages(documents).hint("shuffle_hash"), "id", "left")
    return out.select(F.col("id").alias("doc_id"), report("packed", "spans").alias("r")).select("doc_id", "r.*")
