"""Removal of lines that recur in many documents.

Every line is reduced to a hash.  Hashes are range-partitioned together with
document and position, so even a line found in a third of all documents is
spread over many tasks, and each task streams its sorted share.  Only
positions come back: one compressed bitmap of kept lines for each document
that loses any, which is then applied to the text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.common import WHITE_SPACE, prepared, read_documents, stored, text_bytes

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1

# What is known of a line when its task has seen its own share.
_REPEATED, _OPEN, _SEEN = 0, 1, 2


def _key(line: bytes) -> bytes:
    """A line without the white space around it, in ASCII lower case."""
    return line.strip(WHITE_SPACE).lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def _hashed_lines(min_chars: int):
    """Batches of (id, text) to rows of (h1, h2, id, line): the 128-bit hash of each line's key."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines, digests = [], [], []
            for n, text in enumerate(text_bytes(batch.column(1))):
                keys = [_key(line) for line in text.split(b"\n")]
                at = [i for i, key in enumerate(keys) if _long_enough(key, min_chars)]
                owners.append(np.full(len(at), n, np.int32))
                lines.append(np.array(at, np.int32))
                digests.extend(xxhash.xxh3_128_digest(keys[i]) for i in at)
            if digests:
                hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), batch.column(0).take(pa.array(np.concatenate(owners))),
                     pa.array(np.concatenate(lines))], names=["h1", "h2", "id", "line"])

    return rows


def _stream_runs(min_documents: int):
    """Sorted rows of (h1, h2, id, line) to the same rows with a verdict.

    Rows of one hash follow each other.  At most the rows of
    ``min_documents`` - 1 documents are held back until the hash is known to
    be repeated or ends.  The first and the last hash of a task may go on in
    the next one, so there a short run stays open, and a long one tells that
    it was seen.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # rows of the current hash, while it is short
        proven, first = None, True  # the current hash, once it is known to be repeated; whether it is the task's first

        def out(table: pa.Table, verdict: int) -> Iterator[pa.RecordBatch]:
            yield from table.append_column("verdict", pa.array(np.full(len(table), verdict, np.int8))).combine_chunks().to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            h1, h2 = (table.column(i).to_numpy() for i in (0, 1))
            ids = pc.dictionary_encode(table.column(2).combine_chunks(), null_encoding="encode").indices.to_numpy()
            new = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            starts = np.flatnonzero(new)
            documents = np.add.reduceat(new | np.r_[True, ids[1:] != ids[:-1]], starts, dtype=np.int64)
            keep = documents >= min_documents
            if proven == (h1[0], h2[0]):
                keep[0] = True
            last = (h1[-1], h2[-1])
            repeated = np.repeat(keep, np.diff(np.r_[starts, len(h1)]))
            if repeated.any():
                yield from out(table.filter(pa.array(repeated)), _REPEATED)
            edge = [i for i in {0 if first else -1, len(starts) - 1} if i >= 0 and keep[i] and proven != (h1[starts[i]], h2[starts[i]])]
            if edge:
                yield from out(table.take(pa.array(starts[edge])), _SEEN)
            if first and len(starts) > 1:
                if not keep[0]:
                    yield from out(table.slice(0, starts[1]), _OPEN)
                first = False
            held = None if keep[-1] else table.slice(starts[-1])
            proven = last if keep[-1] else None
        if held is not None:
            yield from out(held, _OPEN)

    return rows


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_documents: int = MIN_DOCUMENTS, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(id, n_dropped, keep) for each document that loses lines.

    ``keep`` is a compressed bitmap over its lines: bit i says whether line i
    stays, in whole bytes; lines after its end stay.  Lines whose key has at least
    ``min_key_chars`` characters and occurs in at least ``min_documents``
    different documents go, in all of them.
    """
    source = prepared(documents).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = source.schema["id"].dataType
    fields = [T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType()), T.StructField("id", kind), T.StructField("line", T.IntegerType())]
    lines = source.mapInArrow(_hashed_lines(min_key_chars), T.StructType(fields))
    dealt = lines.repartitionByRange("h1", "h2", "id", "line").sortWithinPartitions("h1", "h2", "id", "line")
    judged = stored(dealt.mapInArrow(_stream_runs(min_documents), T.StructType([*fields, T.StructField("verdict", T.ByteType())])))
    # Few rows: at most two hashes of each task are unsettled.
    edges = judged.where(F.col("verdict") != _REPEATED).groupBy("h1", "h2").agg(
        F.countDistinct("id").alias("documents"), F.max("verdict").alias("seen"))
    settled = edges.where((F.col("documents") >= min_documents) | (F.col("seen") == _SEEN)).select("h1", "h2")
    late = judged.where(F.col("verdict") == _OPEN).join(settled, ["h1", "h2"], "left_semi")
    dropped = judged.where(F.col("verdict") == _REPEATED).select("id", "line").union(late.select("id", "line"))

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        out = []
        for lost in positions:
            at = np.asarray(lost.values)
            bits = np.ones(at.max() // 8 * 8 + 8, np.uint8)
            bits[at] = 0
            out.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1))
        return pa.array(out, pa.binary())

    by_document = dropped.groupBy("id").agg(F.collect_set("line").alias("at"))
    return by_document.select("id", F.size("at").cast("bigint").alias("n_dropped"), bitmap("at").alias("keep"))


def _kept(text: bytes, keep: bytes | None) -> tuple[int, int, bytes]:
    """The lines of a text, how many of them a bitmap drops, and the text of the others."""
    lines = text.split(b"\n")
    if keep is None:
        return len(lines), 0, text
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    left = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
    return len(lines), len(lines) - len(left), b"\n".join(left)


def kept_text(text: Column, keep: Column) -> Column:
    """The text column without the lines that the bitmap column drops; a null text stays null."""

    @F.arrow_udf("string")
    def apply(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        kept = (_kept(t, b.as_py())[2] if v.is_valid else None for t, b, v in zip(text_bytes(texts), bitmaps, texts))
        return pa.array(kept, pa.binary()).cast(pa.string())

    return apply(text, keep)


def with_bitmaps(documents: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``documents`` with the bitmap of each in column ``keep_lines``, null where nothing is dropped.

    The bitmaps are hashed rather than the texts sorted.
    """
    found = bitmaps.select(F.col("id").alias("bitmap_of"), F.col("keep").alias("keep_lines"))
    return documents.join(found.hint("shuffle_hash"), documents[id_col] == F.col("bitmap_of"), "left").drop("bitmap_of")


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_documents: int = MIN_DOCUMENTS, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``documents`` with its columns and rows, and with repeated lines gone from the text.

    A document may be left with an empty text.  A null text stays null, and a
    row without an id keeps its text.  Rows that share an id count as one
    document, and lose lines at the same positions.
    """
    bitmaps = repeated_lines(documents, id_col, text_col, min_documents, min_key_chars)
    out = with_bitmaps(documents.select(F.col(id_col).alias("id"), F.struct("*").alias("document")), bitmaps, "id")
    columns = {c: F.col("document")[c] for c in documents.columns}
    columns[text_col] = kept_text(columns[text_col], F.col("keep_lines"))
    return out.select(*[column.alias(c) for c, column in columns.items()])


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and lines dropped for every document, with a digest of the text that stays."""
    documents = read_documents(spark, root).select("doc_id", "text")

    @F.arrow_udf("n_lines bigint, n_dropped bigint, kept_sha256 string")
    def report(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        rows = [_kept(text, keep.as_py()) for text, keep in zip(text_bytes(texts), bitmaps)]
        n, dropped, kept = zip(*rows) if rows else ((), (), ())
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                                          names=["n_lines", "n_dropped", "kept_sha256"])

    out = with_bitmaps(documents, repeated_lines(documents))
    return out.select("doc_id", report("text", "keep_lines").alias("r")).select("doc_id", "r.*")

