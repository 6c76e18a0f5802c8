"""Packing of tokenised documents into training sequences of bounded length.

Documents keep their order.  A sequence may end at any document or sentence
boundary, and inside a sentence only if that is longer than a sequence; the cuts of a long row of tokens are chosen together, by dynamic
programming over these boundaries, so that padding plus the penalties for cut
documents is smallest.  The best earlier cut for each boundary comes from a
monotone queue, so time is linear in the number of boundaries.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import Memo, prepared, read_documents

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens of padding that one cut is worth.
SENTENCE_CUT, WORD_CUT = 1, 6
# Tokens whose cuts are chosen together, and the tokens between two places to cut in a sentence longer than a sequence.
_PLAN_TOKENS, _STRETCH = 1 << 20, 32
#: Strings that the tokeniser takes for special tokens wherever they stand, with their ids.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the tokeniser would not cut at each space.
_WIDE_SPACE = re.compile(r"  |\s \s")


class Encoder:
    """Token ids of a byte-level vocabulary, as little-endian unsigned 32-bit numbers.

    Away from wider white space every word begins with its own space, so
    texts are encoded word by word and frequent words are remembered.
    """

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self._coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._words = Memo(self._direct)
        #: Whether a sentence may end with a token.
        self.ends_sentence = np.zeros(max(ranks.values()) + 2, bool)
        self.ends_sentence[[rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def _direct(self, text: str) -> bytes:
        return array("I", self._coding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        for special, number in SPECIAL_TOKENS.items():
            if special in text:
                return number.to_bytes(4, "little").join(map(self.encode, text.split(special)))
        if _WIDE_SPACE.search(text):
            return self._direct(text)
        first, *words = text.split(" ")
        return b"".join([self._direct(first), *map(self._words.__getitem__, map(" ".__add__, words))])


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> Encoder:
    """One encoder for each worker process, kept between its tasks."""
    return Encoder(ranks_file)


def choose_cuts(ends: np.ndarray, penalty: np.ndarray, limit: int, last: bool) -> list[int]:
    """The ends of sequences, out of rising candidates ``ends`` that are at most ``limit`` apart.

    Each sequence costs its padding up to ``limit`` and the penalty of its
    end.  Unless these are the ``last`` tokens, the cuts stop where the
    following sequence begins best, within ``limit`` of the end.
    """
    places, costs = [0, *ends.tolist()], [0.0]
    came_from, queue = [0], deque([(0.0, 0)])  # (cost + place, number) of earlier cuts, rising
    for n, (place, extra) in enumerate(zip(places[1:], penalty.tolist()), 1):
        while places[queue[0][1]] < place - limit:
            queue.popleft()
        value, best = queue[0]
        came_from.append(best)
        costs.append(value + limit - place + extra)
        value = costs[n] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, n))
    at = len(places) - 1 if last else queue[0][1]
    cuts = []
    while at:
        cuts.append(places[at])
        at = came_from[at]
    return cuts[::-1]


class _Packer:
    """Gathers documents in order and gives out finished sequences as rows of pieces."""

    def __init__(self, encoder: Encoder, limit: int, partition: int):
        self.encoder, self.limit, self.next_id = encoder, limit, partition << 33
        self.documents: list[tuple] = []  # (id, ids, start of what is not packed yet)
        self.waiting = 0

    def add(self, doc_id, text: str | None) -> None:
        ids = self.encoder.encode(text or "") + END_OF_DOCUMENT.to_bytes(4, "little")
        self.documents.append((doc_id, ids, 0))
        self.waiting += len(ids) // 4

    def _candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places where a sequence may end, and the penalty of each."""
        tokens = np.frombuffer(b"".join(ids[4 * start :] for _, ids, start in self.documents), np.uint32)
        penalty = np.where(self.encoder.ends_sentence[tokens], SENTENCE_CUT, -1)
        ends = np.cumsum([len(ids) // 4 - start for _, ids, start in self.documents])
        penalty[ends - 1] = 0
        penalty[ends[ends > 1] - 2] = -1  # the end mark stays with its document
        known = np.flatnonzero(penalty >= 0)
        gaps = np.diff(np.r_[-1, known])
        for place, gap in zip(known[gaps > self.limit], gaps[gaps > self.limit]):
            inner = np.arange(place - gap + _STRETCH, place, _STRETCH)
            penalty[inner] = WORD_CUT
        at = np.flatnonzero(penalty >= 0)
        return at + 1, penalty[at]

    def pack(self, last: bool) -> list[tuple]:
        """Rows of the sequences that are finished; all of them if no document follows."""
        if not self.documents:
            return []
        cuts = choose_cuts(*self._candidates(), self.limit, last)
        rows, begin, n = [], 0, 0
        for end in cuts:
            filled = 0
            while begin < end:
                doc_id, ids, start = self.documents[n]
                size = min(len(ids) // 4 - start, end - begin)
                rows.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], len(ids) // 4, self.next_id, filled))
                self.documents[n] = (doc_id, ids, start + size)
                n += start + size == len(ids) // 4
                begin, filled = begin + size, filled + size
            self.next_id += 1
        self.documents, self.waiting = self.documents[n:], self.waiting - begin
        return rows


def pack_documents(documents: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                   limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``limit`` tokens.

    Columns: the id, ``start`` (tokens of its document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence).  Every document
    ends with the id ``END_OF_DOCUMENT``; a null or empty text is only that.
    Repeated rows are packed as often as they are given.
    Each partition is packed by itself in its own order, without a shuffle.
    ``ranks_file`` is the content of a vocabulary of byte-level ranks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks_file)  # a vocabulary, whatever the corpus
    source = prepared(documents).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, id_type = _Packer(_encoder(shared.value), limit, TaskContext.get().partitionId()), None

        def out(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            if pieces:
                types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), text.as_py())
                if packer.waiting >= _PLAN_TOKENS:
                    yield from out(packer.pack(last=False))
        yield from out(packer.pack(last=True))

    return source.mapInArrow(rows, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary of a tokeniser folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences, with a checksum of the token ids of each piece."""
    pieces = pack_documents(read_documents(spark, root), read_ranks())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
