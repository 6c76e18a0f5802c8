"""Piece vocabularies: varied merge segmentations that decode to the same text, and token counts by best score.

No piece holds letters next to other characters, or a space behind another
character, so a text is segmented in runs of either kind with the spaces
before them, and recurring parts are segmented once.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import Memo, prepared, read_documents

DROPOUT, SEED = 0.1, 1
PARTS_AT_ONCE = 30_000
WIDTHS = tuple(2**i for i in range(9))  # parts of similar length are merged together; longer ones each alone
SPACE = "▁"  # how pieces write a space
UNKNOWN_PENALTY = 10.0
_NEVER = 1 << 62  # comes after all merges
_TURNS = 256  # whose hashes are taken at once for a long part
_STEP = np.uint64(0x9E3779B97F4A7C15)  # sets the hashes of consecutive numbers apart
# Superscript digits count as word characters, but stand with punctuation in pieces.
_PART = re.compile(r" *[^\W\d_¹²³]+| *(?:[^\w ]|[\d_¹²³])+| +")


class Pieces:
    """The pieces of a model file, with plain spaces, and their scores."""

    def __init__(self, model_file: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        numbers = range(model.get_piece_size())
        special = {i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.bytes = {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) for i in numbers if model.is_byte(i)}
        self.byte_ids = {value[0]: i for i, value in self.bytes.items()}
        self.ids = {model.id_to_piece(i).replace(SPACE, " "): i for i in numbers if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(_PART.match(piece).end() < len(piece) for piece in self.ids):
            raise ValueError("a piece crosses the parts that texts are segmented in")
        self.texts = {i: piece.encode() for piece, i in self.ids.items()} | self.bytes

    def parts(self, text: str) -> list[str]:
        """A text with the space that models put before it, in parts that no piece crosses."""
        return _PART.findall(" " + text) if text else []

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8")[1:]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Merger:
    """Merges characters into pieces, best score first, and skips some merges.

    The agenda of a part holds all neighbouring symbols that make a piece.
    Each turn takes the best of them, and merges it unless a hash of the seed,
    the document's key, the part's place in the document and the turn says to
    skip it.  So a word may differ each time it occurs, and every run repeats
    the same choices.  Many parts take their turns together: first every
    different part without skips, then each occurrence that skips one of these
    merges.  Characters without a piece become their bytes.
    """

    def __init__(self, pieces: Pieces, dropout: float, seed: int):
        self.pieces, self.dropout = pieces, dropout
        self.seed = _mixed(np.array([seed % 2**64], np.uint64))
        self.none = max(pieces.texts) + 1  # stands for no piece; characters without a piece are numbered after it
        self.characters = np.arange(sys.maxunicode + 1) + self.none + 1
        for piece, i in pieces.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.byte_ids = np.array([pieces.byte_ids.get(value, self.none) for value in range(256)])
        self.order = np.full(self.none + 1, _NEVER)
        self.order[list(pieces.ids.values())] = np.unique([-score for score in pieces.scores.values()], return_inverse=True)[1]
        halves = ((self._symbol(piece[:at]), self._symbol(piece[at:]), i) for piece, i in pieces.ids.items() for at in range(1, len(piece)))
        pairs = sorted(((left << 32) + right, i) for left, right, i in halves if left is not None and right is not None)
        self.pairs, self.made = np.array([*pairs, (np.iinfo(np.int64).max, self.none)]).T.copy()

    def _symbol(self, text: str) -> int | None:
        return int(self.characters[ord(text)]) if len(text) == 1 else self.pieces.ids.get(text)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or ``none``."""
        pairs = (left << 32) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.made[at], self.none)

    def _skipped(self, keys: np.ndarray, turns: int | np.ndarray) -> np.ndarray:
        """Whether the merges of these turns are skipped, by the keys of the parts' occurrences."""
        hashes = _mixed(keys + np.asarray(turns, np.uint64) * _STEP)
        return (hashes >> np.uint64(11)) * 2.0**-53 < self.dropout

    def _together(self, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of parts of similar size, and how many each has."""
        width = int(sizes.max()) + 1  # the last column stays empty, so no merge reaches the next part
        filled = np.arange(width) < sizes[:, None]
        symbol = np.full(filled.shape, self.none)
        symbol[filled] = symbols[_ranges(begins, sizes)]
        symbol = symbol.ravel()
        made = np.full(symbol.size, self.none)
        pairs = np.flatnonzero(filled[:, 1:].ravel())
        pairs += pairs // (width - 1)
        made[pairs] = self._merged(symbol[pairs], symbol[pairs + 1])
        order = self.order[made]
        agenda, places = order.reshape(-1, width), np.arange(symbol.size)
        after, before, rows, turn = places + 1, places - 1, np.arange(len(sizes)), 0
        while len(rows):
            at = rows * width + agenda[rows].argmin(axis=1)
            busy = order[at] < _NEVER
            rows, at = rows[busy], at[busy]
            order[at] = _NEVER
            if keys is not None:
                at = at[~self._skipped(keys[rows], turn)]
            gone, previous = after[at], before[at]
            following = after[gone]
            symbol[at], symbol[gone], order[gone] = made[at], self.none, _NEVER
            after[at], before[following] = following, at
            for left, right in ((at, following), (previous, at)):
                made[left] = self._merged(symbol[left], symbol[right])
                order[left] = self.order[made[left]]
            turn += 1
        kept = symbol != self.none
        return symbol[kept], kept.reshape(-1, width).sum(axis=1)

    def _alone(self, part: str, key: np.ndarray | None) -> list[int]:
        """The pieces of one long part."""
        scores, n = self.pieces.scores, len(part)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # where the symbol at a place ends; the place before it
        agenda = [(-scores[part[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if part[i : i + 2] in scores]
        heapify(agenda)
        turn, skipped = 0, [False] * _TURNS
        while agenda:
            _, first, middle, right = heappop(agenda)
            if ends[first] != middle or ends[middle] != right:
                continue  # one of the two was merged otherwise
            if key is not None and turn % _TURNS == 0:
                skipped = self._skipped(key, np.arange(turn, turn + _TURNS)).tolist()
            turn += 1
            if skipped[(turn - 1) % _TURNS]:
                continue
            ends[first], ends[middle] = right, 0
            if right < n:
                before[right] = first
                if (score := scores.get(part[first : ends[right]])) is not None:
                    heappush(agenda, (-score, first, right, ends[right]))
            if (previous := before[first]) >= 0 and (score := scores.get(part[previous:right])) is not None:
                heappush(agenda, (-score, previous, first, right))
        ids, at = [], 0
        while at < n:
            ids.append(self._symbol(part[at : ends[at]]))
            at = ends[at]
        return ids

    def _segment(self, parts: list[str], chosen: np.ndarray, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of the chosen parts, and where those of each begin and how many they are.  Without keys nothing is skipped."""
        symbols = self.characters[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins, sizes = (np.cumsum(sizes) - sizes)[chosen], sizes[chosen]
        found, counts, order = [], [], []
        for width in WIDTHS:
            rows = np.flatnonzero((sizes <= width) & (sizes > width // 2))
            if len(rows):
                ids, n = self._together(symbols, begins[rows], sizes[rows], None if keys is None else keys[rows])
                found.append(ids), counts.append(n), order.append(rows)
        for row in np.flatnonzero(sizes > WIDTHS[-1]):
            ids = self._alone(parts[chosen[row]], None if keys is None else keys[row : row + 1])
            found.append(ids), counts.append([len(ids)]), order.append([row])
        n, first = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        if found:
            counts, order = np.concatenate(counts), np.concatenate(order)
            n[order], first[order] = counts, np.cumsum(counts) - counts
        return np.concatenate([np.zeros(0, np.int64), *found]), first, n

    def _encode_parts(self, parts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all parts, and how many each has, by the keys of their occurrences."""
        different = pa.array(parts, pa.large_string()).dictionary_encode()
        words, word = different.dictionary.to_pylist(), different.indices.to_numpy().astype(np.int64)
        ids, first, n = self._segment(words, np.arange(len(words)))
        merges = (np.fromiter(map(len, words), np.int64, len(words)) - n)[word]
        first, n, skipping, turn = first[word], n[word], [], 0
        left = np.flatnonzero(merges) if self.dropout else np.zeros(0, np.int64)
        while len(left):
            skipped = self._skipped(keys[left], turn)
            skipping.append(left[skipped])
            turn += 1
            left = left[~skipped]
            left = left[merges[left] > turn]
        if skipping:
            skipping = np.concatenate(skipping)
            varied, begins, counts = self._segment(words, word[skipping], keys[skipping])
            first[skipping], n[skipping], ids = begins + len(ids), counts, np.concatenate([ids, varied])
        ids = ids[_ranges(first, n)]
        unknown = ids > self.none
        if unknown.any():
            code_points = ids[unknown] - self.none - 1
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] += np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
            ends = np.cumsum(np.concatenate([[0], sizes]))[np.cumsum(n)]
            n, ids, unknown = np.diff(ends, prepend=0), np.repeat(ids, sizes), np.repeat(unknown, sizes)
            ids[unknown] = self.byte_ids[np.frombuffer(code_points.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids.astype(np.int32), n

    def encode_texts(self, texts: Iterable[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts in one array, and how many each text has.  The keys tell texts apart."""
        seeds, found, sizes = _mixed(self.seed ^ keys.astype(np.uint64)), [np.zeros(0, np.int32)], np.zeros(len(keys), np.int64)
        for parts, numbers, places in self._blocks(texts):
            ids, n = self._encode_parts(parts, _mixed(seeds[numbers] + places * _STEP))
            found.append(ids)
            sizes += np.bincount(numbers, n, len(keys)).astype(np.int64)
        return np.concatenate(found), sizes

    def _blocks(self, texts: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """The parts of all texts, some at a time, each with the number of its text and its place there."""
        parts, numbers, places = [], [], []
        for number, text in enumerate(texts):
            own = self.pieces.parts(text)
            for begin in range(0, len(own), PARTS_AT_ONCE):
                run = own[begin : begin + PARTS_AT_ONCE]
                parts += run
                numbers.append(np.full(len(run), number))
                places.append(np.arange(begin, begin + len(run), dtype=np.uint64))
                if len(parts) >= PARTS_AT_ONCE:
                    yield parts, np.concatenate(numbers), np.concatenate(places)
                    parts, numbers, places = [], [], []
        if parts:
            yield parts, np.concatenate(numbers), np.concatenate(places)

    def encode(self, text: str, key: int = 0) -> list[int]:
        return self.encode_texts([text], np.array([key]))[0].tolist()


class Counter:
    """Counts the pieces of the best-scored segmentation without building it.

    An automaton lists all pieces that end at each character, longest first.
    Of equal scores the first stays, so the earlier start wins, as in
    tokenisers of this kind.  A character without a piece of its own may
    stand alone, at a penalty, and counts as its bytes.
    """

    def __init__(self, pieces: Pieces):
        self.pieces, self.matches = pieces, ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.scores.values()) - UNKNOWN_PENALTY
        self.known = Memo(self.count_part)

    def count_part(self, part: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in part]
        for end, piece in self.matches.iter(part):
            ending[end].append(piece)
        best, counts = [0.0], [0]
        for end, found in enumerate(ending, 1):
            top, count = None, 0
            for size, score in found:
                value = best[end - size] + score
                if top is None or value > top:
                    top, count = value, counts[end - size] + 1
            if not found or found[-1][0] > 1:
                value = best[-1] + self.unknown
                if top is None or value > top:
                    top, count = value, counts[-1] + len(part[end - 1].encode())
            best.append(top)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        return sum(map(self.known.__getitem__, self.pieces.parts(text.replace(SPACE, " "))))


# One of each for a worker process, kept between its tasks.
@lru_cache(maxsize=2)
def _pieces(model_file: bytes) -> Pieces:
    return Pieces(model_file)


@lru_cache(maxsize=2)
def _merger(model_file: bytes, dropout: float, seed: int) -> Merger:
    return Merger(_pieces(model_file), dropout, seed)


@lru_cache(maxsize=2)
def _counter(model_file: bytes) -> Counter:
    return Counter(_pieces(model_file))


def encoded_column(spark: SparkSession, text: Column, key: Column, model_file: bytes, dropout: float = DROPOUT, seed: int = SEED) -> Column:
    """The piece ids of a text; ``key`` tells documents apart, whose skips differ.  A null text is null, an empty one has no pieces."""
    shared = spark.sparkContext.broadcast(model_file)  # a vocabulary, whatever the corpus

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        merger = _merger(shared.value, dropout, seed)
        ids, sizes = merger.encode_texts((text.as_py() or "" for text in texts), keys.to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids), mask=texts.is_null())

    # The same input always gives the same ids; declared otherwise, Spark does not repeat the work for each use of the column.
    return encode.asNondeterministic()(text, F.xxhash64(key))


def decoded_column(spark: SparkSession, ids: Column, model_file: bytes) -> Column:
    """The text that piece ids stand for."""
    shared = spark.sparkContext.broadcast(model_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = _pieces(shared.value)
        return pa.array((pieces.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in lists), pa.string())

    return decode(ids)


def piece_count_column(spark: SparkSession, text: Column, model_file: bytes) -> Column:
    """The number of pieces of a text; 0 for a null text."""
    shared = spark.sparkContext.broadcast(model_file)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array((counter.count(t.as_py() or "") for t in texts), pa.int64())

    return count(text)


def read_model(folder: str | None = None) -> bytes:
    """The piece vocabulary of a tokeniser folder, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A varied segmentation of every document, and whether it decodes to the very text."""
    model, documents = read_model(), prepared(read_documents(spark, root).select("doc_id", "text"))
    encoded = documents.select("doc_id", "text", encoded_column(spark, F.col("text"), F.col("doc_id"), model).alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          decoded_column(spark, F.col("piece_ids"), model).eqNullSafe(F.col("text")).alias("lossless"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    documents = prepared(read_documents(spark, root).select("doc_id", "text"))
    return documents.select("doc_id", piece_count_column(spark, F.col("text"), read_model()).alias("n_tokens"))
