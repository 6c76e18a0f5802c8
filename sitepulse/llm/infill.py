"""Fill-in-the-middle examples: documents cut in three, in an order that teaches a model to fill a gap.

A text is kept as frames: zstandard frames that decompress on their own, each
with the number of units and characters before it.  To cut a text after some
unit, only the frame that holds the place is decompressed; the frames between
two cuts go into the example as they are.  An example is itself a list of
frames, read in order and one at a time.

A unit is a word with the white space before it, or white space at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import WHITE_SPACE, prepared, read_documents, text_bytes

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form of example; a plain example is the text itself.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
#: Of a hundred texts so many are cut, and of a hundred cut texts so many begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80
SEED = 42

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))


@lru_cache(maxsize=1)
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def compress(data: bytes) -> bytes:
    return _codec()[0].compress(data)


def decompress(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def _inner_starts(data: bytes) -> np.ndarray:
    """Where units start behind the first byte: at white space that follows a word."""
    space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(space[1:] & ~space[:-1]) + 1


def _characters(data: bytes) -> int:
    """Code points: all bytes but those that continue one."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def frames_of(text: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[int, list[tuple[int, int, bytes]]]:
    """The number of units, and the frames of ``text``: (units that start before it, characters before it, data)."""
    frames, begin, units, chars = [], 0, 0, 0
    while begin < len(text):
        end = min(begin + frame_bytes, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        data = text[begin:end]
        frames.append((units, chars, compress(data)))
        first = not begin or (data[0] in WHITE_SPACE and text[begin - 1] not in WHITE_SPACE)
        units += len(_inner_starts(data)) + first
        chars += _characters(data)
        begin = end
    return units, frames


class FramedText:
    """Places and parts of a text that is given as frames."""

    def __init__(self, n: int, frames: list[tuple[int, int, bytes]]):
        self.n, self.frames = n, frames
        self.units = [units for units, _, _ in frames] + [n]

    def seek(self, unit: int) -> tuple[int, int, int | None]:
        """Where ``unit`` starts: its frame, the bytes before it there, and the characters before it in the text.

        The end of the text is a frame of its own, whose characters are not counted (None).
        """
        if unit >= self.n:
            return len(self.frames), 0, None
        at = bisect_right(self.units, unit) - 1
        _, chars, frame = self.frames[at]
        data = decompress(frame)
        inner = _inner_starts(data)
        first = self.units[at + 1] - self.units[at] - len(inner)  # 1 if a unit starts with the frame
        place = unit - self.units[at] - first
        offset = int(inner[place]) if place >= 0 else 0
        return at, offset, chars + _characters(data[:offset])

    def between(self, begin: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
        """The frames of the text between two places; only those that are cut are compressed anew."""
        (first, skip), (last, stop) = begin, end
        for at in range(first, last + (stop > 0)):
            frame = self.frames[at][2]
            if (at == first and skip) or at == last:
                frame = compress(decompress(frame)[skip if at == first else 0 : stop if at == last else None])
            yield frame

    def characters(self) -> int:
        """All characters; the last frame is decompressed to count its own."""
        return self.frames[-1][1] + _characters(decompress(self.frames[-1][2])) if self.frames else 0


def example(text: FramedText, form: str, low: int, high: int) -> tuple[int | None, int | None, list[bytes]]:
    """(characters of the prefix, of the middle, frames of the example) for cuts after ``low`` and ``high`` units."""
    if form == PLAIN:
        return None, None, [frame for _, _, frame in text.frames]
    cuts = [text.seek(low), text.seek(high)]
    places = [(0, 0), *(cut[:2] for cut in cuts), (len(text.frames), 0)]
    parts = dict(zip((PREFIX, MIDDLE, SUFFIX), zip(places, places[1:])))
    before = [text.characters() if cut[2] is None else cut[2] for cut in cuts]
    return before[0], before[1] - before[0], [x for mark in FORMS[form] for x in (compress(mark), *text.between(*parts[mark]))]


def _slice(frames: list[bytes], begin: int, end: int) -> Iterator[bytes]:
    """The bytes from ``begin`` to ``end``, a frame at a time; other frames are not decompressed."""
    place = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if place < end and place + size > begin:
            yield decompress(frame)[max(begin - place, 0) : end - place]
        place += size


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an example was made from, piece by piece, found by the marks in the example alone."""
    if form == PLAIN:
        yield from map(decompress, frames)
        return
    marks, place, kept = {}, 0, b""
    for frame in frames:
        data = kept + decompress(frame)  # a mark may begin in the frame before
        marks |= {mark: place - len(kept) + at for mark in FORMS[form] if (at := data.find(mark)) >= 0}
        place += len(data) - len(kept)
        kept = data[-2:]
    ends = dict(zip(FORMS[form], [*(marks[mark] for mark in FORMS[form][1:]), place]))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from _slice(frames, marks[mark] + len(mark), ends[mark])


def sha256_of(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _framed(texts: pa.Array) -> pa.Array:
    rows = []
    for text in text_bytes(texts):
        n, frames = frames_of(text)
        rows.append({"n": n, "marked": any(mark in text for mark in FORMS["psm"]),
                     "frames": [dict(zip(("units", "chars", "data"), frame)) for frame in frames]})
    frame = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
    return pa.array(rows, pa.struct([("n", pa.int64()), ("marked", pa.bool_()), ("frames", pa.list_(frame))]))


def framed(text: Column) -> Column:
    """Each text as frames, with its number of units and whether it holds a mark of its own."""
    return F.arrow_udf(_framed, "n bigint, marked boolean, frames array<struct<units: bigint, chars: bigint, data: binary>>")(text)


def _examples(texts: pa.Array, forms: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    rows = []
    for text, form, low, high in zip(texts, forms.to_pylist(), lows.to_pylist(), highs.to_pylist()):
        text = text.as_py()
        frames = [(f["units"], f["chars"], f["data"]) for f in text["frames"]]
        rows.append(dict(zip(("prefix_chars", "middle_chars", "output"), example(FramedText(text["n"], frames), form, low, high))))
    return pa.array(rows, pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))]))


def _texts(outputs: pa.Array) -> pa.Array:
    return pa.array([b"".join(map(decompress, frames.as_py())).decode("utf-8") for frames in outputs], pa.string())


def example_text(output: Column) -> Column:
    """The text of each example."""
    return F.arrow_udf(_texts, "string")(output)


def _digests(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    rows = []
    for frames, form in zip(outputs, forms.to_pylist()):
        frames = frames.as_py()
        rows.append({"output_sha256": sha256_of(map(decompress, frames)), "restored_sha256": sha256_of(restored(frames, form))})
    return pa.array(rows, pa.struct([("output_sha256", pa.string()), ("restored_sha256", pa.string())]))


def _draws(seed: int, doc_id: Column, count: int) -> list[Column]:
    """Unsigned 32-bit numbers that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One example for each document: doc_id, n (units), form, prefix_chars, middle_chars, output (frames).

    Both cuts are drawn by a hash of the seed and the document's id, so rows
    that share an id and a text give equal examples.  A null text is empty;
    an empty text, and one that holds a mark of its own, stays plain.  A null
    id is drawn for as an empty one.  Other columns are not read.  Read the
    output with :func:`example_text`.
    """
    texts = prepared(documents).select(F.col(id_col).alias("doc_id"), framed(F.col(text_col)).alias("text"))
    first, second, cut, order = _draws(seed, F.col("doc_id"), 4)
    n = F.col("text.n")
    form = (F.when((n == 0) | F.col("text.marked") | (cut % 100 >= cut_percent), PLAIN)
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    places = [first % (n + 1), second % (n + 1)]
    examples = F.arrow_udf(_examples, "prefix_chars bigint, middle_chars bigint, output array<binary>")
    made = texts.withColumn("form", form).withColumn("example", examples("text", "form", F.least(*places), F.greatest(*places)))
    return made.select("doc_id", "text.n", "form", "example.*")


def infill_report(spark: SparkSession, root: str) -> DataFrame:
    """What each document's example looks like, with digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle(read_documents(spark, root))
    digests = F.arrow_udf(_digests, "output_sha256 string, restored_sha256 string")
    return examples.withColumn("d", digests("output", "form")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "d.*")
