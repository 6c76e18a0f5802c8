"""What the text operators share: input columns, stored intermediate results, text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitepulse.session import checkpoint_root
from sitepulse.streaming.runner import ship_package

# The bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def prepared(df: DataFrame) -> DataFrame:
    """``df``, with this package importable on the executors of a local session."""
    ship_package(df.sparkSession)
    return df


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads survive lost executors and do not repeat the work before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one byte array, and the offset at which each begins, plus the end."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())]).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


class Memo(dict):
    """Results of a function by argument, for words that recur; starts anew when it holds ``limit`` of them."""

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
