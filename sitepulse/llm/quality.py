"""Quality rules for documents, as a cascade that stops at the first rule that rejects a text.

What a rule costs and how much it rejects is measured on a sample; the rules
then run in the order of rejections per second.  The order changes the work,
never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import WHITE_SPACE, prepared, read_documents, text_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: About this many documents are timed to order the rules.
SAMPLE_DOCUMENTS = 1_000


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """The words that lie in a window of ``window`` (a power of two) words found twice or more."""
    if len(words) < window:
        return 0
    numbers = {word: n for n, word in enumerate(set(words))}
    codes, size = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), 1
    while size < window:  # codes of twice as many words from pairs of codes
        _, codes = np.unique(codes[:-size] * len(words) + codes[size:], return_inverse=True)
        size *= 2
    again = np.bincount(codes)[codes] > 1
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:-window] += again
    steps[window:] -= again
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, lines equal to an earlier one, words in repeated windows)."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    characters = len(text.translate(None, WHITE_SPACE).decode("utf-8"))
    return len(words), characters, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or mostly repeating itself."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def _many_symbols(text: bytes) -> bool:
    """More than one symbol for every five words."""
    return 5 * (len(text) - len(text.translate(None, SYMBOLS))) > len(text.split())


def _repeated_lines(text: bytes) -> bool:
    """Over half of the lines equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) > 1 and 2 * (len(lines) - len(set(lines))) > len(lines)


def _odd_words(text: bytes) -> bool:
    """Words are shorter than 2 or longer than 20 characters on average."""
    n = len(text.split())
    return not 2 * n <= len(text.translate(None, WHITE_SPACE).decode("utf-8")) <= 20 * n


def _few_letters(text: bytes) -> bool:
    """Under six in ten words hold a letter."""
    words = text.decode("utf-8").split()
    return 10 * sum(any(map(str.isalpha, word)) for word in words) < 6 * len(words)


#: Each says whether it rejects a text.
RULES: dict[str, Callable[[bytes], bool]] = {
    "many_symbols": _many_symbols,
    "repeated_lines": _repeated_lines,
    "odd_words": _odd_words,
    "few_letters": _few_letters,
}


def rule_order(documents: DataFrame, text_col: str = "text", sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The rules by falling rejections per second, measured on about ``sample`` documents."""
    n = documents.count()
    if not n:
        return list(RULES)

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rejected, seconds = list(text_bytes(batch.column(0))), [], []
            for rejects in RULES.values():
                began = time.perf_counter()
                rejected.append(sum(map(rejects, texts)))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_arrays([pa.array(list(RULES)), pa.array(rejected, pa.int64()), pa.array(seconds)], names=["rule", "rejected", "seconds"])

    drawn = prepared(documents).select(F.col(text_col)).sample(min(1.0, sample / n), seed=0)
    found = drawn.mapInArrow(timed, "rule string, rejected bigint, seconds double").groupBy("rule").agg(F.sum("rejected").alias("r"), F.sum("seconds").alias("s"))
    rate = {row["rule"]: row["r"] / max(row["s"], 1e-9) for row in found.collect()}
    return sorted(RULES, key=lambda rule: -rate.get(rule, 0.0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is kept: it passes the base limits and then every rule of the cascade.

    A null or empty text has no words and is not kept.
    """
    documents = prepared(read_documents(spark, root).select("doc_id", "text"))
    order = rule_order(documents)

    @F.arrow_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        rules, rows = [RULES[name] for name in order], []
        for text in text_bytes(texts):
            found = measures(text)
            failed = base_failed(found[0], found[4])
            rows.append((*found, failed, not failed and not any(rejects(text) for rejects in rules)))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.bool_() if n in names[5:] else pa.int64()) for c, n in zip(columns, names)], names=names)

    return documents.select("doc_id", judge("text").alias("q")).select("doc_id", "q.*")
