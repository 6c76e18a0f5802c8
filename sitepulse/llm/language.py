"""Language identification by word frequencies, with shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.common import prepared, read_documents

UNKNOWN = "und"
# The model is fitted on about this many labelled documents of each language, and keeps this many of its words.
TRAINING_DOCUMENTS, VOCABULARY = 2_000, 20_000
LONGEST_GRAM = 5
# One document in FOLDS, with remainder HELD_OUT, is never learned from.
FOLDS, HELD_OUT = 4, 2
_WORD = regex.compile(r"\p{L}+")
_SMOOTHING = 0.5
_BLOCK = 50_000


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT


def learn_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                training_documents: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY) -> dict[str, dict[str, int]]:
    """Word counts of each language, from labelled documents outside the held-out fold.

    About ``training_documents`` of each language are read, chosen by a hash
    of their id, and its ``vocabulary`` most frequent words are kept, so what
    comes back is bounded whatever the corpus.
    """
    labelled = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("id")))
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_documents / n))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    words = labelled.where(drawn).select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counts = words.groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    out: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= vocabulary).collect():
        out[row["lang"]][row["word"]] = row["count"]
    return out


class Recogniser:
    """Scores texts against the word counts of several languages."""

    def __init__(self, words: dict[str, dict[str, int]]):
        self.languages = sorted(words)
        self.known = self._log_frequencies({lang: Counter(counts) for lang, counts in words.items()})
        self.grams = []
        for size in range(LONGEST_GRAM, 0, -1):
            grams: dict[str, Counter] = defaultdict(Counter)
            for lang, counts in words.items():
                for word, n in counts.items():
                    for gram in self._split(word, size):
                        grams[lang][gram] += n
            self.grams.append((size, self._log_frequencies({lang: grams[lang] for lang in words})))
        self._forget()

    def _forget(self) -> None:
        #: The scores of words met so far: their place, and per place one score a language and whether it has letters.
        self.places: dict[str, int] = {}
        self.scores = np.zeros((5 * _BLOCK, len(self.languages) + 1), np.float32)

    @staticmethod
    def _split(word: str, size: int) -> list[str]:
        marked = f" {word} " if size > 1 else word
        return [marked[i : i + size] for i in range(len(marked) - size + 1)]

    def _log_frequencies(self, counts: dict[str, Counter]) -> dict[str, tuple[float, ...]]:
        everything = set().union(*counts.values()) if counts else set()
        totals = {lang: sum(c.values()) + _SMOOTHING * (len(everything) + 1) for lang, c in counts.items()}
        by_counts: dict[tuple[int, ...], tuple[float, ...]] = {}  # most words share theirs
        known = {}
        for x in everything:
            found = tuple([counts[lang][x] for lang in self.languages])
            if found not in by_counts:
                by_counts[found] = tuple(math.log((n + _SMOOTHING) / totals[lang]) for n, lang in zip(found, self.languages))
            known[x] = by_counts[found]
        return known

    def word_scores(self, word: str) -> tuple[float, ...]:
        """One log score a language: by the word if it is known, else by its longest n-grams of which any is."""
        if (own := self.known.get(word)) is not None:
            return own
        for size, known in self.grams:
            found = [known[gram] for gram in self._split(word, size) if gram in known]
            if found:
                return tuple(map(sum, zip(*found)))
        return (0.0,) * len(self.languages)

    def _place(self, token: str) -> None:
        place = self.places[token] = len(self.places)
        words = _WORD.findall(token.lower())
        if words:
            self.scores[place] = *map(sum, zip(*map(self.word_scores, words))), len(words)

    def recognise(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among the known ones."""
        tokens, total = (text or "").split(), np.zeros(len(self.languages) + 1)
        for begin in range(0, len(tokens), _BLOCK):
            block = tokens[begin : begin + _BLOCK]
            if len(self.places) + len(block) > len(self.scores):
                self._forget()
            for token in set(block).difference(self.places):
                self._place(token)
            at = list(map(self.places.__getitem__, block))
            total += self.scores[at].sum(axis=0, dtype=np.float64)
        if not self.languages or not total[-1]:
            return UNKNOWN, 0.0
        odds = np.exp(total[:-1] - total[:-1].max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


@lru_cache(maxsize=2)
def _recogniser(shared) -> Recogniser:
    """One model for each worker process, kept between its tasks."""
    return Recogniser(shared.value)


def language_column(spark: SparkSession, text: Column, words: dict[str, dict[str, int]]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for the whole text.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to
    the first language by name.
    """
    shared = spark.sparkContext.broadcast(words)  # bounded by the vocabulary

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = _recogniser(shared)
        found = [model.recognise(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang_pred", "score"])

    return predict(text)


def keep_recognised(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents (columns doc_id, text, lang) whose language is recognised with at least ``min_score``.

    If no labelled document gives words to learn from, no language can be
    told, and all documents with a letter are kept.
    """
    words = learn_words(documents)
    if not any(words.values()):
        return documents.where(F.col("text").rlike(r"\p{L}"))
    language = language_column(documents.sparkSession, F.col("text"), words)
    found = prepared(documents).select(F.struct("*").alias("document"), language.alias("language"))
    return found.where((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") >= min_score)).select("document.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, and whether the model was kept from learning from it."""
    documents = prepared(read_documents(spark, root).select("doc_id", "text", "lang"))
    language = language_column(spark, F.col("text"), learn_words(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.alias("l")).select("doc_id", "held_out", "l.*")
