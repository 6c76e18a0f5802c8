"""Prepares a text corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.common import read_documents
from sitepulse.llm.language import keep_recognised
from sitepulse.llm.linededup import drop_repeated_lines
from sitepulse.llm.packing import pack_documents, read_ranks
from sitepulse.llm.passages import drop_repeated_passages
from sitepulse.llm.simhash import keep_one_of_each_group
from sitepulse.session import work_path


def _counted(documents: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their text is now."""
    return documents.withColumns({"n_chars": F.length("text").cast("bigint")} if "n_chars" in documents.columns else {})


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is recognised."""
    return keep_recognised(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that many documents share."""
    return _counted(drop_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops long passages that an earlier document holds."""
    return _counted(drop_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("language", recognised_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``, each written to the shared folder and read again."""
    docs, folder = read_documents(spark, sf_dir), work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
