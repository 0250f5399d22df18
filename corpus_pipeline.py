"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the one before kept; ``root`` holds the
tables that a stage needs besides. Between stages the documents are written as Parquet, so a lost
executor costs no more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake.llm import decontamination, mixing, near_duplicates, privacy, quality
from cnpjlake.llm.tables import read
from cnpjlake.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs, read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaking(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, read(spark, root, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in the texts, and words that disclose it."""
    return privacy.sanitize(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and draws documents until the sources have their target shares."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaking),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; the result is the written output of the last."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "pipeline")
    return docs
