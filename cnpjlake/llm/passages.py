"""Passages that an earlier document already has, removed word by word.

Each document is factored against all documents with a smaller id: a factor is a run of words that
stand in one or more of those, as long as every 50 words in a row do, and shorter runs are literals.
Windows of 50 words at the boundaries of factors are looked up like all others, so none is missed.

The reference is indexed by phrase, not searched block by block. Every window is filed under the
smallest hash of its twelve-word phrases. Equal windows have the same one, and a text has about one
for each twenty words, so a first exchange of these finds out which are shared by several documents.
Only windows filed under shared phrases are compared, by 64-bit hashes: the smallest document of each
is aggregated before the shuffle, and the windows of common passages are judged without one. Whole
copies are recognised beforehand and take no part.

Defined results: a null text has no words; a row without ``doc_id`` is kept whole and no reference;
rows that repeat a ``doc_id`` are judged each by its own text, and never by one another; extra columns
pass through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import free_name, read
from cnpjlake.llm.words import runs, word_numbers
from cnpjlake.workspace import materialize

ship_by_value(__name__)

WINDOW = 50
PHRASE = 12
# A key is common if it has more than one in so many of the rows to join, so there are fewer common keys than that.
COMMON = 10_000
_KEY = ["doc_id", "text_hash"]


def filed_under(words: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of its phrases."""
    lowest, span, wanted = runs(words, PHRASE), 1, WINDOW - PHRASE + 1
    if len(lowest) < wanted:
        return np.empty(0, np.uint64)
    while 2 * span <= wanted:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = wanted - span
    return np.minimum(lowest[:len(lowest) - rest], lowest[rest:])


def kept_words(text: str | None, starts: np.ndarray) -> tuple[list[bytes], int]:
    """The words outside the windows at ``starts``, and how many are inside."""
    words = (text or "").encode().split()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    outside = np.cumsum(edges[:-1]) == 0
    return [word for word, stays in zip(words, outside) if stays], int(len(words) - outside.sum())


@F.pandas_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("whole", T.LongType()),
                            T.StructField("phrases", T.ArrayType(T.LongType())), T.StructField("sha", T.StringType())]))
def _fingerprint(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        raw = (text or "").encode()
        words = word_numbers(raw)
        whole = int(runs(words, len(words))[0].astype(np.int64)) if len(words) else 0
        rows.append((len(words), whole, np.unique(filed_under(words)).astype(np.int64), hashlib.sha256(b" ".join(raw.split())).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "whole", "phrases", "sha"])


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("window", T.LongType())])))
def _windows(texts: pd.Series, shared: pd.Series) -> pd.Series:
    """The windows filed under a shared phrase."""
    def of(text: str, phrases: np.ndarray) -> list[dict]:
        words = word_numbers(text.encode())
        starts = np.flatnonzero(np.isin(filed_under(words), np.asarray(phrases, np.int64).astype(np.uint64)))
        return list(zip(starts.tolist(), runs(words, WINDOW)[starts].astype(np.int64).tolist()))

    return pd.Series(list(map(of, texts, shared)))


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())]))
def _cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
    cut = [kept_words(text, np.asarray(at, np.int64)) for text, at in zip(texts, starts)]
    return pd.DataFrame([(b" ".join(words).decode(), n) for words, n in cut], columns=["text", "n_removed"])


_fingerprint, _windows, _cut = (f.asNondeterministic() for f in (_fingerprint, _windows, _cut))


def _later(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` a document with a smaller id has too.

    Common keys are sent to all tasks and their rows stay where they are; only the others are shuffled.
    """
    several = materialize(rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
                          .where("first < last").drop("last"), "passages")
    most = (several.agg(F.sum("n")).first()[0] or 0) / COMMON
    common, others = F.broadcast(several.where(F.col("n") > most)), several.where(F.col("n") <= most)
    shuffled = rows.join(common, key, "left_anti").join(others, key)
    return rows.join(common, key).unionByName(shuffled).where("doc_id > first").drop("first", "n")


def without_earlier_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_words, n_removed, text, sha`` for each row of ``docs``.

    ``text`` holds the kept words joined by spaces where something was removed, else null; ``sha`` is
    the SHA-256 of the kept words joined by spaces.
    """
    keyed = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    prints = materialize(keyed.select(*_KEY, _fingerprint("text").alias("p")).select(*_KEY, "p.*"), "passages")
    long = prints.where((F.col("n_words") >= WINDOW) & F.col("doc_id").isNotNull())
    copies = materialize(_later(long.select(*_KEY, "whole"), "whole").select(*_KEY).distinct(), "passages")
    phrases = long.join(copies, _KEY, "left_anti").select(*_KEY, F.explode("phrases").alias("phrase"))
    several = phrases.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("phrase")
    shared = phrases.join(several, "phrase").groupBy(*_KEY).agg(F.collect_set("phrase").alias("shared"))
    suspects = materialize(keyed.join(materialize(shared, "passages"), _KEY).dropDuplicates(_KEY), "passages")
    windows = materialize(suspects.select(*_KEY, _windows("text", "shared").alias("w")).select(*_KEY, F.inline("w")), "passages")
    repeated = _later(windows, "window").groupBy(*_KEY).agg(F.collect_list("start").alias("starts"))
    changed = (suspects.select(*_KEY, "text").join(repeated, _KEY).select(*_KEY, _cut("text", "starts").alias("c"))
               .select(*_KEY, "c.*").unionByName(copies.withColumns({"text": F.lit(""), "n_removed": F.lit(None).cast("long")})))
    same = [prints[name].eqNullSafe(changed[name]) for name in _KEY]
    return prints.join(changed, same, "left").select(
        prints["doc_id"], prints["text_hash"], "n_words",
        F.when(changed["text_hash"].isNull(), 0).otherwise(F.coalesce("n_removed", "n_words")).alias("n_removed"), changed["text"],
        F.when(changed["text_hash"].isNull(), F.col("sha")).otherwise(F.sha2(changed["text"], 256)).alias("sha"))


def drop_earlier_passages(docs: DataFrame) -> DataFrame:
    """All documents, with the passages of earlier ones cut out of ``text``."""
    text_hash, kept = free_name(docs, "_text_hash"), free_name(docs, "_kept")
    cut = materialize(without_earlier_passages(docs).where("text is not null").dropDuplicates(_KEY)
                      .select("doc_id", F.col("text_hash").alias(text_hash), F.col("text").alias(kept)), "passages")
    return (docs.withColumn(text_hash, F.xxhash64("text")).join(cut, ["doc_id", text_hash], "left")
            .withColumn("text", F.coalesce(kept, "text")).select(*docs.columns))


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many words earlier documents already have, and a digest of the rest."""
    return (without_earlier_passages(read(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.col("sha").alias("kept_sha256")))
