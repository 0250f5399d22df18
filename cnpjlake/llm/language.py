"""Language identification by naive Bayes over hashed character n-grams.

A model is a matrix: for each of 32,768 cells, into which all n-grams of one to four characters are
hashed, the log-probability of meeting the cell in each language. It is sent to every task, where a
batch of texts is scored by looking up the rows of their n-grams and summing them by text.

Training reads labelled documents, about ``DOCUMENTS_PER_LANGUAGE`` of each language, drawn by a
hash of their id. Documents in a fixed quarter of all ids never take part, so accuracy can be measured
on them. Every language weighs the same before a text is seen.

Defined results: a text without letters (or null) is ``und`` with score 0, as is every text when no
labels exist; extra columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import read

ship_by_value(__name__)

CELLS = 1 << 15
NGRAMS = (1, 2, 3, 4)
DOCUMENTS_PER_LANGUAGE = 2_000
MOST_LANGUAGES = 1_000
UNKNOWN = "und"
_STEP = np.uint32(0x01000193)
_PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def cells(text: str) -> np.ndarray:
    """The cell of each n-gram of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32) + np.uint32(0x9E3779B9)
    grams, hashed = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        hashed = (hashed[:len(chars) - n + 1] if n == 1 else hashed[:-1]) * _STEP ^ chars[n - 1:]
        if n in NGRAMS:
            mixed = hashed * np.uint32(0x85EBCA6B)
            grams.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(CELLS))
        if len(hashed) <= 1:
            break
    return np.concatenate(grams)


def _count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts by language and cell, summed over the task."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if text:
                counts[lang] = counts.get(lang, 0) + np.bincount(cells(text), minlength=CELLS)
    for lang, row in counts.items():
        used = np.flatnonzero(row)
        yield pd.DataFrame({"lang": lang, "cell": used, "n": row[used]})


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities by cell."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    sizes = {lang: n for lang, n in known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages; lang does not look like a language column")
    if not sizes:
        return [], np.zeros((CELLS, 0), np.float32)
    # Of each language a share that gives about the wanted number of documents.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, DOCUMENTS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
    counted = sample.mapInPandas(_count_cells, T.StructType([T.StructField("lang", T.StringType()), T.StructField("cell", T.LongType()), T.StructField("n", T.LongType())]))
    languages = sorted(sizes)
    counts = np.full((CELLS, len(languages)), 0.5)
    for lang, cell, n in counted.groupBy("lang", "cell").agg(F.sum("n")).toLocalIterator():
        counts[cell, languages.index(lang)] += n
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predictor(languages: list[str], logs: np.ndarray) -> Column:
    """``lang`` and ``score`` of the column ``text``; the score is the language's posterior probability."""
    @F.pandas_udf(_PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not text or not languages or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0))
                continue
            # Long texts are summed in parts, so memory does not grow with them.
            grams = cells(text)
            total = sum(logs[grams[i:i + 65536]].sum(axis=0, dtype=np.float64) for i in range(0, len(grams), 65536))
            best = int(total.argmax())
            rows.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predict.asNondeterministic()("text")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    guess = predictor(*train(docs))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), guess.alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
