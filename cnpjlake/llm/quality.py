"""Quality rules whose cutoffs carry a guarantee on good documents.

Each document gets counts of words, symbols, repeated lines and repeated phrases, and from them a
few signals between 0 and 1. For every length stratum and signal, candidate cutoffs are tested from
lenient to strict on labelled documents: a cutoff is admitted only if an exact binomial test shows
that it rejects less than its share of ``max_false_rejection`` of the good documents. Testing in a
fixed order stops at the first failure, and the error level is divided among all strata and signals,
so with probability ``1 - error`` every admitted cutoff keeps its promise at once. Of the admitted
cutoffs the one that tells bad from good best is used. Where too few labels exist to admit any, the
signal rejects nothing.

Defined results: a null text counts as empty and fails the base rule; labels without a quality are
ignored, and contradictory labels of a document count as bad; however often a labelled document is
repeated, it is one piece of evidence (of different texts under one id, the one with the largest
counts); repeated rows are judged alike; columns of other names pass through.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import free_name, read
from cnpjlake.llm.words import runs, word_numbers
from cnpjlake.workspace import materialize

ship_by_value(__name__)

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
REPEAT_WINDOW = 5
SIGNALS = ("symbols", "shouting", "dup_lines", "repeats")
# Texts of up to so many words form a stratum; longer ones form the last.
STRATA = (100, 400)
STEPS = 20

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one text."""
    words = word_numbers(text.encode())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = runs(words, REPEAT_WINDOW)
    in_order = np.sort(windows)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    repeated = 0
    if len(twice):
        starts = np.isin(windows, twice).astype(np.int64)
        covered = np.convolve(starts, np.ones(REPEAT_WINDOW, np.int64))
        repeated = int(np.count_nonzero(covered))
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), text.count("!"))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(text or "") for text in texts], columns=list(_COUNTS))


# Spark would otherwise run the function again for each filter on its result.
_counts = _counts.asNondeterministic()


def base_failed(counts: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated phrases."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _bins(counts: Column) -> dict[str, Column]:
    """Each signal in steps of ``1 / STEPS``, rounded up."""
    share = lambda part, whole: F.least(F.lit(STEPS), F.ceil(STEPS * part / F.greatest(whole, F.lit(1)))).cast("int")
    return {
        "symbols": share(counts["n_symbols"], counts["n_words"]),
        "shouting": share(counts["n_marks"], counts["n_words"]),
        "dup_lines": share(counts["n_dup_lines"], counts["n_lines"]),
        "repeats": share(counts["n_repeat_words"], counts["n_words"]),
    }


def _stratum(counts: Column) -> Column:
    return sum((F.when(counts["n_words"] > most, 1).otherwise(0) for most in STRATA), F.lit(0))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def choose_cutoff(good: list[int], bad: list[int], allowed: float, error: float) -> int | None:
    """The admitted cutoff that separates best, from counts of labelled documents by step.

    A document is rejected when its step lies above the cutoff. None if no cutoff is admitted.
    """
    n_good, n_bad, best = sum(good), sum(bad), None
    for cutoff in range(STEPS - 1, -1, -1):
        wrong = sum(good[cutoff + 1:])
        # A share of wrong rejections above the allowed one cannot pass; this also bounds the sum.
        if n_good == 0 or wrong > allowed * n_good or binomial_at_most(wrong, n_good, allowed) > error:
            break
        gain = sum(bad[cutoff + 1:]) / max(n_bad, 1) - 10 * wrong / n_good
        if gain > 0 and (best is None or gain > best[0]):
            best = (gain, cutoff)
    return best and best[1]


def counted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts ``c`` of each document."""
    return docs.select("doc_id", _counts("text").alias("c"))


def fit_cutoffs(counts: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                error: float = 0.05) -> dict[tuple[int, str], int]:
    """Cutoffs by stratum and signal. Only counts by step reach the driver, a fixed number."""
    bins = {s: b.alias(s) for s, b in _bins(F.col("c")).items()}
    steps = (counts.groupBy("doc_id").agg(F.max("c").alias("c")).select("doc_id", _stratum(F.col("c")).alias("stratum"), *bins.values()))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = (steps.join(known, "doc_id")
            .select("stratum", "quality", F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("step")) for s in SIGNALS])).alias("s"))
            .groupBy("stratum", "quality", "s.signal", "s.step").count().collect())
    seen: dict = {}
    for r in rows:
        seen.setdefault((r["stratum"], r["signal"]), ([0] * (STEPS + 1), [0] * (STEPS + 1)))[r["quality"] == 0][r["step"]] += r["count"]
    tests = len(SIGNALS) * (len(STRATA) + 1)
    found = {key: choose_cutoff(good, bad, max_false_rejection / len(SIGNALS), error / tests) for key, (good, bad) in seen.items()}
    return {key: cutoff for key, cutoff in found.items() if cutoff is not None}


def rejected(counts: Column, cutoffs: dict[tuple[int, str], int]) -> Column:
    """True if the base rule or a cutoff of the document's stratum rejects it."""
    bins, stratum = _bins(counts), _stratum(counts)
    verdict = base_failed(counts)
    for (level, signal), cutoff in sorted(cutoffs.items()):
        verdict |= (stratum == level) & (bins[signal] > cutoff)
    return verdict


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns."""
    cutoffs = fit_cutoffs(counted(docs), labels)
    counts = free_name(docs, "_counts")
    return docs.withColumn(counts, _counts("text")).where(~rejected(F.col(counts), cutoffs)).drop(counts)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document: which to train on, and why not."""
    rows = materialize(counted(read(spark, root, "documents")), "quality")
    cutoffs = fit_cutoffs(rows, read(spark, root, "labels"))
    counts = F.col("c")
    return (rows.select("doc_id", *[counts[name].alias(name) for name in _COUNTS[:5]], base_failed(counts).alias("base_failed"),
                        (~rejected(counts, cutoffs)).alias("kept")))
