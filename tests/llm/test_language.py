"""Held-out accuracy of language identification, and odd texts."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from cnpjlake.llm import language
from cnpjlake.llm.tables import read


def test_held_out_accuracy(spark, mid_root):
    report = language.language_report(spark, mid_root).join(read(spark, mid_root, "documents").select("doc_id", "lang"), "doc_id")
    rows = report.collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    apart = [r for r in rows if r.held_out]
    assert len(apart) > 200 and sum(r.lang_pred == r.lang for r in apart) >= 0.97 * len(apart)


def test_odd_texts(spark):
    rows = [(1, "the cat", "en"), (3, "der hund", "de"), (4, None, "de"), (5, "123 !", None), (None, "the", None), (7, "x" * 200_000, None), (8, "", "fr"), (9, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language.predictor(*model).alias("p")).collect()}
    assert [got[i].lang for i in (4, 5, 8)] == ["und"] * 3
    assert got[None].lang == "en" and got[7].lang in ("en", "de", "fr")
    empty = language.train(docs.where(F.lit(False)))
    assert {r.p.lang for r in docs.select(language.predictor(*empty).alias("p")).collect()} == {"und"}
