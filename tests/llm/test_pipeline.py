"""The whole pipeline on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cnpjlake.llm.tables import read


def test_each_stage_takes_effect(spark, small_root):
    docs = read(spark, small_root, "documents")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_root).cache()
        rows.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.count() == docs.select("doc_id").distinct().count()
    assert rows[0] > rows[1] > rows[2] > rows[3] == rows[4]
    assert docs.where(F.col("text").rlike(r"[a-z0-9]@[a-z]+\.[a-z]")).count() == 0


def test_run_gives_the_mix(spark, small_root):
    mixed = corpus_pipeline.run(spark, small_root)
    assert mixed.count() > 0 and "shard" in mixed.columns
