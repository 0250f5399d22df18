"""Targets against a plain water-filling loop, and how near the draws come to them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cnpjlake.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def documents(spark, seed):
    rng = random.Random(seed)
    rows = []
    for source, n in (("a", 30), ("b", 400), ("c", 60), ("é", 5), ("d", 900), (None, 70), ("empty", 3)):
        for _ in range(n):
            words = 0 if source == "empty" else rng.choice([0, 1, 20, 50, 100, 400])
            rows.append((len(rows), source, "\t".join(["x"] * words) if words else rng.choice([None, "", " "]), 1))
    return spark.createDataFrame(rows + rows[:3] + [(None, "a", "x y", 1)], "doc_id long, source string, text string, size int")


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_come_near_their_targets(spark, seed, monkeypatch):
    monkeypatch.setattr(mixing, "WORDS_PER_BLOCK", 3_000)
    monkeypatch.setattr(mixing, "WORDS_PER_SHARD", 10_000)
    docs = documents(spark, seed)
    mix = mixing.mixture(docs).select("doc_id", "source", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("words"), "_mix.*")
    rows = mix.collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mix.collect()))
    sizes = {}
    for r in rows:
        assert r["size"] == r.words and r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    want = plain_targets(sizes)
    for source, target in want.items():
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 200  # half of the largest document
    assert len({r.shard for r in rows}) > 4


def test_mixed_corpus(spark):
    docs = documents(spark, 3).withColumns({"_mix": F.lit(1), "_size": F.lit("x"), "_order": F.lit(None).cast("int")})
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns + ["shard"]
    want = mixing.mixture(docs, "m").agg(F.sum("m.taken")).first()[0]
    assert mixed.agg(F.sum(mixing.n_words("text"))).first()[0] == want
    assert mixing.mixed_corpus(docs.limit(0)).count() == 0


def test_equal_rows_come_near_their_target(spark):
    rows = [(1, "a", "x " * 200)] * 1000 + [(i, "b", "x " * 200) for i in range(2, 1002)]
    mix = mixing.mixture(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    for r in mix.groupBy("source").agg(F.sum("_mix.taken").alias("taken"), F.first("_mix.target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.1 if r.source == "a" else 0.002)
