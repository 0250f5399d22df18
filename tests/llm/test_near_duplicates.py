"""Near-duplicate groups against all pairs of a small invented corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cnpjlake.llm import near_duplicates as nd


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_groups(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min(rows[k][0] for k in range(len(rows)) if group[k] == group[i]) for i in range(len(rows))]


def corpus(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 5, 12, 60, 300]))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, len(words) // 40, len(words) // 15])):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(5000)}"
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    shared = " ".join(f"s{i}" for i in range(80))  # a passage in many otherwise different texts
    rows += [shared + " " + " ".join(f"u{k}x{i}" for i in range(22)) for k in range(40)]
    rows += ["", "  ", None, "One", "one"]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_shingles, r.keeper.doc_id)
           for r in nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (len(shingles(t)), g) for (i, t), g in zip(rows, brute_groups(rows))}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text, "x"), (2, text, "x"), (1, text + " end", None), (None, text, "y"), (3, None, "z"), (4, "", "z"), (5, "alone here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `class` string").withColumn("_text_hash", F.lit(1))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5]
    again = nd.drop_near_duplicates(docs.where("doc_id = 2"))
    assert again.count() == 1
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0
