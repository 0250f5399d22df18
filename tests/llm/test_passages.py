"""Removed passages against a dictionary of all windows of a small invented corpus."""

from __future__ import annotations

import hashlib
import random

import pytest

from cnpjlake.llm import passages


def brute(rows):
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            if doc is not None:
                window = tuple(words[i:i + 50])
                first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = {k for i in range(len(words) - 49) if doc is not None and first[tuple(words[i:i + 50])] < doc for k in range(i, i + 50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_words_match_all_windows(spark, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop")
    shared = [[word() for _ in range(rng.choice([49, 50, 51, 70, 200]))] for _ in range(8)]
    rows = []
    for i in rng.sample(range(1000), 150):
        words = []
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            cut = rng.randrange(3) * rng.randrange(20)
            words += part[cut:] + [word() for _ in range(rng.choice([0, 1, 30]))]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(1001, None), (1002, ""), (None, rows[0][1]), rows[3], (rows[4][0], rows[5][1]), (1003, "same " * 300), (1004, "same " * 120), (1005, rows[6][1])]
    got = passages.without_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.sha) for r in got.collect()), key=str) == brute(rows)


def test_texts_lose_the_passages(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words), "x"), (2, "new " + " ".join(words) + "\nend", "x"), (3, "a\nb", None)], "doc_id long, text string, _kept string")
    cut = passages.drop_earlier_passages(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: " ".join(words), 2: "new end", 3: "a\nb"}
    assert passages.drop_earlier_passages(docs.limit(0)).count() == 0
