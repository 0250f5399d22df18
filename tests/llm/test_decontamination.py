"""Benchmark leaks against a plain comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from cnpjlake.llm import decontamination as dc


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute(text, items):
    words = (text or "").lower().split()
    found = set()
    for item, it in items:
        theirs = (it or "").lower().split()
        if 0 < len(theirs) < 5 and theirs == words:
            found.add(item)
        for i in range(max(1, len(words) - len(theirs) + 1)) if min(len(theirs), len(words)) >= 5 else ():
            a, b = grams(words[i:i + len(theirs)]), grams(theirs)
            if 4 * (a & b).total() >= 3 * (a | b).total():
                found.add(item)
    return found


def test_leaks_match_all_windows(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 60)))) for i in range(40)] + [(90, "a b"), (91, None), (92, "x " * 9)]
    docs = [(0, None), (1, ""), (2, "x " * 40), (3, "a b c"), (-1, " A\tb ")]
    for i in range(4, 150):
        words = [word() for _ in range(rng.randrange(200))]
        passage = rng.choice(items)[1] or ""
        edited = [word() if rng.random() < rng.choice([0, 0.02, 0.05]) else w for w in passage.upper().split()]
        at = rng.randrange(len(words) + 1)
        docs.append((i, " ".join(words[:at] + (edited if i % 3 else []) + words[at:])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(table, benchmark).collect()}
    want = {(i, item) for i, text in docs for item in brute(text, items)}
    assert len(want) > 50 and got == want
    clean = dc.drop_leaking(table, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in want}
    assert dc.drop_leaking(table, benchmark.limit(0)).count() == len(docs)
    assert dc.benchmark_leaks(table.limit(0), benchmark).count() == 0


def test_documents_shorter_than_the_item():
    item = [f"w{i}" for i in range(30)]
    index = dc.ItemIndex([(7, " ".join(item))])
    assert index.leaks(" ".join(item[:-1])) == [(7, 0, 29, 25 / 26)]
    assert index.leaks(" ".join(item[3:])) == [(7, 0, 27, 23 / 26)]
    assert index.leaks(" ".join(item[:20])) == []


def test_text_that_holds_thousands_of_items(monkeypatch):
    items = [(k, " ".join(f"w{k}x{i}" for i in range(30))) for k in range(3000)]
    index = dc.ItemIndex(items)
    text = "before " + " between ".join(item for _, item in items) + " after"
    found = index.leaks(text)
    assert found == [(k, 1 + 31 * k, 30, 1.0) for k in range(3000)]
    monkeypatch.setattr(dc, "COMPARED", 2)
    assert index.leaks(text) == found


def test_crowded_windows():
    rng = random.Random(1)
    for _ in range(300):
        n, width, enough = rng.randrange(1, 40), rng.randrange(1, 12), rng.randrange(1, 6)
        width = min(width, n)
        hits = [i for i in range(n) if rng.random() < 0.4]
        want = [s for s in range(n - width + 1) if sum(s <= h < s + width for h in hits) >= enough]
        assert dc._crowded(np.array(hits, np.int64), width, enough, n - width).tolist() == want
