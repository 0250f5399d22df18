"""Ranked search gives what scoring every document for every item gives."""

from __future__ import annotations

import collections
import math
import random
import re

from cnpjlake.llm import search
from cnpjlake.llm.search import best_documents

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return _TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    """Every document scored for every item."""
    held = [(doc_id, collections.Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = collections.Counter(term for _, counts in held for term in counts)
    wanted = collections.defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(_terms(text))
    out = set()
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, counts in held:
            m = 50 + (50 * counts.total() * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in terms if counts[t])
            if score > 0:
                scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)}
    return out


def _found(spark, docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score long").repartition(5)
    rows = best_documents(frame, spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string"), best).collect()
    assert len({(r.item_id, r["rank"]) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_same_as_scoring_everything(spark, monkeypatch):
    draw = random.Random(3)
    words = ["ab", "Ba", "cé", "日本", "x9", "the", "The", "of", "rare", "É"] + [f"w{i}" for i in range(40)]
    def text(n: int) -> str:
        return "".join(w + draw.choice([" ", ", ", "\n", "_", "-"]) for w in draw.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(draw.choice([1, 5, 20, 20, 20, 300]))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 340)] + [(340, None), (341, ""), (342, " .,;"), (343, "the " * 20_000)]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, "?!"), (22, "nowhere"), (5, "rare words"), (23, docs[7][1])]
    for best in (3, 50):
        assert _found(spark, docs, items, best) == _ranked(docs, items, best)
    # Small groups of items, blocks and slices change nothing.
    for name, size in (("ITEMS", 7), ("ITEM_TERMS", 30), ("SLICE", 500), ("BLOCK", 16), ("SCORED", 3)):
        monkeypatch.setattr(search, name, size)
    assert _found(spark, docs, items, 5) == _ranked(docs, items, 5)


def test_nothing_to_search_or_to_search_for(spark):
    assert _found(spark, [], [(1, "a")], 5) == _found(spark, [(1, "a")], [], 5) == _found(spark, [(1, None)], [(1, "a")], 5) == set()
    assert _found(spark, [(1, "a"), (2, "b")], [(1, "A a"), (None, "b")], 5) == _ranked([(1, "a"), (2, "b")], [(1, "a"), (None, "b")], 5)
