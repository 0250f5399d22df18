"""Quality counts against a plain recount, and cutoffs that hold their promise."""

from __future__ import annotations

import random
import re

import pytest

from cnpjlake.llm import quality

ODD_TEXTS = [None, "", "  \n\t ", "one", "a b c d e " * 4, "x\n x\nx\n\ny\ny", "é #|ß * *\v$ <b>&amp;%",
             "same line here\nother line\nsame line here", "w " * 5000]


def recount(text):
    text = text or ""
    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    words = [text[a:b] for a, b in spans]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if len(words) < 900 and windows.count(w) > 1 for k in range(5)}
    if len(words) >= 900:
        inside = set(range(len(words)))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice(["a ", "b ", "cé\n", "#d\t", "e  ", "a b c d e f "]) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("text", ODD_TEXTS + random_texts(40))
def test_counts(text):
    assert quality.text_counts(text or "")[:5] == recount(text)


def test_cutoffs_need_enough_labels_and_hold_the_bound():
    good = [900, 60, 1] + [0] * (quality.STEPS - 2)
    bad = [10] * (quality.STEPS + 1)
    assert quality.choose_cutoff([5] + [0] * quality.STEPS, bad, 0.01, 0.01) is None
    cutoff = quality.choose_cutoff([5 * x for x in good], bad, 0.01, 0.01)
    assert cutoff is not None and sum(good[cutoff + 1:]) <= 0.01 * sum(good)
    assert quality.choose_cutoff([0] * (quality.STEPS + 1), bad, 0.01, 0.01) is None


def test_binomial_tail():
    assert quality.binomial_at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.binomial_at_most(0, 100, 0.01) == pytest.approx(0.99 ** 100)


def test_stage_keeps_good_documents_and_their_columns(spark):
    # Invented texts: good ones of distinct words, bad ones full of symbols.
    rows = [(i, " ".join(f"w{i}x{k}" + ("***" if i % 10 == 0 else "") for k in range(30)), "c") for i in range(8000)]
    docs = spark.createDataFrame(rows + [(None, None, None), (3, "short", "c")], "doc_id long, text string, _counts string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(8000)] + [(1, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(8000) if i % 10]
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_repeated_labelled_documents_are_one_piece_of_evidence(spark):
    # Invented texts: good ones without symbols, bad ones full of them. 20 good ones are too few to admit a cutoff.
    rows = [(i, " ".join(f"w{i}x{k}" + "***" * (i % 2) for k in range(30))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    repeated = docs.crossJoin(spark.range(100)).select("doc_id", "text")
    assert quality.fit_cutoffs(quality.counted(repeated), labels) == quality.fit_cutoffs(quality.counted(docs), labels) == {}
