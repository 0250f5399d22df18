"""Personal data found by form against plain regular expressions, and disclosing words.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cnpjlake.llm import privacy

PIECES = ["a@b.com", "x.y+z@mail-1.example.org", "@c.d", "@@", ".", "-", " ", "\n", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "00001.2.3.4",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "6011000990139424", "12", "+", "+49 (30) 1234-567", "+1", "(", ")", "é", "word", "%"]


def plain(text):
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    card, phone = [], []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            card.append(m.span())
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            phone.append(m.span())
    return [(k, *span) for k, spans in enumerate((email, ip, card, phone)) for span in spans]


@pytest.mark.parametrize("seed", range(300))
def test_spans_match_plain_patterns(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(30)))
    assert privacy.personal_spans(text) == plain(text)


def test_long_runs_stay_fast():
    for run in ("9" * 300_000, "a" * 300_000, "1." * 100_000, "+1" * 100_000, "a@" * 100_000):
        privacy.personal_spans(run)


def test_disclosing_words_go_and_others_stay(spark):
    rng = random.Random(1)
    common = [f"w{i}" for i in range(30)]
    rows = []
    for i in range(400):
        person = i % 20
        around = [rng.choice(common) for _ in range(6)]
        text = " ".join(around[:3] + [f"nick{person}", f"p{person}@example.org"] + around[3:])
        rows.append((i, text, "x"))
    rows += [(None, None, None), (900, "", "x"), (901, "clean words only", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans string")
    cleaned = {r.doc_id: r.text for r in privacy.sanitize(docs).collect()}
    assert privacy.sanitize(docs).columns == docs.columns and privacy.sanitize(docs).count() == len(rows)
    assert cleaned[None] is None and cleaned[900] == "" and cleaned[901] == "clean words only"
    for i in range(400):
        before = rows[i][1].split()
        assert cleaned[i].split() == before[:3] + ["[TERM]", "[EMAIL]"] + before[5:]
    assert privacy.sanitize(docs.limit(0)).count() == 0


def test_rare_values_are_judged_against_the_whole_corpus(spark):
    docs = [f"w{i % 50} w{i % 7} team" if i % 40 == 0 else f"w{i % 50} w{i % 7}" for i in range(9000)]
    docs += ["w1 nickname rare@example.org w2"] * 2 + ["w1 team office@example.org w2"] * 20
    table = spark.createDataFrame([(i, text) for i, text in enumerate(docs)] + [(0, docs[0])] * 3, "doc_id long, text string")
    cleaned = {r.text for r in privacy.sanitize(table).where("doc_id >= 9000").collect()}
    assert cleaned == {"w1 [TERM] [EMAIL] w2", "w1 team [EMAIL] w2"}


def test_repeated_rows_count_once(spark):
    docs = spark.createDataFrame([(1, "A b a"), (1, "A b a"), (1, "A b a"), (2, "b x@example.org"), (3, None)], "doc_id long, text string")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    counts = {r.term: r.n_term for r in privacy.word_documents(docs, found).collect()}
    assert counts == {privacy._number("a"): 1, privacy._number("b"): 2}


def test_disclosing_words_go_wherever_they_stand(spark):
    filler = " ".join(f"w{i}" for i in range(30))
    docs = [filler] * 1000 + [f"Nickname {filler} person@example.org {filler} nickname"] * 5
    cleaned = privacy.sanitize(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).where("doc_id >= 1000")
    assert {r.text for r in cleaned.collect()} == {f"[TERM] {filler} [EMAIL] {filler} [TERM]"}


def test_unrelated_documents_do_not_make_single_words_disclosing(spark):
    told = "about recieving a thermocouple from person@example.org"
    for others in (1_000, 450_000):
        docs = spark.range(others).select("id", F.lit("about a thing from us").alias("text")).unionByName(spark.createDataFrame([(-1, told)], "id long, text string"))
        assert privacy.sanitize(docs.withColumnRenamed("id", "doc_id")).where("doc_id = -1").first().text == told.replace("person@example.org", "[EMAIL]")
