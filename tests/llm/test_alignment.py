"""Aligned tokens and counted links equal those found token by token."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cnpjlake.llm import alignment
from cnpjlake.llm.alignment import BYTE_FILE, bitmaps, byte_vocabulary, document_scores, index_blocks, pair_counts, spread
from cnpjlake.llm.pieces import model_bytes


def _runs(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def _plain(texts: list[str | None]) -> tuple[list[tuple], dict[tuple, int]]:
    """Each text's numbers, from comparing every token of one side with every token of the other."""
    a, b = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE)), SentencePieceProcessor(model_proto=model_bytes())
    a.encode_special_tokens = True
    spelled = {i: token for token, i in byte_vocabulary().items()}
    rows, counts = [], collections.Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        of_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        of_a = [spelled[i] for i in ids_a]
        if b"".join(of_a) != whole or b"".join(of_b) != whole:
            ids_a, ids_b, of_a, of_b = [], [], [], []
        runs_a, runs_b = _runs(of_a), _runs(of_b)
        links = [(x, y) for x, (s, e) in zip(ids_a, runs_a) for y, (t, f) in zip(ids_b, runs_b) if s < f and t < e]
        counts.update(links)
        shared, groups, start = sorted({e for _, e in runs_a} & {e for _, e in runs_b}), [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, runs) if start <= s and e <= end) for ids, runs in ((ids_a, runs_a), (ids_b, runs_b))))
            start = end
        rows.append((ids_a, ids_b, groups, links))
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(x), len(y), len(g), len(k), sum(counts[p] == best[p[1]] for p in k), sum(counts[p] for p in k),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for x, y, g, k in rows], counts


def _texts() -> list[str | None]:
    draw = random.Random(4)
    made = ["".join(draw.choices(["the ", "tion", "é", "中文", " 12", "\n", "  ", ".", "Straße", "<|endoftext|>", "</s>", "\u0000", "😀"], k=draw.randrange(1, 40))) for _ in range(60)]
    return [None, "", " ", "a▁b", "the the the the the the", *made, *made[:5], "word " * 300]


@pytest.mark.parametrize("limits", [{}, {"SLICE": 50, "BLOCK_LINKS": 100}])
def test_same_as_token_by_token(spark, monkeypatch, limits):
    for name, size in limits.items():
        monkeypatch.setattr(alignment, name, size)
    texts = _texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, block long").repartition(3)
    index = index_blocks(docs, byte_vocabulary(), model_bytes()).checkpoint()
    counts = pair_counts(index)
    rows, links = _plain(texts)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in document_scores(index, counts).collect()}
    assert found == dict(enumerate(rows))
    assert {(r.a_id, r.b_id): r.n_links for r in counts.collect()} == links


def test_bitmaps_hold_every_link():
    draw = np.random.default_rng(5)
    doc, pair = draw.integers(0, 1 << 13, 20_000), draw.integers(0, 40, 20_000) ** 2
    doc[:5000], pair[:3000] = 77, 9
    index = bitmaps(doc, pair)
    want = collections.Counter(pair.tolist())
    assert dict(zip(index["pair"].tolist(), index["n_links"].tolist())) == want
    assert index["n_docs"].tolist() == [len(set(doc[pair == p].tolist())) for p in index["pair"]]
    values = np.repeat(index["pair"], index["n_words"])
    assert spread(values, index["words"], 1 << 13).tolist() == np.bincount(doc, weights=pair, minlength=1 << 13).astype(int).tolist()


def test_nothing_to_align(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = index_blocks(docs, byte_vocabulary(), model_bytes()).checkpoint()
    assert document_scores(index, pair_counts(index)).collect() == []
    index = index_blocks(spark.createDataFrame([(1, None)], docs.schema), byte_vocabulary(), model_bytes()).checkpoint()
    assert [tuple(r) for r in document_scores(index, pair_counts(index)).collect()] == [(1, 0, 0, 0, 0, "", 0, 0)]
