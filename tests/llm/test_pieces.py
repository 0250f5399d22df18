"""Encoding with a piece vocabulary gives the library's ids, and decoding its texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from cnpjlake.llm.pieces import SHORT, PieceEncoder, encode_documents, model_bytes

ODD = [None, "", " ", "  ", "a ", " a", "a  b\n\tc ▁ x▁▁y", "日本語テキスト漢字", "\x00a\x00", "😀 ok", "<s> </s> <unk> <0x41>", "  " * 100 + "z",
       "x" * 500, "abcab" * 2000, "é é", "same words same words"]


def _ids(encoder: PieceEncoder, text: str | None) -> list[int]:
    return np.frombuffer(encoder.encode([text])[0], "<u4").tolist()


def test_ids_are_those_of_the_library():
    encoder, draw = PieceEncoder(model_bytes()), random.Random(1)
    made = ["".join(draw.choices("abth ▁\n1.,éß中文字\u0000<>'☃", k=draw.randrange(60))) for _ in range(1500)]
    for text in ODD + made:
        assert _ids(encoder, text) == encoder.library.encode(text or ""), repr(text)


def test_the_merges_need_no_correction_by_the_library():
    encoder, draw = PieceEncoder(model_bytes()), random.Random(2)
    parts = ["▁" + "".join(draw.choices("etaoinsh.é中\n", k=draw.randrange(1, SHORT))) for _ in range(500)]
    merged = encoder.merge_short(parts)
    assert merged == [encoder.merge(part) for part in parts]
    assert merged == [encoder._by_library(part) for part in parts]


def test_rows_keep_their_columns_and_order_of_ids(spark):
    model = model_bytes()
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(ODD + ODD)], "doc_id long, text string, ids string")
    rows = encode_documents(docs, model).collect()
    assert len(rows) == 2 * len(ODD) and all(row["ids_"] == "kept" for row in rows)
    for row in rows:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == want
        assert row.decoded == library.decode(want)
    assert encode_documents(docs.limit(0), model).collect() == []


def test_digests_of_the_corpus(spark, small_root):
    from cnpjlake.llm.pieces import piece_report

    library = SentencePieceProcessor(model_proto=model_bytes())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    for row in piece_report(spark, small_root).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_parts_that_come_again_are_not_merged_again(monkeypatch):
    """Also when a task has met more parts than it remembers."""
    monkeypatch.setattr("cnpjlake.llm.pieces.KNOWN_PARTS", 0)
    encoder, met = PieceEncoder(model_bytes()), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda parts: met.extend(parts) or learn(parts))
    encoder.encode(["one two"])
    encoder.encode(["one three"])
    assert sorted(met) == ["▁one", "▁three", "▁two"]
