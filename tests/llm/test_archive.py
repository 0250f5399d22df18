"""WARC archives: exact round trips, reuse of equal payloads, and damage that is noticed."""

from __future__ import annotations

import hashlib

import pytest

from cnpjlake.llm import archive


def test_round_trip(spark, tmp_path, monkeypatch):
    long = "é€𝄞 \r\n\r\nWARC/1.1\r\n" * 20_000
    pages = [(5, "http://x/?q=a b%20é\n", "a" * 100), (3, None, "a" * 100), (4, "u", "a" * 99), (1, "u", "a" * 99), (7, "u", None), (8, "u", ""),
             (9, "u", long), (2, "u", long + "!"), (None, "u", "a" * 100), (11, "u", long), (12, "", "\n\r"), (12, "", "\n\r"), (3, None, "a" * 100)]
    archive.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = sorted(((r.page_id, r.url, r.html, r.bytes, r.digest, r.record_type, r.refers_to) for r in archive.read_pages(spark, str(tmp_path / "w")).collect()), key=str)
    want = []
    for page, url, html in pages:
        raw = (html or "").encode()
        refers = {5: 3, 11: 9}.get(page)
        want.append((page, url or None if url != "" else "", (html or "") if refers is None else None, len(raw), hashlib.sha256(raw).hexdigest(),
                     "response" if refers is None else "revisit", refers))
    assert got == sorted(want, key=str)


def test_chunks():
    for payload in ("", "x", "aé" * 20_000):
        assert archive.dechunked(archive.chunked(payload).encode()).decode() == payload
    assert archive.dechunked(b"3;note=1\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        archive.dechunked(b"2\r\nabc\r\n0\r\n\r\n")


def test_missing_segment_is_an_error(spark, tmp_path):
    records = archive.page_records("a", 1, "u", "x" * 200_000, hashlib.sha256(b"x" * 200_000).hexdigest(), None)
    assert len(records) == 4
    (tmp_path / "w").mkdir()
    (tmp_path / "w" / "part").write_bytes("".join(r + "\n" for r in records[:1] + records[2:]).encode())
    with pytest.raises(Exception, match="segments are missing"):
        archive.read_pages(spark, str(tmp_path / "w")).collect()


def test_batches_that_end_exactly_full(spark, tmp_path):
    for name, pages in (("many", [(i, "u", str(i % 10) * 50_000) for i in range(80)]), ("one", [(1, "u", "é" * archive.BATCH_CHARACTERS)])):
        docs = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
        archive.write_pages(docs, str(tmp_path / name))
        assert sorted((r.page_id, r.bytes) for r in archive.read_pages(spark, str(tmp_path / name)).collect()) == [(i, len(h.encode())) for i, _, h in pages]


def test_no_pages(spark, tmp_path):
    archive.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert archive.read_pages(spark, str(tmp_path / "w")).count() == 0
