"""Listing-page parsing, routing, selection and staleness: SQL restatements and edge cases."""

from __future__ import annotations

import io
import datetime as dt
import hashlib
import os
import urllib.error

import pandas as pd
import pytest
from pyarrow import fs as pafs

from cnpjlake.functions.html import parse_listing_html
from cnpjlake.operators import refresh as refresh_ops
from cnpjlake.plans import acquisition as acq
from cnpjlake.sources import downloads, fetch
from cnpjlake.sources.landing import scan_landing
from tests.oracle import assert_same_rows

SQL_CHECKED = [
    "extract_links", "extract_release_date", "route_links", "resolve_dimensions", "build_manifest",
    "count_files", "landed_dates", "landed_file_inventory", "parse_run_requests", "detect_stale",
    "plan_downloads", "refresh_signal", "page_fetch_health", "release_history_per_source",
    "landing_lag_by_group",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, mid_root, name):
    assert_same_rows(getattr(acq, name)(spark, mid_root), mid_root, getattr(acq, name.upper() + "_SQL"))


def test_run_matches_sql(spark, mid_root):
    assert_same_rows(acq.refresh_registry_run(spark, mid_root), mid_root, acq.REFRESH_REGISTRY_RUN_SQL)


LABEL = "Data da última extração"


@pytest.mark.parametrize("html, expected", [
    (f"<div>{LABEL}: 01/01/2024</div><div>{LABEL}: 05/02/2024</div>", "05/02/2024"),
    (f"<div><b>{LABEL}:</b> 05/02/2024</div>", "05/02/2024"),
    (f"<div> {LABEL}: 05/02/2024</div>", None),
    (f"<div>{LABEL}: 05/02/2024 10:30</div>", "05/02/2024 10"),
    (f'<div class="note">{LABEL}: 31/12/1999</div>', None),
    (f"<div>Data da última extração: 03/03/2024</div>", "03/03/2024"),
    (f"<div>{LABEL}: 01/01/2024<script>var a = '{LABEL}: 09/09/2099';</script></div>", "01/01/2024"),
    ("<div>nothing here</div>", None),
])
def test_release_text(html, expected):
    assert parse_listing_html(html)["release_text"] == expected


def test_links():
    html = (
        '<a class="external-link" href="a.EMPRECSV.zip?x=1&amp;y=2">1</a>'
        '<!-- <a class="external-link" href="comment.zip">c</a> -->'
        '<script>var s = \'<a class="external-link" href="script.zip">\';</script>'
        '<a class="btn external-link" href="">empty</a>'
        '<a class="external-links" href="other.zip">no</a>'
        '<a class="External-Link" href="case.zip">no</a>'
        '<a class="external-link">no href</a>'
        '<a href="plain.zip">no class</a>'
    )
    assert parse_listing_html(html)["links"] == ["a.EMPRECSV.zip?x=1&y=2", ""]


def test_routing_and_dimensions(spark):
    pages = spark.createDataFrame([(1, 7, "<html>" + "".join(
        f'<a class="external-link" href="{u}">x</a>' for u in
        ["x.EMPRECSV.zip", "EMPRE.SOCIO.zip", "empresas.zip", "y.ESTABELE.zip", "old.CNAECSV.zip",
         "new.CNAECSV.zip", "PAISCSV.MOTICSV.zip", "z.SOCIOCSV.zip"]) + "</html>")],
        "fetch_id bigint, source_id bigint, html string")
    from cnpjlake.operators import pages as page_ops
    parsed = page_ops.parsed_pages(pages)
    routed = page_ops.route_links(page_ops.extract_links(parsed))
    groups = [r.file_group for r in routed.orderBy("pos").collect()]
    assert groups == ["Empresas", "Empresas", None, "Estabelecimento", None, None, None, "Socios"]
    dims = {r.name: r.url for r in page_ops.resolve_dimensions(parsed, routed).collect()}
    assert dims["DIM_RFB_ATRIBUTOS_CNAE"] == "new.CNAECSV.zip"
    assert dims["DIM_RFB_PAIS"] == dims["DIM_RFB_MOTIVO_SITUACAO"] == "PAISCSV.MOTICSV.zip"
    assert dims["DIM_RFB_NATU_JUR"] is None and len(dims) == 7
    manifest = page_ops.build_manifest(routed, page_ops.resolve_dimensions(parsed, routed))
    names = sorted(r.name for r in manifest.where("file_group = 'Empresas'").collect())
    assert names == ["RFB_EMPRESAS_0", "RFB_EMPRESAS_1"]
    assert manifest.where("name = 'RFB_SOCIOS_0'").first().target_path == "landing/7/RAW/Socios/RFB_SOCIOS_0.zip"


SELECTOR_CASES = [
    ("*", {"RFB_EMPRESAS_0", "RFB_ESTAB_0", "RFB_SOCIOS_0", "DIM_RFB_QUALI_SOCIOS", "DIM_RFB_ATRIBUTOS_CNAE"}),
    ("empresas", {"RFB_EMPRESAS_0"}),
    ("socios", {"RFB_SOCIOS_0", "DIM_RFB_QUALI_SOCIOS"}),
    ("estab, cnae", {"RFB_ESTAB_0", "DIM_RFB_ATRIBUTOS_CNAE"}),
    ("Estabelecimentos", set()),
    ("dimensoes", set()),
    ("dim", {"DIM_RFB_QUALI_SOCIOS", "DIM_RFB_ATRIBUTOS_CNAE"}),
    ("", {"RFB_EMPRESAS_0", "RFB_ESTAB_0", "RFB_SOCIOS_0", "DIM_RFB_QUALI_SOCIOS", "DIM_RFB_ATRIBUTOS_CNAE"}),
    ("empresas,", {"RFB_EMPRESAS_0", "RFB_ESTAB_0", "RFB_SOCIOS_0", "DIM_RFB_QUALI_SOCIOS", "DIM_RFB_ATRIBUTOS_CNAE"}),
    (None, set()),
]


@pytest.mark.parametrize("selector, expected", SELECTOR_CASES)
def test_selector(spark, selector, expected):
    from pyspark.sql import functions as F
    files = spark.createDataFrame(
        [("Empresas", "RFB_EMPRESAS_0"), ("Estabelecimento", "RFB_ESTAB_0"), ("Socios", "RFB_SOCIOS_0"),
         ("Dimensoes", "DIM_RFB_QUALI_SOCIOS"), ("Dimensoes", "DIM_RFB_ATRIBUTOS_CNAE")],
        "file_group string, name string")
    req = spark.createDataFrame([(1, 1, selector, None)], "run_id bigint, source_id bigint, arquivo string, exec_manual string")
    parsed = refresh_ops.parse_run_requests(req).first().tokens
    tokens = F.lit(None).cast("array<string>") if parsed is None else F.array(*[F.lit(t) for t in parsed])
    picked = files.where(refresh_ops.selector_picks(tokens, F.col("file_group"), F.col("name")))
    assert {r.name for r in picked.collect()} == expected


@pytest.mark.parametrize("release, landed, force, stale", [
    ("20/01/2024", dt.date(2024, 1, 10), "0", True),
    ("10/01/2024", dt.date(2024, 1, 10), "0", False),
    ("05/02/2024", dt.date(2024, 1, 20), "0", True),
    ("20/12/2023", dt.date(2024, 1, 5), "0", False),
    ("10/01/2024", dt.date(2024, 1, 20), "1", True),
    (None, dt.date(2024, 1, 20), "0", False),
    (None, dt.date(2024, 1, 20), "1", True),
    ("10/01/2024", None, "0", True),
    ("10/01/2024", dt.date(2024, 1, 20), " 1", False),
])
def test_staleness(spark, release, landed, force, stale):
    body = f"<div>{LABEL}: {release}</div>" if release else "<div>no date</div>"
    pages = spark.createDataFrame([(1, 1, dt.datetime(2024, 2, 1), 200, body)],
                                  "fetch_id bigint, source_id bigint, fetched_at timestamp, status_code int, html string")
    listing = [(f"landing/1/RAW/{g}/f.zip", 1, dt.datetime.combine(landed, dt.time(12)), 5)
               for g in ("Empresas", "Estabelecimento", "Socios", "Dimensoes")] if landed else \
              [("landing/1/RAW/Simples/f.zip", 1, dt.datetime(2024, 1, 1), 5)]
    files = spark.createDataFrame(listing, "path string, source_id bigint, modified_at timestamp, length bigint")
    requests = spark.createDataFrame([(9, 1, "*", force, dt.datetime(2024, 3, 1))],
                                     "run_id bigint, source_id bigint, arquivo string, exec_manual string, requested_at timestamp")
    from cnpjlake.operators import pages as page_ops
    run_page = refresh_ops.run_pages(requests, pages)
    out = refresh_ops.detect_stale(requests, run_page, page_ops.extract_release_date(page_ops.parsed_pages(pages)),
                                   refresh_ops.landed_dates(files)).collect()
    assert len(out) == 4 and all(r.is_stale is stale for r in out)


def test_fetch_copies_bytes_and_fails_per_row(spark, small_root, tmp_path):
    source = tmp_path / "src"
    source.mkdir()
    rows = spark.read.parquet(os.path.join(small_root, "pages.parquet")).select("page_id", "html").collect()[:5]
    plan = []
    for r in rows:
        path = source / f"p{r.page_id}.html"
        path.write_bytes(r.html.encode("utf-8"))
        plan.append((1, 1, "Empresas", f"P{r.page_id}", path.as_uri(), f"landing/1/RAW/Empresas/P{r.page_id}.zip"))
    plan.append((1, 1, "Empresas", "missing", (source / "nope.html").as_uri(), "landing/1/RAW/Empresas/missing.zip"))
    plan.append((1, 1, "Dimensoes", "DIM_RFB_PAIS", None, "landing/1/RAW/Dimensoes/DIM_RFB_PAIS.zip"))
    df = spark.createDataFrame(plan, "run_id bigint, source_id bigint, file_group string, name string, url string, target_path string")
    lake, state = str(tmp_path / "lake"), str(tmp_path / "state")
    report = {r.name: r for r in fetch.fetch_files(df, lake, state, parallelism=3, schemes=("file",)).collect()}
    for r in rows:
        got = (tmp_path / "lake" / f"landing/1/RAW/Empresas/P{r.page_id}.zip").read_bytes()
        assert hashlib.md5(got).digest() == hashlib.md5(r.html.encode("utf-8")).digest()
        assert report[f"P{r.page_id}"].status == "ok" and report[f"P{r.page_id}"].n_bytes == len(got)
    assert report["missing"].status == "failed"
    assert report["DIM_RFB_PAIS"].status == "unresolved"
    leftovers = [p for p in (tmp_path / "lake").rglob("*") if ".part-" in p.name]
    assert leftovers == []
    # A rerun of the same run skips completed files even if their source disappeared.
    (source / f"p{rows[0].page_id}.html").unlink()
    again = {r.name: r.status for r in fetch.fetch_files(df, lake, state, parallelism=3, schemes=("file",)).collect()}
    assert again[f"P{rows[0].page_id}"] == "ok"


def test_run_page_as_of_rules(spark):
    t = dt.datetime
    pages = spark.createDataFrame([
        (1, 1, t(2024, 1, 1, 9, 0), 200, "x"),      # earlier hour
        (2, 1, t(2024, 1, 1, 10, 5), 200, "x"),     # same hour, before the request
        (3, 1, t(2024, 1, 1, 10, 5), 200, "x"),     # tie on time: greater fetch id wins
        (4, 1, t(2024, 1, 1, 10, 30), 200, "x"),    # exactly at the request: allowed
        (5, 1, t(2024, 1, 1, 10, 31), 200, "x"),    # after the request
        (6, 1, t(2024, 1, 1, 10, 10), 503, "x"),    # failed fetch
        (7, 1, t(2024, 1, 1, 10, 11), 200, None),   # no body
        (8, 2, t(2024, 1, 1, 8, 0), 200, "x"),
    ], "fetch_id bigint, source_id bigint, fetched_at timestamp, status_code int, html string")
    requests = spark.createDataFrame([
        (10, 1, t(2024, 1, 1, 10, 30)), (11, 1, t(2024, 1, 1, 10, 20)), (12, 1, t(2024, 1, 1, 9, 59)),
        (13, 1, t(2024, 1, 1, 8, 0)), (14, 2, t(2024, 1, 3, 0, 0)), (15, 3, t(2024, 1, 1, 0, 0)),
    ], "run_id bigint, source_id bigint, requested_at timestamp")
    got = {r.run_id: r.fetch_id for r in refresh_ops.run_pages(requests, pages).collect()}
    assert got == {10: 4, 11: 3, 12: 1, 13: None, 14: 8, 15: None}


def test_retries_only_transient_errors():
    import urllib.error

    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise urllib.error.HTTPError("u", 503, "busy", {}, None)
        return 7

    assert fetch.with_retries(flaky, attempts=3, backoff_s=0) == 7 and len(calls) == 3
    missing = []

    def gone():
        missing.append(1)
        raise urllib.error.HTTPError("u", 404, "missing", {}, None)

    with pytest.raises(urllib.error.HTTPError):
        fetch.with_retries(gone, attempts=3, backoff_s=0)
    assert len(missing) == 1


def test_fetch_pages_over_file_urls(spark, small_root, tmp_path):
    rows = spark.read.parquet(os.path.join(small_root, "pages.parquet")).select("page_id", "html").collect()[:3]
    sources = []
    for r in rows:
        path = tmp_path / f"page{r.page_id}.html"
        path.write_bytes(r.html.encode("utf-8"))
        sources.append((int(r.page_id), path.as_uri()))
    sources.append((999, (tmp_path / "missing.html").as_uri()))
    df = spark.createDataFrame(sources, "source_id bigint, url string")
    got = {r.source_id: r for r in fetch.fetch_pages(df, parallelism=2, schemes=("file",)).collect()}
    for r in rows:
        assert got[r.page_id].html == r.html and got[r.page_id].status_code == 200
        assert got[r.page_id].error is None and got[r.page_id].fetched_at is not None
    assert got[999].html is None and got[999].error is not None


def test_dense_ids_are_consecutive(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "k")
    ids = sorted(r.row_id for r in fetch.dense_ids(df, 41, "k").collect())
    assert ids == list(range(41, 1041))


class Publisher:
    """A stand-in web server with one file, which breaks off after ``sends`` bytes of each answer."""

    def __init__(self, content: bytes, version: str, sends: int, ranges: bool = True):
        self.content, self.version, self.sends, self.ranges, self.asked = content, version, sends, ranges, []

    def __call__(self, request, timeout):
        asked = {} if isinstance(request, str) else {name.lower(): value for name, value in request.header_items()}
        start = int(asked["range"][6:-1]) if self.ranges and asked.get("if-range") == self.version else 0
        self.asked.append(start)
        if start and start >= len(self.content):
            raise urllib.error.HTTPError("u", 416, "", {"Content-Range": f"bytes */{len(self.content)}"}, None)
        response = io.BytesIO(self.content[start:start + self.sends])
        response.headers = {"Last-Modified": self.version, "Content-Length": str(len(self.content) - start)}
        response.status = 206 if start else 200
        if start:
            response.headers["Content-Range"] = f"bytes {start}-{len(self.content) - 1}/{len(self.content)}"
        return response


def _copy_until_whole(tmp_path, publisher, monkeypatch):
    monkeypatch.setattr(downloads.urllib.request, "urlopen", publisher)
    for _ in range(20):
        assert not (tmp_path / "a.zip").exists()
        try:
            return downloads.copy_url("http://example.org/a.zip", pafs.LocalFileSystem(), str(tmp_path / "a.zip"), str(tmp_path / "unfinished"), 1.0)
        except TimeoutError:
            pass


@pytest.mark.parametrize("segment", [7, 1 << 20])
def test_a_broken_download_goes_on_where_it_stopped(tmp_path, monkeypatch, segment):
    monkeypatch.setattr(downloads, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(downloads, "_CHUNK", 3)
    content = bytes(range(100))
    publisher = Publisher(content, "Mon", 30)
    done = _copy_until_whole(tmp_path, publisher, monkeypatch)
    assert publisher.asked == [0, 30, 60, 90] and done == (100, 90, hashlib.sha256(content).hexdigest())
    assert (tmp_path / "a.zip").read_bytes() == content


def test_another_release_begins_anew(tmp_path, monkeypatch):
    monkeypatch.setattr(downloads.urllib.request, "urlopen", Publisher(b"old" * 10, "Mon", 20))
    with pytest.raises(TimeoutError):
        downloads.copy_url("http://example.org/a.zip", pafs.LocalFileSystem(), str(tmp_path / "a.zip"), str(tmp_path / "unfinished"), 1.0)
    for ranges in (True, False):
        done = _copy_until_whole(tmp_path, Publisher(b"new" * 10, "Tue", 30, ranges), monkeypatch)
        assert done[:2] == (30, 0) and (tmp_path / "a.zip").read_bytes() == b"new" * 10
        (tmp_path / "a.zip").unlink()


def test_a_landed_file_only_has_to_be_put_in_place(tmp_path, monkeypatch):
    """The run before stopped between the last byte and the end."""
    store = downloads.Unfinished(pafs.LocalFileSystem(), str(tmp_path / "unfinished"))
    with open(store.new_segment("Mon", 0), "wb") as out:
        out.write(b"whole")
    assert _copy_until_whole(tmp_path, Publisher(b"whole", "Mon", 9), monkeypatch)[:2] == (5, 5)
    assert (tmp_path / "a.zip").read_bytes() == b"whole"


def test_long_bodies_and_other_schemes_fail(tmp_path, monkeypatch):
    """A stand-in response that sends more bytes than it announces leaves nothing behind."""
    class Response(io.BytesIO):
        headers = {"Content-Length": "3"}

    monkeypatch.setattr(downloads.urllib.request, "urlopen", lambda url, timeout: Response(b"longer"))
    with pytest.raises(TimeoutError):
        downloads.copy_url("http://example.org/a.zip", pafs.LocalFileSystem(), str(tmp_path / "a.zip"), str(tmp_path / "u"), 1.0)
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    with pytest.raises(ValueError):
        fetch.open_url("file:///etc/hosts", 1.0)


def test_landing_is_reconciled_with_the_newest_page(spark):
    # Files offered and landed, made up for the test.
    path = "landing/1/RAW/Socios/{}".format
    day = dt.datetime(2024, 1, 5)
    offered = [(1, 1, "Socios", n, url, path(n)) for n, url in
               (("a", "u"), ("b", None), ("c", "u"), ("d", "u"), ("e", None), ("f.part", "u"))]
    manifest = spark.createDataFrame(offered, "fetch_id long, source_id long, file_group string, name string, url string, target_path string")
    release = spark.createDataFrame([(1, dt.date(2024, 1, 6))], "source_id long, release_date date")
    files = [(path("c"), 1, day, 0), (path("d"), 1, day, 5), (path("e"), 1, day, 5), (path("e"), 1, dt.datetime(2024, 1, 6), 0),
             (path("f.part"), 1, day, 1), (path("g"), 1, day, 0), ("landing/1/RAW/Simples/x", 1, day, 1), ("landing/2/RAW/Socios/x", 2, day, 1)]
    listing = spark.createDataFrame(files, "path string, source_id long, modified_at timestamp, length long")
    got = {r.path[-1:]: r.state for r in refresh_ops.reconcile_landing(manifest, release, listing).collect()}
    assert got == {"a": "missing", "b": "unresolved", "c": "empty", "d": "outdated", "e": "current", "t": "unfinished", "g": "leftover"}


def test_unused_pages_are_not_parsed(spark, small_root, monkeypatch):
    seen = []
    parse = acq.page_ops.parsed_pages
    monkeypatch.setattr(acq.page_ops, "parsed_pages", lambda pages: seen.append(pages) or parse(pages))
    acq.detect_stale(spark, small_root)
    requests, pages = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("solicitacoes", "paginas"))
    used = {r.fetch_id for r in refresh_ops.run_pages(requests, pages).collect()} - {None}
    assert [{r.fetch_id for r in df.collect()} for df in seen] == [used]


def test_runs_that_want_the_same_file_share_one_download(spark, tmp_path, monkeypatch):
    asked = []
    monkeypatch.setattr(fetch, "copy_url", lambda url, *rest: asked.append(url) or downloads.Copied(len(url), 0, ""))
    runs = pd.DataFrame([(n, 1, "Socios", "a", url, "landing/a.zip") for n, url in enumerate(["u", "u", "vv", "u", "u"])],
                        columns=["run_id", "source_id", "file_group", "name", "url", "target_path"])
    report = pd.concat(fetch._fetch_batches(iter([runs[:1], runs[1:]]), str(tmp_path / "lake"), str(tmp_path / "state"), 1.0, ("http",)))
    assert asked == ["u", "vv", "u"] and list(report["n_bytes"]) == [1, 1, 2, 1, 1] and set(report["status"]) == {"ok"}


def test_fetched_pages_are_stored_with_new_ids(spark, small_root, monkeypatch):
    stored = []
    write = acq.workspace.materialize
    monkeypatch.setattr(acq.workspace, "materialize", lambda df, job: stored.append(write(df, job)) or stored[-1])
    out = acq.fetch_listing_pages(spark, small_root, timeout=1.0)
    pages = spark.read.parquet(f"{small_root}/paginas.parquet")
    last, sources = pages.agg({"fetch_id": "max"}).first()[0], pages.select("source_id").distinct().count()
    assert out is stored[-1]
    assert sorted(r.fetch_id for r in out.collect()) == list(range(last + 1, last + 1 + sources))


def _land(lake, path: str, content: bytes, day: int) -> None:
    file = lake / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc).timestamp(),) * 2)


def test_landing_area_is_listed_with_empty_files(spark, tmp_path):
    landed = {"landing/1/RAW/Socios/a.zip": b"abc", "landing/1/RAW/Socios/b.zip": b"", "landing/x/c d": b"1", "landing/e": b"", "other/f": b"1"}
    for day, (path, content) in enumerate(landed.items(), 1):
        _land(tmp_path, path, content, day)
    (tmp_path / "landing" / "2" / "RAW").mkdir(parents=True)
    got = {r.path: (r.source_id, r.length, r.modified_at.day) for r in scan_landing(spark, str(tmp_path)).collect()}
    assert got == {"landing/1/RAW/Socios/a.zip": (1, 3, 1), "landing/1/RAW/Socios/b.zip": (1, 0, 2), "landing/x/c d": (None, 1, 3), "landing/e": (None, 0, 4)}


def test_refresh_decisions_from_real_files(spark, tmp_path):
    """One source with a page of 5 January that offers one file a group, and three requests, made up for the test."""
    page = ('<a class="external-link" href="u/0.EMPRECSV.zip">a</a><a class="external-link" href="u/0.ESTABELE.zip">b</a>'
            '<a class="external-link" href="u/0.SOCIOCSV.zip">c</a><div>Data da última extração: 05/01/2024</div>')
    t = dt.datetime(2024, 1, 6)
    spark.createDataFrame([(1, 1, "u", t, 200, page)], "fetch_id long, source_id long, url string, fetched_at timestamp, status_code int, html string") \
        .write.parquet(str(tmp_path / "paginas.parquet"))
    spark.createDataFrame([(1, 1, "*", None, t), (2, 1, "socios", "1", t), (3, 2, "*", None, t)],
                          "run_id long, source_id long, arquivo string, exec_manual string, requested_at timestamp") \
        .write.parquet(str(tmp_path / "solicitacoes.parquet"))
    for group, content, day in (("Empresas", b"x", 4), ("Estabelecimento", b"", 5), ("Dimensoes", b"x", 9)):
        _land(tmp_path, f"landing/1/RAW/{group}/a.zip", content, day)
    got = {(r.run_id, r.file_group): (r.n_files, r.landed_date and r.landed_date.day, r.is_stale, r.n_planned, r.signal[-3])
           for r in acq.refresh_from_landing_area(spark, str(tmp_path), str(tmp_path)).collect()}
    assert got == {
        (1, "Empresas"): (1, 4, True, 1, "1"), (1, "Estabelecimento"): (1, 5, False, 0, "1"),
        (1, "Socios"): (0, None, True, 1, "1"), (1, "Dimensoes"): (1, 9, False, 0, "1"),
        (2, "Empresas"): (1, 4, True, 0, "1"), (2, "Estabelecimento"): (1, 5, True, 0, "1"),
        (2, "Socios"): (0, None, True, 1, "1"), (2, "Dimensoes"): (1, 9, True, 1, "1"),
        **{(3, group): (0, None, True, 0, "1") for group in ("Empresas", "Estabelecimento", "Socios", "Dimensoes")}}


def test_refresh_can_go_by_the_landing_area_itself(spark, small_root, tmp_path):
    """An empty landing area makes every group with a known release stale."""
    out = acq._staleness(spark, small_root, scan_landing(spark, str(tmp_path)))[3]
    assert out.where("landed_date is not null").isEmpty() and not out.where("is_stale").isEmpty()
