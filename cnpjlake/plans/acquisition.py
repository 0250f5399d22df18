"""Acquisition jobs: from fetched listing pages and the landing listing to downloads and a signal.

Per request (``solicitacoes``), the job finds the page it should trust, reads the file links and
release date from it, compares the release with what has landed, selects the stale files the
request asked for, downloads them in parallel and tells the caller whether to continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake import workspace
from cnpjlake.operators import pages as page_ops
from cnpjlake.operators import refresh as refresh_ops
from cnpjlake.sources import fetch
from cnpjlake.sources.landing import scan_landing
from cnpjlake.sources.registry import read_table
from cnpjlake.workspace import checkpoint


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.parsed_pages(read_table(spark, root, "paginas"))


def _parsed_once(spark: SparkSession, root: str) -> DataFrame:
    """Parsed pages, checkpointed so each page is parsed once however often it is used."""
    workspace.ensure_spark_checkpoint_dir(spark)
    return _parsed(spark, root).transform(checkpoint)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every external-link anchor of each fetched page, in page order."""
    return page_ops.extract_links(_parsed(spark, root))


def extract_release_date(spark: SparkSession, root: str) -> DataFrame:
    """The publisher's 'last extraction' text and date of each fetched page."""
    return page_ops.extract_release_date(_parsed(spark, root))


def route_links(spark: SparkSession, root: str) -> DataFrame:
    """Extracted links with the shard group their address routes to."""
    return page_ops.route_links(page_ops.extract_links(_parsed(spark, root)))


def resolve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Each page's address for each of the seven lookup files."""
    parsed = _parsed_once(spark, root)
    routed = page_ops.route_links(page_ops.extract_links(parsed))
    return page_ops.resolve_dimensions(parsed, routed)


def _manifest(parsed: DataFrame) -> DataFrame:
    routed = page_ops.route_links(page_ops.extract_links(parsed))
    return page_ops.build_manifest(routed, page_ops.resolve_dimensions(parsed, routed))


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file each page offers, with its numbered landing name and target path."""
    return _manifest(_parsed_once(spark, root))


def count_files(spark: SparkSession, root: str) -> DataFrame:
    """Files each page offers per group, before any selection."""
    parsed = _parsed_once(spark, root)
    return page_ops.count_files(parsed, page_ops.route_links(page_ops.extract_links(parsed)))


def landed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each source's four landing groups with the day of their newest file."""
    return refresh_ops.landed_dates(read_table(spark, root, "arquivos"))


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, empty and unfinished files and newest change per source and folder."""
    return refresh_ops.landed_file_inventory(read_table(spark, root, "arquivos"))


def parse_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each download request's selector tokens and force decision."""
    return refresh_ops.parse_run_requests(read_table(spark, root, "solicitacoes"))


def _parsed_only(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """The pages whose ``fetch_id`` is wanted, parsed once; the others are not parsed."""
    chosen = pages.join(wanted.select("fetch_id").distinct(), "fetch_id", "left_semi")
    return page_ops.parsed_pages(chosen).transform(checkpoint)


def _staleness(spark: SparkSession, root: str, listing: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Requests, the page of each, those pages parsed, and the decisions, by ``listing`` or the stored one."""
    requests, pages = read_table(spark, root, "solicitacoes"), read_table(spark, root, "paginas")
    run_page = refresh_ops.run_pages(requests, pages).transform(checkpoint)
    parsed = _parsed_only(pages, run_page)
    stale = refresh_ops.detect_stale(
        requests, run_page, page_ops.extract_release_date(parsed),
        refresh_ops.landed_dates(read_table(spark, root, "arquivos") if listing is None else listing),
    )
    return requests, run_page, parsed, stale


def detect_stale(spark: SparkSession, root: str) -> DataFrame:
    """Per request and file group: release and landed dates, force flag and staleness."""
    return _staleness(spark, root)[3]


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the stale files its selector picks."""
    requests, run_page, parsed, stale = _staleness(spark, root)
    return refresh_ops.plan_downloads(requests, run_page, _manifest(parsed), stale)


def refresh_signal(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the JSON continue signal."""
    return refresh_ops.refresh_signal(detect_stale(spark, root))


def refresh_from_landing_area(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Decide each request by the files that lie in the landing area of ``lake_root``, not by a stored listing.

    The storage is listed once, before any decision, so files that arrive meanwhile change nothing.
    """
    listing = workspace.materialize(scan_landing(spark, lake_root), "landing-listing")
    requests, run_page, parsed, stale = _staleness(spark, root, listing)
    stale = stale.transform(checkpoint)
    plan = refresh_ops.plan_downloads(requests, run_page, _manifest(parsed), stale)
    return refresh_ops.refresh_decisions(stale, refresh_ops.landed_dates(listing), plan)


def reconcile_landing_with_release(spark: SparkSession, root: str) -> DataFrame:
    """Each source's landed files against those its newest page offers, to see before a load what is amiss."""
    pages = read_table(spark, root, "paginas")
    parsed = _parsed_only(pages, refresh_ops.newest_pages(pages))
    return refresh_ops.reconcile_landing(_manifest(parsed), page_ops.extract_release_date(parsed), read_table(spark, root, "arquivos"))


def landing_lag_by_group(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's landed files trail its announced releases, per file group."""
    return refresh_ops.landing_lag(detect_stale(spark, root))


def page_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """How each source's page fetches went."""
    parsed = _parsed_once(spark, root)
    return refresh_ops.page_fetch_health(read_table(spark, root, "paginas"), page_ops.extract_release_date(parsed))


def release_history_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Each release date a source announced, with first and last sighting."""
    parsed = _parsed_once(spark, root)
    return refresh_ops.release_history(read_table(spark, root, "paginas"), page_ops.extract_release_date(parsed))


def run_refresh(spark: SparkSession, root: str, lake_root: str, run_folder: str,
                state_root: str, parallelism: int = 8, timeout: float = 60.0,
                listing: DataFrame | None = None, mirror: str | None = None,
                schemes: tuple[str, ...] = fetch.WEB) -> dict[str, DataFrame]:
    """The whole acquisition run, writing each stage once under ``run_folder``.

    1. staleness decisions and the download plan are written before any download starts, so
       files arriving during the run cannot change them;
    2. planned files are fetched in parallel into ``lake_root`` (report written once);
    3. the per-request signal is written for the caller.
    ``listing`` tells what has landed, such as ``scan_landing(spark, lake_root)``; without it, the
    stored listing does. ``mirror`` is the address of a copy of the publisher's files, kept under
    their target paths, to download from instead.
    Returns the written ``plan``, ``report`` and ``signals`` tables.
    """
    requests, run_page, parsed, stale = _staleness(spark, root, listing)
    stale.write.mode("overwrite").parquet(f"{run_folder}/staleness")
    stale = spark.read.parquet(f"{run_folder}/staleness")
    refresh_ops.refresh_signal(stale).write.mode("overwrite").parquet(f"{run_folder}/signals")
    plan = refresh_ops.plan_downloads(requests, run_page, _manifest(parsed), stale)
    if mirror is not None:
        plan = plan.withColumn("url", F.when(F.col("url").isNotNull(), F.concat(F.lit(mirror.rstrip("/") + "/"), "target_path")))
    plan.write.mode("overwrite").parquet(f"{run_folder}/plan")
    plan = spark.read.parquet(f"{run_folder}/plan")
    fetch.fetch_files(plan, lake_root, state_root, parallelism, timeout, schemes) \
        .write.mode("overwrite").parquet(f"{run_folder}/report")
    return {
        "plan": plan,
        "report": spark.read.parquet(f"{run_folder}/report"),
        "signals": spark.read.parquet(f"{run_folder}/signals"),
    }


def refresh_registry_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the acquisition job for every request and return each planned file with its run's
    signal. Downloads land under the session's checkpoint folder; the per-file report and the
    signals are written beside the plan."""
    out = run_refresh(
        spark, root,
        lake_root=workspace.job_folder(spark, "lake"),
        run_folder=workspace.fresh_run_folder(spark, "refresh"),
        state_root=workspace.job_folder(spark, "refresh", "state"),
    )
    return out["plan"].join(out["signals"].select("run_id", "signal"), "run_id").select(
        "run_id", "source_id", "file_group", "name", "url", "target_path", "signal")


def fetch_planned_files(spark: SparkSession, root: str) -> DataFrame:
    """Download every planned file in parallel; bytes and status per file."""
    out = run_refresh(
        spark, root,
        lake_root=workspace.job_folder(spark, "lake"),
        run_folder=workspace.fresh_run_folder(spark, "refresh"),
        state_root=workspace.job_folder(spark, "refresh", "state"),
    )
    return out["report"]


def finish_downloads(plan: DataFrame, lake_root: str, state_root: str, parallelism: int = 8, timeout: float = 60.0,
                     schemes: tuple[str, ...] = fetch.WEB) -> DataFrame:
    """Finish the planned downloads from where they stopped, as far as their files are still the same version.

    One row per finished file with the bytes that had landed before and those fetched now; a file that
    fails is left for the next call, which goes on from what has landed by then.
    """
    report = workspace.materialize(fetch.fetch_files(plan, lake_root, state_root, parallelism, timeout, schemes), "finished-downloads")
    return report.where(F.col("status") == fetch.STATUS_OK).select(
        F.col("target_path").alias("path"), "source_id", "n_bytes", "n_kept", (F.col("n_bytes") - F.col("n_kept")).alias("n_fetched"), "sha256")


def fetch_listing_pages(spark: SparkSession, root: str, timeout: float = 60.0) -> DataFrame:
    """Fetch each tracked source's page (its most recently fetched url) and store the results as
    new page fetches, with ids after the largest existing one; the stored table is returned."""
    pages = read_table(spark, root, "paginas")
    sources = pages.groupBy("source_id").agg(F.max_by("url", F.struct("fetched_at", "fetch_id")).alias("url"))
    sources = workspace.materialize(sources, "page-sources")
    next_id = pages.agg(F.coalesce(F.max("fetch_id"), F.lit(0)) + 1).first()[0]
    ids = fetch.dense_ids(sources, next_id, "source_id").select(F.col("source_id").alias("_source"), F.col("row_id").alias("fetch_id"))
    fetched = fetch.fetch_pages(sources, timeout=timeout).join(ids, F.col("source_id").eqNullSafe(F.col("_source")))
    return workspace.materialize(fetched.select(
        "fetch_id", "source_id", "url", "fetched_at", "status_code", "html", "error"), "page-fetches")


# SQL restatements over the same tables. Pages are read with regular expressions instead of an
# HTML parser (comments, scripts and styles removed first; class-less divs are bare <div>), so
# they agree with the parser on pages of the publisher's usual shape.
PARSED_PAGES_CTE = r"""
pg AS (
  SELECT fetch_id, source_id, fetched_at, status_code,
    regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
      '(?s)<script\b.*?</script\s*>', '', 'g'), '(?s)<style\b.*?</style\s*>', '', 'g') AS body
  FROM paginas WHERE html IS NOT NULL
),
parsed AS (
  SELECT fetch_id, source_id, fetched_at, status_code,
    list_transform(
      list_filter(regexp_extract_all(body, '<a\s[^>]*>'),
        lambda t: regexp_matches(t, 'class="([^"]*\s)?external-link(\s[^"]*)?"') AND regexp_matches(t, '\shref=')),
      lambda t: replace(replace(replace(regexp_extract(t, 'href="([^"]*)"', 1), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')
    ) AS links,
    list_filter(
      list_transform(regexp_extract_all(body, '(?s)<div>(.*?)</div>', 1),
        lambda d: replace(regexp_replace(d, '<[^>]*>', '', 'g'), '&amp;', '&')),
      lambda t: split_part(t, ':', 1) = 'Data da última extração') AS label_divs
  FROM pg
),
releases AS (
  SELECT fetch_id, source_id,
    CASE WHEN len(label_divs) > 0 THEN trim(split_part(label_divs[-1], ':', 2)) END AS release_text
  FROM parsed
),
release_dates AS (
  SELECT fetch_id, source_id, release_text,
    try_cast(regexp_extract(release_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
      lpad(regexp_extract(release_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2), 2, '0') || '-' ||
      lpad(regexp_extract(release_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), 2, '0') AS DATE)
      AS release_date
  FROM releases
),
links AS (
  SELECT fetch_id, source_id, unnest(links) AS url, CAST(generate_subscripts(links, 1) - 1 AS INTEGER) AS pos
  FROM parsed
),
routed AS (
  SELECT fetch_id, source_id, pos, url,
    CASE WHEN contains(url, 'EMPRE') THEN 'Empresas' WHEN contains(url, 'ESTABE') THEN 'Estabelecimento'
         WHEN contains(url, 'SOCIO') THEN 'Socios' END AS file_group
  FROM links
),
catalog(token, name) AS (VALUES ('PAISCSV', 'DIM_RFB_PAIS'), ('SIMPLES', 'DIM_RFB_SIMPLES_NACIONAL'),
  ('CNAECSV', 'DIM_RFB_ATRIBUTOS_CNAE'), ('MOTICSV', 'DIM_RFB_MOTIVO_SITUACAO'),
  ('MUNICCSV', 'DIM_RFB_MUNICIPIOS'), ('NATJUCSV', 'DIM_RFB_NATU_JUR'), ('QUALSCSV', 'DIM_RFB_QUALI_SOCIOS')),
dims AS (
  SELECT p.fetch_id, p.source_id, c.name,
    (SELECT r.url FROM routed r WHERE r.fetch_id = p.fetch_id AND r.file_group IS NULL
       AND contains(r.url, c.token) ORDER BY r.pos DESC LIMIT 1) AS url
  FROM parsed p CROSS JOIN catalog c
),
manifest AS (
  SELECT fetch_id, source_id, file_group,
    CASE file_group WHEN 'Empresas' THEN 'RFB_EMPRESAS_' WHEN 'Estabelecimento' THEN 'RFB_ESTAB_'
      ELSE 'RFB_SOCIOS_' END
      || CAST(row_number() OVER (PARTITION BY fetch_id, file_group ORDER BY pos) - 1 AS VARCHAR) AS name,
    url
  FROM routed WHERE file_group IS NOT NULL
  UNION ALL
  SELECT fetch_id, source_id, 'Dimensoes', name, url FROM dims
),
manifest_paths AS (
  SELECT *, 'landing/' || CAST(source_id AS VARCHAR) || '/RAW/' || file_group || '/' || name || '.zip'
    AS target_path FROM manifest
),
groups(file_group) AS (VALUES ('Empresas'), ('Estabelecimento'), ('Socios'), ('Dimensoes')),
landed AS (
  SELECT s.source_id, g.file_group,
    CAST(max(a.modified_at) AT TIME ZONE 'UTC' AS DATE) AS landed_date,
    CAST(count(DISTINCT a.path) AS BIGINT) AS n_files
  FROM (SELECT DISTINCT source_id FROM arquivos) s CROSS JOIN groups g
  LEFT JOIN arquivos a ON a.source_id = s.source_id
    AND starts_with(a.path, 'landing/' || CAST(s.source_id AS VARCHAR) || '/RAW/' || g.file_group || '/')
  GROUP BY s.source_id, g.file_group
),
run_page AS (
  SELECT r.run_id, r.source_id,
    (SELECT p.fetch_id FROM paginas p WHERE p.source_id = r.source_id AND p.status_code = 200
       AND p.html IS NOT NULL AND p.fetched_at <= r.requested_at
     ORDER BY p.fetched_at DESC, p.fetch_id DESC LIMIT 1) AS fetch_id
  FROM solicitacoes r
),
stale AS (
  SELECT r.run_id, r.source_id, g.file_group, d.release_date, l.landed_date,
    coalesce(r.exec_manual = '1', false) AS forced,
    coalesce(r.exec_manual = '1', false) OR l.landed_date IS NULL
      OR coalesce(d.release_date > l.landed_date, false) AS is_stale
  FROM solicitacoes r CROSS JOIN groups g
  JOIN run_page rp ON rp.run_id = r.run_id
  LEFT JOIN release_dates d ON d.fetch_id = rp.fetch_id
  LEFT JOIN landed l ON l.source_id = r.source_id AND l.file_group = g.file_group
),
plan AS (
  SELECT r.run_id, rp.source_id, m.file_group, m.name, m.url, m.target_path
  FROM solicitacoes r
  JOIN run_page rp ON rp.run_id = r.run_id
  JOIN manifest_paths m ON m.fetch_id = rp.fetch_id
  JOIN stale s ON s.run_id = r.run_id AND s.file_group = m.file_group AND s.is_stale
  WHERE len(list_filter(list_transform(string_split(upper(r.arquivo), ','), lambda t: trim(t)),
    lambda t: t = '*' OR contains(CASE WHEN m.file_group = 'Dimensoes' THEN m.name ELSE upper(m.file_group) END, t))) > 0
),
signals AS (
  SELECT run_id, source_id,
    CASE WHEN bool_or(is_stale) THEN '{"continue":"1"}' ELSE '{"continue":"0"}' END AS signal
  FROM stale GROUP BY run_id, source_id
)
"""


def _with(select: str) -> str:
    return "WITH " + PARSED_PAGES_CTE.strip() + "\n" + select


EXTRACT_LINKS_SQL = _with("SELECT fetch_id, source_id, pos, url FROM links")
EXTRACT_RELEASE_DATE_SQL = _with("SELECT fetch_id, source_id, release_text, release_date FROM release_dates")
ROUTE_LINKS_SQL = _with("SELECT fetch_id, source_id, pos, url, file_group FROM routed")
RESOLVE_DIMENSIONS_SQL = _with("SELECT fetch_id, source_id, name, url FROM dims")
BUILD_MANIFEST_SQL = _with("SELECT fetch_id, source_id, file_group, name, url, target_path FROM manifest_paths")
COUNT_FILES_SQL = _with("""
SELECT p.fetch_id, p.source_id, g.file_group,
  CAST(CASE WHEN g.file_group = 'Dimensoes' THEN 7
    ELSE (SELECT count(*) FROM routed r WHERE r.fetch_id = p.fetch_id AND r.file_group = g.file_group) END
    AS BIGINT) AS n_files
FROM parsed p CROSS JOIN groups g""")
LANDED_DATES_SQL = _with("SELECT source_id, file_group, landed_date, n_files FROM landed")
DETECT_STALE_SQL = _with(
    "SELECT run_id, source_id, file_group, release_date, landed_date, forced, is_stale FROM stale")
PLAN_DOWNLOADS_SQL = _with("SELECT run_id, source_id, file_group, name, url, target_path FROM plan")
REFRESH_SIGNAL_SQL = _with("SELECT run_id, source_id, signal FROM signals")
REFRESH_REGISTRY_RUN_SQL = _with("""
SELECT p.run_id, p.source_id, p.file_group, p.name, p.url, p.target_path, s.signal
FROM plan p JOIN signals s ON s.run_id = p.run_id""")
LANDING_LAG_BY_GROUP_SQL = _with("""
SELECT source_id, file_group, count(*) AS n_requests, count(*) FILTER (WHERE is_stale) AS n_stale,
  count(release_date - landed_date) AS n_dated, CAST(max(release_date - landed_date) AS INTEGER) AS max_lag_days,
  avg(release_date - landed_date) AS avg_lag_days
FROM stale GROUP BY source_id, file_group""")
PAGE_FETCH_HEALTH_SQL = _with("""
SELECT g.source_id, count(*) AS n_fetches,
  count(*) FILTER (WHERE g.status_code = 200) AS n_ok,
  count(*) FILTER (WHERE g.status_code IS NULL OR g.status_code <> 200) AS n_failed,
  count(*) FILTER (WHERE g.html IS NULL) AS n_no_html,
  count(*) FILTER (WHERE g.status_code = 200 AND g.html IS NOT NULL AND d.release_date IS NULL)
    AS n_ok_without_date,
  max(g.fetched_at) FILTER (WHERE g.status_code = 200 AND g.html IS NOT NULL) AS last_ok_at
FROM paginas g LEFT JOIN release_dates d ON d.fetch_id = g.fetch_id
GROUP BY g.source_id""")
RELEASE_HISTORY_PER_SOURCE_SQL = _with("""
SELECT d.source_id, d.release_date, min(g.fetched_at) AS first_seen, max(g.fetched_at) AS last_seen,
  count(*) AS n_fetches
FROM release_dates d JOIN paginas g ON g.fetch_id = d.fetch_id
WHERE g.status_code = 200 AND d.release_date IS NOT NULL
GROUP BY d.source_id, d.release_date""")
LANDED_FILE_INVENTORY_SQL = r"""
WITH f AS (
  SELECT source_id, regexp_extract(path, '^landing/([^/]+)/RAW/([^/]+)/(.*)$', 2) AS folder, path,
    max(length) AS size, max(modified_at) AS modified_at
  FROM arquivos
  WHERE regexp_extract(path, '^landing/([^/]+)/RAW/([^/]+)/(.*)$', 1) = CAST(source_id AS VARCHAR)
  GROUP BY source_id, folder, path
)
SELECT source_id, folder, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS total_bytes,
  count(*) FILTER (WHERE size = 0) AS n_empty, count(*) FILTER (WHERE ends_with(path, '.part')) AS n_partial,
  max(modified_at) AS newest
FROM f GROUP BY source_id, folder
"""
PARSE_RUN_REQUESTS_SQL = r"""
SELECT run_id, source_id,
  list_transform(string_split(upper(arquivo), ','), lambda t: trim(t)) AS tokens,
  coalesce(exec_manual = '1', false) AS forced,
  coalesce(len(list_filter(list_transform(string_split(upper(arquivo), ','), lambda t: trim(t)),
    lambda t: t = '*' OR t = '')) > 0, false) AS picks_all
FROM solicitacoes
"""
