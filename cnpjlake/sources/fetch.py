"""Fetching listing pages and planned files on executors.

Both fetchers run in ``mapInPandas`` so many downloads proceed in parallel; the number of
partitions caps the load put on the publisher. A file gets to its place only when complete, so a
reader never sees a partial file; a download that broke off goes on from the bytes that landed (see
``downloads``), and a completion marker per run lets a rerun skip what already arrived.
Spark may retry a task, so every write is idempotent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.error
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs

from cnpjlake.executor_code import ship_by_value
from cnpjlake.sources.downloads import WEB, Copied, copy_url, open_url
from cnpjlake.sources.storage import filesystem as _filesystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FETCH_REPORT_SCHEMA = (
    "run_id bigint, source_id bigint, file_group string, name string, url string, "
    "target_path string, n_bytes bigint, status string, error string, n_kept bigint, sha256 string"
)
PAGE_FETCH_SCHEMA = (
    "source_id bigint, url string, fetched_at timestamp, status_code int, html string, error string"
)
# Status of a planned file after a fetch attempt.
STATUS_OK, STATUS_FAILED, STATUS_UNRESOLVED = "ok", "failed", "unresolved"
# Folder below the lake's root for downloads that have not ended.
UNFINISHED = "_unfinished"


def _exists(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def _marker_name(target: str, url: str) -> str:
    return unfinished_name(target, url) + ".json"


def unfinished_name(target: str, url: str) -> str:
    """The name below ``UNFINISHED`` under which the bytes of a download land."""
    return hashlib.sha1(f"{target}\n{url}".encode("utf-8")).hexdigest()


def _transient(error: BaseException) -> bool:
    """Worth another try: server-side HTTP errors and timeouts (not missing hosts or files)."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code >= 500
    if isinstance(error, urllib.error.URLError):
        return isinstance(error.reason, TimeoutError)
    return isinstance(error, TimeoutError)


def with_retries(action, attempts: int = 3, backoff_s: float = 1.0):
    """Run ``action()``; on a transient error try again after 1x, 2x, ... ``backoff_s``."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception as error:
            if attempt == attempts or not _transient(error):
                raise
            time.sleep(backoff_s * attempt)


def _fetch_batches(batches: Iterator[pd.DataFrame], landing_root: str, state_root: str,
                   timeout: float, schemes: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    filesystem, base = _filesystem(landing_root)
    state_fs, state_base = _filesystem(state_root)
    # What this task copied last: runs that want the same file at the same place share one download.
    copied = (None, None, None)
    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            url, target = row["url"], row["target_path"]
            done, status, error = Copied(None, None, None), STATUS_OK, None
            marker = f"{state_base}/run={row['run_id']}/{_marker_name(target, url or '')}"
            full_target = f"{base.rstrip('/')}/{target}"
            if url is None:
                status, error = STATUS_UNRESOLVED, "no link for this file on the page"
            elif _exists(state_fs, marker) and _exists(filesystem, full_target):
                with state_fs.open_input_stream(marker) as f:
                    known = json.loads(f.read().decode("utf-8"))
                    done = Copied(*[known.get(field) for field in Copied._fields])
            else:
                try:
                    if copied[:2] != (full_target, url):
                        copied = (None, None, None)
                        landing = f"{base.rstrip('/')}/{UNFINISHED}/{unfinished_name(target, url)}"
                        copied = (full_target, url, with_retries(lambda: copy_url(url, filesystem, full_target, landing, timeout, schemes)))
                    done = copied[2]
                    state_fs.create_dir(marker.rsplit("/", 1)[0], recursive=True)
                    with state_fs.open_output_stream(marker) as f:
                        f.write(json.dumps({"target": target, **done._asdict()}).encode("utf-8"))
                except Exception as exc:
                    status, error = STATUS_FAILED, f"{type(exc).__name__}: {exc}"
            out.append({**{k: row[k] for k in ("run_id", "source_id", "file_group", "name", "url", "target_path")},
                        "status": status, "error": error, **done._asdict()})
        report = pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_REPORT_SCHEMA.split(", ")])
        yield report.astype({"n_bytes": "Int64", "n_kept": "Int64"})


def fetch_files(plan: DataFrame, landing_root: str, state_root: str, parallelism: int = 8,
                timeout: float = 60.0, schemes: tuple[str, ...] = WEB) -> DataFrame:
    """Copy every planned ``url`` to ``<landing_root>/<target_path>``; one report row per file.

    ``plan`` needs ``run_id, source_id, file_group, name, url, target_path``. A NULL url is
    ``unresolved``; where runs share a target, the file of the latest run is the one left, and
    runs in a row that want the same url share its download. A failing url fails only its own
    row, and what has landed of it is kept for the next attempt (``n_kept`` bytes of a finished file came that way). Completed files of a run are recorded
    under ``state_root`` so a rerun of the same run fetches only what is missing. The result is
    lazy: write it once (the plan jobs do) rather than evaluating it twice.
    """
    def run(batches):
        return _fetch_batches(batches, landing_root, state_root, timeout, schemes)

    return plan.repartition(parallelism, "target_path").sortWithinPartitions("target_path", "run_id").mapInPandas(run, FETCH_REPORT_SCHEMA)


def _fetch_page_batches(batches: Iterator[pd.DataFrame], timeout: float, schemes: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, html, error = None, None, None
            try:
                with open_url(row["url"], timeout, schemes) as response:
                    status = getattr(response, "status", None) or 200
                    charset = response.headers.get_content_charset() or "utf-8"
                    html = response.read().decode(charset, errors="replace")
            except urllib.error.HTTPError as exc:
                status, error = exc.code, f"HTTPError: {exc.reason}"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            out.append({"source_id": row["source_id"], "url": row["url"], "fetched_at": fetched_at,
                        "status_code": status, "html": html, "error": error})
        frame = pd.DataFrame(out, columns=["source_id", "url", "fetched_at", "status_code", "html", "error"])
        frame["status_code"] = frame["status_code"].astype("Int32")
        yield frame


def fetch_pages(sources: DataFrame, parallelism: int = 8, timeout: float = 60.0,
                schemes: tuple[str, ...] = WEB) -> DataFrame:
    """Fetch each ``(source_id, url)`` once: time (UTC), HTTP status, body and error text."""
    def run(batches):
        return _fetch_page_batches(batches, timeout, schemes)

    return sources.repartition(parallelism, "source_id").mapInPandas(run, PAGE_FETCH_SCHEMA)


def dense_ids(df: DataFrame, start: F.Column | int, order: str) -> DataFrame:
    """Add ``row_id``: consecutive ids from ``start`` without moving rows to one task.

    Rows are numbered inside each partition, and each partition is offset by the row counts of
    the partitions before it (a table with one row per partition).
    """
    tagged = df.withColumn("_part", F.spark_partition_id())
    counts = tagged.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("_n", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
        .withColumn("row_id", (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_n") - 1).cast("bigint"))
        .drop("_part", "_offset", "_n")
    )


ship_by_value(__name__)
