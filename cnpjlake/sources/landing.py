"""Listing the landing area: which archives have landed, when, and how large they are."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake.executor_code import ship_by_value
from cnpjlake.sources.storage import filesystem

ship_by_value(__name__)

_FILES = "path string, modified_us bigint, length bigint"


def _list_folders(batches: Iterator[pd.DataFrame], lake_root: str) -> Iterator[pd.DataFrame]:
    storage, base = filesystem(lake_root)
    base = base.rstrip("/")
    for batch in batches:
        for entry in batch["entry"]:
            found = storage.get_file_info(f"{base}/{entry}")
            if found.type == pafs.FileType.Directory:
                found = storage.get_file_info(pafs.FileSelector(found.path, allow_not_found=True, recursive=True))
            else:
                found = [found]
            files = [(entry + info.path.rstrip("/").rsplit(entry, 1)[1], info.mtime_ns // 1000, info.size) for info in found if info.is_file]
            yield pd.DataFrame(files, columns=[c.split()[0] for c in _FILES.split(", ")])


def scan_landing(spark: SparkSession, lake_root: str, parallelism: int = 64) -> DataFrame:
    """Every file under ``<lake_root>/landing/`` as ``path, source_id, modified_at, length``.

    Only metadata is read, and empty files are listed too, which Spark's own file sources leave out. The
    sources' folders are listed by as many tasks at a time as ``parallelism`` says. ``path`` is relative
    to ``lake_root`` (``landing/<source_id>/RAW/...``) and ``source_id`` comes from it (NULL when the
    folder name is not a number). A missing landing folder lists as no files.
    """
    storage, base = filesystem(lake_root)
    found = storage.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/landing", allow_not_found=True))
    entries = spark.createDataFrame([(f"landing/{info.base_name}",) for info in found], "entry string")
    files = entries.repartition(max(1, min(parallelism, len(found))), "entry").mapInPandas(lambda batches: _list_folders(batches, lake_root), _FILES)
    return files.select("path", F.regexp_extract("path", r"^landing/([^/]+)/", 1).try_cast("bigint").alias("source_id"),
                        F.timestamp_micros("modified_us").alias("modified_at"), "length")


def read_landed(files: DataFrame, lake_root: str, parallelism: int = 64) -> DataFrame:
    """The listed ``files`` with their ``content``, as ``path, source_id, modified_at, content``; no other file is opened."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = filesystem(lake_root)
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                with storage.open_input_stream(f"{base.rstrip('/')}/{path}", compression=None) as file:
                    yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([file.read()], pa.binary())], [*batch.schema.names, "content"])

    return (files.select("path", "source_id", "modified_at").repartition(parallelism, "path")
            .mapInArrow(read, "path string, source_id bigint, modified_at timestamp, content binary"))
