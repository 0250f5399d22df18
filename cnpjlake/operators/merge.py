"""Keyed merges of arrived batches into a stored current-state table.

Without a table format that supports ``MERGE`` the target is a folder of immutable versions plus
a commit log. Rows are filed in buckets by their key. A merge finds out which buckets its rows belong to,
writes those anew, and then records the ids of its batches and the version of each bucket in the log;
the files of all other buckets stay as they are. A stopped run leaves at most an unreferenced version folder; rerunning
skips batches already in the log, and merging a committed batch again changes nothing because
an incoming row replaces a stored one only when it is strictly newer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.sources import storage


class VersionedTable:
    """A current-state table stored as versions under ``folder`` with a commit log."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    @property
    def _log(self) -> str:
        return f"{self.folder}/_commits"

    def commits(self) -> list[dict]:
        return sorted(storage.list_json(self._log), key=lambda c: c["sequence"])

    def committed_batches(self) -> set[str]:
        return {batch for c in self.commits() for batch in c["batches"]}

    def current_version(self) -> str | None:
        commits = self.commits()
        return commits[-1]["version"] if commits else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.folder}/{version}")

    def commit(self, df: DataFrame, *batches: str) -> None:
        """Write ``df`` as a new version and record ``batches`` as merged.

        Of the versions that this object wrote, only the last two stay: the current one and the
        one that a reader may still hold.
        """
        sequence = len(self.commits()) + 1
        version = f"v{sequence:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.folder}/{version}")
        storage.write_json(f"{self._log}/{sequence:06d}.json",
                           {"sequence": sequence, "batches": list(batches), "version": version})
        self._written.append(version)
        if len(self._written) > 2:
            storage.delete_folder(f"{self.folder}/{self._written.pop(0)}")


class BucketedTable(VersionedTable):
    """A stored table whose commits write only the buckets that changed.

    A row's bucket comes from a hash of its ``keys``. The number of buckets is settled by the first commit:
    ``n_buckets``, or the session's number of shuffle partitions, which is sized for the data. One bucket may
    be written by several tasks, so a key with very many rows is no single task's work. The hash is the one by
    which Spark deals rows out to groups and joins, so rows grouped or joined by ``keys`` lie together already.
    """

    BUCKET = "_bucket"

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], n_buckets: int | None = None) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)
        self._wanted = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _state(self) -> dict:
        """The last commit: the version of each bucket, their number and the table's schema."""
        commits = self.commits()
        if commits and commits[-1].get("keys") != self.keys:
            raise ValueError(f"the table in {self.folder} has other buckets; begin in a new folder")
        return commits[-1] if commits else {"sequence": 0, "buckets": {}, "n_buckets": self._wanted, "schema": None}

    def bucket(self, keys: Sequence[str] | None = None) -> Column:
        """The bucket of a row; ``keys`` names the key columns where they are called otherwise."""
        return F.pmod(F.hash(*(keys or self.keys)), F.lit(self._state()["n_buckets"]))

    def buckets_of(self, rows: DataFrame, keys: Sequence[str] | None = None) -> list[int]:
        """The buckets to which the rows belong: at most as many numbers as there are buckets."""
        return sorted(row[0] for row in rows.select(self.bucket(keys).alias("b")).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The table, or only some of its buckets; None before the first commit."""
        state = self._state()
        if state["schema"] is None:
            return None
        wanted = state["buckets"] if buckets is None else {str(b) for b in buckets} & state["buckets"].keys()
        schema = T.StructType.fromJson(json.loads(state["schema"]))
        paths = [f"{self.folder}/{state['buckets'][b]}/{self.BUCKET}={b}" for b in sorted(wanted, key=int)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, df: DataFrame, *batches: str, buckets: Iterable[int] | None = None, dealt: bool = False, **noted: str) -> None:
        """Replace ``buckets`` (default: all) by the rows of ``df``, which must belong there, and record ``batches``.

        ``dealt`` says that ``df`` was grouped or joined by the table's keys last: where the session has as many
        partitions as the table has buckets, its rows are then written where they lie. ``noted`` is stored with the commit.
        """
        state = self._state()
        sequence = state["sequence"] + 1
        version = f"v{sequence:06d}-{uuid.uuid4().hex[:8]}"
        rows = df.withColumn(self.BUCKET, self.bucket())
        if not dealt or int(self.spark.conf.get("spark.sql.shuffle.partitions")) != state["n_buckets"]:
            rows = rows.hint("rebalance", F.col(self.BUCKET))
        rows.write.mode("errorifexists").partitionBy(self.BUCKET).parquet(f"{self.folder}/{version}")
        written = {name.split("=")[1]: version for name in storage.list_folders(f"{self.folder}/{version}") if name.startswith(self.BUCKET)}
        replaced = state["buckets"].keys() if buckets is None else {str(b) for b in buckets}
        if buckets is not None and not written.keys() <= replaced:
            raise ValueError("rows of other buckets were given than those to replace")
        current = {b: v for b, v in state["buckets"].items() if b not in replaced} | written
        storage.write_json(f"{self._log}/{sequence:06d}.json", {
            "sequence": sequence, "batches": list(batches), "version": version, "buckets": current, "n_buckets": state["n_buckets"],
            "keys": self.keys, "schema": df.schema.json(), **noted})
        self._written.append(version)
        # A reader may still hold the state before this commit.
        for old in [v for v in self._written if v != version and v not in {*current.values(), *state["buckets"].values()}]:
            storage.delete_folder(f"{self.folder}/{old}")
            self._written.remove(old)


def newest_per_key(df: DataFrame, keys: Sequence[str], load_col: str = "DATA_CARGA",
                   prefer: str | None = None) -> DataFrame:
    """One row per key (NULL key parts equal): the greatest ``load_col``; among equal load
    times the row with the greatest ``prefer`` value, then the greatest remaining columns.
    A partial aggregation, so hot keys are reduced before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in (load_col, prefer)]
    order = [load_col] + ([prefer] if prefer else []) + rest
    picked = F.max(F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order])


def merge_newer(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                load_col: str = "DATA_CARGA") -> DataFrame:
    """The target after merging ``batch``: per key, an incoming row replaces the stored one
    only when its load time is strictly greater; new keys are inserted."""
    columns = batch.columns
    incoming = batch.withColumn("_stored", F.lit(0))
    if target is None:
        merged = incoming
    else:
        merged = target.select(*columns).withColumn("_stored", F.lit(1)).unionByName(incoming)
    return newest_per_key(merged, keys, load_col, prefer="_stored").select(*columns)


def merge_batches(spark: SparkSession, arrived: DataFrame, batches: Sequence[str],
                  keys: Sequence[str], folder: str, load_col: str = "DATA_CARGA") -> DataFrame:
    """Merge the rows of ``batches`` into the table at ``folder`` with one write of the buckets they touch; return the table."""
    table = BucketedTable(spark, folder, keys)
    if batches:
        buckets = table.buckets_of(arrived)
        table.commit(merge_newer(table.read(buckets), arrived, keys, load_col), *batches, buckets=buckets)
    out = table.read()
    return out if out is not None else arrived.limit(0)
