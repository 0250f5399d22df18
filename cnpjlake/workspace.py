"""Where jobs keep the files they write: snapshots, run state and stream checkpoints.

Everything goes under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage that every executor and the driver can reach. When a local session has no such
folder, a fresh one is created and registered with the session, as tests do; a cluster session
without one is an error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

from cnpjlake.executor_code import ship_by_value

_CONF_KEY = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only for local sessions."""
    context = _context(spark)
    configured = spark.conf.get(_CONF_KEY, None)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at shared storage before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="cnpjlake-")
    spark.conf.set(_CONF_KEY, folder)
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def ensure_spark_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory; return it."""
    root = checkpoint_root(spark)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job under the checkpoint root, e.g. ``job_folder(spark, "fact", "gold")``."""
    return "/".join([checkpoint_root(spark), "cnpjlake", *parts])


def fresh_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``; nothing else writes there."""
    return job_folder(spark, job, "run-" + uuid.uuid4().hex[:12])


def kept_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its state for the tables under ``root``, the same in every run."""
    return job_folder(spark, job, "root-" + hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python on an executor can open the path directly."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    The input is persisted first: a reliable checkpoint otherwise computes it twice (once for
    the action, once to write the files). The cached copy is dropped once the files exist.
    """
    ensure_spark_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def materialize(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the written table.

    Like ``checkpoint`` it cuts the lineage on storage that survives a lost executor; the result
    also has file sizes, so small tables are broadcast in later joins. ``by`` names a column with few
    values, each of which gets a folder, so that a filter on it opens no other rows.
    """
    folder = fresh_run_folder(df.sparkSession, job)
    df.write.parquet(folder, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


ship_by_value(__name__)
