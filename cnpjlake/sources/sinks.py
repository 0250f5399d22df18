"""Writing results: snapshot overwrite and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cnpjlake.sources.storage import list_folders


def overwrite_snapshot(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace everything at ``path`` with ``df``, in one write.

    The output committer only moves files into place when the job commits, so a stopped run
    leaves no partial snapshot that looks complete, and the next run's overwrite replaces it.
    Never point ``path`` at a table the same plan reads.
    """
    df.write.mode("overwrite").format(format).save(path)


def overwrite_partitions(df: DataFrame, path: str, key: str, values: DataFrame) -> DataFrame:
    """Replace the snapshots of all ``values`` of ``key`` under ``path`` with their rows in ``df``, in one write.

    Snapshots of other values stay as they are. Rows are dealt out by ``key`` first, so that a snapshot has few
    files however many tasks write; a very large one is shared by several. Returns ``key`` and ``n_rows`` for each of
    ``values``, 0 where ``df`` has none: such a snapshot becomes empty, which the one write can't do.
    """
    spark = df.sparkSession
    written = Observation()
    df.hint("rebalance", F.col(key)).observe(written, F.collect_set(key).alias("keys")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
    stored = set(list_folders(path))
    for row in values.where(~F.col(key).isin(written.get["keys"])).collect():
        if f"{key}={row[0]}" in stored:
            overwrite_snapshot(df.drop(key).limit(0), f"{path}/{key}={row[0]}")
    sizes = spark.read.schema(df.schema).parquet(path).groupBy(key).agg(F.count("*").alias("n_rows"))
    return values.join(sizes, key, "left").select(key, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def replace_table(df: DataFrame, name: str, path: str, format: str = "parquet") -> DataFrame:
    """Write ``df`` once to ``path`` as the catalog table ``name`` (replacing it) and read it back.

    An explicit path keeps a leftover managed-table folder from blocking the replacement, and the
    same files are both the catalog table and the published snapshot.
    """
    df.write.mode("overwrite").format(format).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def write_bucketed(df: DataFrame, name: str, path: str, keys: Sequence[str], n_buckets: int, format: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` as the catalog table ``name``, bucketed by ``keys``, and read it back.

    Tables with the same number of buckets join and group on these keys without a shuffle. Rows are dealt
    out by bucket before the write, so a bucket has few files; a very large one is shared by several tasks.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(n_buckets))).hint("rebalance", F.col("_bucket")).drop("_bucket")
    dealt.write.mode("overwrite").format(format).option("path", path).bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)
