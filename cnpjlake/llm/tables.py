"""Reading the corpus tables and small frame helpers of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``.

    From then on the session hands texts to Python in batches of 4 MB, unless it has a size set: tasks
    hold several copies of a batch, and by rows alone a batch grows with the texts.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 << 20)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
