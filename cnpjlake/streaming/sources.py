"""Streaming sources over registry tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exact_file_glob(root: str, name: str) -> str:
    """A glob matching exactly ``<root>/<name>.parquet``.

    The file stream source reads folders or globs, not single files; a one-character class
    (``arquivo[s].parquet``) turns the table's file into a glob that matches only itself.
    """
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files arriving under ``path`` (folder or glob); the schema is taken from
    the files already there, as a streaming source needs it declared up front."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, exact_file_glob(root, name), max_files_per_trigger)
