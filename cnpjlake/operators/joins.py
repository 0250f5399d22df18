"""Join strategies that stay safe when a lookup grows or a key is hot.

* ``checked_broadcast`` broadcasts a lookup only after proving it has at most ``max_rows``
  rows (a bounded ``limit().count()``), and otherwise leaves the join to a shuffle.
* ``salt_hot_rows`` and ``replicate_for_salts`` split hot keys of the large side into several tasks: keys whose row
  count exceeds ``rows_per_task`` get ``ceil(count / rows_per_task)`` salt values, and the
  lookup rows for those keys are copied once per salt. Cold keys keep salt 0, so the lookup is
  copied only for the (few) hot keys. The hot-key table has at most ``rows / rows_per_task``
  rows, which is the bound that makes broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at most this many rows are broadcast (municipality tables have a few thousand).
DEFAULT_BROADCAST_ROWS = 200_000
# Rows one task should take for a single join key before the key is split.
DEFAULT_ROWS_PER_TASK = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def checked_broadcasts(dfs: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``checked_broadcast`` for several lookups with a single bounded counting job."""
    limited = [df.limit(max_rows + 1).select(F.lit(i).alias("_i")) for i, df in enumerate(dfs)]
    union = limited[0]
    for part in limited[1:]:
        union = union.unionByName(part)
    sizes = {r["_i"]: r["count"] for r in union.groupBy("_i").count().collect()}
    return [F.broadcast(df) if sizes.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of salts each needs."""
    return (
        df.groupBy(*keys).count()
        .where(F.col("count") > rows_per_task)
        .select(*keys, F.ceil(F.col("count") / F.lit(rows_per_task)).cast("int").alias("_n_salts"))
    )


def salt_hot_rows(df: DataFrame, hot: DataFrame, keys: Sequence[str], by_values: bool = False) -> DataFrame:
    """Add ``_salt``: 0 for cold keys, spread over ``0.._n_salts-1`` for hot keys.

    Salts come from ``monotonically_increasing_id``, so even a key whose rows are all identical
    copies is split evenly; the value is stable on task retry when taken right after a scan,
    before any shuffle. After one, rows may come in another order when a task is run again, so
    ``by_values`` takes a hash of the row instead; its rows should be distinct.
    """
    number = F.xxhash64(*df.columns) if by_values else F.monotonically_increasing_id()
    return (
        df.join(hot, list(keys), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_n_salts").isNull(), F.lit(0))
            .otherwise(F.pmod(number, F.col("_n_salts")).cast("int")),
        )
        .drop("_n_salts")
    )


def replicate_for_salts(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_salt``: 0 for cold keys; one copy per salt value for hot keys."""
    return (
        df.join(hot, list(keys), "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_n_salts").isNull(), F.array(F.lit(0)))
                .otherwise(F.sequence(F.lit(0), F.col("_n_salts") - 1))
            ),
        )
        .drop("_n_salts")
    )
