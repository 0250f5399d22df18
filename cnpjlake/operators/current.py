"""Picking one row per key from tables that hold several loads of the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_id(*columns: str) -> Column:
    """A struct of the id columns: never NULL, and equal when the parts are equal or both NULL,
    so it can be counted with ``count_distinct`` without dropping ids that have NULL parts."""
    return F.struct(*[F.col(c) for c in columns])


def current_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, compared left to right
    with NULL lowest; ``values`` are carried from that row (and break remaining ties).

    Implemented as ``max(struct(order..., values...))`` per key, a partial aggregation, so a
    key with millions of rows (or millions of identical copies) is reduced on the map side.
    """
    fields = list(dict.fromkeys([*order, *values]))
    picked = F.max(F.struct(*[F.col(c) for c in fields])).alias("_current")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_current.{c}").alias(c) for c in fields])
