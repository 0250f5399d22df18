"""Exactly-once results for ``foreachBatch``: each micro-batch commits a new table version.

Spark may run a micro-batch again after a restart (with the same batch id). The sink records
every committed batch id in the table's commit log and ignores a batch it already committed,
so results are neither lost nor applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cnpjlake.operators.merge import VersionedTable


class VersionedSink:
    """``foreachBatch`` target that turns ``(batch, previous table)`` into the next version."""

    def __init__(self, spark: SparkSession, folder: str,
                 update: Callable[[DataFrame, DataFrame | None, int], DataFrame]) -> None:
        self.table = VersionedTable(spark, folder)
        self.update = update

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if key in self.table.committed_batches():
            return
        self.table.commit(self.update(batch, self.table.read(), batch_id), key)

    def read(self) -> DataFrame | None:
        return self.table.read()


def run_to_completion(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "update", timeout_s: float | None = None) -> None:
    """Process everything available now through ``sink`` and stop; progress is checkpointed,
    so the next run resumes where this one stopped."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
