"""Streaming jobs over the registry's landing listing, page fetches and establishment loads.

Each job reads its source as a stream, keeps its state either in Spark's state store or in a
stored table committed per batch, and publishes its result through a ``VersionedSink`` after
every micro-batch. Running a job again with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake.functions.dates import parse_day_month_year_prefix
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID
from cnpjlake.operators import fact as fact_ops
from cnpjlake.operators import pages as page_ops
from cnpjlake.operators import refresh as refresh_ops
from cnpjlake.operators.current import current_rows
from cnpjlake.operators.merge import BucketedTable
from cnpjlake.streaming.sinks import VersionedSink, run_to_completion
from cnpjlake.workspace import checkpoint


# --- landing arrivals ------------------------------------------------------------------------

def landing_arrivals(spark: SparkSession, listing: DataFrame, folder: str) -> DataFrame:
    """Landed day and file count per source and group, from a stream of listing rows.

    State: the newest modification time of every distinct listed path (a streaming
    aggregation), so late or repeated rows can neither lower a date nor double a count.
    After each micro-batch the per-group summary is recomputed from the path state and
    published.
    """
    paths = listing.groupBy("source_id", "path").agg(F.max("modified_at").alias("modified_at"))

    def update(batch: DataFrame, previous: DataFrame | None, batch_id: int) -> DataFrame:
        return refresh_ops.landed_dates(batch)

    sink = VersionedSink(spark, f"{folder}/result", update)
    run_to_completion(paths, sink, f"{folder}/checkpoint", output_mode="complete")
    return sink.read()


# --- release alerts --------------------------------------------------------------------------

def release_alerts(spark: SparkSession, fetches: DataFrame, folder: str) -> DataFrame:
    """One alert per (source, release date), at its earliest successful fetch.

    State: the earliest (fetched_at, fetch_id) per (source, release date). A late earlier
    fetch corrects the alert's first sighting instead of adding an alert. Each micro-batch also
    logs the alerts it raised for the first time.
    """
    parsed = page_ops.parsed_pages(fetches.where((F.col("status_code") == 200) & F.col("html").isNotNull()))
    dated = (parsed.withColumn("release_date", parse_day_month_year_prefix(F.col("release_text")))
             .where(F.col("release_date").isNotNull())
             .groupBy("source_id", "release_date")
             .agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first")))

    def update(batch: DataFrame, previous: DataFrame | None, batch_id: int) -> DataFrame:
        current = batch.select("source_id", "release_date", F.col("first.fetch_id").alias("first_fetch_id"),
                               F.col("first.fetched_at").alias("first_seen"))
        fresh = current if previous is None else current.join(
            previous.select("source_id", "release_date"), ["source_id", "release_date"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{folder}/raised/batch={batch_id:012d}")
        return current

    sink = VersionedSink(spark, f"{folder}/result", update)
    run_to_completion(dated, sink, f"{folder}/checkpoint", output_mode="complete")
    return sink.read()


# --- establishment counts --------------------------------------------------------------------

_COUNT_ORDER = ("DATA_CARGA", "SITUACAO_CADASTRAL", "MUNICIPIO")


def establishment_counts(spark: SparkSession, loads: DataFrame, folder: str) -> DataFrame:
    """Live counts of current establishments per (municipality, status) from a stream of loads.

    Each micro-batch reduces its rows to one per establishment id (latest load, then greatest
    status, then greatest municipality) and merges them into a stored narrow table of every
    id's current row with the same ``max`` rule, so a late older row never wins. Only the buckets
    with ids of the batch are written. The counts are
    then recomputed from that table and published. Everything runs on the JVM; the stored table
    holds five short columns per id, and both it and the counts are committed per batch id, so a
    rerun of a batch after a stop changes nothing.
    """
    narrow = loads.select(*ESTABLISHMENT_ID, *_COUNT_ORDER)
    current = BucketedTable(spark, f"{folder}/current", ESTABLISHMENT_ID)
    keys = ["MUNICIPIO", "SITUACAO_CADASTRAL"]

    def update(batch: DataFrame, previous: DataFrame | None, batch_id: int) -> DataFrame:
        key = f"{batch_id:012d}"
        if key not in current.committed_batches():
            reduced = current_rows(batch, ESTABLISHMENT_ID, _COUNT_ORDER)
            buckets = current.buckets_of(batch)
            stored = current.read(buckets)
            merged = reduced if stored is None else current_rows(stored.unionByName(reduced), ESTABLISHMENT_ID,
                                                                 _COUNT_ORDER)
            current.commit(merged, key, buckets=buckets)
        return current.read().groupBy(*keys).agg(F.count("*").alias("n_establishments"))

    sink = VersionedSink(spark, f"{folder}/result", update)
    run_to_completion(narrow, sink, f"{folder}/checkpoint", output_mode="append")
    out = sink.read()
    if out is None:
        return spark.createDataFrame([], "MUNICIPIO string, SITUACAO_CADASTRAL string, n_establishments bigint")
    return out


# --- fact upsert -----------------------------------------------------------------------------

# The last micro-batch that brought rows of an establishment.
_ARRIVED = "_arrived"


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def fact_upsert(spark: SparkSession, loads: DataFrame, lookups: dict[str, DataFrame], folder: str) -> DataFrame:
    """Keep the published fact current from a stream of establishment loads.

    Two bucketed tables are maintained per micro-batch: the latest rows of every
    establishment id (exact repeats removed, all rows tied on the latest load kept) and the fact
    rows built from them, filed by company, with the id in hidden columns. Facts are built anew only for the ids in
    the micro-batch, and only the buckets of these ids are written; a late older row loses against
    the stored newer one.
    ``lookups`` are the five static inputs, already cleaned (see ``static_fact_lookups``).
    """
    keys = list(ESTABLISHMENT_ID)
    hidden = [f"_{k}" for k in keys]
    latest_table = BucketedTable(spark, f"{folder}/latest_establishments", keys)
    facts = BucketedTable(spark, f"{folder}/fact", [f"_{COMPANY_KEY}"])

    def update(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if key in facts.committed_batches():
            return
        buckets = latest_table.buckets_of(batch)
        if key not in latest_table.committed_batches():
            stored = latest_table.read(buckets)
            marked = batch.withColumn(_ARRIVED, F.lit(batch_id).cast("long"))
            arrived = marked if stored is None else stored.unionByName(marked)
            latest_table.commit(fact_ops.latest_versions(arrived, keys, mark=_ARRIVED), key, buckets=buckets, dealt=True)
        latest = latest_table.read(buckets).where(F.col(_ARRIVED) == batch_id)
        new_fact = fact_ops.fact_from_rollup(
            latest, lookups["empresas"], lookups["rollup"], lookups["simples"], lookups["municipios_ibge"],
            lookups["municipios"], carry=tuple(keys), bucketed=True)
        buckets = facts.buckets_of(batch, [COMPANY_KEY])
        previous = facts.read(buckets)
        if previous is not None:
            hidden_ids = latest.select(*keys).distinct().toDF(*hidden)
            new_fact = previous.join(hidden_ids, _null_safe_on(previous, hidden_ids, hidden), "left_anti").unionByName(new_fact)
        facts.commit(new_fact, key, buckets=buckets, dealt=previous is None)

    run_to_completion(loads, update, f"{folder}/checkpoint", output_mode="append")
    out = facts.read()
    return None if out is None else out.drop(*hidden)


def static_fact_lookups(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five static fact inputs cleaned as for the latest-version fact, with the partner
    roll-up computed once and checkpointed so micro-batches do not recompute it."""
    keys = ("CNPJ_BASICO",)
    return {
        "empresas": fact_ops.latest_versions(tables["empresas"], keys).transform(checkpoint),
        "rollup": fact_ops.rollup_partners(tables["socios"].distinct()).transform(checkpoint),
        "simples": fact_ops.latest_versions(tables["simples"], keys).transform(checkpoint),
        "municipios_ibge": tables["municipios_ibge"].distinct().transform(checkpoint),
        "municipios": tables["municipios"].distinct().transform(checkpoint),
    }

