"""Streaming jobs over the registry tables read as streams, until all that has arrived is processed.

Each job keeps its checkpoint and result for the tables' folder, so the next call, or one after a stop,
goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake import workspace
from cnpjlake.sources.registry import normalize_columns, read_fact_inputs
from cnpjlake.streaming import jobs
from cnpjlake.streaming.sources import table_stream


def stream_landing_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed day and file count per source and group, maintained from the landing listing."""
    folder = workspace.kept_folder(spark, "stream-landing", root)
    return jobs.landing_arrivals(spark, table_stream(spark, root, "arquivos"), folder)


def stream_release_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per source and newly announced release date, from page fetches."""
    folder = workspace.kept_folder(spark, "stream-releases", root)
    return jobs.release_alerts(spark, table_stream(spark, root, "paginas"), folder)


def stream_establishment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live counts of establishments per municipality and current status."""
    folder = workspace.kept_folder(spark, "stream-counts", root)
    return jobs.establishment_counts(spark, table_stream(spark, root, "estabelecimentos"), folder)


def stream_fact_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The published fact kept current by merging streamed establishment loads."""
    workspace.ensure_spark_checkpoint_dir(spark)
    folder = workspace.kept_folder(spark, "stream-fact", root)
    lookups = jobs.static_fact_lookups(read_fact_inputs(spark, root))
    loads = normalize_columns(table_stream(spark, root, "estabelecimentos"))
    return jobs.fact_upsert(spark, loads, lookups, folder)


def _stream_sql():
    from cnpjlake.plans import acquisition, fact

    landing = acquisition.LANDED_DATES_SQL
    alerts = acquisition._with("""
SELECT d.source_id, d.release_date, arg_min(g.fetch_id, (g.fetched_at, g.fetch_id)) AS first_fetch_id,
  min(g.fetched_at) AS first_seen
FROM release_dates d JOIN paginas g ON g.fetch_id = d.fetch_id
WHERE g.status_code = 200 AND d.release_date IS NOT NULL
GROUP BY d.source_id, d.release_date""")
    counts = """
SELECT MUNICIPIO, SITUACAO_CADASTRAL, count(*) AS n_establishments
FROM (SELECT * FROM estabelecimentos QUALIFY row_number() OVER (PARTITION BY CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV
  ORDER BY DATA_CARGA DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST, MUNICIPIO DESC NULLS LAST) = 1)
GROUP BY ALL
"""
    return landing, alerts, counts


# Final results of the streams equal these batch restatements over the whole tables.
STREAM_LANDING_ARRIVALS_SQL, STREAM_RELEASE_ALERTS_SQL, STREAM_ESTABLISHMENT_COUNTS_SQL = _stream_sql()
