"""Fact build jobs: the published establishment fact and its company-level building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake import workspace
from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators import fact as fact_ops
from cnpjlake.operators.joins import DEFAULT_ROWS_PER_TASK
from cnpjlake.sources import registry, sinks

FACT_TABLE_NAME = "rfb_fato"
FACT_LATEST_TABLE_NAME = "rfb_fato_latest"
FACT_BUCKETED_TABLE_NAME = "rfb_fato_buckets"
BUCKETED_TABLES = ("estabelecimentos", "empresas", "socios", "simples")


def build_fact_frame(spark: SparkSession, root: str) -> DataFrame:
    """The fact as a lazy DataFrame (inputs read and checked, nothing written)."""
    t = registry.read_fact_inputs(spark, root)
    return fact_ops.fact_table(
        t["estabelecimentos"], t["empresas"], t["socios"], t["simples"],
        t["municipios_ibge"], t["municipios"],
    )


def publish_fact(fact: DataFrame, table_name: str, gold_path: str) -> DataFrame:
    """Write the fact once to the gold path as catalog table ``table_name`` and read it back."""
    return sinks.replace_table(fact, table_name, gold_path)


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the establishment fact from the six inputs under ``root`` and publish it.

    The gold snapshot lives under the session's checkpoint folder; the returned DataFrame reads
    the published table.
    """
    gold = workspace.job_folder(spark, "fact", "gold")
    return publish_fact(build_fact_frame(spark, root), FACT_TABLE_NAME, gold)


def bucket_registry_tables(spark: SparkSession, root: str, n_buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the tables that the fact joins by company in buckets, once a load; returns all its inputs.

    Builds over them need no shuffle for these joins. The number of buckets is by default the session's
    number of shuffle partitions.
    """
    tables = registry.read_fact_inputs(spark, root)
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tables | {name: sinks.write_bucketed(tables[name], f"rfb_silver_{name}", workspace.job_folder(spark, "silver", name), [COMPANY_KEY], n_buckets)
                     for name in BUCKETED_TABLES}


def bucketed_fact_frame(tables: dict[str, DataFrame], rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The fact over tables from ``bucket_registry_tables``, lazily."""
    return fact_ops.fact_table(tables["estabelecimentos"], tables["empresas"], tables["socios"], tables["simples"],
                               tables["municipios_ibge"], tables["municipios"], rows_per_task, bucketed=True)


def build_fact_from_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Store the registry tables in buckets by company, then build and publish the fact from them."""
    gold = workspace.job_folder(spark, "fact_bucketed", "gold")
    return publish_fact(bucketed_fact_frame(bucket_registry_tables(spark, root)), FACT_BUCKETED_TABLE_NAME, gold)


def fact_without_partners(spark: SparkSession, root: str) -> DataFrame:
    """The fact with empty partner lists, for reports that do not show them: partners are not read."""
    t = registry.read_fact_inputs(spark, root)
    nobody = t["socios"].where("false")
    return fact_ops.fact_table(t["estabelecimentos"], t["empresas"], nobody, t["simples"], t["municipios_ibge"], t["municipios"])


def build_fact_latest_frame(spark: SparkSession, root: str) -> DataFrame:
    t = registry.read_fact_inputs(spark, root)
    return fact_ops.fact_table_latest(t)


def build_fact_latest(spark: SparkSession, root: str) -> DataFrame:
    """The fact over the latest version of each establishment, company and tax-regime row,
    published with one overwrite of its gold snapshot."""
    gold = workspace.job_folder(spark, "fact_latest", "gold")
    return publish_fact(build_fact_latest_frame(spark, root), FACT_LATEST_TABLE_NAME, gold)


def rollup_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partners rolled up to one row per company with three sorted, comma-joined lists."""
    partners = registry.check_required(registry.read_table(spark, root, "socios"), "socios")
    return fact_ops.rollup_partners(partners)


def classify_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Every company row with its observed size class and declared size label."""
    companies = registry.read_table(spark, root, "empresas")
    tax = registry.read_table(spark, root, "simples")
    return fact_ops.classify_company_size(companies, tax)

ROLLUP_PARTNERS_SQL = """
SELECT CNPJ_BASICO,
  coalesce(string_agg(DISTINCT NOME_SOCIO, ',' ORDER BY NOME_SOCIO), '') AS NOME_SOCIOS,
  coalesce(string_agg(DISTINCT CNPJ_CPF_SOCIO, ',' ORDER BY CNPJ_CPF_SOCIO), '') AS CNPJ_CPF_SOCIOS,
  coalesce(string_agg(DISTINCT COD_IDENTIFICADOR_SOCIO, ',' ORDER BY COD_IDENTIFICADOR_SOCIO), '')
    AS COD_IDENTIFICADOR_SOCIOS
FROM socios GROUP BY CNPJ_BASICO
"""
