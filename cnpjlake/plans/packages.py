"""From landed archives to silver tables, and from those to a fact for each source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake import workspace
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID
from cnpjlake.operators import fact as fact_ops
from cnpjlake.operators import packages as ops
from cnpjlake.operators.joins import checked_broadcasts
from cnpjlake.operators.refresh import SIGNAL_CONTINUE
from cnpjlake.plans import acquisition
from cnpjlake.sources import fetch, registry, sinks
from cnpjlake.sources.landing import read_landed, scan_landing

FACT_BY_SOURCE_TABLE_NAME = "rfb_fato_por_fonte"


def _unpacked(packages: DataFrame, run: str, names: str) -> DataFrame:
    """The records of the archives whose name matches, written once, apart by series; beside them, what could not be used."""
    lines = workspace.materialize(ops.package_lines(packages.where(ops.archive_name().rlike(names))), "package-lines", by="series")
    sinks.overwrite_snapshot(ops.verify_packages(lines), f"{run}/archives")
    records = ops.package_records(lines)
    sinks.overwrite_snapshot(records.where("not is_whole").drop("series"), f"{run}/malformed")
    return records


def verify_landed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed archive opens whole, with its records and those with a wrong number of fields."""
    return ops.verify_packages(ops.package_lines(registry.read_table(spark, root, "pacotes")))


def load_lookups_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the code-and-description files as silver tables, one folder each, and return their rows."""
    run = workspace.fresh_run_folder(spark, "silver-lookups")
    records = _unpacked(registry.read_table(spark, root, "pacotes"), run, f"^({'|'.join(ops.LOOKUPS)})$")
    rows = ops.lookup_rows(records).drop("modified_at").distinct()
    rows.write.partitionBy("lookup").parquet(f"{run}/silver")
    return spark.read.schema(rows.schema).parquet(f"{run}/silver").select(rows.columns)


def _fact_by_source(spark: SparkSession, root: str, packages: DataFrame) -> DataFrame:
    """Write the silver tables of all sources in ``packages``; the fact over them, each source by itself."""
    run = workspace.fresh_run_folder(spark, "silver-registry")
    records = _unpacked(packages, run, f"^({'|'.join(ops.TABLE_ARCHIVES.values())})$")
    silver = {}
    for table in ops.TABLE_ARCHIVES:
        rows = ops.table_records(records, table)
        sinks.overwrite_snapshot(rows, f"{run}/{table}")
        silver[table] = spark.read.schema(rows.schema).parquet(f"{run}/{table}")
    codes = registry.check_required(registry.read_table(spark, root, "municipios_ibge"), "municipios_ibge")
    return fact_ops.fact_table(silver["estabelecimentos"], silver["empresas"], silver["socios"], silver["simples"],
                               codes, silver["municipios"], scope=("source_id",))


def build_fact_from_archives(spark: SparkSession, root: str) -> DataFrame:
    """Load each source's archives into silver tables and publish the fact of every source by itself."""
    fact = _fact_by_source(spark, root, registry.read_table(spark, root, "pacotes"))
    return sinks.replace_table(fact, FACT_BY_SOURCE_TABLE_NAME, workspace.job_folder(spark, "fact_by_source", "gold"))


def refresh_and_publish(spark: SparkSession, root: str, lake_root: str, state_root: str, gold: str, **refresh: object) -> DataFrame:
    """From download requests to published facts: decide, download, load and publish; one row per request.

    All requests are decided by what had landed before the first download (``acquisition.run_refresh``,
    which takes the arguments in ``refresh``). A request publishes when it found anything stale and none of
    its downloads failed. Then its source's archives, as they lie in ``lake_root`` after all downloads, replace
    the source's snapshot in ``gold``, once however many requests ask for it. Other sources keep the fact
    published last, and their archives are not opened.
    """
    done = acquisition.run_refresh(spark, root, lake_root, workspace.fresh_run_folder(spark, "refresh"), state_root, **refresh)
    files = done["report"].groupBy("run_id").agg(F.count("*").alias("planned"), F.count_if(F.col("status") != fetch.STATUS_OK).alias("failed"))
    runs = workspace.materialize(
        done["signals"].join(files, "run_id", "left")
        .select("run_id", "source_id", "signal", F.coalesce("planned", F.lit(0)).alias("n_planned"), F.coalesce("failed", F.lit(0)).alias("n_failed"))
        .withColumn("is_published", (F.col("signal") == SIGNAL_CONTINUE) & (F.col("n_failed") == 0)), "refreshed-runs")
    sources = runs.where("is_published").select("source_id").distinct()
    landed = scan_landing(spark, lake_root).join(sources, "source_id", "left_semi")
    fact = _fact_by_source(spark, root, read_landed(landed, lake_root))
    sizes = sinks.overwrite_partitions(fact, gold, "source_id", sources)
    return workspace.materialize(
        runs.join(sizes, "source_id", "left").select(*runs.columns, F.when(F.col("is_published"), F.col("n_rows")).alias("n_fact_rows"))
        .select("run_id", "source_id", "signal", "n_planned", "n_failed", "is_published", "n_fact_rows"), "published-runs")


def describe_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment's current codes with the descriptions that the publishers' lookup files give them."""
    run = workspace.fresh_run_folder(spark, "describe")
    records = _unpacked(registry.read_table(spark, root, "pacotes"), run, f"^({'|'.join(ops.LOOKUPS)})$")
    lookups = ops.lookup_rows(records)
    codes = ("SITUACAO_CADASTRAL", "COD_MOTIVO_SITUACAO_CADASTRAL", "COD_CNAE_FISCAL_PRINCIPAL", "MUNICIPIO")
    company_codes = ("NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL")
    current = (registry.read_table(spark, root, "estabelecimentos").groupBy(*ESTABLISHMENT_ID)
               .agg(F.max(F.struct("DATA_CARGA", *codes)).alias("r")).select(*ESTABLISHMENT_ID, *[f"r.{c}" for c in codes]))
    companies = (registry.read_table(spark, root, "empresas").groupBy(COMPANY_KEY)
                 .agg(F.max(F.struct("DATA_CARGA", *company_codes)).alias("r")).select(COMPANY_KEY, *[f"r.{c}" for c in company_codes]))
    out = current.join(companies, COMPANY_KEY, "left")
    described = {"COD_MOTIVO_SITUACAO_CADASTRAL": ("nm_motivo", "DIM_RFB_MOTIVO_SITUACAO"), "COD_CNAE_FISCAL_PRINCIPAL": ("nm_cnae", "DIM_RFB_ATRIBUTOS_CNAE"),
                 "MUNICIPIO": ("nm_municipio", "DIM_RFB_MUNICIPIOS"), "NATUREZA_JURIDICA": ("nm_natureza", "DIM_RFB_NATU_JUR"),
                 "QUALIFICACAO_RESPONSAVEL": ("nm_qualificacao", "DIM_RFB_QUALI_SOCIOS")}
    tables = [ops.preferred_descriptions(lookups, lookup).select(F.col("code").alias(code), F.col("description").alias(name))
              for code, (name, lookup) in described.items()]
    for code, table in zip(described, checked_broadcasts(tables)):
        out = out.join(table, code, "left")
    return out.select(*ESTABLISHMENT_ID, "SITUACAO_CADASTRAL", *[c for code, (name, _) in described.items() for c in (code, name)])
