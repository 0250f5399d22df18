"""Loading landed registry archives into silver tables.

ZIP archives cannot be split, so each archive is unpacked by one task: its members are streamed
(decompressed in chunks, never held whole in memory) to a staging folder on shared storage.
Spark's CSV reader then parses every staged member in parallel with a declared schema, and each
registry table is written once as a silver snapshot with the archive name and load time added.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zipfile
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.sources.storage import filesystem as _filesystem
from cnpjlake.sources.registry import FACT_INPUT_COLUMNS

# Declared column order of the delimited files, per silver table.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "estabelecimentos": FACT_INPUT_COLUMNS["estabelecimentos"],
    "empresas": ("CNPJ_BASICO", "RAZAO_SOCIAL_NOME_EMPRESARIAL", "NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL",
                 "CAPITAL_SOCIAL", "PORTE_DA_EMPRESA", "ENTE_FEDERATIVO_RESPONSAVEL"),
    "socios": ("CNPJ_BASICO", "COD_IDENTIFICADOR_SOCIO", "NOME_SOCIO", "CNPJ_CPF_SOCIO", "QUALIFICACAO_SOCIO",
               "DATA_ENTRADA_SOCIEDADE", "PAIS", "REPRESENTANTE_LEGAL", "NOME_REPRESENTANTE",
               "QUALIFICACAO_REPRESENTANTE_LEGAL", "FAIXA_ETARIA"),
    "simples": ("CNPJ_BASICO", "OPCAO_SIMPLES", "DATA_OPCAO_SIMPLES", "DATA_EXCLUSAO_SIMPLES", "OPCAO_MEI",
                "DATA_OPCAO_MEI", "DATA_EXCLUSAO_MEI"),
    "municipios": ("COD", "DESCRICAO"),
    "cnaes": ("COD", "DESCRICAO"),
}
# Landing folder (or lookup archive name) -> silver table.
FOLDER_TABLES = {"Estabelecimento": "estabelecimentos", "Empresas": "empresas", "Socios": "socios",
                 "Simples": "simples"}
LOOKUP_ARCHIVES = {"DIM_RFB_SIMPLES_NACIONAL": "simples", "DIM_RFB_MUNICIPIOS": "municipios", "DIM_RFB_ATRIBUTOS_CNAE": "cnaes"}
# The publisher's text format. A quoted empty field ("") is an empty string and an unquoted
# empty field is NULL: ``nullValue`` is set to a character that never occurs in the text, because
# Spark's default (the empty string) would turn both into NULL.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "header": "false", "encoding": "ISO-8859-1",
               "mode": "FAILFAST", "nullValue": "\u0000",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

UNPACK_REPORT = "path string, source_id string, table_name string, archive string, staged string, n_members int, n_bytes bigint, status string, error string"
_CHUNK = 1 << 20
_LANDING = r"^landing/([^/]+)/RAW/([^/]+)/(.+)$"


def archives_to_load(listing: DataFrame) -> DataFrame:
    """Archives of the landing listing that hold registry tables: one row per distinct path
    (its newest listing), complete (not ``.part``) and non-empty, with its silver table."""
    folder = F.regexp_extract("path", _LANDING, 2)
    name = F.regexp_extract(F.regexp_extract("path", _LANDING, 3), r"([^/]+)\.zip$", 1)
    table = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in FOLDER_TABLES.items() for x in kv]), folder),
        F.when(folder == "Dimensoes",
               F.element_at(F.create_map(*[F.lit(x) for kv in LOOKUP_ARCHIVES.items() for x in kv]), name)),
    )
    newest = listing.groupBy("path").agg(F.max_by("length", "modified_at").alias("length"))
    return (newest.where(F.col("path").endswith(".zip") & (F.col("length") > 0))
            .select("path", F.regexp_extract("path", _LANDING, 1).alias("source_id"), table.alias("table_name"), name.alias("archive"))
            .where(F.col("table_name").isNotNull()))


def _unpack(batches: Iterator[pd.DataFrame], lake_root: str, staging_root: str) -> Iterator[pd.DataFrame]:
    lake_fs, lake_base = _filesystem(lake_root)
    stage_fs, stage_base = _filesystem(staging_root)
    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            staged = f"{stage_base.rstrip('/')}/{row['table_name']}/source={row['source_id']}/{row['archive']}"
            members, written, status, error = 0, 0, "ok", None
            try:
                stage_fs.create_dir(staged, recursive=True)
                with lake_fs.open_input_file(f"{lake_base.rstrip('/')}/{row['path']}") as raw, \
                        zipfile.ZipFile(raw) as archive:
                    for i, info in enumerate(m for m in archive.infolist() if not m.is_dir()):
                        target = f"{staged}/part-{i:05d}.csv"
                        with archive.open(info) as src, stage_fs.open_output_stream(target) as dst:
                            while chunk := src.read(_CHUNK):
                                dst.write(chunk)
                                written += len(chunk)
                        members += 1
            except Exception as exc:
                status, error = "failed", f"{type(exc).__name__}: {exc}"
            out.append({**row, "staged": staged, "n_members": members, "n_bytes": written,
                        "status": status, "error": error})
        yield pd.DataFrame(out, columns=[c.split()[0] for c in UNPACK_REPORT.split(", ")])


def unpack_archives(archives: DataFrame, lake_root: str, staging_root: str, parallelism: int = 64) -> DataFrame:
    """Stream every archive's members to ``<staging_root>/<table>/source=<id>/<archive>/``; one report row
    per archive (lazy: write it once)."""
    def run(batches):
        return _unpack(batches, lake_root, staging_root)

    return archives.repartition(parallelism, "path").mapInPandas(run, UNPACK_REPORT)


def read_staged(spark: SparkSession, folder: str, columns: tuple[str, ...],
                options: Mapping[str, str] = CSV_OPTIONS) -> DataFrame:
    """Parse all staged members of a table with the declared text schema; adds the source and the archive each row came from.

    The folder is listed as a whole, which takes far less time than to look up thousands of archives one by one.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**options).schema(schema).csv(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")

    def folder_above(n: int) -> F.Column:
        return F.substring_index(F.substring_index("_metadata.file_path", "/", -n - 1), "/", 1)

    return df.withColumns({"source_id": F.replace(folder_above(2), F.lit("source="), F.lit("")), "ARQUIVO_ORIGEM": F.concat(folder_above(1), F.lit(".zip"))})


def load_landed_archives(spark: SparkSession, listing: DataFrame, lake_root: str, staging_root: str,
                         silver_root: str, loaded_at: dt.datetime,
                         options: Mapping[str, str] = CSV_OPTIONS) -> DataFrame:
    """Unpack the listed archives, parse them and overwrite each silver table once.

    Returns the unpack report (one row per archive, with its status). A table of which an archive
    fails keeps its old rows, since the others alone would be incomplete. Rows with another number
    of fields than declared are an error. Tables are written to
    ``<silver_root>/<table>`` with ``source_id``, ``ARQUIVO_ORIGEM`` and ``DATA_CARGA`` added, as archives of
    different sources have the same names.
    """
    report_path = f"{staging_root.rstrip('/')}/_report"
    # A folder of its own for each run: what an earlier one staged is not read again.
    staged = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    unpack_archives(archives_to_load(listing), lake_root, staged).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    whole = report.groupBy("table_name").agg(F.every(F.col("status") == "ok").alias("whole")).where("whole").collect()
    for table in [row.table_name for row in whole]:
        rows = read_staged(spark, f"{staged}/{table}", TABLE_COLUMNS[table], options).withColumn("DATA_CARGA", F.lit(loaded_at).cast("timestamp"))
        rows.write.mode("overwrite").parquet(f"{silver_root.rstrip('/')}/{table}")
    return report


ship_by_value(__name__)
