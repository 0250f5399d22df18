"""Incremental current-state tables: registry loads merged into keyed targets as they arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjlake import workspace
from cnpjlake.functions.dates import in_days, utc_date
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID
from cnpjlake.operators import changes
from cnpjlake.operators.merge import VersionedTable, merge_batches
from cnpjlake.sources.registry import normalize_columns, read_fact_inputs, read_table


def load_batches(source: DataFrame, keys: Sequence[str], load_col: str = "DATA_CARGA") -> dict[str, dt.date | None]:
    """The id and UTC day of each batch in ``source``: the rows loaded on one day, or without a load time.

    The id also tells which keys and load times the day holds, so rows that arrive late for a day
    make it a new batch. Only one row per day reaches the driver.
    """
    day = utc_date(F.col(load_col)).alias("day")
    held = source.groupBy(day).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*keys, load_col)).alias("rows")).collect()
    return {f"{r['day']}:{r['n']}:{r['rows']}": r["day"] for r in held}


def upsert_latest(spark: SparkSession, source: DataFrame, keys: Sequence[str], folder: str,
                  load_col: str = "DATA_CARGA") -> DataFrame:
    """Merge the batches of ``source`` that the table at ``folder`` has not seen; return the table.

    All of them take one write. Days between them are read again, which changes nothing.
    """
    done = VersionedTable(spark, folder).committed_batches()
    pending = {batch: day for batch, day in load_batches(source, keys, load_col).items() if batch not in done}
    days = [day for day in pending.values() if day is not None]
    wanted = in_days(F.col(load_col), min(days), max(days)) if days else F.lit(False)
    if None in pending.values():
        wanted |= F.col(load_col).isNull()
    return merge_batches(spark, source.where(wanted), sorted(pending), keys, folder, load_col)


def upsert_establishments_latest(spark: SparkSession, root: str) -> DataFrame:
    """Establishment loads merged into a current-state table keyed by establishment id.

    The table is kept for ``root``: a later call merges only what has arrived since.
    """
    source = normalize_columns(read_table(spark, root, "estabelecimentos"))
    return upsert_latest(spark, source, ESTABLISHMENT_ID, workspace.kept_folder(spark, "establishments-current", root))


def upsert_companies_latest(spark: SparkSession, root: str) -> DataFrame:
    """Company loads merged into a current-state table keyed by company root, kept for ``root``."""
    source = read_table(spark, root, "empresas")
    return upsert_latest(spark, source, (COMPANY_KEY,), workspace.kept_folder(spark, "companies-current", root))


def publish_fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """The fact of the latest rows, brought up to date load day by load day; returns what each day added or removed.

    The stored fact is kept for ``root``: a later call publishes only the days that have come since.
    """
    _, told = changes.publish_changes(spark, read_fact_inputs(spark, root), workspace.kept_folder(spark, "fact-changes", root))
    return told


_ESTAB_COLUMNS = ("CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, IDENTIFICADOR, NOME_FANTASIA, SITUACAO_CADASTRAL, "
                  "DT_SITUACAO_CADASTRAL, COD_MOTIVO_SITUACAO_CADASTRAL, DT_INICIO_ATIVIDADE, "
                  "COD_CNAE_FISCAL_PRINCIPAL, COD_CNAE_FISCAL_SECUNDARIA, TIPO_DE_LOGRADOURO, LOGRADOURO, "
                  "NUMERO, COMPLEMENTO, BAIRRO, CEP, UF, MUNICIPIO, DDD_1, TELEFONE_1, DDD_2, TELEFONE_2, "
                  "CORREIO_ELETRONICO, ARQUIVO_ORIGEM, DATA_CARGA")
_COMPANY_COLUMNS = ("CNPJ_BASICO, RAZAO_SOCIAL_NOME_EMPRESARIAL, NATUREZA_JURIDICA, QUALIFICACAO_RESPONSAVEL, "
                    "CAPITAL_SOCIAL, PORTE_DA_EMPRESA, ENTE_FEDERATIVO_RESPONSAVEL, ARQUIVO_ORIGEM, DATA_CARGA")


def _latest_sql(table: str, columns: str, keys: str) -> str:
    rest = [c.strip() for c in columns.split(",") if c.strip() not in {k.strip() for k in keys.split(",")}
            and c.strip() != "DATA_CARGA"]
    order = ", ".join(["DATA_CARGA DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (f"SELECT {columns} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1")


# The final targets, with ties on the latest load broken by the greatest remaining columns.
UPSERT_ESTABLISHMENTS_LATEST_SQL = _latest_sql("estabelecimentos", _ESTAB_COLUMNS, "CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV")
UPSERT_COMPANIES_LATEST_SQL = _latest_sql("empresas", _COMPANY_COLUMNS, "CNPJ_BASICO")
