"""Reading the registry's silver tables and checking they can feed the fact build.

Tables are read by path with any Spark data source (Parquet by default; Delta or others when
their connector is installed). Only required columns are checked; extra columns are ignored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Registry tables and the lookups that come with them, as named in the lake.
REGISTRY_TABLES = (
    "estabelecimentos",
    "empresas",
    "socios",
    "simples",
    "municipios",
    "municipios_ibge",
    "cnaes",
)
# Acquisition-side tables: page fetches, the landing listing and download requests.
ACQUISITION_TABLES = ("paginas", "arquivos", "solicitacoes")

# The secondary-activity column arrives with an accent in some loads.
SECONDARY_ACTIVITY = "COD_CNAE_FISCAL_SECUNDARIA"
SECONDARY_ACTIVITY_ACCENTED = "COD_CNAE_FISCAL_SECUNDÁRIA"

# Columns the fact build reads from each input, in the order the fact uses them.
FACT_INPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    "estabelecimentos": (
        "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "IDENTIFICADOR", "NOME_FANTASIA",
        "SITUACAO_CADASTRAL", "DT_SITUACAO_CADASTRAL", "COD_MOTIVO_SITUACAO_CADASTRAL",
        "DT_INICIO_ATIVIDADE", "COD_CNAE_FISCAL_PRINCIPAL", SECONDARY_ACTIVITY,
        "TIPO_DE_LOGRADOURO", "LOGRADOURO", "NUMERO", "COMPLEMENTO", "BAIRRO", "CEP", "UF",
        "MUNICIPIO", "DDD_1", "TELEFONE_1", "DDD_2", "TELEFONE_2", "CORREIO_ELETRONICO",
    ),
    "empresas": ("CNPJ_BASICO", "RAZAO_SOCIAL_NOME_EMPRESARIAL", "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA"),
    "socios": ("CNPJ_BASICO", "NOME_SOCIO", "CNPJ_CPF_SOCIO", "COD_IDENTIFICADOR_SOCIO"),
    "simples": ("CNPJ_BASICO", "OPCAO_SIMPLES", "OPCAO_MEI"),
    "municipios_ibge": ("cd_rfb", "cd7_ibge"),
    "municipios": ("COD", "DESCRICAO"),
}
FACT_INPUTS = tuple(FACT_INPUT_COLUMNS)


class RegistryInputError(ValueError):
    """A registry input lacks a required column or stores it with the wrong type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Read the current snapshot of a table by path. Options pass through untouched."""
    return spark.read.format(format).options(**options).load(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return scan_table(spark, table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names, replacing earlier registrations."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _nfc(name: str) -> str:
    return unicodedata.normalize("NFC", name)


def normalize_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns whose NFC spelling matches a key of ``renames``.

    By default renames the accented secondary-activity column to its plain spelling. A no-op
    when the column is absent; an error when both spellings are present, since either choice
    would silently drop data.
    """
    renames = renames or {SECONDARY_ACTIVITY_ACCENTED: SECONDARY_ACTIVITY}
    wanted = {_nfc(old): new for old, new in renames.items()}
    mapping: dict[str, str] = {}
    for column in df.columns:
        target = wanted.get(_nfc(column))
        if target is not None and column != target:
            mapping[column] = target
    clashes = [new for new in mapping.values() if new in df.columns]
    if clashes:
        raise RegistryInputError(
            f"both spellings of {clashes} are present; drop one before building"
        )
    return df.withColumnsRenamed(mapping) if mapping else df


def column_presence(df: DataFrame, required: Iterable[str]) -> dict[str, T.DataType | None]:
    """Map each required column to its type, or None when absent (names compared in NFC)."""
    by_nfc = {_nfc(field.name): field.dataType for field in df.schema.fields}
    out: dict[str, T.DataType | None] = {}
    for column in required:
        dtype = by_nfc.get(_nfc(column))
        if dtype is None and column == SECONDARY_ACTIVITY:
            dtype = by_nfc.get(_nfc(SECONDARY_ACTIVITY_ACCENTED))
        out[column] = dtype
    return out


def check_required(df: DataFrame, table: str, required: Iterable[str] | None = None) -> DataFrame:
    """Fail with a clear message when a required column is missing or not text.

    Returns the input with the secondary-activity column under its plain name.
    """
    required = tuple(required or FACT_INPUT_COLUMNS[table])
    presence = column_presence(df, required)
    missing = [c for c, t in presence.items() if t is None]
    wrong = [f"{c} ({t.simpleString()})" for c, t in presence.items()
             if t is not None and not isinstance(t, T.StringType)]
    problems = []
    if missing:
        problems.append("missing " + ", ".join(missing))
    if wrong:
        problems.append("not text: " + ", ".join(wrong))
    if problems:
        raise RegistryInputError(f"table {table!r}: " + "; ".join(problems))
    return normalize_columns(df)


def read_fact_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read and check the six tables the fact build reads."""
    return {name: check_required(read_table(spark, root, name), name) for name in FACT_INPUTS}
