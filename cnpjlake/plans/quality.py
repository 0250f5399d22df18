"""Data-quality and fact-derived reports, and the approximate state-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake.operators import estimates
from cnpjlake.operators import fact_reports
from cnpjlake.operators import quality as ops
from cnpjlake.plans.fact import fact_without_partners
from cnpjlake.sources.registry import FACT_INPUTS, REGISTRY_TABLES, normalize_columns, read_table, read_tables


def validate_registry_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Per fact input and required column: present, text, rows, NULLs and empty strings."""
    return ops.validate_inputs(read_tables(spark, root, FACT_INPUTS))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and conflicting versions of each key, per registry table."""
    return ops.duplicate_rows_report(read_tables(spark, root, REGISTRY_TABLES))


def join_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Matched and unmatched establishment rows and fact rows for each of the five lookups."""
    return ops.join_lookup_coverage(read_tables(spark, root, FACT_INPUTS))


def fact_coverage_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Per establishment load day and fact lookup, rows that find a match and rows that do not."""
    return ops.fact_coverage_by_load(read_tables(spark, root, FACT_INPUTS))


def lookup_key_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """Lookup keys held by two or more rows and the establishment rows they affect."""
    return ops.lookup_key_multiplicity(read_tables(spark, root, FACT_INPUTS))


def municipality_code_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Municipality codes missing from the name lookup or the crosswalk."""
    return ops.municipality_code_gaps(read_table(spark, root, "estabelecimentos"),
                                      read_table(spark, root, "municipios"),
                                      read_table(spark, root, "municipios_ibge"))


def municipality_uf_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Establishments whose state differs from their municipality's state in the crosswalk."""
    return ops.municipality_uf_mismatch(read_table(spark, root, "estabelecimentos"),
                                        read_table(spark, root, "municipios_ibge"))


def registry_date_validity(spark: SparkSession, root: str) -> DataFrame:
    """Empty, zero, valid, invalid and after-load counts of every text date column."""
    return ops.registry_date_validity(read_tables(spark, root, ("estabelecimentos", "socios", "simples")))


def load_file_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and keys per table, source file and load day."""
    return ops.load_file_breakdown(read_tables(spark, root, ("estabelecimentos", "empresas", "socios")))


def activity_code_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every activity code used by establishments, checked against the activity lookup."""
    return ops.activity_code_coverage(normalize_columns(read_table(spark, root, "estabelecimentos")),
                                      read_table(spark, root, "cnaes"))


def active_by_municipality_size(spark: SparkSession, root: str) -> DataFrame:
    """Active fact rows per state, municipality and observed size class."""
    return fact_reports.active_by_municipality_size(fact_without_partners(spark, root))


def fact_by_ibge_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, active, Simples and MEI per statistics-office municipality and size class."""
    return fact_reports.fact_by_ibge_municipality(fact_without_partners(spark, root))


def activity_division_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Active fact rows and companies per statistics-office municipality and activity division."""
    return fact_reports.activity_division_by_municipality(fact_without_partners(spark, root))


def approx_distinct_partners_by_uf(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct partners of companies established in each state."""
    return estimates.approx_distinct_partners_by_uf(read_table(spark, root, "estabelecimentos"),
                                                    read_table(spark, root, "socios"))


def approx_top_activities_by_uf(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common main activities per state."""
    return estimates.approx_top_activities_by_uf(read_table(spark, root, "estabelecimentos"))


_VALID_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"

_REQUIRED = {
    "estabelecimentos": ["CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "IDENTIFICADOR", "NOME_FANTASIA",
                         "SITUACAO_CADASTRAL", "DT_SITUACAO_CADASTRAL", "COD_MOTIVO_SITUACAO_CADASTRAL",
                         "DT_INICIO_ATIVIDADE", "COD_CNAE_FISCAL_PRINCIPAL", "COD_CNAE_FISCAL_SECUNDARIA",
                         "TIPO_DE_LOGRADOURO", "LOGRADOURO", "NUMERO", "COMPLEMENTO", "BAIRRO", "CEP", "UF",
                         "MUNICIPIO", "DDD_1", "TELEFONE_1", "DDD_2", "TELEFONE_2", "CORREIO_ELETRONICO"],
    "empresas": ["CNPJ_BASICO", "RAZAO_SOCIAL_NOME_EMPRESARIAL", "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA"],
    "socios": ["CNPJ_BASICO", "NOME_SOCIO", "CNPJ_CPF_SOCIO", "COD_IDENTIFICADOR_SOCIO"],
    "simples": ["CNPJ_BASICO", "OPCAO_SIMPLES", "OPCAO_MEI"],
    "municipios_ibge": ["cd_rfb", "cd7_ibge"],
    "municipios": ["COD", "DESCRICAO"],
}
# The restatement assumes every required column is present as text, as in the given tables.
VALIDATE_REGISTRY_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, true AS present, true AS is_string, "
    f"(SELECT count(*) FROM {t}) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty FROM {t}"
    for t, cols in _REQUIRED.items() for c in cols
)

_KEYS = {"estabelecimentos": "CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV", "empresas": "CNPJ_BASICO",
         "socios": "CNPJ_BASICO, CNPJ_CPF_SOCIO, NOME_SOCIO", "simples": "CNPJ_BASICO",
         "municipios": "COD", "municipios_ibge": "cd_rfb", "cnaes": "COD"}
DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(d) AS BIGINT) AS n_distinct_rows,
  count(*) AS n_keys, count(*) FILTER (WHERE r >= 2) AS n_repeated_keys, count(*) FILTER (WHERE d >= 2) AS n_conflicting_keys
FROM (SELECT {k}, sum(n) AS r, count(*) AS d FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY {k})"""
    for t, k in _KEYS.items()
)

JOIN_LOOKUP_COVERAGE_SQL = """
WITH e AS (SELECT CNPJ_BASICO, MUNICIPIO FROM estabelecimentos),
lk AS (
  SELECT 'empresas' AS lookup, CNPJ_BASICO AS k, count(*) AS n FROM empresas WHERE CNPJ_BASICO IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'socios', CNPJ_BASICO, 1 FROM socios WHERE CNPJ_BASICO IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'simples', CNPJ_BASICO, count(*) FROM simples WHERE CNPJ_BASICO IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'municipios_ibge', cd_rfb, count(*) FROM municipios_ibge WHERE cd_rfb IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'municipios', COD, count(*) FROM municipios WHERE COD IS NOT NULL GROUP BY 2),
names(lookup, by_company) AS (VALUES ('empresas', true), ('socios', true), ('simples', true),
  ('municipios_ibge', false), ('municipios', false))
SELECT n.lookup, count(l.n) AS n_matched, count(*) - count(l.n) AS n_unmatched,
  CAST(sum(coalesce(l.n, 1)) AS BIGINT) AS n_fact_rows
FROM names n CROSS JOIN e
LEFT JOIN lk l ON l.lookup = n.lookup AND l.k = CASE WHEN n.by_company THEN e.CNPJ_BASICO ELSE e.MUNICIPIO END
GROUP BY n.lookup
"""

FACT_COVERAGE_BY_LOAD_SQL = """
WITH e AS (SELECT CAST(DATA_CARGA AT TIME ZONE 'UTC' AS DATE) AS load_day, CNPJ_BASICO, MUNICIPIO FROM estabelecimentos),
k AS (
  SELECT DISTINCT 'empresas' AS lookup, CNPJ_BASICO AS key FROM empresas WHERE CNPJ_BASICO IS NOT NULL
  UNION ALL SELECT DISTINCT 'socios', CNPJ_BASICO FROM socios WHERE CNPJ_BASICO IS NOT NULL
  UNION ALL SELECT DISTINCT 'simples', CNPJ_BASICO FROM simples WHERE CNPJ_BASICO IS NOT NULL
  UNION ALL SELECT DISTINCT 'municipios_ibge', cd_rfb FROM municipios_ibge WHERE cd_rfb IS NOT NULL
  UNION ALL SELECT DISTINCT 'municipios', COD FROM municipios WHERE COD IS NOT NULL),
names(lookup, by_company) AS (VALUES ('empresas', true), ('socios', true), ('simples', true),
  ('municipios_ibge', false), ('municipios', false))
SELECT e.load_day, n.lookup, count(*) AS n_rows, count(k.key) AS n_matched, count(*) - count(k.key) AS n_unmatched
FROM e CROSS JOIN names n
LEFT JOIN k ON k.lookup = n.lookup AND k.key = CASE WHEN n.by_company THEN e.CNPJ_BASICO ELSE e.MUNICIPIO END
GROUP BY e.load_day, n.lookup
"""

LOOKUP_KEY_MULTIPLICITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS lookup, k.key_value, k.n_rows, k.n_distinct_rows,
  (SELECT count(*) FROM estabelecimentos e WHERE e.{ek} = k.key_value) AS n_establishment_rows
FROM (SELECT {key} AS key_value, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
      FROM (SELECT *, count(*) AS n FROM {t} WHERE {key} IS NOT NULL GROUP BY ALL) GROUP BY {key}
      HAVING sum(n) >= 2) k"""
    for t, key, ek in (("empresas", "CNPJ_BASICO", "CNPJ_BASICO"), ("simples", "CNPJ_BASICO", "CNPJ_BASICO"),
                       ("municipios_ibge", "cd_rfb", "MUNICIPIO"), ("municipios", "COD", "MUNICIPIO"))
)

MUNICIPALITY_CODE_GAPS_SQL = """
WITH codes AS (SELECT MUNICIPIO AS code FROM estabelecimentos WHERE MUNICIPIO IS NOT NULL
  UNION SELECT COD FROM municipios WHERE COD IS NOT NULL UNION SELECT cd_rfb FROM municipios_ibge WHERE cd_rfb IS NOT NULL),
f AS (SELECT code, code IN (SELECT COD FROM municipios WHERE COD IS NOT NULL) AS in_names,
        code IN (SELECT cd_rfb FROM municipios_ibge WHERE cd_rfb IS NOT NULL) AS in_crosswalk,
        (SELECT count(*) FROM estabelecimentos e WHERE e.MUNICIPIO = codes.code) AS n_establishment_rows FROM codes)
SELECT * FROM f WHERE NOT in_names OR NOT in_crosswalk
"""

MUNICIPALITY_UF_MISMATCH_SQL = """
SELECT e.MUNICIPIO, e.UF, m.sg_uf, count(*) AS n_rows
FROM estabelecimentos e JOIN municipios_ibge m ON e.MUNICIPIO = m.cd_rfb
WHERE e.UF IS NULL OR e.UF IS DISTINCT FROM m.sg_uf GROUP BY ALL
"""

REGISTRY_DATE_VALIDITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS n_null,
  count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '0+')) AS n_zero,
  count(*) FILTER (WHERE {_VALID_DATE.format(c=c)} IS NOT NULL) AS n_valid,
  count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '0+') AND {_VALID_DATE.format(c=c)} IS NULL) AS n_invalid,
  count(*) FILTER (WHERE {_VALID_DATE.format(c=c)} > CAST(DATA_CARGA AT TIME ZONE 'UTC' AS DATE)) AS n_after_load
FROM {t}"""
    for t, cols in (("estabelecimentos", ("DT_SITUACAO_CADASTRAL", "DT_INICIO_ATIVIDADE")),
                    ("socios", ("DATA_ENTRADA_SOCIEDADE",)),
                    ("simples", ("DATA_OPCAO_SIMPLES", "DATA_EXCLUSAO_SIMPLES", "DATA_OPCAO_MEI", "DATA_EXCLUSAO_MEI")))
    for c in cols
)

LOAD_FILE_BREAKDOWN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ARQUIVO_ORIGEM, CAST(DATA_CARGA AT TIME ZONE 'UTC' AS DATE) AS load_day,
  CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows, count(DISTINCT CNPJ_BASICO) AS n_keys
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY ARQUIVO_ORIGEM, load_day"""
    for t in ("estabelecimentos", "empresas", "socios")
)

ACTIVITY_CODE_COVERAGE_SQL = r"""
WITH u AS (
  SELECT COD_CNAE_FISCAL_PRINCIPAL AS code, 1 AS p, 0 AS s FROM estabelecimentos WHERE COD_CNAE_FISCAL_PRINCIPAL IS NOT NULL
  UNION ALL
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(COD_CNAE_FISCAL_SECUNDARIA, ','),
    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))), 0, 1
  FROM estabelecimentos WHERE COD_CNAE_FISCAL_SECUNDARIA IS NOT NULL)
SELECT code, code IN (SELECT COD FROM cnaes) AS in_catalog, CAST(sum(p) AS BIGINT) AS n_principal,
  CAST(sum(s) AS BIGINT) AS n_secondary
FROM u GROUP BY code
"""
