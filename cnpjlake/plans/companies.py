"""Company, partner and tax-regime reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake.operators import companies as company_ops
from cnpjlake.operators import partners as partner_ops
from cnpjlake.operators import tax_regime as tax_ops
from cnpjlake.sources.registry import read_table
from cnpjlake.workspace import checkpoint


def capital_by_legal_form(spark: SparkSession, root: str) -> DataFrame:
    """Sum, average and maximum of declared share capital per legal form."""
    return company_ops.capital_by_legal_form(read_table(spark, root, "empresas"))


def approx_capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per size code."""
    return company_ops.approx_capital_quantiles(read_table(spark, root, "empresas"))


def company_size_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a company's declared size code between consecutive loads."""
    return company_ops.company_size_changes(read_table(spark, root, "empresas"))


def _dimension(spark: SparkSession, root: str) -> DataFrame:
    return company_ops.company_dimension(
        read_table(spark, root, "empresas"), read_table(spark, root, "simples"),
        read_table(spark, root, "estabelecimentos"), read_table(spark, root, "socios"))


def build_company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per company with current attributes, size classes, tax flags and counts."""
    return _dimension(spark, root)


def normalize_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Every company row with a case-, accent- and spacing-insensitive form of its name."""
    return company_ops.normalize_company_names(read_table(spark, root, "empresas"))


def partner_counts_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company: partner rows, distinct partners and partners of each type."""
    return partner_ops.partner_counts_per_company(read_table(spark, root, "socios"))


def top_partners_by_companies(spark: SparkSession, root: str) -> DataFrame:
    """The 100 partners present in the most companies."""
    return partner_ops.top_partners_by_companies(read_table(spark, root, "socios"))


def partner_entries_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Partner entries per entry year and partner type."""
    return partner_ops.partner_entries_by_year(read_table(spark, root, "socios"))


def foreign_partners_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Foreign partner rows and their companies per country code."""
    return partner_ops.foreign_partners_by_country(read_table(spark, root, "socios"))


def partner_age_by_size_class(spark: SparkSession, root: str) -> DataFrame:
    """Individual partners per company size class and age band."""
    return partner_ops.partner_age_by_size_class(read_table(spark, root, "socios"), _dimension(spark, root))


def simples_mei_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Companies per current (Simples, MEI) flag pair."""
    return tax_ops.simples_mei_status_counts(read_table(spark, root, "simples"))


def simples_active_on_date(spark: SparkSession, root: str) -> DataFrame:
    """Whether each company was in either regime on the given date (default 2026-12-01)."""
    return tax_ops.simples_active_on_date(read_table(spark, root, "simples"))


def mei_exclusions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Companies leaving the micro-entrepreneur regime per month."""
    return tax_ops.mei_exclusions_by_month(read_table(spark, root, "simples"))


_VALID_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
_CURRENT_CAPITAL = r"""
cur AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(CAPITAL_SOCIAL, '^\s+|\s+$', '', 'g'), '[0-9]+(,[0-9]{1,2})?')
    THEN TRY_CAST(replace(regexp_replace(CAPITAL_SOCIAL, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(38,2)) END AS amount
  FROM empresas
  QUALIFY row_number() OVER (PARTITION BY CNPJ_BASICO ORDER BY DATA_CARGA DESC NULLS LAST,
    CAPITAL_SOCIAL DESC NULLS LAST, NATUREZA_JURIDICA DESC NULLS LAST, PORTE_DA_EMPRESA DESC NULLS LAST) = 1)
"""

CAPITAL_BY_LEGAL_FORM_SQL = "WITH " + _CURRENT_CAPITAL.strip() + """
SELECT NATUREZA_JURIDICA, count(*) AS n_companies, count(amount) AS n_parsed,
  CAST(sum(amount) AS DECIMAL(38,2)) AS total_capital,
  CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_capital,
  CAST(max(amount) AS DECIMAL(38,2)) AS max_capital
FROM cur GROUP BY NATUREZA_JURIDICA
"""

COMPANY_SIZE_CHANGES_SQL = """
WITH l AS (SELECT CNPJ_BASICO, DATA_CARGA, max(PORTE_DA_EMPRESA) AS s FROM empresas GROUP BY ALL),
w AS (SELECT *, lag(s) OVER (PARTITION BY CNPJ_BASICO ORDER BY DATA_CARGA) AS prev,
        lag(DATA_CARGA) OVER (PARTITION BY CNPJ_BASICO ORDER BY DATA_CARGA) AS prev_load FROM l)
SELECT CNPJ_BASICO, prev AS from_size, s AS to_size, prev_load AS from_load, DATA_CARGA AS to_load
FROM w WHERE prev_load IS NOT NULL AND prev IS DISTINCT FROM s
"""

_CURRENT_TAX = """
tax AS (SELECT * FROM simples QUALIFY row_number() OVER (PARTITION BY CNPJ_BASICO
  ORDER BY DATA_CARGA DESC NULLS LAST, OPCAO_SIMPLES DESC NULLS LAST, OPCAO_MEI DESC NULLS LAST) = 1)
"""

SIMPLES_MEI_STATUS_COUNTS_SQL = "WITH " + _CURRENT_TAX.strip() + """
SELECT OPCAO_SIMPLES, OPCAO_MEI, count(*) AS n_companies FROM tax GROUP BY ALL
"""

PARTNER_COUNTS_PER_COMPANY_SQL = """
WITH p AS (SELECT CNPJ_BASICO, CNPJ_CPF_SOCIO, NOME_SOCIO, count(*) AS n,
    bool_or(coalesce(COD_IDENTIFICADOR_SOCIO = '2', false)) AS i, bool_or(coalesce(COD_IDENTIFICADOR_SOCIO = '1', false)) AS c,
    bool_or(coalesce(COD_IDENTIFICADOR_SOCIO = '3', false)) AS f
  FROM socios GROUP BY ALL)
SELECT CNPJ_BASICO, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_partners, count(*) FILTER (WHERE i) AS n_individuals,
  count(*) FILTER (WHERE c) AS n_companies, count(*) FILTER (WHERE f) AS n_foreign
FROM p GROUP BY CNPJ_BASICO
"""

TOP_PARTNERS_BY_COMPANIES_SQL = """
WITH c AS (SELECT CNPJ_CPF_SOCIO, NOME_SOCIO, count(DISTINCT CNPJ_BASICO) AS n_companies FROM socios
           WHERE CNPJ_CPF_SOCIO IS NOT NULL AND NOME_SOCIO IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_companies DESC, CNPJ_CPF_SOCIO, NOME_SOCIO) AS INTEGER) AS rank,
  CNPJ_CPF_SOCIO, NOME_SOCIO, n_companies
FROM c ORDER BY rank LIMIT 100
"""

PARTNER_ENTRIES_BY_YEAR_SQL = f"""
WITH d AS (SELECT *, {_VALID_DATE.format(c="DATA_ENTRADA_SOCIEDADE")} AS d FROM socios)
SELECT CAST(year(d) AS INTEGER) AS entry_year, COD_IDENTIFICADOR_SOCIO,
  count(DISTINCT (CNPJ_BASICO, CNPJ_CPF_SOCIO, NOME_SOCIO)) AS n_entries
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""

FOREIGN_PARTNERS_BY_COUNTRY_SQL = """
SELECT PAIS, count(*) AS n_rows, count(DISTINCT CNPJ_BASICO) AS n_companies
FROM socios WHERE COD_IDENTIFICADOR_SOCIO = '3' GROUP BY PAIS
"""

SIMPLES_ACTIVE_ON_DATE_SQL = f"""
WITH f AS (
  SELECT CNPJ_BASICO,
    coalesce({_VALID_DATE.format(c="DATA_OPCAO_SIMPLES")} <= DATE '2026-12-01' AND (DATA_EXCLUSAO_SIMPLES IS NULL
      OR DATA_EXCLUSAO_SIMPLES = '' OR regexp_full_match(DATA_EXCLUSAO_SIMPLES, '0+')
      OR {_VALID_DATE.format(c="DATA_EXCLUSAO_SIMPLES")} > DATE '2026-12-01'), false) AS s,
    coalesce({_VALID_DATE.format(c="DATA_OPCAO_MEI")} <= DATE '2026-12-01' AND (DATA_EXCLUSAO_MEI IS NULL
      OR DATA_EXCLUSAO_MEI = '' OR regexp_full_match(DATA_EXCLUSAO_MEI, '0+')
      OR {_VALID_DATE.format(c="DATA_EXCLUSAO_MEI")} > DATE '2026-12-01'), false) AS m
  FROM simples)
SELECT CNPJ_BASICO, bool_or(s) AS in_simples, bool_or(m) AS in_mei FROM f GROUP BY CNPJ_BASICO
"""

MEI_EXCLUSIONS_BY_MONTH_SQL = f"""
WITH d AS (SELECT CNPJ_BASICO, {_VALID_DATE.format(c="DATA_EXCLUSAO_MEI")} AS d FROM simples)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(DISTINCT CNPJ_BASICO) AS n_companies
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""


def _size_features(spark: SparkSession, root: str) -> DataFrame:
    from cnpjlake.operators import size_model

    return size_model.company_features(
        read_table(spark, root, "empresas"), read_table(spark, root, "simples"),
        read_table(spark, root, "estabelecimentos"), read_table(spark, root, "socios"))


def predict_missing_size(spark: SparkSession, root: str) -> DataFrame:
    """Predicted declared size code for companies whose current code is missing or uninformed,
    from a model trained on the companies that declare one."""
    from cnpjlake import workspace
    from cnpjlake.operators import size_model

    workspace.ensure_spark_checkpoint_dir(spark)
    features = _size_features(spark, root).transform(checkpoint)
    model = size_model.train(size_model.labelled(features))
    return size_model.predict(model, size_model.targets(features))


def size_model_holdout(spark: SparkSession, root: str) -> tuple[float, float]:
    """Held-out accuracy of the size model and the majority-label share it must beat."""
    from cnpjlake import workspace
    from cnpjlake.operators import size_model

    workspace.ensure_spark_checkpoint_dir(spark)
    return size_model.holdout_accuracy(_size_features(spark, root).transform(checkpoint))


def partner_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows across companies grouped into the same person or firm."""
    from cnpjlake import workspace
    from cnpjlake.operators import resolution

    workspace.ensure_spark_checkpoint_dir(spark)
    return resolution.partner_entity_resolution(read_table(spark, root, "socios"))
