"""Establishment reports: companies' branches, status, activities, dates, contacts and ids.

An establishment id is (CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) with NULL parts equal; its current
row is the row of the latest load, ties broken by the greatest status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake.operators import establishments as ops
from cnpjlake.operators import history
from cnpjlake.sources.registry import normalize_columns, read_table


def _estab(spark: SparkSession, root: str) -> DataFrame:
    return normalize_columns(read_table(spark, root, "estabelecimentos"))


def establishments_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company root: establishments, active ones and municipalities."""
    return ops.establishments_per_company(_estab(spark, root))


def status_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per current status and status reason."""
    return ops.status_reason_counts(_estab(spark, root))


def establishments_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Establishments and active ones per current main activity, with its description."""
    return ops.establishments_by_activity(_estab(spark, root), read_table(spark, root, "cnaes"))


def closures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Currently closed establishments per state and month of their status date."""
    return ops.closures_by_month(_estab(spark, root))


def cohort_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per opening year, the share of establishments currently active."""
    return ops.cohort_survival(_estab(spark, root))


def openings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Establishments opened per state and month of activity start."""
    return ops.openings_by_month(_estab(spark, root))


def secondary_activities_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per establishment and secondary activity code."""
    return ops.secondary_activities_exploded(_estab(spark, root))


def activity_cooccurrence_top(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 most frequent (main, secondary) activity pairs by establishments."""
    return ops.activity_cooccurrence_top(_estab(spark, root))


def head_office_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Companies without exactly one head office or with branch/flag conflicts."""
    return ops.head_office_consistency(_estab(spark, root))


def orphan_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Company roots with establishments but no company row."""
    return ops.orphan_establishments(_estab(spark, root), read_table(spark, root, "empresas"))


def companies_without_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Companies with no establishment at all."""
    return ops.companies_without_establishments(_estab(spark, root), read_table(spark, root, "empresas"))


def contact_quality_by_uf(spark: SparkSession, root: str) -> DataFrame:
    """Per state: rows, usable e-mails and usable first phones."""
    return ops.contact_quality_by_uf(_estab(spark, root))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Establishments per e-mail domain."""
    return ops.email_domain_counts(_estab(spark, root))


def cnpj_check_digits(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed check digits and whether the stored ones agree."""
    return ops.cnpj_check_digits(_estab(spark, root))


def establishment_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each status change of an establishment between consecutive loads."""
    return ops.establishment_status_changes(_estab(spark, root))


def establishment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each establishment with the time for which it was valid."""
    return history.establishment_history(_estab(spark, root))


# SQL restatements. ``cur`` is each id's current row with the same tie-breaks as the jobs.
_ID = "CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV"
_VALID_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


def _current(values: str = "") -> str:
    extra = "".join(f", {v} DESC NULLS LAST" for v in values.split(",") if v.strip())
    return (f"SELECT * FROM estabelecimentos QUALIFY row_number() OVER (PARTITION BY {_ID} "
            f"ORDER BY DATA_CARGA DESC NULLS LAST, SITUACAO_CADASTRAL DESC NULLS LAST{extra}) = 1")


ESTABLISHMENTS_PER_COMPANY_SQL = f"""
WITH cur AS ({_current()})
SELECT c.CNPJ_BASICO, c.n_establishments, c.n_active, m.n_municipalities
FROM (SELECT CNPJ_BASICO, count(*) AS n_establishments,
        count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS n_active FROM cur GROUP BY CNPJ_BASICO) c
JOIN (SELECT CNPJ_BASICO, count(DISTINCT MUNICIPIO) AS n_municipalities
      FROM estabelecimentos GROUP BY CNPJ_BASICO) m
  ON c.CNPJ_BASICO IS NOT DISTINCT FROM m.CNPJ_BASICO
"""

STATUS_REASON_COUNTS_SQL = f"""
WITH cur AS ({_current("COD_MOTIVO_SITUACAO_CADASTRAL")})
SELECT SITUACAO_CADASTRAL, COD_MOTIVO_SITUACAO_CADASTRAL, count(*) AS n_establishments
FROM cur GROUP BY ALL
"""

ESTABLISHMENTS_BY_ACTIVITY_SQL = f"""
WITH cur AS ({_current("COD_CNAE_FISCAL_PRINCIPAL")}),
names AS (SELECT COD, min(DESCRICAO) AS description FROM cnaes GROUP BY COD)
SELECT c.COD_CNAE_FISCAL_PRINCIPAL, n.description, count(*) AS n_establishments,
  count(*) FILTER (WHERE c.SITUACAO_CADASTRAL = '02') AS n_active
FROM cur c LEFT JOIN names n ON n.COD = c.COD_CNAE_FISCAL_PRINCIPAL
GROUP BY c.COD_CNAE_FISCAL_PRINCIPAL, n.description
"""

CLOSURES_BY_MONTH_SQL = f"""
WITH cur AS ({_current("UF, DT_SITUACAO_CADASTRAL")}),
d AS (SELECT UF, {_VALID_DATE.format(c="DT_SITUACAO_CADASTRAL")} AS d FROM cur
      WHERE SITUACAO_CADASTRAL = '08')
SELECT UF, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_closed
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""

COHORT_SURVIVAL_SQL = f"""
WITH cur AS ({_current("DT_INICIO_ATIVIDADE")}),
d AS (SELECT SITUACAO_CADASTRAL, {_VALID_DATE.format(c="DT_INICIO_ATIVIDADE")} AS d FROM cur)
SELECT CAST(year(d) AS INTEGER) AS start_year, count(*) AS n_opened,
  count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS n_active,
  count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') / count(*) AS share_active
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""

OPENINGS_BY_MONTH_SQL = f"""
WITH d AS (SELECT UF, {_ID}, {_VALID_DATE.format(c="DT_INICIO_ATIVIDADE")} AS d FROM estabelecimentos)
SELECT UF, CAST(date_trunc('month', d) AS DATE) AS month,
  count(DISTINCT ({_ID})) AS n_opened
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""

_KEPT_CODES = ("list_filter(list_transform(string_split(COD_CNAE_FISCAL_SECUNDARIA, ','), "
               r"lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')")

SECONDARY_ACTIVITIES_EXPLODED_SQL = f"""
WITH k AS (SELECT {_ID}, {_KEPT_CODES} AS codes FROM estabelecimentos
           WHERE COD_CNAE_FISCAL_SECUNDARIA IS NOT NULL),
r AS (SELECT {_ID}, codes, unnest(list_distinct(codes)) AS code FROM k)
SELECT {_ID}, code, CAST(min(list_position(codes, code)) AS INTEGER) AS first_pos, count(*) AS n_rows
FROM r GROUP BY ALL
"""

ACTIVITY_COOCCURRENCE_TOP_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_ID}, COD_CNAE_FISCAL_PRINCIPAL AS principal, unnest({_KEPT_CODES}) AS secondary
  FROM estabelecimentos WHERE COD_CNAE_FISCAL_PRINCIPAL IS NOT NULL AND COD_CNAE_FISCAL_SECUNDARIA IS NOT NULL),
c AS (SELECT principal, secondary, count(*) AS n_establishments FROM p GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_establishments DESC, principal, secondary) AS INTEGER) AS rank,
  principal, secondary, n_establishments
FROM c ORDER BY rank LIMIT 1000
"""

HEAD_OFFICE_CONSISTENCY_SQL = f"""
WITH i AS (
  SELECT {_ID},
    bool_or(coalesce(IDENTIFICADOR = '1', false)) AS head,
    bool_or((CNPJ_ORDEM = '0001' AND coalesce(IDENTIFICADOR <> '1', true))
         OR (coalesce(CNPJ_ORDEM <> '0001', true) AND IDENTIFICADOR = '1')) AS conflict
  FROM estabelecimentos GROUP BY ALL)
SELECT CNPJ_BASICO, count(*) AS n_establishments, count(*) FILTER (WHERE head) AS n_head_offices,
  count(*) FILTER (WHERE conflict) AS n_flag_conflicts
FROM i GROUP BY CNPJ_BASICO
HAVING count(*) FILTER (WHERE head) <> 1 OR count(*) FILTER (WHERE conflict) > 0
"""

ORPHAN_ESTABLISHMENTS_SQL = f"""
WITH i AS (SELECT {_ID}, count(*) AS n_rows, bool_or(coalesce(SITUACAO_CADASTRAL = '02', false)) AS active
           FROM estabelecimentos GROUP BY ALL)
SELECT CNPJ_BASICO, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_establishments,
  count(*) FILTER (WHERE active) AS n_active
FROM i WHERE CNPJ_BASICO NOT IN (SELECT CNPJ_BASICO FROM empresas WHERE CNPJ_BASICO IS NOT NULL)
GROUP BY CNPJ_BASICO
"""

COMPANIES_WITHOUT_ESTABLISHMENTS_SQL = """
SELECT CNPJ_BASICO, count(*) AS n_company_rows FROM empresas
WHERE CNPJ_BASICO IS NOT NULL
  AND CNPJ_BASICO NOT IN (SELECT CNPJ_BASICO FROM estabelecimentos WHERE CNPJ_BASICO IS NOT NULL)
GROUP BY CNPJ_BASICO
"""

CONTACT_QUALITY_BY_UF_SQL = r"""
SELECT UF, count(*) AS n_rows,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(CORREIO_ELETRONICO, '^\s+|\s+$', '', 'g'),
    '[^@\s]+@[^@\s]+\.[^@\s]+')) AS n_email_ok,
  count(*) FILTER (WHERE regexp_full_match(DDD_1, '1[1-9]|[2-9][0-9]')
    AND regexp_full_match(TELEFONE_1, '[0-9]{8,9}')) AS n_phone_ok
FROM estabelecimentos GROUP BY UF
"""

EMAIL_DOMAIN_COUNTS_SQL = rf"""
WITH a AS (SELECT {_ID}, regexp_replace(CORREIO_ELETRONICO, '^\s+|\s+$', '', 'g') AS e FROM estabelecimentos),
d AS (SELECT {_ID}, lower(split_part(e, '@', 2)) AS domain FROM a WHERE length(e) - length(replace(e, '@', '')) = 1)
SELECT domain, count(*) AS n_rows, count(DISTINCT ({_ID})) AS n_establishments
FROM d WHERE domain <> '' GROUP BY domain
"""

CNPJ_CHECK_DIGITS_SQL = f"""
WITH v AS (
  SELECT {_ID}, CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS nu_cnpj,
    CASE WHEN regexp_full_match(CNPJ_BASICO, '[0-9A-Z]{{8}}') AND regexp_full_match(CNPJ_ORDEM, '[0-9A-Z]{{4}}')
      THEN list_transform(string_split(CNPJ_BASICO || CNPJ_ORDEM, ''), lambda ch: ascii(ch) - 48) END AS v
  FROM estabelecimentos),
d1 AS (SELECT *, CASE WHEN v IS NOT NULL THEN
    (SELECT CASE WHEN s % 11 < 2 THEN 0 ELSE 11 - s % 11 END FROM
      (SELECT list_sum(list_transform(list_zip(v, [5,4,3,2,9,8,7,6,5,4,3,2]), lambda p: p[1] * p[2])) AS s)) END AS f
  FROM v),
d2 AS (SELECT *, CASE WHEN v IS NOT NULL THEN
    (SELECT CASE WHEN s % 11 < 2 THEN 0 ELSE 11 - s % 11 END FROM
      (SELECT list_sum(list_transform(list_zip(list_append(v, f), [6,5,4,3,2,9,8,7,6,5,4,3,2]),
        lambda p: p[1] * p[2])) AS s)) END AS s2
  FROM d1)
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, nu_cnpj,
  CASE WHEN v IS NOT NULL THEN CAST(f AS VARCHAR) || CAST(s2 AS VARCHAR) END AS expected_dv,
  CASE WHEN CNPJ_DV IS NULL THEN NULL
    ELSE coalesce(CNPJ_DV = CAST(f AS VARCHAR) || CAST(s2 AS VARCHAR), false) END AS is_valid
FROM d2
"""

ESTABLISHMENT_STATUS_CHANGES_SQL = f"""
WITH l AS (SELECT {_ID}, DATA_CARGA, max(SITUACAO_CADASTRAL) AS s FROM estabelecimentos GROUP BY ALL),
w AS (SELECT *, lag(s) OVER (PARTITION BY {_ID} ORDER BY DATA_CARGA) AS prev,
        lag(DATA_CARGA) OVER (PARTITION BY {_ID} ORDER BY DATA_CARGA) AS prev_load FROM l)
SELECT {_ID}, prev AS from_status, s AS to_status, prev_load AS from_load, DATA_CARGA AS to_load
FROM w WHERE prev_load IS NOT NULL AND prev IS DISTINCT FROM s
"""


def establishment_duplicate_detection(spark: SparkSession, root: str) -> DataFrame:
    """Establishments under different ids that are likely the same place."""
    from cnpjlake import workspace
    from cnpjlake.operators import resolution

    workspace.ensure_spark_checkpoint_dir(spark)
    return resolution.establishment_duplicate_detection(_estab(spark, root))
