"""Reports over establishments: per company, status, activity, dates, contacts and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.dates import month_start, parse_yyyymmdd
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID, compose_key, expected_check_digits
from cnpjlake.functions.text import email_ok, phone_ok, strip_ws
from cnpjlake.operators.current import current_rows, null_safe_id
from cnpjlake.operators.joins import checked_broadcast

ACTIVE = "02"
CLOSED = "08"
HEAD_OFFICE_FLAG = "1"
HEAD_OFFICE_BRANCH = "0001"
# Tie-break of an establishment's current row after the load time.
_CURRENT_ORDER = ("DATA_CARGA", "SITUACAO_CADASTRAL")


def current_establishments(estab: DataFrame, *values: str) -> DataFrame:
    """Each establishment id's current row: greatest load time, then greatest status."""
    return current_rows(estab, ESTABLISHMENT_ID, _CURRENT_ORDER, values)


def establishments_per_company(estab: DataFrame) -> DataFrame:
    ids = current_establishments(estab).groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_establishments"),
        F.count(F.when(F.col("SITUACAO_CADASTRAL") == ACTIVE, True)).alias("n_active"),
    )
    municipalities = estab.groupBy(COMPANY_KEY).agg(F.count_distinct("MUNICIPIO").alias("n_municipalities"))
    return ids.join(municipalities, COMPANY_KEY).select(
        COMPANY_KEY, "n_establishments", "n_active", "n_municipalities")


def status_reason_counts(estab: DataFrame) -> DataFrame:
    current = current_rows(estab, ESTABLISHMENT_ID,
                           ("DATA_CARGA", "SITUACAO_CADASTRAL", "COD_MOTIVO_SITUACAO_CADASTRAL"))
    return current.groupBy("SITUACAO_CADASTRAL", "COD_MOTIVO_SITUACAO_CADASTRAL").agg(
        F.count("*").alias("n_establishments"))


def establishments_by_activity(estab: DataFrame, activities: DataFrame) -> DataFrame:
    current = current_establishments(estab, "COD_CNAE_FISCAL_PRINCIPAL")
    counts = current.groupBy("COD_CNAE_FISCAL_PRINCIPAL").agg(
        F.count("*").alias("n_establishments"),
        F.count(F.when(F.col("SITUACAO_CADASTRAL") == ACTIVE, True)).alias("n_active"),
    )
    names = activities.groupBy(F.col("COD").alias("COD_CNAE_FISCAL_PRINCIPAL")).agg(
        F.min("DESCRICAO").alias("description"))
    return counts.join(checked_broadcast(names), "COD_CNAE_FISCAL_PRINCIPAL", "left").select(
        "COD_CNAE_FISCAL_PRINCIPAL", "description", "n_establishments", "n_active")


def closures_by_month(estab: DataFrame) -> DataFrame:
    current = current_establishments(estab, "UF", "DT_SITUACAO_CADASTRAL")
    closed = current.where(F.col("SITUACAO_CADASTRAL") == CLOSED).withColumn(
        "d", parse_yyyymmdd(F.col("DT_SITUACAO_CADASTRAL"))).where(F.col("d").isNotNull())
    return closed.groupBy("UF", month_start(F.col("d")).alias("month")).agg(F.count("*").alias("n_closed"))


def cohort_survival(estab: DataFrame) -> DataFrame:
    current = current_establishments(estab, "DT_INICIO_ATIVIDADE")
    opened = current.withColumn("d", parse_yyyymmdd(F.col("DT_INICIO_ATIVIDADE"))).where(F.col("d").isNotNull())
    return opened.groupBy(F.year("d").alias("start_year")).agg(
        F.count("*").alias("n_opened"),
        F.count(F.when(F.col("SITUACAO_CADASTRAL") == ACTIVE, True)).alias("n_active"),
    ).withColumn("share_active", F.col("n_active") / F.col("n_opened"))


def openings_by_month(estab: DataFrame) -> DataFrame:
    dated = estab.withColumn("d", parse_yyyymmdd(F.col("DT_INICIO_ATIVIDADE"))).where(F.col("d").isNotNull())
    return dated.groupBy("UF", month_start(F.col("d")).alias("month")).agg(
        F.count_distinct(null_safe_id(*ESTABLISHMENT_ID)).alias("n_opened"))


def secondary_codes(column: F.Column) -> F.Column:
    """Items of a comma-separated list, each stripped, empty items dropped, order kept."""
    return F.filter(F.transform(F.split(column, ","), strip_ws), lambda x: x != "")


def secondary_activities_exploded(estab: DataFrame) -> DataFrame:
    kept = estab.select(*ESTABLISHMENT_ID, secondary_codes(F.col("COD_CNAE_FISCAL_SECUNDARIA")).alias("codes"))
    per_row = kept.select(*ESTABLISHMENT_ID, "codes", F.explode(F.array_distinct("codes")).alias("code"))
    return per_row.groupBy(*ESTABLISHMENT_ID, "code").agg(
        F.min(F.array_position("codes", F.col("code"))).cast("int").alias("first_pos"),
        F.count("*").alias("n_rows"),
    )


def activity_cooccurrence_top(estab: DataFrame, top: int = 1000) -> DataFrame:
    pairs = estab.where(F.col("COD_CNAE_FISCAL_PRINCIPAL").isNotNull()).select(
        null_safe_id(*ESTABLISHMENT_ID).alias("id"),
        F.col("COD_CNAE_FISCAL_PRINCIPAL").alias("principal"),
        F.explode(F.array_distinct(secondary_codes(F.col("COD_CNAE_FISCAL_SECUNDARIA")))).alias("secondary"),
    )
    counts = pairs.groupBy("principal", "secondary").agg(F.count_distinct("id").alias("n_establishments"))
    ordering = [F.col("n_establishments").desc(), F.col("principal"), F.col("secondary")]
    best = counts.orderBy(*ordering).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                       "principal", "secondary", "n_establishments")


def head_office_consistency(estab: DataFrame) -> DataFrame:
    flag = F.col("IDENTIFICADOR")
    branch = F.col("CNPJ_ORDEM")
    conflict = (((branch == HEAD_OFFICE_BRANCH) & F.coalesce(flag != HEAD_OFFICE_FLAG, F.lit(True)))
                | (F.coalesce(branch != HEAD_OFFICE_BRANCH, F.lit(True)) & (flag == HEAD_OFFICE_FLAG)))
    per_id = estab.groupBy(*ESTABLISHMENT_ID).agg(
        F.bool_or(F.coalesce(flag == HEAD_OFFICE_FLAG, F.lit(False))).alias("head"),
        F.bool_or(conflict).alias("conflict"),
    )
    per_company = per_id.groupBy(COMPANY_KEY).agg(
        F.count("*").alias("n_establishments"),
        F.count(F.when(F.col("head"), True)).alias("n_head_offices"),
        F.count(F.when(F.col("conflict"), True)).alias("n_flag_conflicts"),
    )
    return per_company.where((F.col("n_head_offices") != 1) | (F.col("n_flag_conflicts") > 0))


def orphan_establishments(estab: DataFrame, companies: DataFrame) -> DataFrame:
    per_id = estab.groupBy(*ESTABLISHMENT_ID).agg(
        F.count("*").alias("n_rows"),
        F.bool_or(F.coalesce(F.col("SITUACAO_CADASTRAL") == ACTIVE, F.lit(False))).alias("active"),
    )
    per_company = per_id.groupBy(COMPANY_KEY).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_establishments"),
        F.count(F.when(F.col("active"), True)).alias("n_active"),
    )
    return per_company.join(companies.select(COMPANY_KEY), COMPANY_KEY, "left_anti")


def companies_without_establishments(estab: DataFrame, companies: DataFrame) -> DataFrame:
    per_company = companies.groupBy(COMPANY_KEY).agg(F.count("*").alias("n_company_rows"))
    return per_company.where(F.col(COMPANY_KEY).isNotNull()).join(
        estab.select(COMPANY_KEY).distinct(), COMPANY_KEY, "left_anti")


def contact_quality_by_uf(estab: DataFrame) -> DataFrame:
    return estab.groupBy("UF").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(email_ok(F.col("CORREIO_ELETRONICO")), True)).alias("n_email_ok"),
        F.count(F.when(phone_ok(F.col("DDD_1"), F.col("TELEFONE_1")), True)).alias("n_phone_ok"),
    )


def email_domain_counts(estab: DataFrame) -> DataFrame:
    address = strip_ws(F.col("CORREIO_ELETRONICO"))
    with_domain = estab.where(address.rlike("^[^@]*@[^@]*$")).select(
        *ESTABLISHMENT_ID, F.lower(F.substring_index(address, "@", -1)).alias("domain"))
    return with_domain.where(F.col("domain") != "").groupBy("domain").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(null_safe_id(*ESTABLISHMENT_ID)).alias("n_establishments"),
    )


def cnpj_check_digits(estab: DataFrame) -> DataFrame:
    expected = expected_check_digits(F.col("CNPJ_BASICO"), F.col("CNPJ_ORDEM"))
    dv = F.col("CNPJ_DV")
    return estab.select(
        *ESTABLISHMENT_ID,
        compose_key("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("nu_cnpj"),
        expected.alias("expected_dv"),
        F.when(dv.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(dv == expected, F.lit(False))).alias("is_valid"),
    )


def value_changes(df: DataFrame, keys: list[str], value: str, load_col: str = "DATA_CARGA",
                  names: tuple[str, str] = ("from_value", "to_value")) -> DataFrame:
    """Changes of a per-load value between consecutive loads of each key.

    The value at a load is the greatest non-NULL value among the key's rows of that load
    (NULL when all are NULL); NULL differs from any value.
    """
    per_load = df.groupBy(*keys, load_col).agg(F.max(value).alias("_v"))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(load_col)
    return (
        per_load.withColumn("_prev", F.lag("_v").over(w))
        .withColumn("_prev_load", F.lag(load_col).over(w))
        .where(F.col("_prev_load").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_v")))
        .select(*keys, F.col("_prev").alias(names[0]), F.col("_v").alias(names[1]),
                F.col("_prev_load").alias("from_load"), F.col(load_col).alias("to_load"))
    )


def establishment_status_changes(estab: DataFrame) -> DataFrame:
    return value_changes(estab, list(ESTABLISHMENT_ID), "SITUACAO_CADASTRAL",
                         names=("from_status", "to_status"))
