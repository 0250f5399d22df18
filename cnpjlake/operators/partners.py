"""Partner reports: counts per company, most connected partners, entries and foreigners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.dates import parse_yyyymmdd
from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators.current import null_safe_id

# Partner type codes.
COMPANY_PARTNER, INDIVIDUAL_PARTNER, FOREIGN_PARTNER = "1", "2", "3"
PARTNER = ("CNPJ_CPF_SOCIO", "NOME_SOCIO")


def partner_counts_per_company(partners: DataFrame) -> DataFrame:
    """Per company: rows, distinct partners and distinct partners of each type.

    First reduced to one row per (company, partner) with its types, so a cooperative with tens
    of thousands of members is spread over many tasks before the per-company count.
    """
    per_partner = partners.groupBy(COMPANY_KEY, *PARTNER).agg(
        F.count("*").alias("n_rows"),
        *[F.bool_or(F.coalesce(F.col("COD_IDENTIFICADOR_SOCIO") == code, F.lit(False))).alias(f"is_{code}")
          for code in (INDIVIDUAL_PARTNER, COMPANY_PARTNER, FOREIGN_PARTNER)],
    )
    return per_partner.groupBy(COMPANY_KEY).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("*").alias("n_partners"),
        F.count(F.when(F.col(f"is_{INDIVIDUAL_PARTNER}"), True)).alias("n_individuals"),
        F.count(F.when(F.col(f"is_{COMPANY_PARTNER}"), True)).alias("n_companies"),
        F.count(F.when(F.col(f"is_{FOREIGN_PARTNER}"), True)).alias("n_foreign"),
    )


def top_partners_by_companies(partners: DataFrame, top: int = 100) -> DataFrame:
    counts = (partners.where(F.col("CNPJ_CPF_SOCIO").isNotNull() & F.col("NOME_SOCIO").isNotNull())
              .groupBy(*PARTNER).agg(F.count_distinct(COMPANY_KEY).alias("n_companies")))
    ordering = [F.col("n_companies").desc(), F.col("CNPJ_CPF_SOCIO"), F.col("NOME_SOCIO")]
    best = counts.orderBy(*ordering).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                       "CNPJ_CPF_SOCIO", "NOME_SOCIO", "n_companies")


def partner_entries_by_year(partners: DataFrame) -> DataFrame:
    dated = partners.withColumn("d", parse_yyyymmdd(F.col("DATA_ENTRADA_SOCIEDADE"))).where(F.col("d").isNotNull())
    return dated.groupBy(F.year("d").alias("entry_year"), "COD_IDENTIFICADOR_SOCIO").agg(
        F.count_distinct(null_safe_id(COMPANY_KEY, *PARTNER)).alias("n_entries"))


def foreign_partners_by_country(partners: DataFrame) -> DataFrame:
    return partners.where(F.col("COD_IDENTIFICADOR_SOCIO") == FOREIGN_PARTNER).groupBy("PAIS").agg(
        F.count("*").alias("n_rows"), F.count_distinct(COMPANY_KEY).alias("n_companies"))


def partner_age_by_size_class(partners: DataFrame, dimension: DataFrame) -> DataFrame:
    """Individual partners per company size class and age band (companies of the dimension only).

    Counted per company first, so the join sees one row per company and band.
    """
    classes = dimension.select(COMPANY_KEY, "nm_porte_obs")
    people = partners.where(F.col("COD_IDENTIFICADOR_SOCIO") == INDIVIDUAL_PARTNER)
    counts = people.groupBy(COMPANY_KEY, "FAIXA_ETARIA").agg(F.count_distinct(null_safe_id(*PARTNER)).alias("n"))
    return counts.join(classes, COMPANY_KEY).groupBy("nm_porte_obs", "FAIXA_ETARIA").agg(
        F.sum("n").cast("bigint").alias("n_partners"))
