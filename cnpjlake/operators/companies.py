"""Company-level operators: current company rows, share capital, size changes, the company
dimension and name search forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.functions.size import declared_size_label, observed_size_class
from cnpjlake.functions.text import name_search_form, strip_ws
from cnpjlake.operators.current import current_rows, null_safe_id
from cnpjlake.operators.establishments import value_changes

CAPITAL_TYPE = "decimal(38,2)"


def parsed_capital(text: F.Column) -> F.Column:
    """Share capital written with a decimal comma (``1234,56``), as ``decimal(38,2)``; NULL when
    the stripped text is not digits optionally followed by ',' and one or two digits."""
    s = strip_ws(text)
    return F.when(s.rlike(r"^[0-9]+(,[0-9]{1,2})?$"),
                  F.regexp_replace(s, ",", ".").try_cast(CAPITAL_TYPE))


def current_capital_rows(companies: DataFrame) -> DataFrame:
    """Each company's current row (latest load; ties: greatest capital text, NULL lowest),
    with its parsed ``amount``."""
    current = current_rows(companies, [COMPANY_KEY], ("DATA_CARGA", "CAPITAL_SOCIAL"),
                           ("NATUREZA_JURIDICA", "PORTE_DA_EMPRESA"))
    return current.withColumn("amount", parsed_capital(F.col("CAPITAL_SOCIAL")))


def capital_by_legal_form(companies: DataFrame) -> DataFrame:
    return current_capital_rows(companies).groupBy("NATUREZA_JURIDICA").agg(
        F.count("*").alias("n_companies"),
        F.count("amount").alias("n_parsed"),
        F.sum("amount").cast(CAPITAL_TYPE).alias("total_capital"),
        (F.sum("amount").cast("double") / F.count("amount")).alias("avg_capital"),
        F.max("amount").cast(CAPITAL_TYPE).alias("max_capital"),
    ).withColumn("avg_capital", F.when(F.col("n_parsed") > 0, F.col("avg_capital")))


def approx_capital_quantiles(companies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of parsed capital per declared size code.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most 1/accuracy),
    so a size code holding most companies costs no more memory than a small one.
    """
    amounts = current_capital_rows(companies).where(F.col("amount").isNotNull()).withColumn(
        "x", F.col("amount").cast("double"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("PORTE_DA_EMPRESA").agg(F.count("*").alias("n_parsed"), q.alias("q")).select(
        "PORTE_DA_EMPRESA", "n_parsed",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def company_size_changes(companies: DataFrame) -> DataFrame:
    return value_changes(companies, [COMPANY_KEY], "PORTE_DA_EMPRESA", names=("from_size", "to_size"))


def current_tax_rows(tax_regime: DataFrame) -> DataFrame:
    """Each company's current tax-regime row: latest load, then greatest Simples flag, then
    greatest MEI flag, NULL lowest."""
    return current_rows(tax_regime, [COMPANY_KEY], ("DATA_CARGA", "OPCAO_SIMPLES", "OPCAO_MEI"))


def company_dimension(companies: DataFrame, tax_regime: DataFrame, estab: DataFrame,
                      partners: DataFrame) -> DataFrame:
    """One row per company: current attributes, tax flags, both size classes and counts of
    establishments (distinct branch/check pairs) and partners (distinct id/name pairs)."""
    current = current_rows(companies, [COMPANY_KEY],
                           ("DATA_CARGA", "PORTE_DA_EMPRESA", "RAZAO_SOCIAL_NOME_EMPRESARIAL"),
                           ("NATUREZA_JURIDICA",))
    tax = current_tax_rows(tax_regime).where(F.col(COMPANY_KEY).isNotNull()).select(
        COMPANY_KEY, "OPCAO_SIMPLES", "OPCAO_MEI")
    n_estab = estab.groupBy(COMPANY_KEY).agg(
        F.count_distinct(null_safe_id("CNPJ_ORDEM", "CNPJ_DV")).alias("n_establishments"))
    n_partners = partners.groupBy(COMPANY_KEY).agg(
        F.count_distinct(null_safe_id("CNPJ_CPF_SOCIO", "NOME_SOCIO")).alias("n_partners"))
    joined = (current.join(tax, COMPANY_KEY, "left")
              .join(n_estab, COMPANY_KEY, "left").join(n_partners, COMPANY_KEY, "left"))
    return joined.select(
        COMPANY_KEY,
        F.col("RAZAO_SOCIAL_NOME_EMPRESARIAL").alias("razao_social"),
        "NATUREZA_JURIDICA", "PORTE_DA_EMPRESA", "OPCAO_SIMPLES", "OPCAO_MEI",
        observed_size_class(F.col("NATUREZA_JURIDICA"), F.col("PORTE_DA_EMPRESA"),
                            F.col("OPCAO_SIMPLES"), F.col("OPCAO_MEI")).alias("nm_porte_obs"),
        declared_size_label(F.col("PORTE_DA_EMPRESA")).alias("nm_porte_receita"),
        F.coalesce(F.col("n_establishments"), F.lit(0)).cast("bigint").alias("n_establishments"),
        F.coalesce(F.col("n_partners"), F.lit(0)).cast("bigint").alias("n_partners"),
    )


def normalize_company_names(companies: DataFrame) -> DataFrame:
    return companies.select(COMPANY_KEY, "DATA_CARGA",
                            name_search_form(F.col("RAZAO_SOCIAL_NOME_EMPRESARIAL")).alias("name_norm"))
