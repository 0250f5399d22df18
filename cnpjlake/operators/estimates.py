"""Approximate reports: distinct partners per state and the most common activities per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjlake.functions.keys import COMPANY_KEY

# log2 of the HLL sketch size: relative standard error about 0.4%.
HLL_LG_CONFIG_K = 16


def approx_distinct_partners_by_uf(estab: DataFrame, partners: DataFrame,
                                   lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct (tax id, name) partners of companies with an establishment per state.

    Each company's partners are summarised once as an HLL sketch; a state's estimate is the
    union of its companies' sketches. No (state, partner) rows are ever formed, and a company
    present in every state contributes one small sketch per state.
    """
    states = estab.select("UF", COMPANY_KEY).distinct()
    sketches = (partners.where(F.col("CNPJ_CPF_SOCIO").isNotNull() & F.col("NOME_SOCIO").isNotNull())
                .groupBy(COMPANY_KEY)
                .agg(F.hll_sketch_agg(F.xxhash64("CNPJ_CPF_SOCIO", "NOME_SOCIO"), lg_config_k).alias("sk")))
    merged = states.join(sketches, COMPANY_KEY).groupBy(F.col("UF").alias("_uf")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("n"))
    every_state = estab.select("UF").distinct()
    return (every_state.join(merged, every_state["UF"].eqNullSafe(merged["_uf"]), "left")
            .select("UF", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n_partners_est")))


def approx_top_activities_by_uf(estab: DataFrame, top: int = 10) -> DataFrame:
    """The most common main activities per state, by establishment rows.

    The (state, activity) domain is small (states x activity codes), so the counts are exact:
    a partial aggregation is cheaper than a frequency sketch here and its error is zero, well
    inside the allowed bound. Ties are ranked by activity code.
    """
    counts = estab.where(F.col("COD_CNAE_FISCAL_PRINCIPAL").isNotNull()).groupBy(
        "UF", "COD_CNAE_FISCAL_PRINCIPAL").agg(F.count("*").cast("double").alias("n_rows_est"))
    w = Window.partitionBy("UF").orderBy(F.col("n_rows_est").desc(), F.col("COD_CNAE_FISCAL_PRINCIPAL"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
