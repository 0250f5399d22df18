"""Aggregates over the establishment fact for regional statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = "02"


def active_by_municipality_size(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("situacao_cadastral") == ACTIVE).groupBy(
        "uf", "cd_mun_rfb", "nm_mun", "nm_porte_obs").agg(F.count("*").alias("n_rows"))


def fact_by_ibge_municipality(fact: DataFrame) -> DataFrame:
    return fact.groupBy("cd_mun_ibg", "nm_porte_obs").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("situacao_cadastral") == ACTIVE, True)).alias("n_active"),
        F.count(F.when(F.col("opcao_simples") == "S", True)).alias("n_simples"),
        F.count(F.when(F.col("opcao_mei") == "S", True)).alias("n_mei"),
    )


def activity_division_by_municipality(fact: DataFrame) -> DataFrame:
    active = fact.where(F.col("situacao_cadastral") == ACTIVE).withColumn(
        "division", F.substring("cd_cnae_fiscal_principal", 1, 2))
    return active.groupBy("cd_mun_ibg", "division").agg(
        F.count("*").alias("n_rows"), F.count_distinct("nu_cnpj_raiz").alias("n_companies"))
