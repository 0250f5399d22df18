"""Ownership graph jobs over company partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjlake import workspace
from cnpjlake.operators import ownership as ops
from cnpjlake.sources.registry import read_table


def _edges(spark: SparkSession, root: str) -> DataFrame:
    workspace.ensure_spark_checkpoint_dir(spark)
    return ops.ownership_edges(read_table(spark, root, "socios"))


def corporate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Companies grouped by company-to-company partnerships, with group id and size."""
    return ops.corporate_groups(_edges(spark, root))


def ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    """For each owned company, the ownerless companies at the top of its ownership chains."""
    return ops.ultimate_owners(_edges(spark, root))


def persons_behind_companies(spark: SparkSession, root: str) -> DataFrame:
    """Every person who stands behind a company, directly or through companies that own it."""
    return ops.persons_behind(read_table(spark, root, "socios"))


def ownership_rank(spark: SparkSession, root: str) -> DataFrame:
    """Companies scored by how much ownership flows to them (a damped random walk)."""
    return ops.ownership_rank(_edges(spark, root))


def company_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each corporate group's size: member companies, establishments, active ones and states."""
    from cnpjlake.operators.establishments import current_establishments
    from cnpjlake.sources.registry import normalize_columns

    estab = current_establishments(normalize_columns(read_table(spark, root, "estabelecimentos")), "UF")
    return ops.company_group_summary(ops.corporate_groups(_edges(spark, root)),
                                     read_table(spark, root, "empresas"), estab)
