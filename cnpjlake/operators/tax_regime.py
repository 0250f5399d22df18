"""Simplified tax regime and micro-entrepreneur reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.dates import is_zero_placeholder, month_start, parse_yyyymmdd
from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators.companies import current_tax_rows

DEFAULT_AS_OF = dt.date(2026, 12, 1)


def simples_mei_status_counts(tax_regime: DataFrame) -> DataFrame:
    return current_tax_rows(tax_regime).groupBy("OPCAO_SIMPLES", "OPCAO_MEI").agg(
        F.count("*").alias("n_companies"))


def _in_regime(opted: str, excluded: str, as_of: F.Column) -> F.Column:
    start = parse_yyyymmdd(F.col(opted))
    end_text = F.col(excluded)
    end = parse_yyyymmdd(end_text)
    open_ended = end_text.isNull() | (end_text == "") | is_zero_placeholder(end_text)
    return F.coalesce(start.isNotNull() & (start <= as_of) & (open_ended | (end > as_of)), F.lit(False))


def simples_active_on_date(tax_regime: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per company: in the simplified regime, and in the micro-entrepreneur regime, on ``as_of``."""
    day = F.lit(as_of)
    return tax_regime.groupBy(COMPANY_KEY).agg(
        F.bool_or(_in_regime("DATA_OPCAO_SIMPLES", "DATA_EXCLUSAO_SIMPLES", day)).alias("in_simples"),
        F.bool_or(_in_regime("DATA_OPCAO_MEI", "DATA_EXCLUSAO_MEI", day)).alias("in_mei"),
    )


def mei_exclusions_by_month(tax_regime: DataFrame) -> DataFrame:
    d = parse_yyyymmdd(F.col("DATA_EXCLUSAO_MEI"))
    return (tax_regime.where(d.isNotNull()).groupBy(month_start(d).alias("month"))
            .agg(F.count_distinct(COMPANY_KEY).alias("n_companies")))
