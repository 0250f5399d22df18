"""Company size classes derived from legal form, declared size code and tax-regime flags.

Comparisons are exact on the stored strings: '01' is not '1', 's' is not 'S', empty is not NULL.
A NULL operand fails every test except an explicit NULL test, so neither label is ever NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observed size labels, in rule order, and the default.
GOV, SFL, MEI, MICRO, PEQUENA, MEDIA_GRANDE, OBS_DEFAULT = (
    "GOV", "SFL", "MEI", "Micro", "Pequena", "Média e grande", "Nao informado",
)
# Declared size code -> label; anything else (including NULL) gets the default.
DECLARED_SIZE_LABELS = (("1", "Micro Empresa"), ("3", "Empresa de Pequeno Porte"), ("5", "Demais"))
DECLARED_DEFAULT = "Nao Informado"
# Legal form of the individual micro-entrepreneur.
MEI_LEGAL_FORM = "2135"


def observed_size_class(legal_form: Column, size: Column, simples: Column, mei: Column) -> Column:
    """``nm_porte_obs``: the first matching rule wins."""
    first_digit = F.substring(legal_form, 1, 1)
    return (
        F.when(first_digit == "1", GOV)
        .when(first_digit == "3", SFL)
        .when((legal_form == MEI_LEGAL_FORM) & (mei == "S"), MEI)
        .when(size.isin("1", "2"), MICRO)
        .when(size.isin("3", "4"), PEQUENA)
        .when((size == "5") & (simples == "S"), PEQUENA)
        .when((size == "5") & ((simples == "N") | simples.isNull()), MEDIA_GRANDE)
        .otherwise(OBS_DEFAULT)
    )


def declared_size_label(size: Column) -> Column:
    """``nm_porte_receita``: label of the declared size code."""
    expr = None
    for code, label in DECLARED_SIZE_LABELS:
        expr = F.when(size == code, label) if expr is None else expr.when(size == code, label)
    return expr.otherwise(DECLARED_DEFAULT)
