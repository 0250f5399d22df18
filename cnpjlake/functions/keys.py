"""Identifier columns of the registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPANY_KEY = "CNPJ_BASICO"
# An establishment is identified by its company root, branch number and check digits.
ESTABLISHMENT_ID = ("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV")


def compose_key(root: Column | str, branch: Column | str, check: Column | str) -> Column:
    """The full 14-character id: the three parts concatenated, NULL when any part is NULL."""
    return F.concat(F.col(root) if isinstance(root, str) else root,
                    F.col(branch) if isinstance(branch, str) else branch,
                    F.col(check) if isinstance(check, str) else check)


# Weights of the two check-digit passes over the 12 (then 13) leading characters.
FIRST_DV_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DV_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _dv(values: list[Column], weights: tuple[int, ...]) -> Column:
    total = values[0] * weights[0]
    for value, weight in zip(values[1:], weights[1:]):
        total = total + value * weight
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def expected_check_digits(root: Column, branch: Column) -> Column:
    """Check digits computed from root (8 chars) and branch (4 chars).

    Each character is worth its code point minus 48, so digits are 0-9 and upper-case letters
    17-42. NULL when either part is NULL or not exactly 8 and 4 characters of 0-9 and A-Z.
    """
    body = F.concat(root, branch)
    ok = root.rlike("^[0-9A-Z]{8}$") & branch.rlike("^[0-9A-Z]{4}$")
    values = [F.ascii(F.substring(body, i + 1, 1)) - 48 for i in range(12)]
    first = _dv(values, FIRST_DV_WEIGHTS)
    second = _dv(values + [first], SECOND_DV_WEIGHTS)
    return F.when(ok, F.concat(first.cast("string"), second.cast("string")))
