"""Text rules: white space, e-mail and phone checks, name search forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from cnpjlake.executor_code import ship_by_value
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex white space plus Unicode separators.
_WS = r"[\s\p{Z}]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(c, rf"\A{_WS}+|{_WS}+\z", "")


def email_ok(address: Column) -> Column:
    """One '@' with something before it, no white space, and a '.' inside the domain."""
    a = strip_ws(address)
    part = r"[^@\s\p{Z}]+"
    return F.coalesce(a.rlike(rf"\A{part}@{part}\.{part}\z"), F.lit(False))


def phone_ok(ddd: Column, number: Column) -> Column:
    """Area code 11-99 as two digits, and an 8- or 9-digit number."""
    return F.coalesce(
        ddd.rlike(r"\A(1[1-9]|[2-9][0-9])\z") & number.rlike(r"\A[0-9]{8,9}\z"),
        F.lit(False),
    )


def _search_form(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(stripped.upper().split())


@F.pandas_udf(T.StringType())
def name_search_form(names: pd.Series) -> pd.Series:
    """NFD, combining marks removed, full Unicode upper case, white space runs collapsed."""
    return names.map(_search_form, na_action="ignore")


ship_by_value(__name__)


# Accented Latin letters used in Portuguese and their base letters, for blocking keys.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def fold_text(c: Column) -> Column:
    """Upper-cased, accents removed (composed or decomposed), white space runs collapsed and
    trimmed, empty as NULL. Runs on the JVM; meant for matching keys, not for display."""
    folded = F.upper(F.regexp_replace(F.translate(c, _ACCENTED, _UNACCENTED), r"\p{M}", ""))
    collapsed = strip_ws(F.regexp_replace(folded, rf"{_WS}+", " "))
    return F.when(collapsed != "", collapsed)


def consonant_skeleton(folded: Column) -> Column:
    """Letters and digits without vowels, spaces or punctuation, repeated letters collapsed:
    tolerant of vowel slips and doubled letters in names."""
    kept = F.regexp_replace(folded, r"[^A-Z0-9]|[AEIOUY]", "")
    return F.regexp_replace(kept, r"(.)\1+", "$1")


def sorted_tokens(folded: Column) -> Column:
    """The words of a folded text in sorted order, so word order does not matter."""
    return F.array_join(F.array_sort(F.split(folded, " ")), " ")
