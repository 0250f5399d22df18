"""Date handling for the registry's text dates and load timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.date(1970, 1, 1)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def in_days(ts: Column, first: dt.date | None, last: dt.date) -> Column:
    """Whether a timestamp lies in the UTC days from ``first`` (None: any before) to ``last``, as a range that Parquet can push down."""
    start, end = (day and F.timestamp_micros(F.lit(((day - _EPOCH).days + more) * _MICROS_PER_DAY)) for day, more in ((first, 0), (last, 1)))
    return ts < end if first is None else (ts >= start) & (ts < end)


def parse_yyyymmdd(text: Column) -> Column:
    """The date of an exactly-eight-digit ``yyyymmdd`` text forming a real calendar date, else NULL."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def is_zero_placeholder(text: Column) -> Column:
    """True for one or more '0' characters only (the registry's 'no date')."""
    return text.rlike("^0+$")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def parse_day_month_year_prefix(text: Column) -> Column:
    """Date from the leading ``d/M/yyyy`` of a text (1-2 digit day and month), NULL when invalid."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    day = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
