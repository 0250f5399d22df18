"""Hand-built rows for the rules behind the reports: check digits, dates, contacts, names,
capital amounts and the approximate reports' error bounds."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cnpjlake.functions.dates import parse_day_month_year_prefix, parse_yyyymmdd, utc_date
from cnpjlake.functions.keys import expected_check_digits
from cnpjlake.functions.text import email_ok, name_search_form, phone_ok
from cnpjlake.operators.companies import parsed_capital
from cnpjlake.operators.partners import partner_age_by_size_class
from cnpjlake.plans import companies, quality


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("root, branch, expected", [
    ("11222333", "0001", "81"),   # a well-known valid example id
    ("00000790", "0002", "96"),
    ("12ABC345", "01DE", "35"),   # letters count as code point minus 48
    ("1122233", "0001", None),
    ("11222333", None, None),
    ("1122233a", "0001", None),
])
def test_check_digits(spark, root, branch, expected):
    df = spark.createDataFrame([(root, branch)], "r string, b string")
    assert df.select(expected_check_digits(F.col("r"), F.col("b"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("20240229", dt.date(2024, 2, 29)), ("20230229", None), ("00000000", None), ("2024011", None),
    (" 20240101", None), ("2024-01-01", None), (None, None), ("", None),
])
def test_yyyymmdd(spark, text, expected):
    assert _one(spark, text, parse_yyyymmdd) == expected


@pytest.mark.parametrize("text, expected", [
    ("05/02/2024 10", dt.date(2024, 2, 5)), ("5/2/2024", dt.date(2024, 2, 5)),
    ("31/02/2024", None), ("Data", None), (None, None),
])
def test_day_month_year_prefix(spark, text, expected):
    assert _one(spark, text, parse_day_month_year_prefix) == expected


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("address, ok", [
    ("loja@example.com", True), ("  LOJA@EXAMPLE.COM ", True), ("a@b.c", True), ("a@.bc", False), ("a@.b.c", True),
    ("a@bc.", False), ("a@bc", False), ("@b.c", False), ("a@@b.c", False), ("a b@c.d", False),
    ("a@b@c.d", False), (None, False), ("", False), ("a\u00a0b@c.d", False), ("a@c.d\n", True), ("a@c.d\nx", False),
])
def test_email_rule(spark, address, ok):
    assert _one(spark, address, email_ok) is ok


@pytest.mark.parametrize("ddd, number, ok", [
    ("11", "12345678", True), ("99", "123456789", True), ("10", "12345678", False),
    ("20", "12345678", True), ("1", "12345678", False), ("11", "1234567", False),
    ("11", "1234-5678", False), (None, "12345678", False),
    ("11", "12345678\n", False), ("11\n", "12345678", False),
])
def test_phone_rule(spark, ddd, number, ok):
    df = spark.createDataFrame([(ddd, number)], "d string, n string")
    assert df.select(phone_ok(F.col("d"), F.col("n"))).first()[0] is ok


def test_name_search_form(spark):
    # Company names made up for the test.
    names = ["São  João Ltda", "SAO JOAO LTDA", "são joão\tltda ", "S.A.", "S/A", "   ", None, "straße"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    out = [r[0] for r in df.select(name_search_form(F.col("v"))).collect()]
    assert out[0] == out[1] == out[2] == "SAO JOAO LTDA"
    assert out[3] != out[4]
    assert out[5] == "" and out[6] is None and out[7] == "STRASSE"


@pytest.mark.parametrize("text, amount", [
    ("1234,56", "1234.56"), (" 10 ", "10.00"), ("0,5", "0.50"), ("1.234,56", None), ("12,345", None),
    ("-5", None), ("", None), (None, None),
])
def test_capital_parsing(spark, text, amount):
    got = _one(spark, text, parsed_capital)
    assert (None if got is None else str(got)) == amount


def test_capital_quantiles_within_rank_error(spark, mid_root):
    got = {r.PORTE_DA_EMPRESA: r for r in companies.approx_capital_quantiles(spark, mid_root).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
      SELECT PORTE_DA_EMPRESA, list_sort(list(a)) FROM (
        SELECT PORTE_DA_EMPRESA, TRY_CAST(replace(trim(CAPITAL_SOCIAL), ',', '.') AS DOUBLE) AS a
        FROM '{os.path.join(mid_root, "empresas.parquet")}'
        WHERE regexp_full_match(trim(CAPITAL_SOCIAL), '[0-9]+(,[0-9]{{1,2}})?')
        QUALIFY row_number() OVER (PARTITION BY CNPJ_BASICO ORDER BY DATA_CARGA DESC, CAPITAL_SOCIAL DESC NULLS LAST,
          NATUREZA_JURIDICA DESC NULLS LAST, PORTE_DA_EMPRESA DESC NULLS LAST) = 1)
      GROUP BY 1""").fetchall()
    for size, amounts in rows:
        r = got[size]
        n = len(amounts)
        assert r.n_parsed == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_partner_estimates_within_five_percent(spark, mid_root):
    got = {r.UF: r.n_partners_est for r in quality.approx_distinct_partners_by_uf(spark, mid_root).collect()}
    exact = dict(duckdb.connect().execute(f"""
      SELECT e.UF, count(DISTINCT (s.CNPJ_CPF_SOCIO, s.NOME_SOCIO))
        FILTER (WHERE s.CNPJ_CPF_SOCIO IS NOT NULL AND s.NOME_SOCIO IS NOT NULL)
      FROM (SELECT DISTINCT UF, CNPJ_BASICO FROM '{os.path.join(mid_root, "estabelecimentos.parquet")}') e
      LEFT JOIN '{os.path.join(mid_root, "socios.parquet")}' s ON s.CNPJ_BASICO = e.CNPJ_BASICO GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for uf, n in exact.items():
        assert abs(got[uf] - n) <= 0.05 * n


def test_top_activities_within_bounds(spark, mid_root):
    rows = quality.approx_top_activities_by_uf(spark, mid_root).collect()
    counts = duckdb.connect().execute(f"""
      SELECT UF, COD_CNAE_FISCAL_PRINCIPAL, count(*) FROM '{os.path.join(mid_root, "estabelecimentos.parquet")}'
      WHERE COD_CNAE_FISCAL_PRINCIPAL IS NOT NULL GROUP BY ALL""").fetchall()
    by_state: dict = {}
    for uf, code, n in counts:
        by_state.setdefault(uf, {})[code] = n
    for r in rows:
        state = by_state[r.UF]
        total = sum(state.values())
        tenth = sorted(state.values(), reverse=True)[:10][-1]
        assert abs(r.n_rows_est - state[r.COD_CNAE_FISCAL_PRINCIPAL]) <= 0.01 * total
        assert state[r.COD_CNAE_FISCAL_PRINCIPAL] >= tenth - 0.02 * total
    assert all(sum(1 for r in rows if r.UF == uf) == min(10, len(s)) for uf, s in by_state.items())


def test_partner_ages_count_each_partner_of_a_company_once(spark):
    # Partners made up for the test.
    partners = spark.createDataFrame([
        ("1", "2", "x", "ANA", "4"), ("1", "2", "x", "ANA", "4"), ("1", "2", None, "ANA", "4"), ("2", "2", "x", "ANA", "4"),
        ("1", "2", "x", "ANA", "5"), ("2", "2", None, None, None), ("1", "1", "y", "FIRM", "0"), ("9", "2", "x", "ANA", "4")],
        "CNPJ_BASICO string, COD_IDENTIFICADOR_SOCIO string, CNPJ_CPF_SOCIO string, NOME_SOCIO string, FAIXA_ETARIA string")
    dimension = spark.createDataFrame([("1", "ME"), ("2", "ME"), ("3", "MEI")], "CNPJ_BASICO string, nm_porte_obs string")
    got = {tuple(r) for r in partner_age_by_size_class(partners, dimension).collect()}
    assert got == {("ME", "4", 3), ("ME", "5", 1), ("ME", None, 1)}
