"""The establishment fact and its building blocks, against SQL and hand-built edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cnpjlake.operators import fact as fact_ops
from cnpjlake.operators import fact_reports
from cnpjlake.plans import fact, quality
from cnpjlake.sources import registry
from tests.oracle import assert_same_rows, spark_rows


def test_rollup_matches_sql(spark, mid_root):
    assert_same_rows(fact.rollup_partners(spark, mid_root), mid_root, fact.ROLLUP_PARTNERS_SQL)


def _fact_inputs(spark):
    """One branch of a known company, one of an unknown one; all rows are made up for the test."""
    def table(name, *rows):
        columns = registry.FACT_INPUT_COLUMNS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], ", ".join(f"`{c}` string" for c in columns))

    return [
        table("estabelecimentos",
              {"CNPJ_BASICO": "00000001", "CNPJ_ORDEM": "0001", "CNPJ_DV": "91", "SITUACAO_CADASTRAL": "02", "UF": "SP", "MUNICIPIO": "7107",
               "COD_CNAE_FISCAL_PRINCIPAL": "4711301"},
              {"CNPJ_BASICO": "00000009", "CNPJ_ORDEM": "0001", "CNPJ_DV": "00", "SITUACAO_CADASTRAL": "08", "MUNICIPIO": "1"}),
        table("empresas", {"CNPJ_BASICO": "00000001", "RAZAO_SOCIAL_NOME_EMPRESARIAL": "ACME", "NATUREZA_JURIDICA": "2135", "PORTE_DA_EMPRESA": "1"}),
        table("socios", *[{"CNPJ_BASICO": "00000001", "NOME_SOCIO": n, "CNPJ_CPF_SOCIO": "1", "COD_IDENTIFICADOR_SOCIO": "2"} for n in ("B", "A", "B")]),
        table("simples", {"CNPJ_BASICO": "00000001", "OPCAO_SIMPLES": "S", "OPCAO_MEI": "S"}),
        table("municipios_ibge", {"cd_rfb": "7107", "cd7_ibge": "3550308"}),
        table("municipios", {"COD": "7107", "DESCRICAO": "SAO PAULO"}),
    ]


def test_fact_rows(spark):
    df = fact_ops.fact_table(*_fact_inputs(spark))
    assert tuple(df.columns) == fact_ops.FACT_COLUMN_NAMES and all(t == "string" for _, t in df.dtypes)
    known, unknown = sorted((r.asDict() for r in df.collect()), key=lambda r: r["nu_cnpj"])
    assert {k: v for k, v in known.items() if v is not None} == {
        "nu_cnpj": "00000001000191", "nu_cnpj_raiz": "00000001", "porte_da_empresa": "1", "nm_porte_obs": "MEI",
        "nm_porte_receita": "Micro Empresa", "razao_social": "ACME", "situacao_cadastral": "02", "cd_cnae_fiscal_principal": "4711301",
        "uf": "SP", "cd_mun_rfb": "7107", "nm_mun": "SAO PAULO", "cd_mun_ibg": "3550308", "opcao_simples": "S", "opcao_mei": "S",
        "nome_socios": "A,B", "cnpj_cpf_socios": "1", "cd_identificador_socios": "2"}
    assert {k: v for k, v in unknown.items() if v is not None} == {
        "nu_cnpj": "00000009000100", "nu_cnpj_raiz": "00000009", "nm_porte_obs": "Nao informado", "nm_porte_receita": "Nao Informado",
        "situacao_cadastral": "08", "cd_mun_rfb": "1"}


def test_fact_reports_count_rows_without_reading_partners(spark, mid_root):
    full = fact.build_fact_frame(spark, mid_root)
    by_city = fact_reports.fact_by_ibge_municipality
    assert sorted(map(str, by_city(full).collect())) == sorted(map(str, quality.fact_by_ibge_municipality(spark, mid_root).collect()))
    plan = quality.active_by_municipality_size(spark, mid_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "NOME_SOCIO" not in plan


def test_salting_hot_roots_changes_nothing(spark, small_root):
    """With a tiny per-task budget every busy root is split; the rows must stay the same."""
    t = registry.read_fact_inputs(spark, small_root)
    args = (t["estabelecimentos"], t["empresas"], t["socios"], t["simples"], t["municipios_ibge"], t["municipios"])
    plain = fact_ops.fact_table(*args)
    salted = fact_ops.fact_table(*args, rows_per_task=2, max_broadcast_rows=1)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, salted.collect()), key=repr)


def test_publish_replaces_table(spark, small_root, tmp_path):
    gold = str(tmp_path / "gold")
    df = fact.build_fact_frame(spark, small_root)
    first = fact.publish_fact(df, "fact_publish_test", gold).count()
    second = fact.publish_fact(df.limit(5), "fact_publish_test", gold)
    assert first > 5
    assert second.count() == 5
    assert spark.read.parquet(gold).count() == 5


SIZE_CASES = [
    # legal form, size, simples, mei, observed, declared
    ("1015", "5", "S", "S", "GOV", "Demais"),
    ("3999", "1", "N", "N", "SFL", "Micro Empresa"),
    ("2135", "5", "S", "S", "MEI", "Demais"),
    ("2135", "1", "S", None, "Micro", "Micro Empresa"),
    ("2062", "2", None, None, "Micro", "Nao Informado"),
    (None, "3", None, None, "Pequena", "Empresa de Pequeno Porte"),
    ("2062", "4", "N", "N", "Pequena", "Nao Informado"),
    ("2062", "5", "S", "N", "Pequena", "Demais"),
    ("2062", "5", "N", "N", "Média e grande", "Demais"),
    ("2062", "5", None, None, "Média e grande", "Demais"),
    ("2062", "5", "", "N", "Nao informado", "Demais"),
    ("2062", "5", "s", "N", "Nao informado", "Demais"),
    ("2062", "0", "S", "N", "Nao informado", "Nao Informado"),
    ("2062", "01", "S", "N", "Nao informado", "Nao Informado"),
    (None, None, None, None, "Nao informado", "Nao Informado"),
]


def test_size_rules(spark):
    rows = [(f"{i:08d}",) + case[:2] for i, case in enumerate(SIZE_CASES)]
    companies = spark.createDataFrame(rows, "CNPJ_BASICO string, NATUREZA_JURIDICA string, PORTE_DA_EMPRESA string")
    tax = spark.createDataFrame([(f"{i:08d}",) + case[2:4] for i, case in enumerate(SIZE_CASES)],
                                "CNPJ_BASICO string, OPCAO_SIMPLES string, OPCAO_MEI string")
    out = {r.CNPJ_BASICO: (r.nm_porte_obs, r.nm_porte_receita)
           for r in fact_ops.classify_company_size(companies, tax).collect()}
    for i, case in enumerate(SIZE_CASES):
        assert out[f"{i:08d}"] == case[4:], case


def test_rollup_edge_cases(spark):
    # Partner rows made up for the test.
    partners = spark.createDataFrame(
        [("1", "B", "x", "2"), ("1", "A", "x", "2"), ("1", "A", "y", "2"), ("1", None, None, "1"),
         ("2", None, "z", "2"), ("3", "ANA ", "w", "2"), ("3", "ANA", "w", "2")],
        "CNPJ_BASICO string, NOME_SOCIO string, CNPJ_CPF_SOCIO string, COD_IDENTIFICADOR_SOCIO string",
    )
    out = {r[0]: tuple(r[1:]) for r in fact_ops.rollup_partners(partners).collect()}
    assert out["1"] == ("A,B", "x,y", "1,2")
    assert out["2"] == ("", "z", "2")
    assert out["3"] == ("ANA,ANA ", "w", "2")


def test_accented_secondary_activity_column_is_renamed(spark):
    df = spark.createDataFrame([("1", "a")], "CNPJ_BASICO string, `COD_CNAE_FISCAL_SECUNDÁRIA` string")
    assert registry.normalize_columns(df).columns == ["CNPJ_BASICO", "COD_CNAE_FISCAL_SECUNDARIA"]
    plain = spark.createDataFrame([("1", "a")], "CNPJ_BASICO string, COD_CNAE_FISCAL_SECUNDARIA string")
    assert registry.normalize_columns(plain).columns == plain.columns


def test_missing_or_non_text_column_stops_the_build(spark):
    df = spark.createDataFrame([(1, "x")], "CNPJ_BASICO int, NOME_SOCIO string")
    with pytest.raises(registry.RegistryInputError, match="missing CNPJ_CPF_SOCIO"):
        registry.check_required(df, "socios")
    with pytest.raises(registry.RegistryInputError, match="not text: CNPJ_BASICO"):
        registry.check_required(df.withColumn("CNPJ_CPF_SOCIO", F.lit("a"))
                                .withColumn("COD_IDENTIFICADOR_SOCIO", F.lit("1")), "socios")


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "hashpartitioning" in line and "CNPJ_BASICO" in line]


def test_bucketed_tables_join_without_a_shuffle(spark, small_root):
    """The same fact, with and without companies that are too large for one task."""
    tables = fact.bucket_registry_tables(spark, small_root)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        want = spark_rows(fact.build_fact_frame(spark, small_root))
        assert _exchanges(fact.build_fact_frame(spark, small_root)) and not _exchanges(fact.bucketed_fact_frame(tables))
        for rows_per_task in (2_000_000, 5):
            assert spark_rows(fact.bucketed_fact_frame(tables, rows_per_task)) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
