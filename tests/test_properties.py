"""Properties of the fact build and the size rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cnpjlake.functions.size import declared_size_label, observed_size_class
from cnpjlake.operators import fact as fact_ops
from cnpjlake.plans import fact
from cnpjlake.sources import registry

CODES = st.sampled_from([None, "", "0", "1", "01", "2", "3", "4", "5", "05", "1015", "2135", "3999", "2062"])
FLAGS = st.sampled_from([None, "", "S", "s", "N", "n"])


def observed(legal, size, simples, mei):
    """The size rules written out in plain Python, NULL failing every test but the NULL test."""
    if legal is not None and legal[:1] == "1":
        return "GOV"
    if legal is not None and legal[:1] == "3":
        return "SFL"
    if legal == "2135" and mei == "S":
        return "MEI"
    if size in ("1", "2"):
        return "Micro"
    if size in ("3", "4"):
        return "Pequena"
    if size == "5" and simples == "S":
        return "Pequena"
    if size == "5" and (simples == "N" or simples is None):
        return "Média e grande"
    return "Nao informado"


def declared(size):
    return {"1": "Micro Empresa", "3": "Empresa de Pequeno Porte", "5": "Demais"}.get(size, "Nao Informado")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CODES, CODES, FLAGS, FLAGS), min_size=1, max_size=40))
def test_size_rules_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, "l string, s string, si string, m string")
    out = df.select(observed_size_class(F.col("l"), F.col("s"), F.col("si"), F.col("m")).alias("o"),
                    declared_size_label(F.col("s")).alias("d")).collect()
    assert [(r.o, r.d) for r in out] == [(observed(*row), declared(row[1])) for row in rows]


def _inputs(spark, root):
    return registry.read_fact_inputs(spark, root)


def test_unique_lookups_give_one_row_per_establishment(spark, small_root):
    t = _inputs(spark, small_root)
    key = "CNPJ_BASICO"
    unique = {
        "empresas": t["empresas"].dropDuplicates([key]),
        "simples": t["simples"].dropDuplicates([key]),
        "municipios_ibge": t["municipios_ibge"].dropDuplicates(["cd_rfb"]),
        "municipios": t["municipios"].dropDuplicates(["COD"]),
    }
    df = fact_ops.fact_table(t["estabelecimentos"], unique["empresas"], t["socios"], unique["simples"],
                             unique["municipios_ibge"], unique["municipios"])
    assert df.count() == t["estabelecimentos"].count()
    assert df.where(F.col("nm_porte_obs").isNull() | F.col("nm_porte_receita").isNull()).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small_root):
    t = _inputs(spark, small_root)
    names = ("estabelecimentos", "empresas", "socios", "simples", "municipios_ibge", "municipios")
    one = fact_ops.fact_table(*[t[n].coalesce(1) for n in names])
    many = fact_ops.fact_table(*[t[n].repartition(13) for n in names])
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_publishing_is_idempotent(spark, small_root, tmp_path):
    gold = str(tmp_path / "gold")
    df = fact.build_fact_frame(spark, small_root)
    first = sorted(map(tuple, fact.publish_fact(df, "fact_idempotence_test", gold).collect()), key=repr)
    second = sorted(map(tuple, fact.publish_fact(df, "fact_idempotence_test", gold).collect()), key=repr)
    assert first == second and len(first) > 0
