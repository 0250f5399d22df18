"""Entity resolution and the size model: made-up rows with known answers, and the registry."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from cnpjlake.operators import resolution, size_model
from cnpjlake.plans import companies

PARTNER_SCHEMA = "CNPJ_BASICO string, COD_IDENTIFICADOR_SOCIO string, CNPJ_CPF_SOCIO string, NOME_SOCIO string, PAIS string"


def test_partner_variants(spark):
    # Names and masked ids made up for the test.
    rows = [
        ("10000001", "2", "***123456**", "JOÃO DA SILVA", None),
        ("10000002", "2", "***123456**", "joao  da silva ", None),
        ("10000003", "2", "***123456**", "JOÃO DA SILVA", None),       # decomposed accent
        ("10000004", "2", "***123456**", "DA SILVA JOAO", None),            # word order
        ("10000005", "2", "***123456**", "JOAO DA SILVVA", None),           # doubled letter
        ("10000006", "2", "***654321**", "JOAO DA SILVA", None),            # other person
        ("10000007", "2", "***000000**", "JOAO DA SILVA", None),            # no usable id
        ("10000008", "1", "20000001000191", "HOLDING X LTDA", None),
        ("10000009", "1", "20000001000272", "HOLDING X S.A.", None),        # same firm root
        ("10000010", "3", "***999999**", "JOHN SMITH", "249"),
        ("10000011", "3", "***999999**", "John  Smith", "249"),
        ("10000012", "3", "***999999**", "JOHN SMITH", "160"),              # other country
        ("10000013", "2", None, None, None),
    ]
    out = resolution.partner_entity_resolution(spark.createDataFrame(rows, PARTNER_SCHEMA))
    entity = {r.CNPJ_BASICO: r.entity_id for r in out.collect()}
    assert len({entity[f"1000000{i}"] for i in range(1, 6)}) == 1
    assert entity["10000006"] != entity["10000001"]
    assert entity["10000007"] != entity["10000001"]
    assert entity["10000008"] == entity["10000009"]
    assert entity["10000010"] == entity["10000011"] != entity["10000012"]
    assert len(entity) == len(rows)


def test_partner_clusters_match_union_find(spark, mid_root):
    """The components equal a union-find over the same record keys."""
    partners = spark.read.parquet(f"{mid_root}/socios.parquet")
    records = resolution.partner_records(partners)
    keys = resolution.partner_keys(records).collect()
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for r in keys:
        by_key[r.key].append(r.record_id)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = collections.defaultdict(set)
    for r in records.select("record_id").collect():
        want[find(r.record_id)].add(r.record_id)
    got = collections.defaultdict(set)
    rid = F.sha2(F.to_json(F.struct(*[F.col(c) for c in resolution.PARTNER_ROW])), 256)
    for r in resolution.partner_entity_resolution(partners).withColumn("rid", rid).collect():
        got[r.entity_id].add(r.rid)
    assert sorted(map(sorted, want.values())) == sorted(map(sorted, got.values()))


ESTAB_SCHEMA = ("CNPJ_BASICO string, CNPJ_ORDEM string, CNPJ_DV string, NOME_FANTASIA string, CEP string, "
                "TIPO_DE_LOGRADOURO string, LOGRADOURO string, NUMERO string, MUNICIPIO string, "
                "CORREIO_ELETRONICO string, DDD_1 string, TELEFONE_1 string, SITUACAO_CADASTRAL string, "
                "DATA_CARGA timestamp")


def test_same_place_detection(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Establishments made up for the test.
    rows = [
        ("11111111", "0001", "11", "Padaria Sol", "01310-100", "RUA", "São Bento", "10", "7107", None, "11", "33334444", "02", t),
        ("22222222", "0001", "22", "PADARIA  SOL", "1310100", "R", "SAO BENTO", "010", "7107", None, None, None, "02", t),
        ("33333333", "0001", "33", None, "01310100", "Rua", "São Bento", "10", "7107", "x@y.com", "11", "33334444", "02", t),
        ("44444444", "0002", "44", "Padaria Sol", "01310100", "RUA", "SAO BENTO", "12", "7107", None, "11", "33334444", "02", t),
        ("55555555", "0001", "55", "Loja", "02000000", "AV", "BRASIL", "S/N", "7107", None, None, None, "02", t),
        ("66666666", "0001", "66", "LOJA", "02000000", "AVENIDA", "Brasil", "SN", "7107", None, None, None, "02", t),
        ("77777777", "0001", "77", "Loja", "02000000", "AV", "BRASIL", "S/N", "7109", None, None, None, "02", t),
    ]
    out = {r.CNPJ_BASICO: (r.cluster_id, r.cluster_size)
           for r in resolution.establishment_duplicate_detection(spark.createDataFrame(rows, ESTAB_SCHEMA)).collect()}
    assert out["11111111"][0] == out["22222222"][0] == out["33333333"][0]
    assert out["11111111"][1] == 3
    assert "44444444" not in out            # same name and phone, other number: another branch
    assert out["55555555"][0] == out["66666666"][0]
    assert "77777777" not in out            # other municipality


def test_size_model_learns_when_features_carry_signal(spark):
    # Companies made up for the test: legal form decides the size for most of them.
    rows = []
    for i in range(3000):
        form = ("2062", "2135", "3999")[i % 3]
        size = {"2062": "5", "2135": "1", "3999": "3"}[form] if i % 7 else "1"
        rows.append((f"{i:08d}", size, form))
    features = (spark.createDataFrame(rows, "CNPJ_BASICO string, PORTE_DA_EMPRESA string, NATUREZA_JURIDICA string")
                .select("CNPJ_BASICO", "PORTE_DA_EMPRESA", "NATUREZA_JURIDICA",
                        *[F.lit("<none>").alias(c) for c in size_model.CATEGORICAL[1:]],
                        *[F.lit(0.0).alias(c) for c in size_model.NUMERIC]))
    accuracy, majority = size_model.holdout_accuracy(features)
    assert accuracy > majority + 0.2


def test_size_predictions_on_registry(spark, mid_root):
    first = sorted(map(tuple, companies.predict_missing_size(spark, mid_root).collect()))
    second = sorted(map(tuple, companies.predict_missing_size(spark, mid_root).collect()))
    assert first == second
    assert {p for _, p in first} <= {"1", "3", "5"}
    assert len({k for k, _ in first}) == len(first) > 0


def test_foreign_partners_with_similar_names_stay_apart(spark):
    """Names made up for the test: only case and spacing may differ within one person."""
    names = ["MARIA GARCIA", "MARIO GARCIA", "maria  garcia", "LI NA", "ALAN"]
    rows = [(f"0000000{i}", "3", name, None, "105") for i, name in enumerate(names)]
    have = {"CNPJ_BASICO": 0, "COD_IDENTIFICADOR_SOCIO": 1, "NOME_SOCIO": 2, "CNPJ_CPF_SOCIO": 3, "PAIS": 4}
    columns = list(dict.fromkeys([*resolution.PARTNER_ROW, *have]))
    partners = spark.createDataFrame([tuple(r[have[c]] if c in have else None for c in columns) for r in rows],
                                     ", ".join(f"{c} string" for c in columns))
    entity = {r.NOME_SOCIO: r.entity_id for r in resolution.partner_entity_resolution(partners).collect()}
    assert entity["MARIA GARCIA"] == entity["maria  garcia"] and len(set(entity.values())) == 4
