"""Archive contents: what opens, which records are whole, and a fact for each source."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from cnpjlake.operators import packages as ops
from cnpjlake.operators.history import establishment_history
from cnpjlake.plans import packages as plans
from cnpjlake.sources.sinks import overwrite_partitions
from cnpjlake.workspace import materialize

PACKAGES = "path string, source_id bigint, modified_at timestamp, content binary"
DAY = dt.datetime(2024, 1, 1)


def zipped(*texts: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, text in enumerate(texts):
            archive.writestr(f"{i}.csv", text.encode("iso-8859-1"))
    return out.getvalue()


def test_records_and_damage(spark):
    # Lookup records and deliberately corrupted archives, made up for the test.
    text = '"041";"A;B ""C"" \\"\r\n041;\n;""\n"x"\na;b;c\n\nção;" d "'
    whole = zipped(text)
    rows = [("1/DIM_RFB_PAIS.zip", 1, DAY, whole), ("2/DIM_RFB_PAIS.zip", 2, DAY, whole[:-30]), ("3/DIM_RFB_PAIS.zip", 3, DAY, None),
            ("4/DIM_RFB_PAIS.zip", 4, DAY, zipped("a;b", "a;b")), ("5/other.zip", 5, DAY, zipped("a\nb\n")), ("6/RFB_SOCIOS_0.zip", 6, DAY, zipped("")),
            ("7/DIM_RFB_PAIS.zip", 7, DAY, b"<html>not found</html>"), ("8/DIM_RFB_PAIS.zip", 8, DAY, whole.replace(whole[45:48], b"???"))]
    lines = ops.package_lines(spark.createDataFrame(rows, PACKAGES))
    got = {r.source_id: (r.is_readable, r.n_records, r.n_malformed) for r in ops.verify_packages(lines).collect()}
    broken = (False, None, None)
    assert got == {1: (True, 7, 3), 2: broken, 3: broken, 4: broken, 5: (True, 2, None), 6: (True, 0, 0), 7: broken, 8: broken}
    found = {(r.code, r.description) for r in ops.lookup_rows(ops.package_records(lines)).collect()}
    assert found == {("041", 'A;B "C" \\'), ("041", None), (None, ""), ("ção", " d ")}


def test_given_archives_against_a_csv_reader(spark, mid_root):
    packages = spark.read.parquet(f"{mid_root}/pacotes.parquet").collect()
    want = {}
    for row in packages:
        try:
            archive = zipfile.ZipFile(io.BytesIO(row.content or b""))
            name, = archive.namelist()
            lines = archive.read(name).decode("iso-8859-1").split("\n")
        except Exception:
            want[row.path] = (False, None, None)
            continue
        lines = lines[:-1] if lines[-1] == "" else lines
        sizes = [len(next(csv.reader([line.rstrip("\r")], delimiter=";"), [""])) for line in lines]
        file = row.path.rsplit("/", 1)[1]
        demanded = {"RFB_EM": 7, "RFB_ES": 30, "RFB_SO": 11}.get(file[:6], 7 if "SIMPLES" in file else 2)
        want[row.path] = (True, len(sizes), sum(n != demanded for n in sizes))
    got = {r.path: (r.is_readable, r.n_records, r.n_malformed) for r in plans.verify_landed_archives(spark, mid_root).collect()}
    assert got == want and any(readable for readable, _, _ in want.values())


def test_sources_do_not_meet_in_the_fact(spark, tmp_path):
    # Two sources publish the same company under other names; all made up for the test.
    estab = ";".join(["1", "0001", "99", "1", "SHOP", "02", "20200101", "00", "", "", "20200101", "4711301", ""] + ["x"] * 6 + ["SP", "7107"] + [""] * 9)
    rows = []
    for source in (1, 2):
        files = {"RFB_ESTAB_0": estab + "\n" + estab + "\nshort;record\n", "RFB_EMPRESAS_0": f"1;FIRM {source};2062;49;1,00;01;\n",
                 "RFB_SOCIOS_0": f"1;2;PARTNER {source};***1**;49;20200101;;;;;4\n", "DIM_RFB_SIMPLES_NACIONAL": "1;S;;;N;;\n",
                 "DIM_RFB_MUNICIPIOS": f"7107;CITY {source}\n"}
        rows += [(f"landing/{source}/{name}.zip", source, DAY, zipped(text)) for name, text in files.items()]
    rows.append(("landing/3/RFB_ESTAB_0.zip", 3, DAY, b"cut off"))
    spark.createDataFrame(rows, PACKAGES).write.parquet(f"{tmp_path}/pacotes.parquet")
    spark.createDataFrame([("7107", "3550308")], "cd_rfb string, cd7_ibge string").write.parquet(f"{tmp_path}/municipios_ibge.parquet")
    fact = plans.build_fact_from_archives(spark, str(tmp_path))
    got = sorted((r.source_id, r.nu_cnpj, r.razao_social, r.nome_socios, r.nm_mun, r.cd_mun_ibg, r.opcao_simples, r.uf) for r in fact.collect())
    assert got == [(s, "1000199", f"FIRM {s}", f"PARTNER {s}", f"CITY {s}", "3550308", "S", "SP") for s in (1, 1, 2, 2)]


def test_requests_publish_only_what_was_downloaded_whole(spark, tmp_path):
    # Two publishers' pages and archives, made up for the test.
    files = {"Estabelecimento/RFB_ESTAB_0": "ESTABE0", "Empresas/RFB_EMPRESAS_0": "EMPRE0"}
    page = "".join(f'<a class="external-link" href="http://example.org/{link}.zip">x</a>' for link in files.values())
    spark.createDataFrame([(s, s, "http://example.org", DAY, 200, page) for s in (1, 2)],
                          "fetch_id bigint, source_id bigint, url string, fetched_at timestamp, status_code int, html string").write.parquet(f"{tmp_path}/paginas.parquet")
    spark.createDataFrame([(10, 1, "estab,empresas", "1", None, DAY), (20, 2, "estab", "1", None, DAY), (21, 2, "empresas", "1", None, DAY), (30, 3, "*", None, None, DAY)],
                          "run_id bigint, source_id bigint, arquivo string, exec_manual string, tabela string, requested_at timestamp").write.parquet(f"{tmp_path}/solicitacoes.parquet")
    spark.createDataFrame([], "path string, source_id bigint, modified_at timestamp, length bigint").write.parquet(f"{tmp_path}/arquivos.parquet")
    spark.createDataFrame([("7107", "3550308")], "cd_rfb string, cd7_ibge string").write.parquet(f"{tmp_path}/municipios_ibge.parquet")
    shop = ";".join(["1", "0001", "99", "1", "SHOP", "02", "20200101", "00", "", "", "20200101", "4711301", ""] + ["x"] * 6 + ["SP", "7107"] + [""] * 9) + "\n"

    def offer(source: int, name: str, content: bytes) -> None:
        path = tmp_path / f"mirror/landing/{source}/RAW/{name}.zip"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    def run(call: int) -> tuple[dict, dict]:
        rows = plans.refresh_and_publish(spark, str(tmp_path), f"{tmp_path}/lake", f"{tmp_path}/state-{call}", f"{tmp_path}/gold",
                                         mirror=(tmp_path / "mirror").as_uri(), schemes=("file",)).collect()
        gold = spark.read.schema("source_id bigint, nu_cnpj string, razao_social string").parquet(f"{tmp_path}/gold").collect()
        return {r.run_id: (r.n_planned, r.n_failed, r.is_published, r.n_fact_rows) for r in rows}, sorted((r.source_id, r.nu_cnpj, r.razao_social) for r in gold)

    for source in (1, 2):
        offer(source, "Estabelecimento/RFB_ESTAB_0", zipped(shop * source))
        offer(source, "Empresas/RFB_EMPRESAS_0", zipped(f"1;FIRM {source};2062;49;1,00;01;\n"))
    nothing_landed = (0, 0, True, 0)  # a source without a page has nothing to download, yet nothing has landed
    assert run(1) == ({10: (2, 0, True, 1), 20: (1, 0, True, 2), 21: (1, 0, True, 2), 30: nothing_landed},
                      [(1, "1000199", "FIRM 1"), (2, "1000199", "FIRM 2"), (2, "1000199", "FIRM 2")])
    # The first source's new release has no establishments; the second's files are gone, so its fact stays.
    offer(1, "Estabelecimento/RFB_ESTAB_0", zipped(""))
    for name in files:
        (tmp_path / f"mirror/landing/2/RAW/{name}.zip").rename(tmp_path / name.replace("/", "-"))
    assert run(2) == ({10: (2, 0, True, 0), 20: (1, 1, False, None), 21: (1, 1, False, None), 30: nothing_landed},
                      [(2, "1000199", "FIRM 2"), (2, "1000199", "FIRM 2")])


def test_snapshots_have_few_files_and_lines_are_kept_apart(spark, tmp_path):
    rows = spark.range(0, 900, numPartitions=9).select((F.col("id") % 3).alias("source_id"), "id")
    sizes = overwrite_partitions(rows, str(tmp_path / "gold"), "source_id", spark.range(4).withColumnRenamed("id", "source_id"))
    assert sorted(map(tuple, sizes.collect())) == [(0, 300), (1, 300), (2, 300), (3, 0)]
    assert len(list(tmp_path.glob("gold/*/*.parquet"))) == 3
    # One whole and one short record of each kind, made up for the test.
    packages = [("1/RFB_EMPRESAS_0.zip", 1, DAY, zipped("1;A;2062;49;1,00;01;\n1;A\n")), ("1/DIM_RFB_MUNICIPIOS.zip", 1, DAY, zipped("7107;CITY\n7107\n"))]
    lines = materialize(ops.package_lines(spark.createDataFrame(packages, PACKAGES)), "lines", by="series")
    names = ops.table_records(ops.package_records(lines), "municipios")
    assert [tuple(row) for row in names.collect()] == [(1, "7107", "CITY")]


def test_history_keeps_returning_and_late_versions(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("1", None, "9", "02", "f", day[3]), ("1", None, "9", "02", "f", day[0]), ("1", None, "9", "02", "g", day[1]), ("1", None, "9", None, "f", day[2]),
            ("1", None, "9", "01", "f", day[3]), ("1", None, "9", "02", "f", day[0]), ("2", "1", "9", None, "f", day[4])]
    table = spark.createDataFrame(rows, "CNPJ_BASICO string, CNPJ_ORDEM string, CNPJ_DV string, SITUACAO_CADASTRAL string, ARQUIVO_ORIGEM string, DATA_CARGA timestamp")
    got = sorted(((r.CNPJ_BASICO, r.SITUACAO_CADASTRAL, r.valid_from, r.valid_to, r.is_current) for r in establishment_history(table).collect()), key=lambda r: (r[0], r[2]))
    assert got == [("1", "02", day[0], day[2], False), ("1", None, day[2], day[3], False), ("1", "02", day[3], None, True), ("2", None, day[4], None, True)]


def test_descriptions_never_change_the_rows(spark, small_root):
    got = plans.describe_establishments(spark, small_root)
    ids = spark.read.parquet(f"{small_root}/estabelecimentos.parquet").select("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").distinct()
    assert got.count() == ids.count() and got.where("nm_motivo is not null").count() > 0
    rows = plans.load_lookups_to_silver(spark, small_root)
    assert rows.count() == rows.distinct().count() > 0
