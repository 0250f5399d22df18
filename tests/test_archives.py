"""Unpacking and parsing archives in the publisher's text format."""

from __future__ import annotations

import datetime as dt
import zipfile

from cnpjlake.sources import archives


def test_latin1_archives_load(spark, tmp_path):
    lake = tmp_path / "lake"
    folder = lake / "landing/1/RAW/Empresas"
    folder.mkdir(parents=True)
    # Company rows made up for the test, in ISO-8859-1 with quoted fields.
    text = ('"00000001";"PADARIA SÃO JOÃO LTDA";"2062";"49";"1000,00";"01";""\n'
            '"00000002";"ACME; FILIAL ""NORTE""";"2135";"50";"0,00";"05";\n')
    with zipfile.ZipFile(folder / "RFB_EMPRESAS_0.zip", "w") as z:
        z.writestr("K3241.EMPRECSV", text.encode("iso-8859-1"))
    (folder / "RFB_EMPRESAS_1.zip").write_bytes(b"")
    (folder / "RFB_EMPRESAS_2.zip.part").write_bytes(b"partial")
    listing = spark.createDataFrame(
        [("landing/1/RAW/Empresas/RFB_EMPRESAS_0.zip", 1, dt.datetime(2024, 1, 1), 100),
         ("landing/1/RAW/Empresas/RFB_EMPRESAS_1.zip", 1, dt.datetime(2024, 1, 1), 0),
         ("landing/1/RAW/Empresas/RFB_EMPRESAS_2.zip.part", 1, dt.datetime(2024, 1, 1), 7),
         ("landing/1/RAW/RAW_antigo/x.zip", 1, dt.datetime(2024, 1, 1), 9)],
        "path string, source_id bigint, modified_at timestamp, length bigint")
    loaded_at = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    report = archives.load_landed_archives(spark, listing, str(lake), str(tmp_path / "staging"),
                                           str(tmp_path / "silver"), loaded_at)
    assert [(r.archive, r.status, r.n_members) for r in report.collect()] == [("RFB_EMPRESAS_0", "ok", 1)]
    rows = sorted(spark.read.parquet(str(tmp_path / "silver" / "empresas")).collect())
    assert rows[0].RAZAO_SOCIAL_NOME_EMPRESARIAL == "PADARIA SÃO JOÃO LTDA"
    assert rows[0].ENTE_FEDERATIVO_RESPONSAVEL == ""
    assert rows[1].RAZAO_SOCIAL_NOME_EMPRESARIAL == 'ACME; FILIAL "NORTE"'
    assert rows[1].ENTE_FEDERATIVO_RESPONSAVEL is None
    assert {r.ARQUIVO_ORIGEM for r in rows} == {"RFB_EMPRESAS_0.zip"}


def test_corrupt_archive_keeps_the_old_table(spark, tmp_path):
    lake = tmp_path / "lake"
    folder = lake / "landing/1/RAW/Socios"
    folder.mkdir(parents=True)
    # A deliberately corrupted archive and a valid one with a partner row, both made up for the test.
    (folder / "RFB_SOCIOS_0.zip").write_bytes(b"this is not a zip archive")
    with zipfile.ZipFile(folder / "RFB_SOCIOS_1.zip", "w") as z:
        z.writestr("a.csv", '"00000001";"2";"ANA";"***123456**";"49";"20200101";"";"***000000**";"";"00";"4"\n')
    listing = spark.createDataFrame(
        [(f"landing/1/RAW/Socios/RFB_SOCIOS_{i}.zip", 1, dt.datetime(2024, 1, 1), 10) for i in (0, 1)],
        "path string, source_id bigint, modified_at timestamp, length bigint")
    old = str(tmp_path / "silver" / "socios")
    spark.range(3).write.parquet(old)
    report = {r.archive: r.status for r in archives.load_landed_archives(
        spark, listing, str(lake), str(tmp_path / "staging"), str(tmp_path / "silver"),
        dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)).collect()}
    assert report == {"RFB_SOCIOS_0": "failed", "RFB_SOCIOS_1": "ok"}
    assert spark.read.parquet(old).count() == 3


def test_sources_do_not_overwrite_each_other(spark, tmp_path):
    # The same archive name in two sources, with tax-regime rows made up for the test.
    paths = [f"landing/{source}/RAW/Dimensoes/DIM_RFB_SIMPLES_NACIONAL.zip" for source in (1, 2)]
    for i, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True)
        with zipfile.ZipFile(tmp_path / path, "w") as z:
            z.writestr("a.csv", f'"0000000{i}";"S";"20200101";"";"N";"";""\n')
    listing = spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1), 10) for p in paths],
                                    "path string, source_id bigint, modified_at timestamp, length bigint")
    archives.load_landed_archives(spark, listing, str(tmp_path), str(tmp_path / "staging"), str(tmp_path / "silver"),
                                  dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
    rows = spark.read.parquet(str(tmp_path / "silver" / "simples")).collect()
    assert sorted(r.CNPJ_BASICO for r in rows) == ["00000000", "00000001"]


def test_archives_are_not_looked_up_one_by_one(spark, tmp_path):
    # Many small archives with a municipality each, made up for the test.
    paths = [f"landing/{source}/RAW/Dimensoes/DIM_RFB_MUNICIPIOS.zip" for source in range(100)]
    for i, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True)
        with zipfile.ZipFile(tmp_path / path, "w") as z:
            z.writestr("a.csv", f'"{i:04d}";"CITY"\n')
    listing = spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1), 10) for p in paths],
                                    "path string, source_id bigint, modified_at timestamp, length bigint")
    for _ in range(2):  # what the first run staged is not read by the second
        archives.load_landed_archives(spark, listing, str(tmp_path), str(tmp_path / "staging"), str(tmp_path / "silver"),
                                      dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
    rows = spark.read.parquet(str(tmp_path / "silver" / "municipios")).collect()
    assert sorted((r.source_id, r.COD, r.ARQUIVO_ORIGEM) for r in rows) == sorted((str(i), f"{i:04d}", "DIM_RFB_MUNICIPIOS.zip") for i in range(100))
    folder = next((tmp_path / "staging").glob("run-*/municipios"))
    assert archives.read_staged(spark, str(folder), ("COD", "DESCRICAO")).count() == 100


def test_scan_landing_lists_without_reading(spark, tmp_path):
    from cnpjlake.operators.refresh import landed_dates
    from cnpjlake.sources.landing import scan_landing

    for rel, size in (("landing/7/RAW/Empresas/RFB_EMPRESAS_0.zip", 10), ("landing/7/RAW/Socios/s.zip", 3),
                      ("landing/7/RAW/Simples/F0.zip", 4)):
        target = tmp_path / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(b"x" * size)
    listing = scan_landing(spark, str(tmp_path))
    rows = sorted((r.path, r.source_id, r.length) for r in listing.collect())
    assert rows == [("landing/7/RAW/Empresas/RFB_EMPRESAS_0.zip", 7, 10), ("landing/7/RAW/Simples/F0.zip", 7, 4),
                    ("landing/7/RAW/Socios/s.zip", 7, 3)]
    dates = {r.file_group: r.n_files for r in landed_dates(listing).collect()}
    assert dates == {"Empresas": 1, "Estabelecimento": 0, "Socios": 1, "Dimensoes": 0}
    assert scan_landing(spark, str(tmp_path / "nothing")).count() == 0
