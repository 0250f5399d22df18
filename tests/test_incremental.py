"""Keyed merges and streaming jobs: order, repeats and restarts do not change the result."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

from pyspark.sql import functions as F

from cnpjlake import workspace
from cnpjlake.functions.keys import COMPANY_KEY, ESTABLISHMENT_ID
from cnpjlake.operators.merge import BucketedTable, VersionedTable, merge_batches
from cnpjlake.plans import incremental, streams
from cnpjlake.plans.fact import build_fact_latest_frame
from cnpjlake.sources.registry import normalize_columns
from cnpjlake.streaming import jobs
from cnpjlake.streaming.sources import parquet_stream
from tests.oracle import assert_same_rows, duck_rows, spark_rows


def test_upserts_match_sql(spark, small_root):
    assert_same_rows(incremental.upsert_establishments_latest(spark, small_root), small_root,
                     incremental.UPSERT_ESTABLISHMENTS_LATEST_SQL)
    assert_same_rows(incremental.upsert_companies_latest(spark, small_root), small_root,
                     incremental.UPSERT_COMPANIES_LATEST_SQL)


def _day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 12)


def test_merge_order_repeats_and_restart(spark, mid_root, tmp_path):
    source = spark.read.parquet(os.path.join(mid_root, "empresas.parquet"))
    at_once = incremental.upsert_latest(spark, source, (COMPANY_KEY,), str(tmp_path / "a"))
    days = sorted(d for d in incremental.load_batches(source, (COMPANY_KEY,)).values() if d)
    random.Random(7).shuffle(days)
    # Days arrive in any order, one call each; then a call over everything finds nothing new.
    folder = str(tmp_path / "b")
    for day in days:
        incremental.upsert_latest(spark, source.where(F.to_date("DATA_CARGA") == day), (COMPANY_KEY,), folder)
    resumed = incremental.upsert_latest(spark, source, (COMPANY_KEY,), folder)
    table = VersionedTable(spark, folder)
    assert len(table.commits()) == len(days) and len(VersionedTable(spark, str(tmp_path / "a")).commits()) == 1
    assert spark_rows(at_once) == spark_rows(resumed)
    # Merging an already merged batch again under a new id changes nothing.
    again = merge_batches(spark, source.where(F.to_date("DATA_CARGA") == days[0]), ["again"], (COMPANY_KEY,), folder)
    assert spark_rows(again) == spark_rows(resumed)


def test_merge_keeps_newer_and_ignores_older(spark, tmp_path):
    schema = "CNPJ_BASICO string, CNPJ_ORDEM string, CNPJ_DV string, SITUACAO_CADASTRAL string, DATA_CARGA timestamp"
    rows = [("1", "0001", None, "02", _day(20)), ("1", "0001", None, "08", _day(2)), ("2", None, None, "02", _day(2))]
    for row in rows:
        out = incremental.upsert_latest(spark, spark.createDataFrame([row], schema), ESTABLISHMENT_ID, str(tmp_path / "t"))
    got = {(r.CNPJ_BASICO, r.SITUACAO_CADASTRAL) for r in out.collect()}
    assert got == {("1", "02"), ("2", "02")}


def test_late_rows_of_a_merged_day_and_rows_without_load_time_are_merged(spark, tmp_path):
    schema, folder = "CNPJ_BASICO string, PORTE_DA_EMPRESA string, DATA_CARGA timestamp", str(tmp_path / "t")
    first = [("1", "a", _day(2)), ("2", "a", _day(9)), ("3", "a", None)]
    late = [("1", "b", _day(2) + dt.timedelta(hours=1)), ("4", "a", _day(2)), ("3", "b", _day(1)), ("5", "a", None)]
    incremental.upsert_latest(spark, spark.createDataFrame(first, schema), (COMPANY_KEY,), folder)
    out = incremental.upsert_latest(spark, spark.createDataFrame(first + late, schema), (COMPANY_KEY,), folder)
    assert sorted((r[0], r[1]) for r in out.select(COMPANY_KEY, "PORTE_DA_EMPRESA").collect()) == [
        ("1", "b"), ("2", "a"), ("3", "b"), ("4", "a"), ("5", "a")]


def test_jobs_go_on_in_the_folder_kept_for_their_tables(spark, small_root):
    """A second call finds all batches merged, and writes nothing."""
    for job, name, table in ((incremental.upsert_companies_latest, "companies-current", ""),
                             (streams.stream_landing_arrivals, "stream-landing", "/result")):
        first = spark_rows(job(spark, small_root))
        kept = VersionedTable(spark, workspace.kept_folder(spark, name, small_root) + table)
        commits = kept.commits()
        assert commits and spark_rows(job(spark, small_root)) == first and kept.commits() == commits


def _files(folder) -> dict[str, int]:
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_a_small_load_writes_only_its_own_bucket(spark, mid_root, tmp_path):
    source = spark.read.parquet(os.path.join(mid_root, "empresas.parquet"))
    before = spark_rows(incremental.upsert_latest(spark, source, (COMPANY_KEY,), str(tmp_path / "t")))
    old = _files(tmp_path / "t")
    row = source.orderBy(F.desc("DATA_CARGA"), COMPANY_KEY).limit(1).withColumn("DATA_CARGA", F.lit(dt.datetime(2030, 1, 1)))
    after = incremental.upsert_latest(spark, row, (COMPANY_KEY,), str(tmp_path / "t"))
    new = _files(tmp_path / "t")
    assert {f: new[f] for f in old} == old and {f.split("/")[1] for f in new.keys() - old.keys()} == {
        f"_bucket={BucketedTable(spark, str(tmp_path / 't'), (COMPANY_KEY,)).buckets_of(row)[0]}"}
    changed = set(spark_rows(after)) ^ set(before)
    assert len(changed) == 2 and len({r[0] for r in changed}) == 1


def test_buckets_keep_null_keys_and_give_up_versions_no_longer_used(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "t"), ["k"], n_buckets=2)
    rows = spark.createDataFrame([(None, 0), *[(k, 0) for k in range(20)]], "k long, v long")
    table.commit(rows, "0")
    for n in range(1, 5):
        table.commit(table.read([0]).withColumn("v", F.lit(n).cast("long")), str(n), buckets=[0])
    one = {r.k for r in table.read([1]).collect()}
    assert {r.k: r.v for r in table.read().collect()} == {k: 0 if k in one else 4 for k in [None, *range(20)]}
    assert len(list((tmp_path / "t").glob("v*"))) == 3 and 0 < len(one) < 21
    table.commit(table.read([1]).limit(0), "5", buckets=[1])
    assert table.read([1]).count() == 0 and table.read().count() == 21 - len(one)


def test_grouped_rows_are_written_where_they_lie(spark, tmp_path):
    """Rows grouped by the table's keys make one file a bucket without being dealt out again."""
    table = BucketedTable(spark, str(tmp_path / "t"), ["k"])
    table.commit(spark.range(1000).select(F.col("id").cast("string").alias("k")).groupBy("k").count(), "0", dealt=True)
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == len(table.commits()[-1]["buckets"]) == 8
    assert table.read().count() == 1000


def test_superseded_versions_are_removed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    for n in range(4):
        table.commit(spark.range(n), str(n))
    assert table.read().count() == 3 and len(list((tmp_path / "t").glob("v*"))) == 2


def _split(spark, root: str, name: str, folder: str, parts: int) -> None:
    """Write a table as several files in a scrambled row order."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    (df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
     .repartition(parts, "_part").drop("_part").write.parquet(folder))


def _restart_stream(spark, root, name, tmp_path, run):
    """Stream a table split into files, one file per micro-batch, stopping halfway."""
    split = str(tmp_path / "split")
    _split(spark, root, name, split, 6)
    files = sorted(f for f in os.listdir(split) if f.endswith(".parquet"))
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for f in files[:3]:
        shutil.copy(os.path.join(split, f), incoming / f)
    state = str(tmp_path / "state")
    run(parquet_stream(spark, str(incoming), max_files_per_trigger=1), state)
    for f in files[3:]:
        shutil.copy(os.path.join(split, f), incoming / f)
    return run(parquet_stream(spark, str(incoming), max_files_per_trigger=1), state)


def test_stream_landing_arrivals_restart(spark, mid_root, tmp_path):
    out = _restart_stream(spark, mid_root, "arquivos", tmp_path,
                          lambda s, folder: jobs.landing_arrivals(spark, s, folder))
    assert spark_rows(out) == duck_rows(mid_root, streams.STREAM_LANDING_ARRIVALS_SQL)


def test_stream_release_alerts_restart(spark, mid_root, tmp_path):
    out = _restart_stream(spark, mid_root, "paginas", tmp_path,
                          lambda s, folder: jobs.release_alerts(spark, s, folder))
    assert spark_rows(out) == duck_rows(mid_root, streams.STREAM_RELEASE_ALERTS_SQL)


def test_stream_establishment_counts_restart(spark, mid_root, tmp_path):
    out = _restart_stream(spark, mid_root, "estabelecimentos", tmp_path,
                          lambda s, folder: jobs.establishment_counts(spark, s, folder))
    assert spark_rows(out) == duck_rows(mid_root, streams.STREAM_ESTABLISHMENT_COUNTS_SQL)


def test_stream_fact_upsert_restart(spark, small_root, tmp_path):
    from cnpjlake.sources.registry import read_fact_inputs

    lookups = jobs.static_fact_lookups(read_fact_inputs(spark, small_root))
    out = _restart_stream(spark, small_root, "estabelecimentos", tmp_path,
                          lambda s, folder: jobs.fact_upsert(spark, normalize_columns(s), lookups, folder))
    assert spark_rows(out) == spark_rows(build_fact_latest_frame(spark, small_root))


def test_streams_match_sql(spark, small_root):
    for name in ("stream_landing_arrivals", "stream_release_alerts", "stream_establishment_counts"):
        assert_same_rows(getattr(streams, name)(spark, small_root), small_root,
                         getattr(streams, name.upper() + "_SQL"))
