"""The published fact after each load day, and what every day changed, against facts built from scratch."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cnpjlake.operators import changes
from cnpjlake.operators.fact import FACT_COLUMN_NAMES, fact_table_latest
from cnpjlake.operators.merge import BucketedTable
from cnpjlake.sources.registry import read_fact_inputs


def _rows(df) -> Counter:
    return Counter(tuple(row) for row in df.select(*FACT_COLUMN_NAMES).collect())


def _by_day(told) -> dict[dt.date, Counter]:
    found: dict[dt.date, Counter] = {}
    for row in told.collect():
        found.setdefault(row.load_day, Counter())[tuple(row)[3:]] += row.n_copies * (1 if row.change == "added" else -1)
    return found


def test_days_equal_facts_built_from_scratch(spark, small_root, tmp_path):
    """A run that stops after some days is taken up by the next one."""
    tables = read_fact_inputs(spark, small_root)
    days = list(changes.load_days(tables))
    fact, _ = changes.publish_changes(spark, tables, str(tmp_path / "f"), days[:4])
    before = _rows(fact)
    fact, told = changes.publish_changes(spark, tables, str(tmp_path / "f"))
    got, want, last = _by_day(told), {}, Counter()
    for day in days:
        now = _rows(fact_table_latest({name: t.where(F.to_date("DATA_CARGA") <= F.lit(day)) if name in changes.LOADED_TABLES else t for name, t in tables.items()}))
        delta = Counter(now)
        delta.subtract(last)
        want[day] = {row: n for row, n in delta.items() if n}
        last = now
        if day == days[3]:
            assert before == now
    assert got == {day: delta for day, delta in want.items() if delta} and _rows(fact) == last
    again = changes.publish_changes(spark, tables, str(tmp_path / "f"))[1]
    assert _by_day(again) == got and len(BucketedTable(spark, str(tmp_path / "f/fact"), ["nu_cnpj_raiz"]).commits()) == len(days)


def test_a_changed_partner_list_changes_only_its_company(spark, small_root, tmp_path):
    tables = read_fact_inputs(spark, small_root)
    folder = tmp_path / "f"
    before, _ = changes.publish_changes(spark, tables, str(folder))
    known, files = _rows(before), {f for f in (folder / "fact").rglob("*.parquet")}
    company = before.where("nome_socios <> ''").orderBy("nu_cnpj").first().nu_cnpj_raiz
    # A partner made up for the test, who joins the next day; and a row that arrives again.
    day = max(changes.load_days(tables)) + dt.timedelta(days=1)
    at = dt.datetime(day.year, day.month, day.day, 12)
    partner = (tables["socios"].where(F.col("CNPJ_BASICO") == company).limit(1)
               .withColumn("NOME_SOCIO", F.lit("AAA NEW PARTNER")).withColumn("DATA_CARGA", F.lit(at)))
    repeated = tables["empresas"].limit(1)
    later = tables | {"socios": tables["socios"].unionByName(partner), "empresas": tables["empresas"].unionByName(repeated)}
    table = BucketedTable(spark, str(folder / "fact"), ["nu_cnpj_raiz"])
    changes.publish_day(spark, later, day, "later", table, str(folder))
    fact, told = table.read(), spark.read.parquet(table.commits()[-1]["changes"])
    touched = told.select("nu_cnpj_raiz", "change").distinct().collect()
    assert sorted(map(tuple, touched)) == [(company, "added"), (company, "removed")]
    assert all("AAA NEW PARTNER" in row.nome_socios for row in told.where("change = 'added'").collect())
    assert _rows(fact) == _rows(fact_table_latest(later)) != known
    new = {f.parent.name for f in set((folder / "fact").rglob("*.parquet")) - files}
    assert len(new) == 1


def test_facts_of_new_companies_are_built_with_one_move_of_the_establishments(spark, small_root):
    """Inputs dealt out by company serve the choice of versions, the joins and the count of copies."""
    tables = read_fact_inputs(spark, small_root)
    dealt = tables | {name: tables[name].repartition(8, "CNPJ_BASICO") for name in changes.LOADED_TABLES}
    fact = fact_table_latest(dealt, bucketed=True)
    assert _rows(fact) == _rows(fact_table_latest(tables))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact_table_latest(dealt, bucketed=True).groupBy(*FACT_COLUMN_NAMES).count()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "NOME_FANTASIA" in line + plan.splitlines()[plan.splitlines().index(line) + 1]]
    assert len(moves) == 1 and "Exchange hashpartitioning(nu_cnpj" not in plan
