"""Keeping a published fact current as loads arrive, with the rows that each load day added or removed.

A company's fact rows depend on its own establishments, company rows, partners and tax regime, and on
nothing of other companies. So a load day can change only the rows of the companies it brings rows for:
their fact is built anew from all their rows loaded by then, compared with what the stored fact has for
them, and put in its place. The stored fact is filed in buckets by company; others are not even read.

Rows need a company and a load time; the registry gives both to all its rows.

Each day is one commit, which names the day's changes. A run that stops begins again with the first day
that has no commit, so changes are neither lost nor told twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.functions.dates import in_days, utc_date
from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators import fact as fact_ops
from cnpjlake.operators.merge import BucketedTable
from cnpjlake.workspace import materialize

LOADED_TABLES = ("estabelecimentos", "empresas", "socios", "simples")
LOAD_TIME = "DATA_CARGA"
# The fact's column that holds the company key.
FACT_KEY = "nu_cnpj_raiz"


def load_days(tables: dict[str, DataFrame]) -> dict[dt.date, str]:
    """Each UTC day on which rows were loaded, with a text that tells which rows those are."""
    day = utc_date(F.col(LOAD_TIME)).alias("day")
    held = reduce(DataFrame.unionByName, [
        tables[name].where(F.col(LOAD_TIME).isNotNull()).select(day, F.xxhash64(F.lit(name), *sorted(tables[name].columns)).alias("row")) for name in LOADED_TABLES])
    # Sums of exact decimals tell repeated rows apart, which exclusive or would cancel.
    rows = held.groupBy("day").agg(F.count("*").alias("n"), F.sum(F.col("row").cast("decimal(20,0)")).alias("rows")).collect()
    return {r["day"]: f"{r['day']}:{r['n']}:{r['rows']}" for r in sorted(rows, key=lambda r: r["day"])}


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``change, n_copies`` and the row itself, for each distinct row with more copies on one side.

    ``_n`` tells how many copies a row of ``new`` stands for.
    """
    both = new.unionByName(old.withColumn("_n", F.lit(-1).cast("long")))
    return (both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
            .select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").cast("long").alias("n_copies"), *old.columns))


def _of_companies(rows: DataFrame, companies: DataFrame, key: str = COMPANY_KEY) -> DataFrame:
    return rows.join(companies.withColumnRenamed(COMPANY_KEY, key), key, "left_semi")


def publish_day(spark: SparkSession, tables: dict[str, DataFrame], day: dt.date, batch: str, facts: BucketedTable, folder: str) -> None:
    """Bring the stored fact to the state after ``day`` and commit it with the day's changes.

    Rows that arrive late for a day already published change the fact of the newest published day.
    """
    published = [dt.date.fromisoformat(commit["day"]) for commit in facts.commits()]
    newest = max([day, *published])
    loaded = {name: tables[name].where(in_days(F.col(LOAD_TIME), None, newest)) for name in LOADED_TABLES}
    companies = materialize(reduce(DataFrame.unionByName, [
        rows.where(in_days(F.col(LOAD_TIME), day, day)).select(COMPANY_KEY) for rows in loaded.values()]).distinct(), "changed-companies")
    fact = fact_ops.fact_table_latest({**tables, **{name: _of_companies(rows, companies) for name, rows in loaded.items()}}, bucketed=True)
    buckets = facts.buckets_of(companies, [COMPANY_KEY])
    stored = facts.read(buckets)
    if stored is None:
        stored = fact.limit(0)
    old = _of_companies(stored, companies, FACT_KEY).select(*fact.columns)
    # Copies are counted, and companies with stored rows marked, where the joins have left the rows.
    known = old.select(FACT_KEY).distinct().withColumn("_known", F.lit(True))
    new = materialize(fact.groupBy(*fact.columns).agg(F.count("*").alias("_n")).join(known, FACT_KEY, "left"), "changed-facts")
    changes = f"{folder}/changes/{newest}-{uuid.uuid4().hex[:8]}"
    # All rows of a company that had none are new, so only the others are compared.
    added = new.where("_known is null").select(F.lit("added").alias("change"), F.col("_n").alias("n_copies"), *fact.columns)
    row_changes(old, new.where("_known").drop("_known")).unionByName(added).write.parquet(changes)
    others = stored.join(companies.withColumnRenamed(COMPANY_KEY, FACT_KEY), FACT_KEY, "left_anti").select(*fact.columns)
    copies = new.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).select(*fact.columns)
    facts.commit(others.unionByName(copies), batch, buckets=buckets, dealt=True, day=str(newest), changes=changes)


def publish_changes(spark: SparkSession, tables: dict[str, DataFrame], folder: str, days: Iterable[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish every load day that ``folder`` has not seen, one after the other; ``(fact, changes)``.

    ``tables`` are the six inputs of the fact, of which four have load times; ``days`` limits the call to some of them. ``changes`` has
    ``load_day, change, n_copies`` and the fact's columns, for all days published so far.
    """
    facts = BucketedTable(spark, f"{folder}/fact", [FACT_KEY])
    done = facts.committed_batches()
    for day, batch in load_days(tables).items():
        if batch not in done and (days is None or day in days):
            publish_day(spark, tables, day, batch, facts, folder)
    text = [T.StructField(name, T.StringType()) for name in fact_ops.FACT_COLUMN_NAMES]
    schema = T.StructType([T.StructField("change", T.StringType()), T.StructField("n_copies", T.LongType()), *text])
    nothing = spark.createDataFrame([], T.StructType([T.StructField("load_day", T.DateType()), *schema]))
    told = [spark.read.schema(schema).parquet(commit["changes"]).select(F.lit(dt.date.fromisoformat(commit["day"])).alias("load_day"), "*")
            for commit in facts.commits()]
    fact = facts.read()
    return spark.createDataFrame([], T.StructType(text)) if fact is None else fact, reduce(DataFrame.unionByName, told, nothing)
