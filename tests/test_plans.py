"""Plan shapes that matter at scale, read from the physical plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from cnpjlake.operators.joins import hot_keys, replicate_for_salts, salt_hot_rows
from cnpjlake.plans import acquisition, fact


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_fact_plan_shape(spark, mid_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fact.build_fact_frame(spark, mid_root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    # One shuffle of establishments and one per company lookup, all on (root, salt).
    salted = [line for line in plan.splitlines() if "Exchange hashpartitioning(CNPJ_BASICO" in line and "_salt" in line]
    assert len(salted) == 4
    assert plan.count("SortMergeJoin") == 3
    # Both municipality lookups are broadcast after their size check.
    assert plan.count("BroadcastHashJoin") >= 2


def test_request_page_lookup_forms_no_pairs(spark, mid_root):
    plan = _plan(acquisition.detect_stale(spark, mid_root))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_hot_key_is_split_evenly(spark):
    rows = [("HOT", i) for i in range(1000)] + [(f"C{i}", i) for i in range(50)]
    left = spark.createDataFrame(rows, "k string, v int").repartition(4)
    right = spark.createDataFrame([("HOT", "x"), ("C1", "y")], "k string, w string")
    hot = F.broadcast(hot_keys(left.select("k"), ["k"], 100))
    assert [(r.k, r._n_salts) for r in hot.collect()] == [("HOT", 10)]
    salted = salt_hot_rows(left, hot, ["k"])
    per_salt = {r._salt: r["count"] for r in salted.where("k = 'HOT'").groupBy("_salt").count().collect()}
    assert sorted(per_salt) == list(range(10)) and max(per_salt.values()) <= 110
    assert {r._salt for r in salted.where("k <> 'HOT'").collect()} == {0}
    copies = replicate_for_salts(right, hot, ["k"])
    assert copies.where("k = 'HOT'").count() == 10 and copies.where("k = 'C1'").count() == 1
    joined = salted.join(copies, ["k", "_salt"], "left")
    assert joined.where("k = 'HOT' AND w = 'x'").count() == 1000
