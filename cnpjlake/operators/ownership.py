"""Company-to-company ownership graph: corporate groups, ultimate owners, the persons behind a
company and ownership rank.

All are iterative DataFrame jobs. Each round is a join plus an aggregation keyed by node,
and the round's result is checkpointed to the session's checkpoint folder, which cuts the
lineage (so a lost executor recomputes at most one round) and keeps plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.functions.keys import COMPANY_KEY
from cnpjlake.operators.components import connected_components
from cnpjlake.operators.partners import COMPANY_PARTNER, FOREIGN_PARTNER, INDIVIDUAL_PARTNER
from cnpjlake.workspace import checkpoint, fresh_run_folder, materialize

DAMPING = 0.85


def ownership_edges(partners: DataFrame) -> DataFrame:
    """Distinct ``(owner, owned)`` roots: a company partner's 14-character id gives the owner's
    root (its first 8 characters); self-edges are dropped."""
    return (
        partners.where((F.col("COD_IDENTIFICADOR_SOCIO") == COMPANY_PARTNER)
                       & (F.length("CNPJ_CPF_SOCIO") == 14) & F.col(COMPANY_KEY).isNotNull())
        .select(F.substring("CNPJ_CPF_SOCIO", 1, 8).alias("owner"), F.col(COMPANY_KEY).alias("owned"))
        .where(F.col("owner") != F.col("owned"))
        .distinct()
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("owner").alias("node")).union(edges.select(F.col("owned").alias("node"))).distinct()


def corporate_groups(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ownership graph: ``root, group_id, group_size``,
    the group id being the smallest root of the component."""
    labels = connected_components(edges, "owner", "owned")
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("root"), F.col("label").alias("group_id"),
                                              "group_size")


def _down(edges: DataFrame) -> DataFrame:
    return materialize(edges.select(F.col("owner").alias("node"), F.col("owned").alias("next")), "owners")


def _passed_down(first: DataFrame, down: DataFrame, depth: int) -> DataFrame:
    """The rows of ``first`` (``root`` and what it passes on), found at ``depth``, and what reaches
    the companies below, each once with its smallest ``depth``.

    Only newly found rows are expanded and written; the search ends when a step finds none, so rings
    of companies that own each other end it too.
    """
    spark, names = first.sparkSession, first.columns
    schema = ", ".join(f"{name} string" for name in names)
    folder, frontier = fresh_run_folder(spark, "owners"), first
    while True:
        step_folder = f"{folder}/depth={depth}"
        frontier.write.parquet(step_folder)
        newest = spark.read.schema(schema).parquet(step_folder)
        found = spark.read.schema(f"{schema}, depth int").parquet(folder)
        if newest.isEmpty():
            return found
        reached = (newest.withColumnRenamed("root", "node").join(down, "node")
                   .select(F.col("next").alias("root"), *names[1:]).distinct())
        known = found.select(*[F.col(name).alias(f"known_{name}") for name in names])
        frontier = reached.join(known, [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in names], "left_anti")
        depth += 1


def ultimate_owners(edges: DataFrame) -> DataFrame:
    """For every owned root, the ownerless roots reachable upward and the fewest steps to each.

    Breadth-first search downward from the ownerless roots, so every pair it keeps is a result row
    and rings of companies that own each other are only entered from outside.
    """
    down = _down(edges)
    tops = down.select("node").distinct().join(down.select(F.col("next").alias("node")), "node", "left_anti")
    first = tops.join(down, "node").select(F.col("next").alias("root"), F.col("node").alias("ultimate_owner")).distinct()
    return _passed_down(first, down, depth=1)


def persons_behind(partners: DataFrame) -> DataFrame:
    """For every root, the persons who are partners of it or of a company above it, and the fewest
    steps up to such a company (0 for the root's own partners).

    A person is a tax id and a name as stored; one of them may be NULL.
    """
    persons = (partners.where(F.col("COD_IDENTIFICADOR_SOCIO").isin(INDIVIDUAL_PARTNER, FOREIGN_PARTNER) & F.col(COMPANY_KEY).isNotNull()
                              & F.coalesce("CNPJ_CPF_SOCIO", "NOME_SOCIO").isNotNull())
               .select(F.col(COMPANY_KEY).alias("root"), "CNPJ_CPF_SOCIO", "NOME_SOCIO").distinct())
    return _passed_down(persons, _down(ownership_edges(partners)), depth=0).withColumnRenamed("root", COMPANY_KEY)


def ownership_rank(edges: DataFrame, damping: float = DAMPING, relative_error: float = 1e-6) -> DataFrame:
    """Stationary probability of a walker that moves from a company to one of its owners
    (probability ``damping``) or jumps anywhere; ownerless nodes always jump. Sums to 1.

    Power iteration. The error left after a round whose total absolute change is ``delta`` is
    at most ``delta * damping / (1 - damping)``, and no score is below ``(1 - damping) / n``,
    so stopping at ``delta < relative_error * (1 - damping)**2 / (damping * n)`` bounds every
    score's relative error by ``relative_error``. Rounds also end once the change no longer
    shrinks, which happens only at the precision of the numbers themselves.
    """
    nodes = _nodes(edges).transform(checkpoint)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("root"), F.lit(0.0).alias("score"))
    tolerance = relative_error * (1.0 - damping) ** 2 / (damping * n)
    out_degree = edges.groupBy(F.col("owned").alias("node")).agg(F.count("*").alias("deg"))
    state = (nodes.join(out_degree, "node", "left")
             .select("node", F.coalesce("deg", F.lit(0)).alias("deg"), F.lit(1.0 / n).alias("score")).transform(checkpoint))
    links = edges.select(F.col("owned").alias("node"), F.col("owner").alias("to")).transform(checkpoint)
    dangling = state.where(F.col("deg") == 0).agg(F.sum("score")).first()[0] or 0.0
    last_change = float("inf")
    while True:
        flow = (state.where(F.col("deg") > 0).join(links, "node")
                .groupBy(F.col("to").alias("node")).agg(F.sum(F.col("score") / F.col("deg")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new_state = (state.join(flow, "node", "left")
                     .select("node", "deg", F.col("score").alias("_old"),
                             (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"))
                     .transform(checkpoint))
        # One job gives both the round's change and the next round's ownerless mass.
        change, dangling = new_state.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.sum(F.when(F.col("deg") == 0, F.col("score")).otherwise(F.lit(0.0))),
        ).first()
        change, dangling = change or 0.0, dangling or 0.0
        state = new_state.drop("_old")
        if change < tolerance or (change >= last_change and change < 1e-12):
            break
        last_change = change
    return state.select(F.col("node").alias("root"), "score")


def company_group_summary(groups: DataFrame, companies: DataFrame, current_estab: DataFrame) -> DataFrame:
    """Per corporate group: member roots, members with a company row, their establishments,
    active establishments and the states those establishments are in.

    ``current_estab`` holds each establishment id's current row (root, branch, check digits,
    status, state). Establishments are reduced to group members with a join on the member
    roots, and the per-group distinct counts are two-level aggregations, so a conglomerate
    with a large share of all establishments is spread over many tasks.
    """
    members = groups.select(F.col("root").alias(COMPANY_KEY), "group_id")
    with_row = members.join(companies.select(COMPANY_KEY).distinct(), COMPANY_KEY, "left_semi") \
        .groupBy("group_id").agg(F.count("*").alias("n_with_company_row"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("n_companies"))
    estab = current_estab.join(members, COMPANY_KEY).groupBy("group_id").agg(
        F.count("*").alias("n_establishments"),
        F.count(F.when(F.col("SITUACAO_CADASTRAL") == "02", True)).alias("n_active"),
        F.count_distinct("UF").alias("n_states"),
    )
    return (sizes.join(with_row, "group_id", "left").join(estab, "group_id", "left")
            .select("group_id", "n_companies",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_with_company_row", "n_establishments", "n_active", "n_states")]))
