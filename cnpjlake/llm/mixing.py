"""Mixing the sources of a corpus to target weights, dealt into shuffled output shards.

Sources weigh 5, 2 and 1, repeating in the order of their names, and share as many words as the
corpus has. No source gives more than three times its words; what it cannot give goes to the others
by weight. A source gives whole passes over its documents and, for the rest, a random part of them.

That part is drawn from permuted blocks: documents are dealt into blocks of bounded size by a hash,
blocks and the documents inside them have a random order, and running sums by block find where the
part ends. The document whose size comes nearest to the gap that is left then closes it. A splitting
tree deals the blocks to the output shards: each node halves its blocks exactly and at random, so
the numbers of each source's blocks follow the multivariate hypergeometric distribution. Documents
are shuffled within their shard only. All draws are hashes, so reruns agree.

Everything is built-in DataFrame functions. A large source is many blocks, and no task gets more than
blocks. Only the corpus size reaches the driver, to choose the number of shards.

Defined results: a text without words (or null) has size 0 and is never taken; a null source is a
source of its own, last in order; rows that agree in id, source and size can't be told apart, so each
is drawn with the share of them that the mix needs, and their sum is near the target; extra columns
pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cnpjlake.llm.tables import free_name, read
from cnpjlake.workspace import materialize

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
WORDS_PER_BLOCK = 200_000
WORDS_PER_SHARD = 8_000_000
SEED = 7


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, blocks`` from rows ``source, size``.

    With shares in proportion to the weights, the sources that reach their cap first are those with
    the lowest cap for their weight. In that order, the first source whose cap is above its share of
    what the earlier ones leave sets the share of all later ones.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS)).cast("double")) \
        .withColumn("cap", MOST_PASSES * F.col("source_size").cast("double"))
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows, earlier = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing), order.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shared = weighed.withColumn("share", left / weight_left)
    share = F.min(F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "share"))).over(all_rows)["share"]
    return (shared.withColumn("share", share)
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("share") * F.col("weight"), F.col("cap"))).alias("target"),
                    F.greatest(F.lit(1), F.ceil(F.col("source_size") / WORDS_PER_BLOCK)).cast("long").alias("blocks")))


def _random(*columns) -> Column:
    return F.xxhash64(*columns, F.lit(SEED))


def _dealt_shards(blocks: DataFrame, levels: int) -> DataFrame:
    """Adds ``shard``: the leaf that each block reaches in the splitting tree."""
    shard = F.lit(0).cast("long")
    blocks = blocks.withColumn("shard", shard)
    for level in range(levels):
        turn = F.row_number().over(W.partitionBy("shard").orderBy(_random("source", "block", F.lit(level)), "source", "block"))
        blocks = blocks.withColumn("shard", 2 * F.col("shard") + turn % 2)
    return blocks


def _order(size: Column) -> Column:
    """The random order of documents within their block."""
    return F.struct(F.xxhash64("doc_id", size, F.lit(SEED + 1)), F.col("doc_id"), size.alias("size"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``_plan``, the figures of the row's source, and ``_block``."""
    plan = sources.select(F.col("source").alias("_source"), F.struct("source_size", "target", "blocks").alias("_plan"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("_block", F.pmod(_random("doc_id"), F.col("_plan.blocks"))))


def _drawn_blocks(keyed: DataFrame, levels: int) -> DataFrame:
    """``source, block, shard, last, fill``: what is drawn of each block, besides whole passes.

    That is every document before ``last`` in the block's order, and of those at ``last`` and ``fill``
    the given shares, which are 1 unless several rows are alike.
    """
    passes = F.floor(F.col("_plan.target") / F.greatest(F.col("_plan.source_size"), F.lit(1)))
    blocks = keyed.groupBy("source", "_block").agg(
        F.sum("size").alias("words"), F.first(F.col("_plan.target") - passes * F.col("_plan.source_size")).alias("rest")).withColumnRenamed("_block", "block")
    before = F.sum("words").over(W.partitionBy("source").orderBy(_random("source", "block"), "block").rowsBetween(W.unboundedPreceding, -1))
    blocks = materialize(_dealt_shards(blocks.withColumn("before", F.coalesce(before, F.lit(0))), levels), "mixing")
    at = blocks.select(F.col("source").alias("_source"), "block", "before", "rest")
    # Both windows use one exchange and one sort. Sums include all rows of equal order.
    sums = F.sum("size").over(W.partitionBy("source", "_block").orderBy("order"))
    alike = F.count("*").over(W.partitionBy("source", "_block", "order"))
    room = F.floor((F.col("rest") - F.col("before") - F.col("sums")) / F.col("size")) + F.col("alike")
    rows = (keyed.where("size > 0").select("source", "_block", "size", _order(F.col("size")).alias("order"))
            .withColumns({"sums": sums, "alike": alike})
            .join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("block")))
            .withColumn("fit", F.greatest(F.lit(0), F.least(F.col("alike"), room)))
            .select("source", "block", "size", "order", "rest", "alike", (F.col("fit") / F.col("alike")).alias("share")))
    rows = materialize(rows, "mixing")
    gaps = rows.groupBy("source").agg((F.first("rest") - F.sum(F.col("size") * F.col("share"))).alias("gap"))
    fill = (rows.where("share < 1").join(gaps.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("miss", F.abs(F.col("size") - F.col("gap"))).where("miss < gap")
            .groupBy("source").agg(F.min(F.struct("miss", "order", "block", (1 / F.col("alike")).alias("share"))).alias("fill"))
            .select(F.col("source").alias("_source"), "fill"))
    last = (rows.where("share > 0").groupBy("source", "block").agg(F.max(F.struct("order", "share")).alias("last"))
            .select(F.col("source").alias("_of"), F.col("block").alias("_in"), "last"))
    return (blocks.join(last, F.col("source").eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_in")), "left")
            .join(fill, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("fill.block")), "left")
            .select("source", "block", "shard", "last", "fill"))


def mixture(docs: DataFrame, name: str = "_mix") -> DataFrame:
    """``docs`` with a column ``name``: size, source_size, target, taken, copies and shard of each row.

    All is decided on ids, sources and sizes; texts meet the drawn blocks without a shuffle.
    """
    own = materialize(docs.select("doc_id", "source", n_words("text").alias("size")), "mixing")
    sources = materialize(source_targets(own), "mixing")
    words = own.agg(F.sum("size")).first()[0] or 0
    levels = (words // WORDS_PER_SHARD).bit_length()
    drawn = materialize(_drawn_blocks(_with_source(own, sources), levels), "mixing").select(
        F.col("source").alias("_of"), F.struct("block", "shard", "last", "fill").alias("_drawn"))
    renamed = {c: free_name(docs, f"_own_{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "source", "text")}
    rows = _with_source(docs.withColumnsRenamed(renamed).withColumns({"_size": n_words("text"), "_draw": F.rand(SEED)}), sources)
    rows = rows.join(drawn, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_drawn.block")))
    order = _order(F.col("_size"))
    last, fill = F.col("_drawn.last"), F.col("_drawn.fill")
    share = (F.when(order < last["order"], 1.0).when(order == last["order"], last["share"]).otherwise(0.0)
             + F.when(order == fill["order"], fill["share"]).otherwise(0.0))
    chosen = F.col("_draw") < share
    passes = F.floor(F.col("_plan.target") / F.greatest(F.col("_plan.source_size"), F.lit(1))) + chosen.cast("long")
    copies = F.when(F.col("_size") > 0, passes).otherwise(0)
    return rows.select(*[F.col(renamed.get(c, c)).alias(c) for c in docs.columns], F.struct(
        F.col("_size").alias("size"), "_plan.source_size", "_plan.target", (copies * F.col("_size")).alias("taken"),
        copies.alias("copies"), "_drawn.shard").alias(name))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, by shard and in random order within."""
    mix, copy, order, shard = (free_name(docs, name) for name in ("_mix", "_copy", "_order", "shard"))
    rows = mixture(docs, mix)
    return (rows.withColumn(copy, F.explode(F.sequence(F.lit(0), F.col(mix)["copies"].cast("int")))).where(F.col(copy) > 0)
            .withColumn(shard, F.col(mix)["shard"]).withColumn(order, _random("doc_id", copy))
            .repartition(shard).sortWithinPartitions(shard, order).select(*docs.columns, shard))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many words the mix takes from it, with its source's size and target."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mixture(docs).select("doc_id", "_mix.*").drop("copies")
