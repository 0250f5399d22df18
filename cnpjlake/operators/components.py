"""Connected components of an edge table, as an iterative DataFrame job.

Every round each node points to the neighbour with the lowest rank (or to itself), and the edges
are rewritten to the nodes pointed at. Ranks are hashes drawn anew each round, so long chains
shrink by a constant share per round and a hub's edges collapse within a few rounds. The loop ends
when no edge joins two different nodes. Minima are aggregated before the shuffle, and the joins on
hubs are plain equi-joins that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjlake.workspace import materialize


def _repoint(links: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace a node column by the node it points to."""
    return (links.join(parents.withColumnRenamed("node", column), column)
            .drop(column).withColumnRenamed("parent", column))


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """``node, label``: label is the smallest node of the node's component (undirected)."""
    given = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct(), "components")
    nodes = given.select(F.col("a").alias("node")).union(given.select(F.col("b").alias("node"))).distinct()
    links = given.where("a <> b")
    labels = nodes.withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("node"))
        around = (links.select(F.col("a").alias("node"), ranked("b").alias("near"))
                  .union(links.select(F.col("b").alias("node"), ranked("a").alias("near"))))
        parents = materialize(
            around.groupBy("node").agg(F.min("near").alias("near"))
            .select("node", F.least(F.col("near"), ranked("node"))["node"].alias("parent")), "components")
        links = materialize(_repoint(_repoint(links, "a", parents), "b", parents)
                            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct(), "components")
        labels = materialize(
            labels.join(parents.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("parent", "root").alias("root")), "components")
        turn += 1
    smallest = labels.groupBy("root").agg(F.min("node").alias("label"))
    return labels.join(smallest, "root").select("node", "label")


def cluster_by_keys(records: DataFrame, record_id: str, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Group records that share any blocking key, transitively: ``record_id, cluster_id``.

    ``keys`` holds ``(record_id, key)`` rows. Records connect to the smallest record of each key
    (a star per key), so a key shared by many records costs one edge per record, never one per
    pair; a key held by a single record costs none.
    """
    held = materialize(keys.where(F.col(key_col).isNotNull()).select(F.col(record_id).alias("a"), F.col(key_col).alias("_key"))
                       .distinct(), "clusters")
    hubs = (held.groupBy("_key").agg(F.min("a").alias("b"), F.max("a").alias("_last"))
            .where(F.col("b") != F.col("_last")).drop("_last"))
    edges = held.join(hubs, "_key").where("a <> b").select("a", "b")
    labels = connected_components(edges).select(F.col("node").alias(record_id), F.col("label").alias("cluster_id"))
    return (records.select(record_id).distinct().join(labels, record_id, "left")
            .select(record_id, F.coalesce("cluster_id", record_id).alias("cluster_id")))
