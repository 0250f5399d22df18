"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

Two documents are linked when their sets of five-word shingles are at least 75% alike. All 128
signature coordinates come from two permutations of the 32-bit numbers: the first scatters the
shingles, the second is applied after a circular shift by the coordinate's index. Bands of four
coordinates put documents into buckets; two linked documents share no bucket with a chance of at
most 5 in a million, and only there.

Documents with equal sets form one class and go on as one. Within a bucket all classes are compared
with the smallest first, so a large group of near copies costs one comparison per copy; those that are
too far from it are compared with other members, as long as that finds many links. Classes of
buckets that then still hold several groups, such as texts around one common passage, are compared
by their rarest shingles: linked sets share one of those, while a passage that many texts have in
common brings none together. Only pairs of different groups are compared there, and all of them.

Defined results: a text without words has no shingles and no links; a row without ``doc_id`` takes
no part and is kept; rows that repeat a ``doc_id`` count as that document, each with its own text;
extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import free_name, read
from cnpjlake.llm.words import mix, shingle_set, word_numbers
from cnpjlake.operators.components import connected_components
from cnpjlake.operators.joins import checked_broadcast
from cnpjlake.workspace import materialize

ship_by_value(__name__)

BANDS, ROWS = 32, 4
# Ids of so many documents, some 50 MB, are sent to all tasks; beyond, texts are shuffled to them.
BROADCAST_ROWS = 1_000_000
MIN_PERCENT = 75
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
_BLOCK = 1024
_CELLS = 1 << 18
_PAIR = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shifted and permuted number of the set, for each coordinate."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), _BLOCK):
        x = scattered[None, start:start + _BLOCK] + _SHIFTS
        scratch = x >> np.uint32(16)
        x ^= scratch
        x *= np.uint32(0x85EBCA6B)
        np.right_shift(x, np.uint32(13), out=scratch)
        x ^= scratch
        x *= np.uint32(0xC2B2AE35)
        np.right_shift(x, np.uint32(16), out=scratch)
        x ^= scratch
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band."""
    rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
    keys = mix(np.arange(BANDS, dtype=np.uint64))
    for i in range(ROWS):
        keys = mix(keys + rows[:, i])
    return keys


def document_shingles(text: str | None) -> np.ndarray:
    return shingle_set(word_numbers((text or "").encode().lower()))


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number of the whole set: the same for equal sets."""
    with np.errstate(over="ignore"):
        return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64))


@F.pandas_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("class", T.LongType()),
                            T.StructField("bands", T.ArrayType(T.LongType()))]))
def _fingerprint(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = document_shingles(text)
        rows.append((len(shingles), set_number(shingles), band_keys(shingles).astype(np.int64)) if len(shingles) else (0, None, None))
    return pd.DataFrame(rows, columns=["n", "class", "bands"])


_fingerprint = _fingerprint.asNondeterministic()


def _linked(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose full sets are alike enough; the last left text is kept as a set."""
    last, left = None, None
    for batch in pairs:
        found = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, document_shingles(text_a)
            right = document_shingles(text_b)
            both = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * both >= MIN_PERCENT * (len(left) + len(right) - both):
                found.append((a, b))
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among the candidate pairs ``a, b``."""
    left = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.distinct().join(right, "b").join(left, "a").mapInPandas(_linked, _PAIR), "links")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the group that the links so far give each class; one without links is its own."""
    labels = connected_components(links).withColumnRenamed("node", "class")
    return rows.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))


def _rarest(texts: DataFrame) -> DataFrame:
    """``class, size, key, place``: of each set, the shingles of which linked sets share one.

    Any common order of all shingles would do. This one puts frequent shingles last, by counts in a
    table of fixed size, which is all that reaches the driver.
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def cells(column: pd.Series) -> pd.Series:
        return column.map(lambda text: (document_shingles(text) % np.uint64(_CELLS)).astype(np.int32))

    counts = np.zeros(_CELLS, np.int64)
    for row in texts.select(F.explode(cells("text")).alias("cell")).groupBy("cell").count().toLocalIterator():
        counts[row[0]] = row[1]

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["class"], batch["text"]):
                shingles = document_shingles(text)
                order = np.lexsort((shingles, counts[shingles % np.uint64(_CELLS)]))
                kept = order[:len(order) - -(-MIN_PERCENT * len(order) // 100) + 1]
                yield pd.DataFrame({"class": name, "size": len(order), "key": shingles[kept].astype(np.int64), "place": np.arange(len(kept))})

    return texts.select("class", "text").mapInPandas(rare, T.StructType([T.StructField(c, T.LongType()) for c in ("class", "size", "key", "place")]))


def _links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Enough links ``a, b`` between classes to join all that are linked, directly or by others."""
    links = _confirmed(buckets.where("class <> first").select(F.col("first").alias("a"), F.col("class").alias("b")), texts)
    live, turn = buckets.select("key", "class"), 0
    while True:
        now = _labelled(live, links)
        mixed = now.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
        live = materialize(now.join(mixed, "key").select("key", "class", "label"), "unsettled")
        if live.isEmpty():
            return links
        # Copies of a copy may be too far from the first: compare them with another member of the key's largest group.
        members = live.groupBy("key", "label").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("class", F.lit(turn)), "class"))["class"].alias("centre"))
        centres = members.groupBy("key").agg(F.max(F.struct("n", "label", "centre")).alias("m")).where("m.n > 1").select("key", "m.label", "m.centre")
        pairs = materialize(live.join(centres.withColumnRenamed("label", "largest"), "key").where("label <> largest")
                            .select(F.least("centre", "class").alias("a"), F.greatest("centre", "class").alias("b")).distinct(), "unsettled")
        more = _confirmed(pairs, texts)
        links = links.unionByName(more)
        if 10 * more.count() <= pairs.count():
            break
        live, turn = live.select("key", "class"), turn + 1
    unsettled = materialize(_labelled(live.select("class").distinct(), links), "unsettled")
    rare = materialize(_rarest(texts.join(unsettled.select("class"), "class")).join(unsettled, "class"), "unsettled")
    # The largest group of a key needs no comparison with itself: one side of a pair is always outside it.
    groups = rare.groupBy("key", "label").count().groupBy("key").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    rare = rare.join(groups.drop("groups"), "key")
    x, y = rare.where("label <> largest").alias("x"), rare.alias("y")
    # What follows the first shared shingle bounds the intersection, which linked sets need at least 3/7 of both sizes for.
    most = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label"))
                   & ((100 + MIN_PERCENT) * most >= MIN_PERCENT * (F.col("x.size") + F.col("y.size"))))
    second = _confirmed(pairs.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")), texts)
    return links.unionByName(second)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, keeper`` for each row of ``docs``.

    The keeper is the ``doc_id`` and text hash of the smallest row of the group.
    """
    keyed = docs.select("doc_id", "text")
    prints = materialize(keyed.select("doc_id", F.xxhash64("text").alias("text_hash"), _fingerprint("text").alias("p"))
                         .select("doc_id", "text_hash", "p.*"), "fingerprints")
    classes = materialize(
        prints.where("doc_id is not null and n > 0").groupBy("class")
        .agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("m"))
        .select("class", "m.*"), "classes")
    banded = classes.select("class", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("first")).where("size > 1")
    buckets = materialize(banded.join(shared, "key"), "buckets")
    wanted = materialize(classes.select("class", "doc_id", "text_hash").join(buckets.select("class").distinct(), "class"), "buckets")
    texts = materialize(keyed.withColumn("text_hash", F.xxhash64("text")).join(checked_broadcast(wanted, BROADCAST_ROWS), ["doc_id", "text_hash"])
                        .select("class", "text").dropDuplicates(["class"]), "texts")
    labels = connected_components(_links(buckets, texts)).withColumnRenamed("node", "class")
    grouped = materialize(classes.select("class", F.struct("doc_id", "text_hash").alias("row")).join(labels, "class"), "groups")
    smallest = grouped.groupBy("label").agg(F.min("row").alias("keeper"))
    named = (classes.select("class", F.struct("doc_id", "text_hash").alias("row"))
             .join(grouped.join(smallest, "label").select("class", "keeper"), "class", "left")
             .select("class", F.coalesce("keeper", "row").alias("keeper")))
    return (prints.select("doc_id", "text_hash", F.col("n").alias("n_shingles"),
                          F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("class"))
            .join(named, "class", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("keeper", F.struct("doc_id", "text_hash")).alias("keeper")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``, and all without links.

    Rows that repeat both ``doc_id`` and text count once.
    """
    own = F.struct("doc_id", "text_hash")
    rows = near_duplicate_groups(docs).where("doc_id is not null").groupBy("doc_id", "text_hash", "keeper").count()
    rows = materialize(rows.where((own != F.col("keeper")) | (F.col("count") > 1)), "dropped")
    text_hash = free_name(docs, "_text_hash")
    keyed = docs.withColumn(text_hash, F.xxhash64("text"))
    key = ["doc_id", text_hash]
    rows = rows.withColumnRenamed("text_hash", text_hash)
    kept = keyed.join(checked_broadcast(rows.select(*key), BROADCAST_ROWS), key, "left_anti")
    repeated = rows.where(F.struct(*key) == F.struct(F.col("keeper.doc_id"), F.col("keeper.text_hash")))
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(*docs.columns)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return (near_duplicate_groups(read(spark, root, "documents"))
            .select("doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
