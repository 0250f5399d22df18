"""The best documents for each item of a benchmark, by weighted terms.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case. A
document's length counts as its normaliser ``m``, which grows in steps, so many documents share one. They
form a stratum. Within it, what a term adds to a score depends only on how often the document has it, so
postings are filed by that number and each addition is worked out once.

Documents are read twice: for the statistics of the whole corpus, then block by block. Each block is
indexed and searched at once, as stored postings would be larger than the texts. What a document of a
stratum can reach at most decides in which order the strata are visited, and which items still need them:
those without enough documents above that. A task carries its best documents on from block to block.
Items are searched for in groups that fit into every task.

Defined results: documents and items without terms find nothing; rows that share an ``item_id`` are one
item with the terms of all; rows that share a ``doc_id`` are ranked each by itself; equal scores rank by
``doc_id``, nulls first; extra columns play no part. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import read
from cnpjlake.llm.words import word_numbers, word_spans
from cnpjlake.workspace import materialize

ship_by_value(__name__)

BEST = 50
# Items searched for at a time, and their different terms (an item with more is searched for alone).
ITEMS, ITEM_TERMS = 512, 8192
# Characters of the texts that are cut into terms at a time, documents of a block, and those scored at a time.
SLICE, BLOCK, SCORED = 1 << 21, 1 << 14, 512
_AS_TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts in turn, as 64-bit hashes, and how many each text has."""
    raw = [(text or "").encode().translate(_AS_TERMS) for text in texts]
    whole = b" ".join(raw)
    reached = np.searchsorted(word_spans(whole)[0], np.cumsum([len(r) + 1 for r in raw]))
    return word_numbers(whole), np.diff(np.append(0, reached))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Some documents at a time: their ids, their terms and how many each has."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(np.cumsum(lengths) // SLICE)) + 1
        for start, end in zip([0, *edges], [*edges, len(lengths)]):
            yield batch["doc_id"][start:end], *term_numbers(batch["text"][start:end].to_pylist())


def _postings(terms: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place of the term in ``wanted``, and how often the one has the other."""
    place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hit = wanted[place] == terms
    keys, tf = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(wanted) + place[hit], return_counts=True)
    return keys // len(wanted), keys % len(wanted), tf


def corpus_statistics(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, list[int]]:
    """Documents with a term, all terms with repeats, and the documents that hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(len(wanted) + 2, np.int64)
        for _, terms, sizes in _cut(batches):
            numbers[:-2] += np.bincount(_postings(terms, sizes, wanted)[1], minlength=len(wanted))
            numbers[-2:] += np.count_nonzero(sizes), len(terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["place", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    numbers = {row.place: row.n for row in counted.collect()}
    *held, n_docs, n_terms = (numbers.get(place, 0) for place in range(len(wanted) + 2))
    return n_docs, n_terms, held


class Search:
    """The best documents so far for some items, which are the columns of ``weights``.

    ``weights`` has a row for each term, with its weight for the items that hold it. Scores are whole
    numbers below 2^53, so sums of floats give them exactly.
    """

    def __init__(self, weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> None:
        self.weights, self.n_docs, self.n_terms, self.best = weights, n_docs, n_terms, best
        self.top = np.zeros((weights.shape[1], best))
        self.found: list[pa.Table] = []

    def add(self, ids: pa.Array, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        """Index a block of documents and search it; ``doc, term, tf`` are its postings."""
        if not len(doc):
            return
        m = 50 + (50 * sizes * self.n_docs) // self.n_terms
        order = np.lexsort((tf, term, m[doc]))
        doc, term, tf = doc[order], term[order], tf[order]
        strata, starts = np.unique(m[doc], return_index=True)
        visits = []
        for stratum, start, end in zip(strata, starts, [*starts[1:], len(doc)]):
            counts, which = np.unique(tf[start:end], return_inverse=True)
            added = (1_000_000_000 * counts // (1000 * counts + 20 * stratum)).astype(np.float64)[which]
            # A term's last posting in the stratum has its highest count.
            last = np.flatnonzero(np.append(np.diff(term[start:end]) > 0, True))
            visits.append((added[last] @ self.weights[term[start:end][last]], doc[start:end], term[start:end], added))
        for visit in sorted(visits, key=lambda v: -v[0].max()):
            self._visit(ids, *visit)
        self.keep_best()

    def _visit(self, ids: pa.Array, bound: np.ndarray, doc: np.ndarray, term: np.ndarray, added: np.ndarray) -> None:
        """Score the documents of a stratum for the items that can gain by it."""
        items = np.flatnonzero((bound > 0) & (bound >= self.top[:, 0]))
        if not len(items):
            return
        docs, row = np.unique(doc, return_inverse=True)
        terms, column = np.unique(term, return_inverse=True)
        weights = self.weights[np.ix_(terms, items)]
        for start in range(0, len(docs), SCORED):
            some = (row >= start) & (row < start + SCORED)
            impacts = np.zeros((min(SCORED, len(docs) - start), len(terms)))
            impacts[row[some] - start, column[some]] = added[some]
            scores = (impacts @ weights).T
            self.top[items] = np.partition(np.concatenate([self.top[items], scores], axis=1), -self.best, axis=1)[:, -self.best:]
            item, at = np.nonzero((scores > 0) & (scores >= self.top[items, :1]))
            self.found.append(pa.table({"item": items[item], "doc_id": ids.take(pa.array(docs[start + at])),
                                        "score": scores[item, at].astype(np.int64)}))

    def keep_best(self) -> pa.Table | None:
        """What has been found, cut to the best of each item."""
        if not self.found:
            return None
        found = pa.concat_tables(self.found)
        found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")],
                                           null_placement="at_start"))
        _, first, counts = np.unique(found["item"].to_numpy(), return_index=True, return_counts=True)
        self.found = [found.filter(pa.array(np.arange(len(found)) - np.repeat(first, counts) < self.best))]
        return self.found[0]


def _search(docs: DataFrame, wanted: np.ndarray, search: Search) -> DataFrame:
    """``item, doc_id, score, task``: the best documents of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []

        def add_block() -> None:
            ids, sizes, doc, term, tf = zip(*block)
            firsts = np.cumsum([0, *map(len, sizes)])
            search.add(pa.concat_arrays(ids), np.concatenate(sizes), np.concatenate([d + first for d, first in zip(doc, firsts)]),
                       np.concatenate(term), np.concatenate(tf))
            block.clear()

        for ids, terms, sizes in _cut(batches):
            block.append((ids, sizes, *_postings(terms, sizes, wanted)))
            if sum(len(part[0]) for part in block) >= BLOCK:
                add_block()
        if block:
            add_block()
        if (found := search.keep_best()) is not None:
            task = pa.array(np.full(len(found), TaskContext.get().partitionId(), np.int64))
            yield from found.append_column("task", task).combine_chunks().to_batches()

    doc_id = T.StructField("doc_id", docs.schema["doc_id"].dataType)
    return docs.select("doc_id", "text").mapInArrow(run, T.StructType([T.StructField("item", T.LongType()), doc_id, T.StructField("score", T.LongType()),
                                                                       T.StructField("task", T.LongType())]))


def _item_groups(items: DataFrame) -> Iterator[list]:
    """The items with their terms, as many at a time as fit into a task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, terms, sizes in _cut(batches):
            owners = ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([owners, pa.array(terms.view(np.int64))], ["item_id", "term"])

    schema = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("term", T.LongType())])
    terms = items.select(F.col("item_id").alias("doc_id"), "text").mapInArrow(cut, schema)
    group, held = [], set()
    for row in terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).toLocalIterator():
        if group and (len(group) == ITEMS or len(held.union(row.terms)) > ITEM_TERMS):
            yield group
            group, held = [], set()
        group.append(row)
        held.update(row.terms)
    if group:
        yield group


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item that score above 0."""
    spark = docs.sparkSession
    item_id = T.StructField("item_id", items.schema["item_id"].dataType)
    results = []
    for group in _item_groups(items):
        wanted = np.unique(np.array([term for row in group for term in row.terms], np.int64).view(np.uint64))
        n_docs, n_terms, held = corpus_statistics(docs, wanted)
        if not n_terms:
            break
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.float64)
        weights = np.zeros((len(wanted), len(group)))
        for column, row in enumerate(group):
            places = np.searchsorted(wanted, np.array(row.terms, np.int64).view(np.uint64))
            weights[places, column] = weight[places]
        found = _search(docs, wanted, Search(weights, n_docs, n_terms, best))
        # Many tasks may each bring their best, so these are first cut down in parts.
        for scope in (["item", F.pmod("task", F.lit(256))], ["item"]):
            order = Window.partitionBy(*scope).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(column, row.item_id) for column, row in enumerate(group)], T.StructType([T.StructField("item", T.LongType()), item_id]))
        results.append(materialize(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "search"))
    if not results:
        return spark.createDataFrame([], T.StructType([item_id, T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionByName, results)


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents of the corpus for each benchmark item."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
