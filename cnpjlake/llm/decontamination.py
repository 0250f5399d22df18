"""Documents that leak benchmark items.

An item is looked for in windows of its own size: as many consecutive words of the document as the
item has. A document shorter than the item is one window as a whole. Windows and items get 64-bit
SimHash fingerprints of their five-word shingles. Items are indexed by the eight bytes of their
fingerprints; two fingerprints within the radius agree in one byte up to two bits, so looking up
every byte finds all of them. What is found is confirmed by exact similarity of the shingles weighted
by how often they occur: shared weight over joint weight, at least 0.75. An item only meets windows
that hold enough of its shingles to reach that, so a text costs no more for the items it lacks.

Items are taken in blocks of bounded size, each sent to all tasks, and each block is one pass over
the documents; nothing is shuffled.

Defined results: null and empty texts leak nothing, and null and empty items are in no text; an item of
fewer than five words is one sequence, and leaks where it is the whole document; repeated items and documents are reported as often as
they occur; extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import read
from cnpjlake.llm.words import SHINGLE_WORDS, mix, runs, word_numbers

ship_by_value(__name__)

MIN_SIMILARITY = 0.75
# Windows of similarity 0.75 differ from their item in 11 of 64 bits on average.
RADIUS = 23
ITEMS_PER_BLOCK = 5_000
# Windows whose fingerprints are made at a time.
COMPARED = 1 << 14
CHARS_PER_BLOCK = 8_000_000
_LEAK = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start_word", T.LongType()),
                                  T.StructField("n_words", T.LongType()), T.StructField("similarity", T.DoubleType())]))


def _votes(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    return np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    """The eight bytes of each SimHash, from summed votes."""
    return np.packbits(votes > 0, axis=1)


def _crowded(hits: np.ndarray, width: int, enough: int, last: int) -> np.ndarray:
    """The starts, up to ``last``, of windows that hold at least ``enough`` of the sorted ``hits``."""
    if len(hits) < enough:
        return np.empty(0, np.int64)
    close = np.flatnonzero(hits[enough - 1:] - hits[:len(hits) - enough + 1] < width)
    low = np.maximum(hits[close + enough - 1] - width + 1, 0)
    high = np.minimum(hits[close], last)
    # Both ends grow from one run of hits to the next, so what a run adds begins behind the one before.
    low = np.maximum(low, np.concatenate([[0], high[:-1] + 1]))
    counts = np.maximum(high - low + 1, 0)
    return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class ItemIndex:
    """One block of benchmark items, by window size."""

    def __init__(self, items: list[tuple[int, str]]):
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, text in items:
            words = word_numbers(text.encode().lower())
            if len(words) >= SHINGLE_WORDS:
                by_size.setdefault(len(words) - SHINGLE_WORDS + 1, []).append((item, runs(words, SHINGLE_WORDS)))
            elif len(words):
                self.short.setdefault(int(runs(words, len(words))[0]), []).append((item, len(words)))
        self.shingles = np.unique(np.concatenate([s for group in by_size.values() for _, s in group] or [np.empty(0, np.uint64)]))
        self.sizes: dict[int, tuple[list[int], np.ndarray, np.ndarray, np.ndarray]] = {}
        values = np.arange(256, dtype=np.uint8)
        for size, group in by_size.items():
            prints = np.concatenate([_fingerprints(_votes(s).sum(axis=0, keepdims=True, dtype=np.int32)) for _, s in group])
            # near[block, value] marks the items whose byte differs from the value in few enough bits.
            near = np.bitwise_count(values[None, :, None] ^ prints.T[:, None, :]) <= RADIUS // 8
            places = np.searchsorted(self.shingles, np.stack([s for _, s in group])).astype(np.int32)
            self.sizes[size] = ([item for item, _ in group], places, prints, near)

    def leaks(self, text: str) -> list[tuple[int, int, int, float]]:
        """For each item that the text holds, its most similar window (the first of equals)."""
        words = word_numbers(text.encode().lower())
        if len(words) < SHINGLE_WORDS:
            return sorted((item, 0, n, 1.0) for item, n in self.short.get(int(runs(words, len(words))[0]), [])) if len(words) else []
        shingles = runs(words, SHINGLE_WORDS)
        if len(self.shingles) == 0:
            return []
        # The place of each shingle among those of the items; -1 if no item has it.
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = np.where(self.shingles[at] == shingles, at, -1)
        where = np.flatnonzero(at >= 0)
        if len(where) == 0:
            return []
        where = where[np.argsort(at[where], kind="stable")]
        first = np.searchsorted(at[where], np.arange(len(self.shingles) + 1))
        held = first[1:] > first[:-1]
        found, sums = [], None
        for size, (items, places, prints, near) in self.sizes.items():
            width = min(size, len(shingles))
            enough = math.ceil(MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (size + width) - 1e-9)
            for i in np.flatnonzero(held[places].sum(axis=1) >= enough):
                own, weights = np.unique(places[i], return_counts=True)
                hits = np.sort(np.concatenate([where[first[p]:first[p + 1]] for p in own]))
                starts = _crowded(hits, width, enough, len(shingles) - width)
                if len(starts) == 0:
                    continue
                if sums is None:
                    sums = np.zeros((len(shingles) + 1, 64), np.int32)
                    np.cumsum(_votes(shingles), axis=0, out=sums[1:])
                best = None
                for some in np.split(starts, range(COMPARED, len(starts), COMPARED)):
                    windows = _fingerprints(sums[some + width] - sums[some])
                    some, windows = (x[near[np.arange(8), windows, i].any(axis=1)] for x in (some, windows))
                    for start in some[np.bitwise_count(windows ^ prints[i]).sum(axis=1) <= RADIUS].tolist():
                        theirs, counts = np.unique(at[start:start + width], return_counts=True)
                        _, mine, other = np.intersect1d(own, theirs, assume_unique=True, return_indices=True)
                        shared = int(np.minimum(weights[mine], counts[other]).sum())
                        if best is None or shared > best[0]:
                            best = (shared, start)
                if best and best[0] >= enough:
                    found.append((items[i], best[1], width + SHINGLE_WORDS - 1, best[0] / (size + width - best[0])))
        return sorted(found)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for item, text in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if block and (len(block) >= ITEMS_PER_BLOCK or chars + len(text) > CHARS_PER_BLOCK):
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text)
    yield block


def _leak_columns(benchmark: DataFrame) -> list[Column]:
    """For each block of items, an expression that finds its leaks in the column ``text``."""
    def finder(items: list[tuple[int, str]]) -> Column:
        index = ItemIndex(items)

        @F.pandas_udf(_LEAK)
        def find(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: index.leaks(text or ""))

        return find.asNondeterministic()("text")

    return [finder(block) for block in _blocks(benchmark)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, similarity`` for each item found in a document."""
    parts = [docs.select("doc_id", leaks.alias("leaks")).select("doc_id", F.inline("leaks")) for leaks in _leak_columns(benchmark)]
    return reduce(DataFrame.unionByName, parts)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    for leaks in _leak_columns(benchmark):
        docs = docs.where(F.size(leaks) == 0)
    return docs


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Which documents leak which benchmark items, and where."""
    return benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
