"""How the tokens of two vocabularies lie over each other, and how often each pair does so in the corpus.

A byte-level vocabulary (A) and a piece vocabulary (B) both cut a text, with a space before it, into runs
of bytes. Two tokens are linked where their runs overlap. Byte offsets at which both have an end cut the
text into groups.

Links are counted in an inverted index. Documents are numbered in blocks; a pair of tokens has one bitmap
of the documents that link it, and one more for every binary digit of how much oftener than once they do.
A bitmap is put together by OR in words of 16 documents, and empty words are left out. Its set bits give
the pair's documents and links in the block, which are summed over all blocks. Each block then gets the
sums of its pairs back, and its bitmaps tell which documents they are for. The size of a block is bounded,
and a pair has one row for each block at most.

Defined results: texts that are null or empty have no tokens, and neither has a text that contains the
sign by which B writes a space, as its tokens do not spell it out; rows that repeat count each by itself;
extra columns play no part.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.pieces import SPACE, PieceEncoder, model_bytes
from cnpjlake.llm.tables import read
from cnpjlake.workspace import materialize

ship_by_value(__name__)

BYTE_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters tokenized at a time, and links after which a block ends. Bitmap words have room for 2^13 documents.
SLICE, BLOCK_LINKS, DOC_BITS = 1 << 20, 1 << 22, 13
# A pair of ids is one number: that of A, then 20 bits for that of B.
B_BITS = 20
REPORT = ("n_a", "n_b", "n_groups", "n_links")


def byte_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """The bytes and id of each token in a byte-level vocabulary file, without special tokens.

    By default the file is ``BYTE_FILE`` in the folder ``TOKENIZER_DIR``. Its merges must come in the order of their ids.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE), encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Bytes are written as characters: printable ones as themselves, the others in turn from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [*byte_of, *("".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"])]
    ids = [model["vocab"][token] for token in tokens]
    if ids[256:] != sorted(ids[256:]) or max(ids[:256]) > min(ids[256:]):
        raise ValueError("the merges must come in the order of their ids")
    return {bytes(byte_of[c] for c in token): i for token, i in zip(tokens, ids)}


class Aligner:
    """Tokenizes texts with both vocabularies and lines the tokens up."""

    def __init__(self, byte_tokens: dict[bytes, int], model: bytes) -> None:
        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=byte_tokens, special_tokens={})
        self.b = PieceEncoder(model)
        library, sizes_a = self.b.library, np.zeros(max(byte_tokens.values()) + 1, np.int64)
        sizes_a[list(byte_tokens.values())] = list(map(len, byte_tokens))
        pieces = map(library.id_to_piece, range(library.get_piece_size()))
        sizes_b = np.array([1 if library.is_byte(i) else len(piece.replace(SPACE, " ").encode()) for i, piece in enumerate(pieces)])
        self.sizes = [sizes_a, sizes_b]
        # Each id in decimal digits after zero bytes, with room for the sign behind it.
        self.written = [np.array([list(str(i).encode().rjust(7, b"\0") + b"\0") for i in range(len(s))], np.uint8) for s in self.sizes]

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray]:
        """The numbers in ``REPORT`` and the digest of the groups of each text; the text and the pair of each link."""
        texts = [text if text and SPACE not in text else None for text in texts]
        a = [self.a.encode_to_numpy(" " + text if text else "") for text in texts]
        b = [np.frombuffer(ids, "<u4") for ids in self.b.encode(texts)]
        ids = [np.concatenate(side).astype(np.int64) for side in (a, b)]
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        # All texts are lined up in one go, as each of them ends where both sides end a token.
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        owner = np.repeat(np.arange(len(texts)), n_a)
        shared = np.isin(ends[0], ends[1], assume_unique=True)
        # Between an end of any side and the next one lies one link.
        both = np.sort(np.concatenate(ends), kind="stable")
        cuts = both[np.diff(both, prepend=-1) > 0]
        at_a, at_b = (np.searchsorted(side, cuts) for side in ends)
        report = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner[shared], minlength=len(texts)),
                  "n_links": np.bincount(owner[at_a], minlength=len(texts))}
        return report, self._digests(ids, ends, ends[0][shared], n_a + n_b), owner[at_a], ids[0][at_a] << B_BITS | ids[1][at_b]

    def _digests(self, ids: list[np.ndarray], ends: list[np.ndarray], group_ends: np.ndarray, n_tokens: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; empty without tokens."""
        written, order = [], []
        for side, sign in enumerate(b"|;"):
            group = np.searchsorted(group_ends, ends[side])
            written.append(self.written[side][ids[side]])
            written[side][:, -1] = np.where(ends[side] == group_ends[group], sign, ord(","))
            order.append(2 * group + side)
        signs = np.concatenate(written)[np.argsort(np.concatenate(order), kind="stable")]
        shown = signs != 0
        edges = np.append(0, np.cumsum(shown.sum(axis=1)))[np.append(0, np.cumsum(n_tokens))].tolist()
        text = signs[shown].tobytes()
        return [hashlib.sha256(text[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(edges, edges[1:])]


def bitmaps(doc: np.ndarray, pair: np.ndarray) -> dict[str, np.ndarray]:
    """The inverted index of a block of documents, given the document and the pair of each link.

    ``pair`` has each pair once, with ``n_docs``, ``n_links`` and ``n_words``, its number of ``words``. A word has
    7 bits for its digit, 9 for its place and 16 for documents. Digit 0 is for the documents that have the link;
    digit k for those where 2^(k-1) is part of how much oftener than once they have it.
    """
    keys, times = np.unique(pair << DOC_BITS | doc, return_counts=True)
    pairs, of = np.unique(keys >> DOC_BITS, return_inverse=True)
    doc, more = keys & ((1 << DOC_BITS) - 1), times - 1
    places, bits = [], []
    for digit in range(int(more.max(initial=0)).bit_length() + 1):
        has = more >> (digit - 1) & 1 == 1 if digit else np.ones(len(doc), np.bool_)
        place = of[has] << 16 | digit << 9 | doc[has] >> 4
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        places.append(place[starts])
        bits.append(np.bitwise_or.reduceat(1 << (doc[has] & 15), starts) if len(starts) else starts)
    place, bits = np.concatenate(places), np.concatenate(bits)
    order = np.argsort(place)
    place, bits = place[order], bits[order]
    digit, set_bits = place >> 9 & 127, np.bitwise_count(bits).astype(np.int64)
    n_docs, n_links = np.zeros((2, len(pairs)), np.int64)
    np.add.at(n_docs, place >> 16, np.where(digit == 0, set_bits, 0))
    np.add.at(n_links, place >> 16, set_bits << np.maximum(digit - 1, 0))
    return {"pair": pairs, "n_docs": n_docs, "n_links": n_links, "n_words": np.bincount(place >> 16, minlength=len(pairs)),
            "words": ((place & 0xFFFF) << 16 | bits).astype(np.uint32)}


def spread(values: np.ndarray, words: np.ndarray, n_docs: int) -> np.ndarray:
    """For each document the sum over its links of the ``values`` of their words' pairs."""
    sums = np.zeros(n_docs, np.int64)
    values = values << np.maximum((words >> 25).astype(np.int64) - 1, 0)
    first = (words >> 16 & 511).astype(np.int64) << 4
    for bit in range(16):
        has = words >> bit & 1 == 1
        np.add.at(sums, first[has] + bit, values[has])
    return sums


def _one_row(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def index_blocks(docs: DataFrame, byte_tokens: dict[bytes, int], model: bytes) -> DataFrame:
    """One row a block: its documents with their numbers, its pairs with documents and links, and their bitmaps."""
    doc = T.StructType([docs.schema["doc_id"], *[T.StructField(name, T.LongType()) for name in REPORT], T.StructField("groups_sha256", T.StringType())])
    pair = T.StructType([T.StructField(name, T.LongType()) for name in ("pair", "n_docs", "n_links", "n_words")])
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(doc)), T.StructField("pairs", T.ArrayType(pair)),
                           T.StructField("words", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held, n = Aligner(byte_tokens, model), TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            ids, reports, digests, of, links = zip(*held)
            firsts = np.cumsum([0, *map(len, ids)])
            index = bitmaps(np.concatenate([o + first for o, first in zip(of, firsts)]), np.concatenate(links))
            known = [pa.concat_arrays(ids), *[pa.array(np.concatenate([r[name] for r in reports])) for name in REPORT],
                     pa.array([d for part in digests for d in part], pa.string())]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), _one_row(pa.StructArray.from_arrays(known, doc.names)),
                 _one_row(pa.StructArray.from_arrays([pa.array(index[name]) for name in pair.names], pair.names)),
                 pa.array([index["words"].tobytes()], pa.binary())], schema.names)

        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            # Slices end by characters, and before they have more documents than half a block.
            part = np.cumsum(lengths) // SLICE + (np.arange(len(lengths)) >> (DOC_BITS - 1) << 32)
            edges = np.flatnonzero(np.diff(part)) + 1
            for start, end in zip([0, *edges], [*edges, len(lengths)]):
                if held and (n > BLOCK_LINKS or sum(len(h[0]) for h in held) + end - start > 1 << DOC_BITS):
                    yield row()
                    block, held, n = block + 1, [], 0
                held.append((batch["doc_id"][start:end], *aligner.align(batch["text"][start:end].to_pylist())))
                n += len(held[-1][-1])
        if held:
            yield row()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair, a_id, b_id, n_docs, n_links, is_best`` for each pair of tokens that are linked anywhere.

    ``is_best`` is true where no other pair with this B token has more links.
    """
    counts = index.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    counts = materialize(counts.select("pair", F.shiftright("pair", B_BITS).alias("a_id"), F.col("pair").bitwiseAND((1 << B_BITS) - 1).alias("b_id"),
                                       "n_docs", "n_links"), "alignment")
    # One row for each token of B: no more than its vocabulary has.
    best = F.broadcast(counts.groupBy("b_id").agg(F.max("n_links").alias("most")))
    return counts.join(best, "b_id").select(*counts.columns, (F.col("n_links") == F.col("most")).alias("is_best"))


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """All documents of the index with ``n_best``, their links that are best, and ``count_sum``, the sum of their links' counts."""
    doc = index.schema["docs"].dataType.elementType
    schema = T.StructType([*doc.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                docs, back = batch["docs"][i].values, batch["back"][i].values
                order = np.argsort(back.field("pair").to_numpy())
                n_words, n_links, is_best = (back.field(name).to_numpy(zero_copy_only=False)[order] for name in ("n_words", "n_links", "is_best"))
                words = np.frombuffer(batch["words"][i].as_buffer(), np.uint32)
                sums = [spread(np.repeat(values.astype(np.int64), n_words), words, len(docs)) for values in (is_best, n_links)]
                yield pa.RecordBatch.from_arrays([*docs.flatten(), *map(pa.array, sums)], schema.names)

    asked = index.select("block", F.inline("pairs")).select("block", "pair", "n_words")
    back = (asked.join(counts.select("pair", "n_links", "is_best"), "pair")
            .groupBy("block").agg(F.collect_list(F.struct("pair", "n_words", "n_links", "is_best")).alias("back")))
    return index.select("block", "docs", "words").join(back, "block", "left").withColumn("back", F.coalesce("back", F.array())).mapInArrow(run, schema)


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document its tokens, groups and links, and how common its links are in the corpus."""
    index = materialize(index_blocks(read(spark, root, "documents"), byte_vocabulary(), model_bytes()), "alignment")
    return document_scores(index, pair_counts(index)).select("doc_id", *REPORT, "n_best", "count_sum", "groups_sha256")
