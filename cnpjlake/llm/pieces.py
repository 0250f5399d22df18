"""Texts as the ids of a SentencePiece vocabulary that merges pairs, and back.

A text starts as single characters. An agenda holds every two neighbours that make a piece, best score
first and leftmost among equals; the first one is merged, and the pairs it forms with its new neighbours
join the agenda, until none is left. Characters without a piece become the bytes of their UTF-8 form.
No piece of a usable vocabulary holds a space after another character, so a text is cut before each run
of spaces and every different part is merged once; the short ones of an Arrow batch go through their
agendas side by side, in arrays. The SentencePiece library encodes the parts that an
Arrow batch brings for the first time as well; should it ever disagree, its ids are taken.

Defined results: a null text counts as empty; an empty one has only the begin and end ids; rows that
repeat are encoded each by itself; extra columns pass through.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cnpjlake.executor_code import ship_by_value
from cnpjlake.llm.tables import free_name, read

ship_by_value(__name__)

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Different parts that a task remembers before it forgets the rare ones, and how many characters a short one has.
KNOWN_PARTS, SHORT = 1 << 18, 64
# The longest part in each group of short ones that are merged side by side.
WIDTHS = (8, 12, 16, 24, SHORT)
# Parts that the library encodes at a time; its agenda for longer texts is slower.
CHECKED_PARTS = 200
# The place of a pair that is no piece.
_NEVER = np.int32(1 << 30)
# Slots in which pairs are looked up by a hash.
_SLOTS = 1 << 20
_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")


def model_bytes(path: str | None = None) -> bytes:
    """The vocabulary file's content; by default that of ``MODEL_FILE`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * 0x9E3779B1 >> 20) & (_SLOTS - 1)


class PieceEncoder:
    """Encodes texts with a merge-type vocabulary; ids come as little-endian 32-bit numbers."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.code = {library.id_to_piece(i): i.to_bytes(4, "little") for i in plain}
        places = {score: place for place, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.place = {library.id_to_piece(i): places[library.get_score(i)] for i in plain}
        self.bytes = [i.to_bytes(4, "little") for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.code) or library.normalize("Ä  ﬁ ") != f"{SPACE}Ä{SPACE * 2}ﬁ{SPACE}":
            raise ValueError("the vocabulary must have byte pieces, no piece across words, and leave texts as they are")
        self.known: dict[str, bytes] = {}
        # Every pair of pieces that makes a piece, by number, with its place and the number of what it makes.
        self.number = {piece: i for i, piece in enumerate(self.code)}
        number, width = self.number, len(self.code) + 1
        made = sorted((number[piece[:at]] * width + number[piece[at:]], self.place[piece], i) for piece, i in number.items()
                      for at in range(1, len(piece)) if piece[:at] in number and piece[at:] in number)
        self.pairs, self.pair_place, self.pair_piece = (np.array([m[i] for m in made], t) for i, t in enumerate((np.int64, np.int32, np.int64)))
        slots = _slot(self.pairs)
        self.first, self.shared = np.zeros(_SLOTS, np.int32), np.bincount(slots, minlength=_SLOTS) > 1
        self.first[slots] = np.arange(len(self.pairs))
        self.piece_ids = np.frombuffer(b"".join(self.code.values()) + bytes(4), "<u4")
        self.byte_ids = np.frombuffer(b"".join(self.bytes), "<u4")
        self.of_char = np.full(0x110000, len(self.code), np.int64)
        for piece, i in number.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair and the number of the piece it makes."""
        wanted = left * (len(self.code) + 1) + right
        slot = _slot(wanted)
        at = self.first[slot]
        # Another pair has the slot: this one may stand elsewhere in the list.
        other = np.flatnonzero((self.pairs[at] != wanted) & self.shared[slot])
        at[other] = np.minimum(np.searchsorted(self.pairs, wanted[other]), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_place[at], _NEVER), self.pair_piece[at]

    def merge_short(self, parts: list[str]) -> list[bytes]:
        """The ids of many short parts, those of like length side by side."""
        out: list[bytes] = [b""] * len(parts)
        sizes = np.array([len(part) for part in parts])
        for least, most in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((sizes > least) & (sizes <= most)).tolist()
            for row, ids in zip(rows, self._merge_rows([parts[row] for row in rows], most) if rows else ()):
                out[row] = ids
        return out

    def _merge_rows(self, parts: list[str], width: int) -> list[bytes]:
        """Each part is a row of characters; in each round, every row merges the first pair of its agenda."""
        none, wide = len(self.code), width + 2
        # A row begins and ends with a place that forms no pair.
        chars = np.frombuffer("".join(["\0" + part.ljust(width + 1, "\0") for part in parts]).encode("utf-32-le"), np.uint32)
        inside = (np.arange(wide) > 0) & (np.arange(wide) <= np.array([len(part) for part in parts])[:, None])
        piece = np.where(inside.ravel(), self.of_char[chars], none)
        after, before = np.arange(1, len(piece) + 1), np.arange(-1, len(piece) - 1)
        place, makes = (np.append(x, _NEVER) for x in self._look_up(piece[:-1], piece[1:]))
        rows, agenda = np.arange(len(parts)), place.reshape(-1, wide)
        while len(rows):
            left = rows * wide + agenda[rows].argmin(axis=1)
            going = place[left] < _NEVER
            rows, left = rows[going], left[going]
            right = after[left]
            behind, ahead = after[right], before[left]
            piece[left], piece[right], place[right] = makes[left], -1, _NEVER
            after[left], before[behind] = behind, left
            # The pairs of the merged piece with its new neighbours.
            place[left], makes[left] = self._look_up(piece[left], piece[behind])
            place[ahead], makes[ahead] = self._look_up(piece[ahead], piece[left])
        # A character that is no piece stands for the bytes of its UTF-8 form.
        there = inside.ravel() & (piece >= 0)
        final, chars = piece[there], chars[there]
        spelled = final == none
        sizes = np.where(spelled, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
        ids = np.repeat(self.piece_ids[final], sizes)
        letters = chars[spelled].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, sizes)] = self.byte_ids[np.frombuffer(letters, np.uint8)]
        reached = np.append(0, np.cumsum(sizes))[np.cumsum(there.reshape(-1, wide).sum(axis=1))]
        edges, ids = [0, *(4 * reached).tolist()], ids.tobytes()
        return [ids[start:end] for start, end in zip(edges, edges[1:])]

    def merge(self, part: str) -> bytes:
        """The ids of one part, from the agenda of its pairs."""
        place, pieces, n = self.place, list(part), len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(place[pair], left) for left in range(n - 1) if (pair := part[left:left + 2]) in place]
        heapq.heapify(agenda)
        while agenda:
            found, left = heapq.heappop(agenda)
            right = after[left]
            # A pair that has gone: one of its pieces was merged with another neighbour.
            if not pieces[left] or right == n or place.get(pieces[left] + pieces[right]) != found:
                continue
            pieces[left] += pieces[right]
            pieces[right] = ""
            after[left] = behind = after[right]
            if behind < n:
                before[behind] = left
                if (new := place.get(pieces[left] + pieces[behind])) is not None:
                    heapq.heappush(agenda, (new, left))
            ahead = before[left]
            if ahead >= 0 and (new := place.get(pieces[ahead] + pieces[left])) is not None:
                heapq.heappush(agenda, (new, ahead))
        code = self.code
        return b"".join([code[p] if p in code else b"".join([self.bytes[b] for b in p.encode()]) for p in pieces if p])

    def learn(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of parts not met before, checked against the library."""
        short, long = [p for p in parts if len(p) <= SHORT], [p for p in parts if len(p) > SHORT]
        parts, merged = short + long, (self.merge_short(short) if short else []) + list(map(self.merge, long))
        for at in range(0, len(parts), CHECKED_PARTS):
            group = parts[at:at + CHECKED_PARTS]
            # Parts that are all spaces would grow together with the next one.
            apart = not any(part[-1] == SPACE for part in group)
            if not apart or np.array(self.library.encode("".join(group)[1:]), "<u4").tobytes() != b"".join(merged[at:at + CHECKED_PARTS]):
                merged[at:at + CHECKED_PARTS] = map(self._by_library, group)
        return dict(zip(parts, merged))

    def _by_library(self, part: str) -> bytes:
        # A letter ahead, which has ids of its own, keeps the library from adding a space.
        return np.array(self.library.encode("a" + part)[len(self.library.encode("a")):], "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without begin and end."""
        cut = [_PARTS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known, parts = self.known, set(chain.from_iterable(cut))
        if len(known) > KNOWN_PARTS:
            # What these texts share with earlier ones is likely to come again.
            self.known = known = {part: known[part] for part in parts if part in known}
        known.update(self.learn(list(parts.difference(known))))
        ids = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        for part in [part for part in parts if len(part) > SHORT]:
            del known[part]
        return ids

    def framed(self, ids: bytes) -> bytes:
        """The ids between those of begin and end."""
        return self.library.bos_id().to_bytes(4, "little") + ids + self.library.eos_id().to_bytes(4, "little")


def _slices(texts: pd.Series, size: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in groups of about ``size`` characters, so that memory does not grow with the batch."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= size:
            yield group
            group, held = [], 0
    yield group


def coded(text: Column, model: bytes) -> Column:
    """``ids`` and ``decoded`` of a text in one struct.

    ``ids`` are those with begin and end, as little-endian 32-bit numbers in one binary value; ``decoded``
    is the text that the library makes of them. One Python worker does both, with one vocabulary in memory.
    """
    @F.pandas_udf("ids binary, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for texts in batches:
            ids = [encoder.framed(ids) for group in _slices(texts) for ids in encoder.encode(group)]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.library.decode(memoryview(v).cast("I").tolist()) for v in ids]}, dtype=object)

    return run.asNondeterministic()(text)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """All rows with ``ids``, those of their text, and ``decoded``, the text made of the ids again.

    Columns of ``docs`` that have one of these names get an underscore.
    """
    for name in ("ids", "decoded"):
        if name in (c.lower() for c in docs.columns):
            docs = docs.withColumnRenamed(name, free_name(docs, name))
    both = free_name(docs, "coded")
    return (docs.withColumn(both, coded(F.col("text"), model))
            .withColumns({"ids": F.col(both)["ids"], "decoded": F.col(both)["decoded"]}).drop(both))


def piece_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document the number of its ids, and digests of them and of the text decoded from them."""
    docs = encode_documents(read(spark, root, "documents").select("doc_id", "text"), model_bytes())
    return docs.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
