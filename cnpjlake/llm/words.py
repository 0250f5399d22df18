"""Words and word shingles as 64-bit numbers, shared by the text operators.

A word is a run of characters other than space and ASCII control white space, which is how
``bytes.split`` cuts UTF-8 text. The numbers depend on nothing but the bytes, so every task computes
the same ones.
"""

from __future__ import annotations

import sys

import numpy as np

from cnpjlake.executor_code import ship_by_value

SHINGLE_WORDS = 5
# Odd multiplier of the rolling combination of word numbers.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_NUMBERS = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)

ship_by_value(__name__)


_grown: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step and of its inverse, kept for the next text."""
    if len(_grown.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", int(_STEP)), ("down", pow(int(_STEP), -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _grown[name] = np.cumprod(factors, dtype=np.uint64)
    return _grown["up"], _grown["down"]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words start and end."""
    inside = np.zeros(len(text) + 2, np.bool_)
    inside[1:-1] = _IN_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_numbers(text: bytes) -> np.ndarray:
    """One 64-bit number for each word, equal for equal words wherever they stand.

    A polynomial over random numbers of the bytes, taken from running sums, so a text costs a
    few passes over its bytes and no Python object per word.
    """
    starts, ends = word_spans(text)
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    up, down = _powers(len(text))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE_NUMBERS[np.frombuffer(text, np.uint8)] * up[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` consecutive words, by start."""
    if len(numbers) < length:
        return np.empty(0, np.uint64)
    # Doubling: a run is put together from runs of powers of two, so long runs stay cheap.
    out, done, power, size = None, 0, numbers, 1
    n = len(numbers) - length + 1
    factor = int(_STEP)
    rest = length
    while rest:
        if rest & 1:
            part = power[done:done + n]
            out = part.copy() if out is None else out * np.uint64(factor) + part
            done += size
        rest >>= 1
        if rest:
            power = power[:-size] * np.uint64(factor) + power[size:]
            factor = factor * factor % (1 << 64)
            size *= 2
    return mix(out + np.uint64(length))


def shingle_set(numbers: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles, sorted; a shorter text is one shingle; no words, none."""
    if len(numbers) == 0:
        return np.empty(0, np.uint64)
    return np.unique(runs(numbers, min(length, len(numbers))))
