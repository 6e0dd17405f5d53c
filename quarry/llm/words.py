"""Word and shingle hashes of whole Arrow text columns, without a loop per word.

Texts are read as UTF-8 bytes.  A word is a maximal run of the bytes that a
``keep`` table marks, so every multi-byte letter counts as a word character
when all bytes from 0x80 up are kept.  Upper-case A-Z are read as lower case.
Equal words get equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about this many bytes; a longer text is one piece.
PIECE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words end only at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


class Words(NamedTuple):
    """Words of several texts in order: text number, byte range in that text, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Shingles(NamedTuple):
    """Runs of consecutive words: text number, hash, number of the first word."""

    row: np.ndarray
    hash: np.ndarray
    word: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column, and where each text begins (one more entry for the end).

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into slices of about ``size`` bytes, with each slice's first row."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base up to ``n``, and their inverses modulo 2^64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        for k, base in enumerate((_STEP, inverse)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def hash_words(texts: pa.Array, keep: np.ndarray = NOT_SPACE) -> Words:
    """All words of a text column."""
    data, at = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    data = LOWER[data]
    inside = keep[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    value = mix((sums[end] - sums[start]) * inverses[start])
    row = np.searchsorted(at, start, "right") - 1
    return Words(row, start - at[row], end - at[row], value)


def shingles(words: Words, width: int) -> Shingles:
    """Runs of ``width`` words; a text with fewer words is one run of them all."""
    n = len(words.hash)
    if not n:
        return Shingles(words.row, words.hash, words.start)
    first = np.flatnonzero(np.diff(words.row, prepend=-1))
    count = np.diff(np.append(first, n))
    size = np.minimum(count, width)
    runs = count - size + 1
    word = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
    length = np.repeat(size, runs)
    value = length.astype(np.uint64) * _ODD
    factors = np.multiply.accumulate(np.full(width, _STEP))
    for j, factor in enumerate(factors):
        part = words.hash[np.minimum(word + j, n - 1)] * factor
        value += part if count.min() >= width else np.where(j < length, part, np.uint64(0))
    return Shingles(words.row[word], mix(value), word)
