"""Byte-level BPE: texts to token ids and back, many pieces of text at a time.

A vocabulary file lists tokens with their ranks, and a rank is also the token's
id.  A text is split into pieces by a pattern.  A piece that is a token is its
own id.  Any other piece begins as single bytes, and its leftmost pair of
lowest rank is merged until no pair is a token.

Each distinct piece of a batch is one row of a padded matrix of token ids; rows
of like length share a matrix.  A round looks up the ranks of new pairs in a
hash table, merges one pair in every row and closes the gaps.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, pieces
from quarry.sources.tables import read_table

#: Splits a text into contractions, words, numbers, other signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Widest matrix row.  A round costs its row's width, so longer pieces keep their pairs in a heap.
MATRIX_WIDTH = 512
#: Most token ids that a matrix holds, or that are decoded at once (a longer text is decoded whole).
MOST_IDS = 1 << 20

_NO_PAIR = np.int64(1) << 40


class PairTable:
    """Ranks of token pairs in a hash table with open addressing, for arrays of pairs."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        size = 1 << int(4 * len(rank) + 1).bit_length()
        self._mask = np.int64(size - 1)
        self._keys = np.full(size, -1, np.int64)
        self._ranks = np.full(size, _NO_PAIR, np.int64)
        keys = (left << 32) | right
        at = self._slots(keys)
        while len(keys):
            free = self._keys[at] < 0
            self._keys[at[free]] = keys[free]
            placed = self._keys[at] == keys
            self._ranks[at[placed]] = rank[placed]
            keys, rank, at = keys[~placed], rank[~placed], (at[~placed] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys.astype(np.uint64)).astype(np.int64) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; pairs that are no token, or hold padding (-1), get a rank above all others."""
        found = np.full(left.shape, _NO_PAIR, np.int64)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.flat[open_] << 32) | right.flat[open_]
        at = self._slots(keys)
        while len(open_):
            held = self._keys[at]
            hit = held == keys
            found.flat[open_[hit]] = self._ranks[at[hit]]
            more = ~hit & (held >= 0)
            open_, keys, at = open_[more], keys[more], (at[more] + 1) & self._mask
        return found


class Vocabulary:
    """Tokens and ranks from the lines of a vocabulary file: the token in base64, a space, its rank."""

    def __init__(self, lines: bytes):
        parts = [line.split() for line in lines.splitlines() if line.strip()]
        self.rank = {base64.b64decode(token): int(rank) for token, rank in parts}
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        found = [(self.rank[a], self.rank[b], rank) for token, rank in self.rank.items() for cut in range(1, len(token))
                 if (a := token[:cut]) in self.rank and (b := token[cut:]) in self.rank]
        self.pairs = PairTable(*np.array(found, np.int64).reshape(-1, 3).T)
        self.tokens = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            self.tokens[rank] = token
        self.token_end = np.cumsum([len(t) for t in self.tokens])
        self.token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)


@lru_cache(maxsize=4)
def vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge every row of ``ids`` (padded with -1) to its end, the leftmost pair of lowest rank first."""
    out = np.full_like(ids, -1)
    row = np.arange(len(ids))
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    while len(row):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
        lowest = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), _NO_PAIR)
        done = lowest == _NO_PAIR
        out[row[done], :ids.shape[1]] = ids[done]
        row, ids, ranks, at, lowest = row[~done], ids[~done], ranks[~done], at[~done], lowest[~done]
        if not len(row):
            break
        # Each row loses one token, so the next matrix is one column narrower.
        every = np.arange(len(row))
        column = np.arange(ids.shape[1] - 1)
        ids[every, at] = lowest
        ids = np.take_along_axis(ids, column + (column > at[:, None]), axis=1)
        column = column[:-1]
        ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), axis=1)
        left = at > 0
        ranks[every[left], at[left] - 1] = pairs.ranks(ids[every[left], at[left] - 1], ids[every[left], at[left]])
        right = at < ids.shape[1] - 1
        ranks[every[right], at[right]] = pairs.ranks(ids[every[right], at[right]], ids[every[right], at[right] + 1])
    return out


def merge_long(piece: bytes, rank: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, with its pairs in a heap."""
    end = list(range(1, len(piece) + 1)) + [0]
    before = list(range(-1, len(piece)))
    heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := rank.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, a, stop = heapq.heappop(heap)
        b = end[a]
        if not b or b == len(piece) or end[b] != stop:
            continue  # One of its tokens has been merged since.
        end[a], end[b] = stop, 0
        before[stop] = a
        for i, j in ((before[a], a), (a, stop)):
            if i >= 0 and j < len(piece) and (r := rank.get(piece[i:end[j]])) is not None:
                heapq.heappush(heap, (r, i, end[j]))
    out, a = [], 0
    while a < len(piece):
        out.append(rank[piece[a:end[a]]])
        a = end[a]
    return out


def _ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after another."""
    if not len(count):
        return np.empty(0, np.int64)
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def encode_pieces(parts: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has."""
    whole = np.array([vocab.rank.get(p, -1) for p in parts], np.int64)
    length = np.array([len(p) for p in parts], np.int64)
    count = np.ones(len(parts), np.int64)
    found = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
    width = 2
    while width // 2 < MATRIX_WIDTH:
        bucket = np.flatnonzero((whole < 0) & (length <= width) & (length > width // 2))
        for first in range(0, len(bucket), MOST_IDS // width):
            at = bucket[first:first + MOST_IDS // width]
            data = np.frombuffer(b"".join([parts[i] for i in at]), np.uint8)
            inside = np.arange(width) < length[at, None]
            ids = np.full((len(at), width), -1, np.int64)
            ids[inside] = vocab.byte[data]
            ids = merge_rows(ids, vocab.pairs)
            count[at] = (ids >= 0).sum(axis=1)
            found.append((at, ids[ids >= 0]))
        width *= 2
    for i in np.flatnonzero((whole < 0) & (length > width // 2)):
        ids = np.array(merge_long(parts[i], vocab.rank), np.int64)
        count[i] = len(ids)
        found.append((np.array([i]), ids))
    out = np.empty(count.sum(), np.int32)
    start = np.cumsum(count) - count
    for at, ids in found:
        out[_ragged(start[at], count[at])] = ids
    return out, count


def encode_texts(texts: pa.Array, vocab: Vocabulary, split: str = SPLIT) -> pa.Array:
    """Token ids of each text as a list; a null is an empty text."""
    import regex

    find = regex.compile(split).findall
    found, bounds = [], []
    for _, some in pieces(texts):
        split_up: list[str] = []
        ends = [0]
        for text in some.to_pylist():
            split_up += find(text) if text else []
            ends.append(len(split_up))
        found.append(pa.array(split_up, pa.string()).dictionary_encode())
        bounds.append(ends)
    if not found:
        return pa.array([], pa.list_(pa.int32()))
    # One dictionary for the whole column, so a piece of text that recurs is merged once.
    found = pa.chunked_array(found).unify_dictionaries().chunks
    ids, count = encode_pieces(found[0].dictionary.cast(pa.binary()).to_pylist(), vocab)
    first, lists = np.cumsum(count) - count, []
    for part, ends in zip(found, bounds):
        part = part.indices.to_numpy()
        ends = np.append(0, np.cumsum(count[part]))[ends]
        taken = ids[_ragged(first[part], count[part])]
        lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(taken, pa.int32())))
    return pa.concat_arrays(lists)


def decode_ids(lists: pa.Array, vocab: Vocabulary) -> pa.Array:
    """The bytes that lists of token ids stand for; a null list gives no bytes."""
    at = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)))
    texts, first = [pa.array([], pa.large_binary())], 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(at, at[first] + MOST_IDS, "right")) - 1)
        ids = lists.slice(first, last - first).flatten().to_numpy(zero_copy_only=False)
        end = vocab.token_end[ids]
        length = end - np.where(ids > 0, vocab.token_end[ids - 1], 0)
        data = vocab.token_bytes[_ragged(end - length, length)]
        ends = np.append(0, np.cumsum(length))[at[first:last + 1] - at[first]]
        texts.append(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]))
        first = last
    return pa.concat_arrays(texts)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column | str, path: str, split: str = SPLIT) -> Column:
    """Token ids of a text column, as ``array<int>``; null and empty texts have none.

    ``path`` names a vocabulary file on the driver, whose bytes travel with the
    tasks.  Texts are encoded whole and as they are: strings of special tokens
    are ordinary text.
    """
    lines = _read(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, vocabulary(lines), split)

    # Spark copies a deterministic call into every expression over its column, and would encode again for each.
    return encode.asNondeterministic()(text)


def token_bytes(ids: Column | str, path: str) -> Column:
    """The UTF-8 bytes that a column of token ids stands for; null gives no bytes."""
    lines = _read(path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, vocabulary(lines)).cast(pa.binary())

    return decode(ids)


def document_token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tokens of every whole document: how many, a digest of the ids, and one of the bytes they decode to.

    ``path`` names the vocabulary file; by default it lies in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = read_table(spark, folder, "documents").select("doc_id", token_ids("text", path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(token_bytes("ids", path), 256).alias("decoded_sha256"))
