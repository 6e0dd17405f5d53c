"""Byte-level BPE against plain merging and a tokenizer library."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import bpe

TEXTS = [None, "", " ", "a", "Hello  world,\n\n it's 12,345 o'clock\t", "naïve café — 東京 🙂🙂", "<|endoftext|>", "ab" * 900 + " " + "x" * 700,
         "\u0000​﻿", " \n \n", "'S 's're", "Hello  world,\n\n it's 12,345 o'clock\t", "ﬁn½²"]


def plain_merges(piece: bytes, rank: dict[bytes, int]) -> list[int]:
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while True:
        found = [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
        if not found:
            return [rank[p] for p in parts]
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


@pytest.fixture(scope="module")
def small():
    """A made-up vocabulary with many ways to merge the letters a, b and c."""
    rng = random.Random(3)
    tokens = [bytes([b]) for b in range(256)]
    while len(tokens) < 330:
        new = rng.choice(tokens[97:100] + tokens[256:]) + rng.choice(tokens[97:100] + tokens[256:])
        if new not in tokens:
            tokens.append(new)
    return b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens))


def test_pieces_merge_as_one_by_one(small):
    vocab = bpe.Vocabulary(small)
    rng = random.Random(5)
    parts = [bytes(rng.choices(b"abcd", weights=[5, 5, 5, 1], k=rng.choice([1, 2, 3, 8, 9, 40, 300, 513, 900]))) for _ in range(150)]
    ids, count = bpe.encode_pieces(parts, vocab)
    wanted = [[vocab.rank[p]] if p in vocab.rank else plain_merges(p, vocab.rank) for p in parts]
    assert count.tolist() == [len(w) for w in wanted]
    assert ids.tolist() == [i for w in wanted for i in w]


def test_no_pieces(small):
    ids, count = bpe.encode_pieces([], bpe.Vocabulary(small))
    assert len(ids) == len(count) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_texts_get_the_ids_of_a_library_and_come_back(spark, name):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, None)], "doc_id long, text string")
    rows = docs.select("text", bpe.token_ids("text", path).alias("ids")).select("*", bpe.token_bytes("ids", path).alias("back")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()
    assert docs.limit(0).select(bpe.token_ids("text", path)).count() == 0


def test_decoding_joins_bytes_of_split_characters(small):
    vocab = bpe.Vocabulary(small)
    back = bpe.decode_ids(pa.array([list("é🙂".encode()), None, []], pa.list_(pa.int32())), vocab)
    assert back.to_pylist() == ["é🙂".encode(), b"", b""]


def test_pair_table_finds_only_its_pairs():
    rng = np.random.default_rng(2)
    left, right = np.divmod(rng.choice(10_000, 3000, replace=False), 100)
    table = bpe.PairTable(left, right, np.arange(3000))
    known = dict(zip(zip(left.tolist(), right.tolist()), range(3000)))
    a, b = np.divmod(np.arange(10_000), 100)
    assert table.ranks(a, b).tolist() == [known.get(p, int(bpe._NO_PAIR)) for p in zip(a.tolist(), b.tolist())]
