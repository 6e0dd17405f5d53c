"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from quarry.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("symbols", [2, 5])
def test_variant_groups_match_all_pairs(spark, symbols):
    rng = random.Random(symbols)
    count = {"": 3, "a": 40, "é": 4, "b": 4, "aa": 500, "zzzz": 7}
    for _ in range(250):
        count["".join(rng.choices("abcé", k=rng.randrange(4, 8)))] = rng.choice([2, 3, 30, 400, 5000])
    near = {w: [v for v in count if one_edit(v, w)] for w in count}
    form = {}
    for w in count:
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best is not None and count[best] >= 10 * count[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    # The first word's count comes in two rows; rows with a null are left out.
    rows = [(w, n, w, 0) for w, n in count.items() if w] + [("", 1, "", 0), ("", 2, "", 0), (None, 9, "", 0), ("null", None, "", 0)]
    found = spelling.variant_groups(spark.createDataFrame(rows, "word string, n long, form string, near_n int"), symbols=symbols).collect()
    assert len(found) == len(count)
    assert {tuple(r) for r in found} == {
        (w, form[w], root(w), count[w], len(near[w]), form[w] is not None and count[form[w]] or None) for w in count}


def test_words_and_counts(spark):
    docs = spark.createDataFrame([(1, "Straße ÉTÉ été, x-ray\nStraße"), (2, None), (3, ""), (4, "straße")], "doc_id long, text string")
    words = docs.select(spelling.F.explode(spelling.letter_runs("text", 3)).alias("word"))
    # Only A to Z become lower case.
    assert {tuple(r) for r in spelling.word_counts(words, 3, 1).collect()} == {("straße", 3), ("ÉtÉ", 1), ("été", 1), ("ray", 1)}
    assert [tuple(r) for r in spelling.word_counts(words, 4, 2).collect()] == [("straße", 3)]


def test_no_words_and_a_ratio_without_order(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.variant_groups(none).count() == 0
    with pytest.raises(ValueError):
        spelling.variant_groups(none, ratio=1)
