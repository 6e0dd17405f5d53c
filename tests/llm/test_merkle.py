"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i:i + 16]) for i in range(0, len(last), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for level in levels[:-1]:
        first = at // 16 * 16
        found.append(("".join(level[first:at]), "".join(level[at + 1:first + 16])))
        at //= 16
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 17, "b": 1, "é": 16, "": 2}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(i, s, f"t{i % 7}") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").select(
        "*", merkle.leaf_digest(["doc_id", "text"]).alias("leaf"), F.lit("x").alias("tree"))
    # Blocks of one level, so that a tree takes several rounds.
    found = merkle.manifest(table, "source", ["doc_id"], levels=1).select(
        "row.doc_id", "row.tree", "subroot", "root", "proof", merkle.fold("row.leaf", "proof").alias("folded")).collect()
    leaves = defaultdict(list)
    for i, source, text in rows:
        leaves[source].append((i, digest(f"{len(str(i))}:{i}{len(text)}:{text}")))
    names = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels_of([d for _, d in leaves[s]]) for s in names]
    top = levels_of([t[-1][0] for t in trees])
    wanted = {i: (trees[k][-1][0], siblings(trees[k], at) + siblings(top, k))
              for k, s in enumerate(names) for at, (i, _) in enumerate(leaves[s])}
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, [tuple(p) for p in r.proof]) == wanted[r.doc_id]
        assert r.root == r.folded == top[-1][0] and r.tree == "x"


def test_a_changed_row_fails_and_nulls_differ_from_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "-"), (3, "-"), (None, "x")], "doc_id long, text string")
    leaves = rows.select("*", F.lit("a").alias("source"), merkle.leaf_digest(["doc_id", "text"]).alias("leaf"))
    found = merkle.manifest(leaves, "source", ["doc_id"]).select("row.*", "root", "proof")
    assert found.select("leaf").distinct().count() == 4
    assert found.where(merkle.fold("leaf", "proof") == F.col("root")).count() == 5
    assert found.where(merkle.fold(merkle.leaf_digest(["doc_id", F.lit("other")]), "proof") == F.col("root")).count() == 0


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.manifest(rows, "source", ["doc_id"]).count() == 0


def test_van_emde_boas_addresses():
    for levels in (1, 2, 3, 4):
        place = merkle.addresses(levels)
        assert sorted(np.concatenate(place).tolist()) == list(range(sum(16 ** k for k in range(levels))))
    root, middle, low, leaves = merkle.addresses(4)
    # Two levels above, then each subtree below: its root and its 16 leaves in a row.
    assert root.tolist() == [0] and middle.tolist() == list(range(1, 17))
    assert low[:3].tolist() == [17, 34, 51] and leaves[:17].tolist() == [*range(18, 34), 35]
