"""Merkle manifest of a dataset: a digest for every row, one for each group of rows, and one for them all.

The rows of a group are the leaves of a tree in which up to 16 consecutive
nodes share a parent, and the groups' roots are the leaves of one more such
tree.  A row's proof holds the siblings of every node on its way to the root,
so anyone who has the root can verify the row without the others.

A tree is built in blocks: aligned subtrees of up to 4,096 leaves, each made by
one task.  The roots of all blocks are the leaves of the next round, until a
tree has one node left.  The nodes of a block lie in van Emde Boas order: the
upper half of its levels comes first, then each subtree below, every part
stored likewise.  A node's address follows from its level and number, and
siblings on their way up lie close together whatever the size of a page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

FANOUT = 16
#: Levels of parents that a block builds above its leaves.
BLOCK_LEVELS = 3

_DIGEST = np.dtype("S64")
_PROOF = "array<struct<before string, after string>>"


def leaf_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of a row: each value as ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    def part(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over the siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full tree are stored: for each level from the root, the address of every node."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    below = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT * len(upper[-1]))
    return upper + [(below[:, None] + level).ravel() for level in lower]


def _height(leaves: int) -> int:
    """Levels of parents above so many leaves."""
    return next(h for h in range(64) if leaves <= FANOUT ** h)


def build_block(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes of a block in van Emde Boas order; places of missing nodes stay empty."""
    place = addresses(height + 1)
    nodes = np.zeros(sum(map(len, place)), _DIGEST)
    nodes[place[-1][:len(leaves)]] = leaves
    count = len(leaves)
    for level in range(height, 0, -1):
        children = nodes[place[level][:count]]
        count = -(-count // FANOUT)
        nodes[place[level - 1][:count]] = [
            hashlib.sha256(children[i * FANOUT:(i + 1) * FANOUT].tobytes()).hexdigest() for i in range(count)]
    return nodes


def block_runs(nodes: np.ndarray, leaves: int, height: int) -> Iterator[tuple[str, list[dict[str, str]]]]:
    """For every run of up to 16 sibling leaves: their digests, and the siblings of each node above them in the block."""
    place = addresses(height + 1)

    def run(level: int, number: int) -> np.ndarray:
        count = -(-leaves // FANOUT ** (height - level))
        return nodes[place[level][number * FANOUT:min(count, (number + 1) * FANOUT)]]

    for number in range(-(-leaves // FANOUT)):
        above, node = [], number
        for level in range(height - 1, 0, -1):
            near, at = run(level, node // FANOUT), node % FANOUT
            above.append({"before": near[:at].tobytes().decode(), "after": near[at + 1:].tobytes().decode()})
            node //= FANOUT
        yield run(height, number).tobytes().decode() if height else nodes[0].decode(), above


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``first``, ``pos`` and ``size``: where their tree begins in the order of all rows, place in it, and its rows.

    Rows are sorted over all tasks by ``tree``, then ``order``, nulls first.  No
    tree is gathered: a task's share of one is counted, and places follow from
    the shares before it.
    """
    ordered = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select(
        F.struct(*rows.columns).alias("row"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place")), "ordered")
    shares = ordered.groupBy("part", F.col("row")[tree].alias("tree")).agg(
        F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    parts = shares.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    whole = Window.partitionBy("tree")
    shares = shares.join(parts, "part").select(
        "part", "tree", "start", F.sum("n").over(whole).alias("size"),
        F.min(F.col("earlier") + F.col("start") - F.shiftleft(F.col("part").cast("long"), 33)).over(whole).alias("first"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    return ordered.alias("o").join(
        shares.alias("s"), (F.col("o.part") == F.col("s.part")) & F.col("o.row")[tree].eqNullSafe(F.col("s.tree"))
    ).select("row.*", "first", (F.col("before") + F.col("place") - F.col("start")).alias("pos"), "size")


def _block_row(rows: pa.Table, levels: int) -> pa.RecordBatch:
    rows = rows.sort_by("pos")
    size, pos, width = rows["size"][0].as_py(), rows["pos"][0].as_py(), FANOUT ** levels
    height = min(levels, _height(size))
    nodes = build_block(np.array(rows["digest"].to_pylist(), _DIGEST), height)
    return pa.RecordBatch.from_pylist([{
        "tree": rows["tree"][0].as_py(), "pos": pos // width, "size": -(-size // width),
        "digest": nodes[0].decode(), "leaves": len(rows), "height": height, "nodes": nodes.tobytes()}],
        pa.schema([("tree", pa.int64()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string()),
                   ("leaves", pa.int32()), ("height", pa.int32()), ("nodes", pa.binary())]))


def build_trees(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Blocks of all trees, one table for each round.

    ``leaves`` has ``tree, pos, size, digest``: which tree, place in it from 0,
    leaves of that tree, and the leaf's digest.  A block is a row of the same
    columns for its root, with the block's nodes.  A tree ends with the round
    in which it has one block.
    """
    def build(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_block_row(rows, levels)])

    rounds, now = [], leaves
    while True:
        blocks = stored(now.select("tree", "pos", "size", "digest", F.floor(F.col("pos") / FANOUT ** levels).alias("block")).groupBy(
            "tree", "block").applyInArrow(build, "tree long, pos long, size long, digest string, leaves int, height int, nodes binary"),
            "tree-blocks")
        rounds.append(blocks)
        now = blocks.where("size > 1")
        if now.isEmpty():
            return rounds


def tree_roots(rounds: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree's root."""
    roots = rounds[0]
    for blocks in rounds[1:]:
        roots = roots.union(blocks)
    return roots.where("size = 1").select("tree", "digest")


def _runs(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.int64()), ("run", pa.int64()), ("digests", pa.string()),
                        ("above", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                        ("subroot", pa.string())])
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            first = block["pos"] * FANOUT ** (levels - 1)
            nodes = np.frombuffer(block["nodes"], _DIGEST)
            yield pa.RecordBatch.from_pylist([
                {"tree": block["tree"], "run": first + k, "digests": digests, "above": above + block["proof"], "subroot": block["subroot"]}
                for k, (digests, above) in enumerate(block_runs(nodes, block["leaves"], block["height"]))], schema)


def with_proofs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows``, which have ``tree, pos, size``, with the ``proof`` of their leaf and its tree's ``subroot``."""
    at = F.pmod("pos", F.lit(FANOUT)) * 64
    own = F.struct(F.substring("digests", F.lit(1), at).alias("before"),
                   F.substring("digests", at + 65, F.length("digests")).alias("after"))
    # A tree of one leaf has no parent above it.
    proof = F.when(F.col("size") > 1, F.concat(F.array(own), "above")).otherwise(F.col("above"))
    return rows.withColumn("run", F.floor(F.col("pos") / FANOUT)).join(runs, ["tree", "run"]).withColumn(
        "proof", proof).drop("run", "digests", "above")


def leaf_runs(rounds: list[DataFrame], beyond: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(tree, run, digests, above, subroot)``: runs of sibling leaves, with the siblings of all nodes above them.

    ``beyond`` has ``tree, proof, subroot`` for every tree: what follows above
    its root, and the root itself.  ``levels`` must be that of :func:`build_trees`.
    """
    def from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _runs(batches, levels)

    runs = None
    for blocks in reversed(rounds):
        proven = blocks.where("size = 1").join(beyond, "tree")
        if runs is not None:
            proven = proven.unionByName(with_proofs(blocks.where("size > 1"), runs))
        runs = proven.select("tree", "pos", "leaves", "height", "nodes", "proof", "subroot").mapInArrow(
            from_blocks, f"tree long, run long, digests string, above {_PROOF}, subroot string")
    return runs


def manifest(rows: DataFrame, group: str, order: list[str], digest: str = "leaf", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Root, group root and proof of every row.

    ``digest`` is the column of leaf digests (see :func:`leaf_digest`).  Leaves
    of one ``group`` follow each other by ``order``, then digest; groups follow
    by their name.  Nulls come first in all of these.  Returns the given columns
    as the struct ``row``, with ``subroot``, ``root`` and ``proof``: for every
    level from the leaf to the root, the digests before and after the node
    among its siblings.  Repeated rows are leaves of their own; a table without
    rows gives none.  A task builds ``levels`` levels of parents at once.
    """
    keys = [f"order{i}" for i in range(len(order))]
    # Equal rows would all sort into one task without their own numbers, and which of them comes first changes nothing.
    leaves = stored(rows.select(
        F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"),
        *[F.col(c).alias(k) for c, k in zip(order, keys)], F.monotonically_increasing_id().alias("number")), "leaves")
    places = stored(numbered(leaves, "group", [*keys, "digest", "number"]).select(
        "row", "digest", F.col("first").alias("tree"), "pos", "size"), "placed-leaves")
    rounds = build_trees(places, levels)
    # A tree is known by the number of rows before it, so these numbers follow the order of the groups.
    groups = stored(numbered(tree_roots(rounds).select(F.lit(0).alias("all"), F.col("tree").alias("group"), "digest"), "all", ["group"]).select(
        "group", "digest", F.col("first").alias("tree"), "pos", "size"), "subroots")
    top = build_trees(groups, levels)
    whole = tree_roots(top).select("tree", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("subroot"))
    root = whole.first()
    groups = stored(with_proofs(groups, leaf_runs(top, whole, levels)).select(
        F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot")), "subroot-proofs")
    return with_proofs(places, leaf_runs(rounds, groups, levels)).select(
        "row", "subroot", F.lit(root and root["subroot"]).cast("string").alias("root"), "proof")
