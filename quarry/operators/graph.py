"""Graph building blocks over edge tables.

Edges are ``(src long, dst long)`` rows.  The iterative algorithms keep the
edge table cached in a layout hash-partitioned by the join key, so each pass
shuffles only the (much smaller) score vector.  Keys whose edges would
overload one partition - a portal page linked from everywhere, a hub that
links to everything - are split over several partitions by a salt taken from
the other endpoint; the matching score row is copied to each of its salts.
The table of split keys holds fewer rows than there are partitions, so it is
broadcast with a proven size bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import persist_partitioned, shuffle_partitions

# Edge rows per partition of a cached layout; about 100 MB of Spark memory.
ROWS_PER_PARTITION = 4_000_000


def link_edges(links: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of a crawl log; null targets are dropped.

    Self-loops stay.  The distinct runs with a map-side partial aggregate, so
    the repeats of a hot pair shrink before the shuffle.
    """
    return (
        links.where(F.col("dst").isNotNull() & F.col("src").isNotNull())
        .select("src", "dst")
        .distinct()
    )


def known_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose two endpoints both appear in ``nodes(node_id)``."""
    ids = nodes.select(F.col("node_id"))
    return edges.join(
        ids.withColumnRenamed("node_id", "src"), "src", "left_semi"
    ).join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi").select("src", "dst")


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)`` over distinct edges."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(dst, in_degree)`` over distinct edges."""
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """``(src, neighbors sorted ascending, out_degree)`` over distinct edges."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Column-stochastic link matrix ``M[i=dst, j=src] = 1 / out_degree(src)``."""
    deg = out_degrees(edges)
    return edges.join(deg, "src").select(
        F.col("dst").alias("i"),
        F.col("src").alias("j"),
        (F.lit(1.0) / F.col("out_degree")).alias("value"),
    )


def link_matrix(edges: DataFrame) -> DataFrame:
    """0/1 link matrix ``L[i=src, j=dst] = 1``."""
    return edges.select(F.col("src").alias("i"), F.col("dst").alias("j"), F.lit(1.0).alias("value"))


def transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def matvec(entries: DataFrame, scores: DataFrame) -> DataFrame:
    """Sparse ``y[i] = sum_j M[i, j] * x[j]`` with ``scores(id, score)``."""
    x = scores.select(F.col("id").alias("j"), F.col("score").alias("x"))
    return (
        entries.join(x, "j")
        .groupBy("i")
        .agg(F.sum(F.col("value") * F.col("x")).alias("score"))
        .withColumnRenamed("i", "id")
    )


@dataclass
class EdgeLayout:
    """Edges cached and partitioned on ``key`` (and ``salt``) for repeated joins.

    ``splits`` maps each hot key to its number of salts.  It holds fewer
    entries than there are partitions, so it travels to tasks as a literal.
    """

    edges: DataFrame
    splits: dict
    key: str
    other: str
    partitions: int
    n_edges: int
    n_keys: int = 0

    def parts_of(self, key_col) -> "F.Column":
        if not self.splits:
            return F.lit(1)
        pairs = []
        for k, v in self.splits.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.coalesce(F.element_at(F.create_map(*pairs), key_col), F.lit(1))

    @property
    def join_keys(self) -> list[str]:
        """Columns to join a spread score vector on: the key, and the salt if any."""
        return [self.key, "salt"] if self.splits else [self.key]

    def spread(self, scores: DataFrame, value_cols: list[str]) -> DataFrame:
        """Copy each score row keyed by ``key`` to every salt of its key."""
        if not self.splits:
            return scores.select(self.key, *value_cols)
        parts = self.parts_of(F.col(self.key))
        return scores.select(
            self.key, F.explode(F.sequence(F.lit(0), parts - 1)).alias("salt"), *value_cols
        )

    def release(self) -> None:
        self.edges.unpersist()


def edge_layout(edges: DataFrame, key: str, other: str, extra: list[str] | None = None,
                partitions: int | None = None) -> EdgeLayout:
    """Cache ``edges`` hash-partitioned by ``(key, salt)``.

    A key holding more than ``n_edges / partitions`` rows is split into
    ``ceil(rows / cap)`` salts chosen by a hash of ``other``, so no partition
    holds much more than its share even when one key holds a third of the
    table.  At most ``partitions`` keys can exceed the cap, which bounds the
    split map collected to the driver.
    """
    spark = edges.sparkSession
    extra = extra or []
    # The input is read once: the key counts and the layout both come from
    # this copy, which is released once the layout is built.
    base = edges.select(key, other, *extra).persist(StorageLevel.MEMORY_AND_DISK)
    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    stats = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("keys")).first()
    n_edges = int(stats["n"] or 0)
    n_keys = int(stats["keys"] or 0)
    if partitions is None:
        partitions = max(shuffle_partitions(spark), math.ceil(n_edges / ROWS_PER_PARTITION))
    cap = max(1, math.ceil(n_edges / partitions))
    hot = counts.where(F.col("rows") > cap).collect()
    counts.unpersist()
    splits = {r[key]: int(math.ceil(r["rows"] / cap)) for r in hot}
    edges = base
    layout = EdgeLayout(None, splits, key, other, partitions, n_edges, n_keys)
    parts = layout.parts_of(F.col(key)).cast("long")
    # The layout's hash partitioning stays visible to later plans, so a pass
    # shuffles only the score vector, never the cached edges.
    if splits:
        salted = edges.select(
            key, other, *extra, F.pmod(F.xxhash64(F.col(other)), parts).cast("int").alias("salt")
        ).repartition(partitions, key, "salt")
    else:
        salted = edges.select(key, other, *extra).repartition(partitions, key)
    laid = persist_partitioned(salted)
    base.unpersist()
    layout.edges = laid
    return layout
