"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds undirected edges ``(a, b)``; returns ``(node, component)``.
    Every round first links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until each node hangs on the smallest
    node of its component.  Long chains shrink by a constant factor a round,
    and a node with many edges keeps one edge for each neighbour.
    """
    pair = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = stored(pair, "edges"), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = mark
        both = now.union(now.select("b", "a"))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = both.withColumn("m", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = F.min("b").over(Window.partitionBy("a"))
        small = large.withColumn("m", least).select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = stored(small.select("e.*").where("a <> b").distinct(), "edges")
