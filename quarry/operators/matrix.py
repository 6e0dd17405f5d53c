"""Sparse matrices as ``(i, j, value)`` entry tables and vectors as ``(id, score)``.

These are the general building blocks behind the link-analysis and
filtering jobs: products are equi-joins on the shared index followed by a
keyed sum, which Spark runs with a partial aggregate before the shuffle.
Entries that are absent are zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import link_matrix, matvec, transpose

__all__ = [
    "link_matrix", "transpose", "matvec", "matmul", "degree_normalize", "marginals",
    "max_normalize", "fill_scores", "constant_scores", "damp", "submatrix",
]


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C[i, k] = sum_j A[i, j] B[j, k]``; only non-zero sums are kept.

    The join pairs entries that share ``j``, so the work is the number of
    such pairs; restrict ``a`` or ``b`` to the rows and columns needed before
    calling it on large, dense-ish matrices.
    """
    left = a.select("i", F.col("j").alias("_k"), F.col("value").alias("_a"))
    right = b.select(F.col("i").alias("_k"), F.col("j").alias("j"), F.col("value").alias("_b"))
    return (
        left.join(right, "_k")
        .groupBy("i", "j")
        .agg(F.sum(F.col("_a") * F.col("_b")).alias("value"))
        .where(F.col("value") != 0)
    )


def marginals(entries: DataFrame, by: str = "i") -> DataFrame:
    """Row sums (``by='i'``) or column sums (``by='j'``) as ``(id, degree)``."""
    return entries.groupBy(F.col(by).alias("id")).agg(F.sum("value").alias("degree"))


def degree_normalize(entries: DataFrame, row_degrees: DataFrame, col_degrees: DataFrame) -> DataFrame:
    """``value / sqrt(d_i d_j)``; entries whose row or column degree is 0 are dropped."""
    ri = row_degrees.select(F.col("id").alias("i"), F.col("degree").alias("_di"))
    cj = col_degrees.select(F.col("id").alias("j"), F.col("degree").alias("_dj"))
    joined = entries.join(ri, "i").join(cj, "j").where((F.col("_di") > 0) & (F.col("_dj") > 0))
    return joined.select("i", "j", (F.col("value") / F.sqrt(F.col("_di") * F.col("_dj"))).alias("value"))


def max_normalize(scores: DataFrame) -> DataFrame:
    """Divide a vector by its largest value (left as is when the largest is not positive)."""
    top = scores.agg(F.max("score")).first()[0]
    m = float(top) if top is not None and top > 0 else 1.0
    return scores.select("id", (F.col("score") / F.lit(m)).alias("score"))


def fill_scores(scores: DataFrame, ids: DataFrame, value: float = 0.0) -> DataFrame:
    """Complete a vector over ``ids(id)``, with ``value`` for missing ids."""
    return ids.select("id").distinct().join(scores, "id", "left").select(
        "id", F.coalesce(F.col("score"), F.lit(float(value))).alias("score")
    )


def constant_scores(ids: DataFrame, value: float) -> DataFrame:
    return ids.select("id").distinct().select("id", F.lit(float(value)).alias("score"))


def damp(scores: DataFrame, beta: float, n: int) -> DataFrame:
    """``beta * x + (1 - beta) / n`` for the rows that exist."""
    return scores.select("id", (F.lit(beta) * F.col("score") + F.lit((1.0 - beta) / n)).alias("score"))


def submatrix(entries: DataFrame, rows=None, cols=None) -> DataFrame:
    """Entries whose row and column fall in the given selections.

    ``rows`` and ``cols`` are each None (everything), an inclusive
    ``(low, high)`` range, or a DataFrame with an ``id`` column (kept with a
    semi join, so the id table is never collected).
    """
    out = entries
    for axis, sel in (("i", rows), ("j", cols)):
        if sel is None:
            continue
        if isinstance(sel, DataFrame):
            out = out.join(sel.select(F.col("id").alias(axis)), axis, "left_semi")
        else:
            low, high = sel
            out = out.where(F.col(axis).between(low, high))
    return out
