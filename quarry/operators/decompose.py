"""Gramian, singular values and thin SVD of a tall vector table.

X has one row per point and ``dim`` columns.  Everything that grows with the
number of rows runs on Spark.  For the singular values each task factors its
rows as ``Q R`` and keeps only the ``dim x dim`` triangle R; triangles are
stacked and factored again until one is left, which has the singular values and
right singular vectors of X.  Unlike the eigenvalues of ``X^T X``, it keeps
small singular values apart from rounding noise, since nothing is squared.  The
left singular vectors ``U = X V / sigma`` are never collected: they are a
projection of each row, computed where the row lives.

The data is not centered.  Each right singular vector is signed so that its
first entry above 1e-9 in absolute value is positive, and components are
numbered from 1 in order of decreasing singular value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGN_EPS = 1e-9
RANK_EPS = 1e-9
# So many groups of tasks merge their triangles before the driver merges one for each group.
MERGERS = 32


def gramian_entries(points: DataFrame, dim: int) -> DataFrame:
    """Uncentered Gramian ``X^T X`` as ``(i int, j int, value double)`` rows."""
    def kernel(batches):
        import pyarrow as pa

        g = np.zeros((dim, dim))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            g += x.T @ x
        i, j = np.indices(g.shape, dtype="int32")
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(g.ravel())], names=["i", "j", "value"])

    partial = points.select("vec").mapInArrow(kernel, "i int, j int, value double")
    return partial.groupBy("i", "j").agg(F.sum("value").alias("value"))


@dataclass
class Triangle:
    """The R of ``X = Q R`` for some rows, and their number.  With a target, its column is the last."""

    rows: int
    r: np.ndarray


def stack(parts: Iterable[Triangle], width: int) -> Triangle:
    """The triangle of all rows that the given ones stand for."""
    parts = list(parts)
    r = np.linalg.qr(np.vstack([p.r for p in parts] or [np.zeros((0, width))]), mode="r")
    return Triangle(sum(p.rows for p in parts), np.vstack([r, np.zeros((width - len(r), width))]))


def triangles(points: DataFrame, dim: int, group: Column | None = None, target: str | None = None) -> dict[str | None, Triangle]:
    """One triangle for each value of ``group`` (few values; one of null for all rows without it).

    ``target`` names a number column that becomes column ``dim`` of X.
    """
    width = dim + (target is not None)
    columns = [F.col("vec"), (F.lit(None) if group is None else group).cast("string").alias("name")]
    schema = "name string, part int, n long, r array<double>"

    def rows_of(found: dict[str | None, Triangle], part: int):
        import pyarrow as pa

        return pa.Table.from_pylist(
            [{"name": k, "part": part, "n": t.rows, "r": t.r.ravel().tolist()} for k, t in found.items()],
            pa.schema([("name", pa.string()), ("part", pa.int32()), ("n", pa.int64()), ("r", pa.list_(pa.float64()))]))

    def factor(batches):
        from pyspark import TaskContext

        found: dict[str | None, Triangle] = defaultdict(lambda: stack([], width))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            if target is not None:
                x = np.column_stack([x, batch.column(2).to_numpy(zero_copy_only=False)])
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for name in set(names):
                mine = x[names == name]
                found[name] = stack([found[name], Triangle(len(mine), mine)], width)
        yield from rows_of(found, TaskContext.get().partitionId() % MERGERS).to_batches()

    def read(rows) -> list[Triangle]:
        return [Triangle(n, np.array(r).reshape(width, width)) for n, r in rows]

    def merge(table):
        rows = zip(table["n"].to_pylist(), table["r"].to_pylist())
        return rows_of({table["name"][0].as_py(): stack(read(rows), width)}, table["part"][0].as_py())

    if target is not None:
        columns.append(F.col(target).cast("double").alias("target"))
    merged = points.select(*columns).mapInArrow(factor, schema).groupBy("name", "part").applyInArrow(merge, schema).collect()
    return {name: stack(read((r["n"], r["r"]) for r in merged if r["name"] == name), width) for name in {r["name"] for r in merged}}


@dataclass
class Spectrum:
    """Singular values, largest first, and right singular vectors."""

    singular_values: np.ndarray  # (dim,)
    vectors: np.ndarray          # (dim, dim), column c is v_{c+1}

    @property
    def eigenvalues(self) -> np.ndarray:
        """Eigenvalues of the Gramian."""
        return self.singular_values ** 2

    def kept(self) -> list[int]:
        """0-based components whose singular value exceeds 1e-9 of the largest."""
        s = self.singular_values
        return [c for c in range(len(s)) if s[c] > RANK_EPS * s[0]]


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its first entry above ``SIGN_EPS`` in size is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        big = np.nonzero(np.abs(out[:, c]) > SIGN_EPS)[0]
        if len(big) and out[big[0], c] < 0:
            out[:, c] = -out[:, c]
    return out


def spectrum_of(parts: Iterable[Triangle], dim: int) -> Spectrum:
    """Spectrum of all rows behind ``parts``, without their target column."""
    whole = stack([Triangle(p.rows, p.r[:, :dim]) for p in parts], dim)
    _, s, vt = np.linalg.svd(whole.r)
    return Spectrum(s, sign_fixed(vt.T))


def spectrum(points: DataFrame, dim: int) -> Spectrum:
    return spectrum_of(triangles(points, dim).values(), dim)


def target_sums(part: Triangle, spec: Spectrum) -> np.ndarray:
    """``sum u * y`` over the rows of ``part`` for each kept component; the target is its last column."""
    kept = spec.kept()
    return part.r[:, -1] @ (part.r[:, :-1] @ spec.vectors[:, kept]) / spec.singular_values[kept]


def fit_target(part: Triangle, basis: np.ndarray) -> np.ndarray:
    """Weights of the vector's coordinates for the best linear fit of the target from ``vec @ basis``.

    Least squares without intercept; among equals, the smallest coefficients.
    """
    return basis @ np.linalg.lstsq(part.r[:, :-1] @ basis, part.r[:, -1], rcond=None)[0]


def fit_error(part: Triangle, weights: np.ndarray) -> float | None:
    """Root of the mean squared error of ``vec @ weights`` over the rows of ``part``; None without rows."""
    return float(np.linalg.norm(part.r @ np.append(weights, -1.0)) / np.sqrt(part.rows)) if part.rows else None


def project(points: DataFrame, basis: np.ndarray, keep: list[str],
            scale: np.ndarray | None = None) -> DataFrame:
    """``keep`` columns plus ``vec`` replaced by ``vec @ basis / scale``.

    A NumPy product per Arrow batch: the basis is ``dim x m`` and travels in
    the task closure.
    """
    dim, m = basis.shape
    b = np.asarray(basis, dtype="float64")
    sc = np.ones(m) if scale is None else np.asarray(scale, dtype="float64")
    schema = T.StructType(
        [f for f in points.select(*keep).schema.fields]
        + [T.StructField("vec", T.ArrayType(T.DoubleType()))]
    )

    def kernel(batches):
        import pyarrow as pa

        for batch in batches:
            vec = batch.column(batch.schema.get_field_index("vec"))
            n = len(vec)
            x = vec.flatten().to_numpy(zero_copy_only=False).reshape(n, dim)
            z = (x @ b) / sc
            offsets = pa.array(np.arange(0, n * m + 1, m, dtype="int32"))
            out = pa.ListArray.from_arrays(offsets, pa.array(z.ravel(), pa.float64()))
            cols = [batch.column(batch.schema.get_field_index(k)) for k in keep] + [out]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["vec"])

    return points.select(*dict.fromkeys(keep + ["vec"])).mapInArrow(kernel, schema)


def left_vectors(points: DataFrame, spec: Spectrum, key: str = "point_id") -> DataFrame:
    """``(key, component, u)`` with ``u = vec . v_c / sigma_c`` for kept components."""
    kept = spec.kept()
    if not kept:
        return points.sparkSession.createDataFrame([], f"{key} long, component int, u double")
    basis = spec.vectors[:, kept]
    sig = spec.singular_values[kept]
    comps = F.array(*[F.lit(c + 1) for c in kept])
    projected = project(points, basis, [key], sig)
    return projected.select(
        key, F.explode(F.arrays_zip(comps.alias("component"), F.col("vec").alias("u"))).alias("z")
    ).select(key, F.col("z.component").cast("int").alias("component"), F.col("z.u").alias("u"))
