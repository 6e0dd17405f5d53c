"""Column expressions over fixed-length ``array<double>`` vectors.

All of these compile to Spark's higher-order array functions, so they run in
the JVM over whole columns with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def power_sum(a, b, p: float) -> Column:
    """``sum |a_i - b_i|^p``: the Lp distance before its root.

    Comparing these sums orders points exactly as the distances do, so
    nearest-centroid searches skip the root.
    """
    a, b = _col(a), _col(b)
    if p == 1:
        term = lambda x, y: F.abs(x - y)
    elif p == 2:
        term = lambda x, y: (x - y) * (x - y)
    else:
        term = lambda x, y: F.pow(F.abs(x - y), F.lit(float(p)))
    return F.aggregate(F.zip_with(a, b, term), F.lit(0.0), lambda acc, x: acc + x)


def root(s, p: float) -> Column:
    """Turn a power sum into the distance."""
    s = _col(s)
    if p == 1:
        return s
    if p == 2:
        return F.sqrt(s)
    return F.pow(s, F.lit(1.0 / p))


def distance(a, b, p: float = 2) -> Column:
    """Lp distance between two vector columns (p >= 1)."""
    if p < 1:
        raise ValueError(f"Lp distance needs p >= 1, got {p}")
    return root(power_sum(a, b, p), p)


def add(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def subtract(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def scale(a, c) -> Column:
    c = c if isinstance(c, Column) else F.lit(float(c))
    return F.transform(_col(a), lambda x: x * c)


def dot(a, b) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def literal_vector(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def is_usable(vec, dim: int) -> Column:
    """True for a non-null vector of exactly ``dim`` non-null elements."""
    v = _col(vec)
    return (
        v.isNotNull()
        & (F.size(v) == dim)
        & ~F.exists(v, lambda x: x.isNull())
    )
