"""Small worked examples whose answers were computed by hand from the formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import cluster, decompose
from quarry.operators.cluster import Run

EDGES = [(1, 2), (1, 2), (2, 3), (3, 4), (4, 3), (4, 5)]


def edge_frame(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long").distinct()


POINTS = [(0, 0), (0, 2), (3, 4), (10, 10), (13, 14)]
SEEDS = {0: [0.0, 0.0], 1: [0.0, 0.0], 2: [10.0, 10.0]}


@pytest.mark.parametrize("p,first,later", [(1, 16.0, 15.0), (2, 12.0, 11.064495102)])
def test_kmeans_with_a_repeated_seed(spark, p, first, later):
    pts = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(POINTS)],
                                "point_id long, vec array<double>")
    runs, trace, sizes = cluster.kmeans(pts, [Run("f", p, dict(SEEDS))], 2, 3)
    assert [t["cost"] for t in trace] == pytest.approx([first, later, later], abs=1e-8)
    assert runs[0].centroids == {0: pytest.approx([1.0, 2.0]), 2: pytest.approx([11.5, 12.0])}
    cents, passes, converged = cluster.kmeans_until(pts, Run("f", 2, dict(SEEDS)), 2, 0.01, 100)
    assert passes == 2 and converged
    assert cluster.centroid_shift(SEEDS, {0: [1.0, 2.0], 2: [11.5, 12.0]}) == pytest.approx(4.736067977)


def test_decomposition_of_a_four_by_two_matrix(spark):
    rows = [(1, [1.0, 2.0], 1.0, "A"), (2, [2.0, 1.0], 2.0, "B"), (3, [3.0, 4.0], 3.0, "B"), (4, [4.0, 3.0], 4.0, "B")]
    pts = spark.createDataFrame(rows, "point_id long, vec array<double>, y double, sample_set string")
    sets = decompose.triangles(pts, 2, F.col("sample_set"), "y")
    spec = decompose.spectrum_of(sets.values(), 2)
    assert spec.eigenvalues == pytest.approx([58.0, 2.0])
    assert spec.singular_values == pytest.approx([7.615773106, 1.414213562])
    np.testing.assert_allclose(np.abs(spec.vectors), np.full((2, 2), 1 / math.sqrt(2)), atol=1e-12)
    u = {(r.point_id, r.component): r.u for r in decompose.left_vectors(pts, spec).collect()}
    col1 = np.array([u[(i, 1)] for i in range(1, 5)])
    np.testing.assert_allclose(np.abs(col1), np.array([3, 3, 7, 7]) / math.sqrt(116), atol=1e-9)
    r = np.cumsum(-decompose.target_sums(sets["A"], spec) * decompose.target_sums(sets["B"], spec))
    assert r == pytest.approx([-1.422413793, -0.672413793], abs=1e-8)


@pytest.mark.parametrize("norm", [0.5, math.inf, math.nan])
def test_norms_without_a_distance_are_rejected(spark, norm):
    pts = spark.createDataFrame([(0, [0.0, 1.0])], "point_id long, vec array<double>")
    with pytest.raises(ValueError):
        cluster.kmeans(pts, [Run("bad", norm, {0: [0.0, 0.0]})], 2, 1)
