"""Property tests on small generated inputs."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import cluster
from quarry.operators.cluster import Run
from quarry.sources import lines as T

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

edges_st = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)


@SETTINGS
@given(seed=st.integers(0, 10_000), k=st.integers(1, 5), p=st.sampled_from([1, 2, 3]))
def test_kmeans_pass_matches_brute_force(spark, seed, k, p):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 4, (30, 3)).astype(float)
    seeds = {c * 2: list(x[rng.integers(0, 30)]) for c in range(k)}
    pts = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(30)], "point_id long, vec array<double>")
    runs, trace, _ = cluster.kmeans(pts, [Run("r", p, dict(seeds))], 3, 3)
    c = {cid: np.asarray(v) for cid, v in seeds.items()}
    for t in range(3):
        ids = sorted(c)
        d = (np.abs(x[:, None, :] - np.array([c[i] for i in ids])[None]) ** p).sum(-1) ** (1 / p)
        a = d.argmin(1)
        assert math.isclose(trace[t]["cost"], d[np.arange(30), a].sum(), rel_tol=1e-9, abs_tol=1e-12)
        c = {ids[j]: x[a == j].mean(0) for j in np.unique(a)}
    assert set(runs[0].centroids) == set(c)


token = st.one_of(
    st.integers(-50, 50).map(str),
    st.floats(-1e3, 1e3, allow_nan=False).map(lambda v: f"{v:.3f}"),
    st.sampled_from(["nan", "n/a", "1e5", ".5", "5.", "+2", "", "x"]),
)


@SETTINGS
@given(rows=st.lists(st.tuples(st.lists(token, min_size=0, max_size=5), st.sampled_from([" ", "\t", "  ", ","])),
                     min_size=1, max_size=15))
def test_vector_parser_matches_python(spark, rows):
    # Made-up landed lines built from random tokens and separators.
    texts = [sep.join(tokens) for tokens, sep in rows]
    df = spark.createDataFrame([("points/x.txt", i, s) for i, s in enumerate(texts)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: list(r.vec) for r in T.parse_vectors(df, 3).rows.collect()}
    number = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    expected = {}
    for i, s in enumerate(texts):
        s = s.rstrip(" \t\r")
        parts = re.split(r"[ \t]+", s) if s else []
        if len(parts) == 3 and all(number.match(t) for t in parts):
            vals = [float(t) for t in parts]
            if all(math.isfinite(v) for v in vals):
                expected[i] = vals
    assert got == expected
