"""Clustering and decomposition jobs against NumPy brute force and SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same
from quarry.operators import cluster
from quarry.operators.cluster import Run
from quarry.plans import points as P

SQL_CASES = [
    (P.validate_points, P.VALIDATE_POINTS_SQL),
    (P.nearest_seed_assignment, P.NEAREST_SEED_ASSIGNMENT_SQL),
    (P.point_seed_distances, P.POINT_SEED_DISTANCES_SQL),
    (P.gramian_entries, P.GRAMIAN_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same(job(spark, sf).toPandas(), duck.execute(sql).fetchdf())


@pytest.fixture(scope="module")
def matrix(sf):
    fp = pd.read_parquet(f"{sf}/feature_points.parquet")
    ok = fp.vec.map(lambda v: v is not None and len(v) == 20 and not any(x is None or np.isnan(x) for x in v))
    fp = fp[ok].drop_duplicates("point_id").sort_values("point_id").reset_index(drop=True)
    x = np.stack(fp.vec.map(lambda v: np.asarray(v, dtype=float)).values)
    seeds = pd.read_parquet(f"{sf}/seed_centroids.parquet")
    return fp, x, seeds


def brute_kmeans(x, seeds: dict, p: float, passes: int):
    c = {k: np.asarray(v, dtype=float) for k, v in seeds.items()}
    trace, sizes = [], {}
    for _ in range(passes):
        ids = sorted(c)
        m = np.array([c[i] for i in ids])
        d = (np.abs(x[:, None, :] - m[None]) ** p).sum(-1) ** (1 / p)
        a = d.argmin(1)
        trace.append((len(ids), d[np.arange(len(x)), a].sum()))
        sizes = {ids[j]: int((a == j).sum()) for j in np.unique(a)}
        c = {ids[j]: x[a == j].mean(0) for j in np.unique(a)}
    return c, trace, sizes


def seeds_of(seeds, s):
    return {r.cid: r.vec for r in seeds[seeds.seed_set == s].itertuples()}


def test_cost_traces_match_brute_force(spark, sf, matrix):
    _, x, seeds = matrix
    got = P.kmeans_cost_traces(spark, sf).toPandas()
    assert len(got) == 120
    for s in "ab":
        for p in (1, 2, 3):
            _, trace, _ = brute_kmeans(x, seeds_of(seeds, s), p, 20)
            g = got[(got.seed_set == s) & (got.p == p)].sort_values("iteration")
            assert list(g.iteration) == list(range(1, 21))
            assert list(g.clusters) == [t[0] for t in trace]
            np.testing.assert_allclose(g.cost.values, [t[1] for t in trace], rtol=1e-9)


def test_final_centroids_and_assignments(spark, sf, matrix):
    fp, x, seeds = matrix
    cents = P.kmeans_final_centroids(spark, sf).toPandas()
    assigned = P.kmeans_point_assignments(spark, sf).toPandas()
    for s in "ab":
        for p in (1, 2):
            c, _, sizes = brute_kmeans(x, seeds_of(seeds, s), p, 20)
            g = cents[(cents.seed_set == s) & (cents.p == p)].set_index("cid")
            assert sorted(g.index) == sorted(c)
            for cid, vec in c.items():
                np.testing.assert_allclose(g.loc[cid, "vec"], vec, atol=1e-9)
                assert g.loc[cid, "size"] == sizes[cid]
        c, _, _ = brute_kmeans(x, seeds_of(seeds, s), 2, 20)
        ids = sorted(c)
        d = np.sqrt(((x[:, None, :] - np.array([c[i] for i in ids])[None]) ** 2).sum(-1))
        exp = pd.DataFrame({"point_id": fp.point_id, "cid": np.array(ids)[d.argmin(1)], "distance": d.min(1)})
        got = assigned[assigned.seed_set == s][["point_id", "cid", "distance"]]
        assert_same(got, exp)


def test_until_converged_matches_brute_force(spark, sf, matrix):
    _, x, seeds = matrix
    got = P.kmeans_until_converged(spark, sf).toPandas()
    for s in "ab":
        c = {k: np.asarray(v, dtype=float) for k, v in seeds_of(seeds, s).items()}
        for t in range(1, 101):
            nxt, _, _ = brute_kmeans(x, c, 2, 1)
            shift = sum(np.linalg.norm(c[k] - nxt[k]) for k in c.keys() & nxt.keys())
            if shift <= 0.01 or t == 100:
                break
            c = nxt
        g = got[got.seed_set == s].set_index("cid")
        assert sorted(g.index) == sorted(c)
        assert (g.passes == t).all() and (g.converged == (shift <= 0.01)).all()
        for cid in c:
            np.testing.assert_allclose(g.loc[cid, "vec"], c[cid], atol=1e-9)


def test_tie_goes_to_lower_cid_and_empty_cluster_drops(spark):
    # Made-up points and two identical seeds: cid 4 never wins and vanishes.
    pts = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(9)], "point_id long, vec array<double>")
    runs, trace, sizes = cluster.kmeans(pts, [Run("t", 2, {3: [0.0, 0.0], 4: [0.0, 0.0], 7: [2.0, 0.0]})], 2, 2)
    assert trace[0]["clusters"] == 3 and trace[1]["clusters"] == 2
    assert set(runs[0].centroids) == {3, 7}


def test_spectrum_and_left_vectors_match_numpy(spark, sf, matrix):
    fp, x, _ = matrix
    spec = P.svd_spectrum(spark, sf).toPandas().sort_values("component")
    w, v = np.linalg.eigh(x.T @ x)
    order = np.argsort(-w)
    np.testing.assert_allclose(spec.eigenvalue.values, w[order], rtol=1e-9)
    np.testing.assert_allclose(spec.singular_value.values, np.sqrt(w[order]), rtol=1e-9)
    assert spec.eigenvalue.sum() == pytest.approx((x ** 2).sum(), rel=1e-9)
    for c in range(20):
        vc = v[:, order[c]]
        vc = vc if vc[np.nonzero(np.abs(vc) > 1e-9)[0][0]] > 0 else -vc
        np.testing.assert_allclose(spec.v.iloc[c], vc, atol=1e-6)
    u = P.svd_left_vectors(spark, sf).toPandas().pivot(index="point_id", columns="component", values="u")
    u = u.loc[fp.point_id].to_numpy()
    np.testing.assert_allclose(u.T @ u, np.eye(u.shape[1]), atol=1e-6)
    sig = np.sqrt(w[order])
    np.testing.assert_allclose(u * sig[: u.shape[1]] @ np.stack(spec.v.values)[: u.shape[1]], x, atol=1e-6)


def test_projections_sweep_and_residual(spark, sf, matrix):
    fp, x, _ = matrix
    keep = fp.y.notna().to_numpy()
    xy, y = x[keep], fp.y.to_numpy()[keep]
    sets = fp.sample_set[keep].str.strip().str.upper().to_numpy()
    u, s, vt = np.linalg.svd(xy, full_matrices=False)
    kept = s > 1e-9 * s[0]
    za = (u[sets == "A"][:, kept] * y[sets == "A"][:, None]).sum(0)
    zb = (u[sets == "B"][:, kept] * y[sets == "B"][:, None]).sum(0)
    got = P.target_projection(spark, sf).toPandas().sort_values("component")
    # Signs of singular vectors cancel in the product.
    np.testing.assert_allclose(got.z_a.values * got.z_b.values, za * zb, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(np.abs(got.z_a.values), np.abs(za), rtol=1e-6, atol=1e-9)
    sweep = P.rank_sweep_residuals(spark, sf).toPandas().sort_values("k")
    np.testing.assert_allclose(sweep.r.values, -np.cumsum(za * zb), rtol=1e-6, atol=1e-9)
    res = P.low_rank_residual(spark, sf).toPandas().sort_values("k")
    _, s_all, vt_all = np.linalg.svd(x, full_matrices=False)
    for k in (0, 3, 10, 20):
        proj = x @ vt_all[:k].T @ vt_all[:k]
        assert res.residual.iloc[k] == pytest.approx(((x - proj) ** 2).sum(), rel=1e-6, abs=1e-6)
    assert (np.diff(res.residual.values) <= 1e-9).all()


def predictions_by_rank(x, y, sets):
    """Errors over B and A for every rank, by plain least squares."""
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    found = []
    for k in range(1, int((s > 1e-9 * s[0]).sum()) + 1):
        z = x @ vt[:k].T
        w = np.linalg.lstsq(z[sets == "B"], y[sets == "B"], rcond=None)[0]
        found.append((k, *(np.sqrt(np.mean((y - z @ w)[sets == name] ** 2)) for name in "BA")))
    return np.array(found)


def test_predictions_by_rank_match_numpy(spark, sf, matrix):
    fp, x, _ = matrix
    keep = fp.y.notna().to_numpy()
    sets = fp.sample_set[keep].str.strip().str.upper().to_numpy()
    got = P.predict_target_by_rank(spark, sf).toPandas().sort_values("k").to_numpy(dtype=float)
    np.testing.assert_allclose(got, predictions_by_rank(x[keep], fp.y.to_numpy()[keep], sets), rtol=1e-7)
    assert (np.diff(got[:, 1]) <= 1e-12).all()


def test_columns_that_depend_on_others_add_no_component(spark, tmp_path):
    rng = np.random.default_rng(17)
    x = rng.random((400, 17)) @ rng.random((17, 20))
    y, sets = x[:, 0] - x[:, 5] + rng.random(400), np.where(np.arange(400) % 5, "B", "A")
    rows = pd.DataFrame({"point_id": range(400), "vec": x.tolist(), "y": y, "sample_set": sets, "loaded_at": pd.Timestamp("2026-01-01")})
    rows.to_parquet(tmp_path / "feature_points.parquet")
    folder = str(tmp_path)
    u = P.svd_left_vectors(spark, folder).toPandas().pivot(index="point_id", columns="component", values="u").to_numpy()
    assert u.shape == (400, 17)
    np.testing.assert_allclose(u.T @ u, np.eye(17), atol=1e-9)
    assert P.target_projection(spark, folder).count() == P.rank_sweep_residuals(spark, folder).count() == 17
    got = P.predict_target_by_rank(spark, folder).toPandas().sort_values("k").to_numpy(dtype=float)
    np.testing.assert_allclose(got, predictions_by_rank(x, y, sets), rtol=1e-7)


def test_predictions_without_a_sample_set(spark, tmp_path):
    rows = pd.DataFrame({"point_id": [1, 2], "vec": [[1.0] + [0.0] * 19, [0.0, 2.0] + [0.0] * 18], "y": [3.0, 4.0],
                         "sample_set": "A", "loaded_at": pd.Timestamp("2026-01-01")})
    rows.to_parquet(tmp_path / "feature_points.parquet")
    got = P.predict_target_by_rank(spark, str(tmp_path)).orderBy("k").collect()
    assert [(r.k, r.rmse_b, r.rmse_a) for r in got] == [(k, None, pytest.approx(12.5 ** 0.5)) for k in (1, 2)]


def test_svd_projection_kmeans_matches_brute_force(spark, sf, matrix):
    _, x, seeds = matrix
    w, v = np.linalg.eigh(x.T @ x)
    basis = v[:, np.argsort(-w)[:5]]
    proj_seeds = {k: np.asarray(s) @ basis for k, s in seeds_of(seeds, "a").items()}
    _, trace, _ = brute_kmeans(x @ basis, proj_seeds, 2, 20)
    got = P.kmeans_on_svd_projection(spark, sf).toPandas().sort_values("iteration")
    np.testing.assert_allclose(got.cost.values, [t[1] for t in trace], rtol=1e-9)


def test_cluster_profile_counts_points(spark, sf, matrix):
    fp, _, _ = matrix
    prof = P.cluster_target_profile(spark, sf).toPandas()
    assert prof.points.sum() == len(fp)
    assert prof.with_y.sum() == fp.y.notna().sum()
