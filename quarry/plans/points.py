"""Jobs over the feature table (``feature_points``) and its seed centroids.

Clustering jobs run seeded k-means passes; decomposition jobs factor the
uncentered matrix of the usable points and derive its spectrum, left singular
vectors, target projections, predictions and low-rank residuals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster, decompose
from quarry.operators.cluster import Run
from quarry.operators.state import PassStore
from quarry.session import fingerprint, input_identity, work_dir
from quarry.sources import tables
from quarry.sources.sinks import split_outcomes, write_table

DIM = 20
PASSES = 20
NORMS = (1, 2, 3)


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    return work_dir(spark, job, fingerprint(folder))


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Usable feature points: a 20-value vec without nulls, one row per point_id."""
    return cluster.usable_points(tables.feature_points(spark, folder), DIM)


def seed_sets(spark: SparkSession, folder: str, sets: list[str] | None = None) -> dict[str, dict]:
    """``{seed_set: {cid: vec}}`` from the seed table (a small, fixed table)."""
    seeds = tables.seed_centroids(spark, folder)
    if sets is not None:
        seeds = seeds.where(F.col("seed_set").isin(sets))
    rows = seeds.collect()
    out: dict[str, dict] = {}
    for r in rows:
        out.setdefault(r["seed_set"], {})[int(r["cid"])] = [float(x) for x in r["vec"]]
    return dict(sorted(out.items()))


# ---------------------------------------------------------------- validation

def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split feature rows into clean points and quarantined rows; count outcomes."""
    out = job_dir(spark, "validate_points", folder)
    classified = cluster.classify_points(tables.feature_points(spark, folder), DIM)
    return split_outcomes(classified, f"{out}/clean_points", f"{out}/quarantine")


VALIDATE_POINTS_SQL = """
WITH t AS (
  SELECT point_id, CASE WHEN vec IS NULL THEN 'null_vec'
                        WHEN len(vec) <> 20 THEN 'wrong_length'
                        WHEN list_count(vec) <> 20 THEN 'null_element' END AS bad
  FROM feature_points)
SELECT bad AS outcome, count(*) AS rows FROM t WHERE bad IS NOT NULL GROUP BY bad
UNION ALL SELECT 'accepted', count(DISTINCT point_id) FROM t WHERE bad IS NULL
UNION ALL SELECT 'repeat', count(*) - count(DISTINCT point_id) FROM t WHERE bad IS NULL
  HAVING count(*) > count(DISTINCT point_id)
"""


# ---------------------------------------------------------------- k-means

def run_kmeans(spark: SparkSession, folder: str, norms=NORMS, sets: list[str] | None = None,
               iterations: int = PASSES, quarantine: bool = False):
    """k-means from every seed set under every norm, sharing each scan of the points.

    Returns ``(runs, trace, sizes)``; see :func:`quarry.operators.cluster.kmeans`.
    With ``quarantine`` the unusable rows are written aside with their reason.
    """
    raw = tables.feature_points(spark, folder)
    if quarantine:
        out = job_dir(spark, "kmeans_points", folder)
        split_outcomes(cluster.classify_points(raw, DIM), f"{out}/clean_points", f"{out}/quarantine")
        pts = spark.read.parquet(f"{out}/clean_points")
    else:
        pts = cluster.usable_points(raw, DIM)
    seeds = seed_sets(spark, folder, sets)
    runs = [Run(f"{s}|{p}", p, dict(c)) for p in norms for s, c in seeds.items()]
    ident = fingerprint(input_identity(cluster.usable_points(raw, DIM)),
                        [(s, sorted(c.items())) for s, c in seeds.items()], list(norms), iterations)
    store = PassStore(spark, work_dir(spark, "state", "kmeans", ident), keep=1 << 30)
    return cluster.kmeans(pts, runs, DIM, iterations, store)


def kmeans_cost_traces(spark: SparkSession, folder: str, norms=NORMS, sets: list[str] | None = None) -> DataFrame:
    """Per seed set, norm and pass: centroids in use and summed distance."""
    _, trace, _ = run_kmeans(spark, folder, norms, sets, quarantine=True)
    rows = []
    for t in trace:
        seed_set, p = t["run"].split("|")
        rows.append((seed_set, int(float(p)), int(t["iteration"]), int(t["clusters"]), float(t["cost"])))
    return spark.createDataFrame(rows, "seed_set string, p int, iteration int, clusters int, cost double")


def kmeans_lp_traces(spark: SparkSession, folder: str, norms: tuple[float, ...] = (1.5, 4, 10)) -> DataFrame:
    """Per seed set, Lp norm and pass: centroids in use and summed distance, for any norms of at least 1."""
    _, trace, _ = run_kmeans(spark, folder, norms)
    rows = [(seed_set, float(p), int(t["iteration"]), int(t["clusters"]), float(t["cost"]))
            for t in trace for seed_set, p in [t["run"].rsplit("|", 1)]]
    return spark.createDataFrame(rows, "seed_set string, p double, iteration int, clusters int, cost double")


def final_centroids(spark: SparkSession, folder: str, norms=(1, 2)) -> DataFrame:
    # All runs share the stored passes of the full norm sweep.
    runs, _, sizes = run_kmeans(spark, folder)
    rows = []
    for i, r in enumerate(runs):
        seed_set, p = r.name.split("|")
        if int(float(p)) not in norms:
            continue
        for cid, vec in sorted(r.centroids.items()):
            rows.append((seed_set, int(float(p)), int(cid), [float(v) for v in vec], int(sizes[i][cid])))
    return spark.createDataFrame(rows, "seed_set string, p int, cid long, vec array<double>, size long")


def kmeans_final_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids after 20 passes per seed set and norm (1, 2), with sizes; written as a table."""
    out = job_dir(spark, "kmeans_final_centroids", folder)
    return write_table(final_centroids(spark, folder), f"{out}/centroids")


def _assignments(spark: SparkSession, folder: str, sets: list[str] | None = None) -> DataFrame:
    runs, _, _ = run_kmeans(spark, folder)
    pts = points(spark, folder)
    parts = []
    for r in runs:
        seed_set, p = r.name.split("|")
        if int(float(p)) != 2 or (sets is not None and seed_set not in sets):
            continue
        near = cluster.nearest(pts, r.centroids, 2, DIM, ["point_id"])
        parts.append(near.select(F.lit(seed_set).alias("seed_set"), "point_id", "cid", "distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kmeans_point_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable point's nearest final Euclidean centroid per seed set; written as a table."""
    out = job_dir(spark, "kmeans_point_assignments", folder)
    return write_table(_assignments(spark, folder), f"{out}/assignments")


def kmeans_until_converged(spark: SparkSession, folder: str, tol: float = 0.01,
                           max_iterations: int = 100) -> DataFrame:
    """Euclidean k-means per seed set until the summed centroid shift is at most ``tol``."""
    pts = points(spark, folder)
    rows = []
    for seed_set, seeds in seed_sets(spark, folder).items():
        cents, t, ok = cluster.kmeans_until(pts, Run(seed_set, 2, seeds), DIM, tol, max_iterations)
        for cid, vec in sorted(cents.items()):
            rows.append((seed_set, int(cid), [float(v) for v in vec], int(t), bool(ok)))
    return spark.createDataFrame(rows, "seed_set string, cid long, vec array<double>, passes int, converged boolean")


def nearest_seed_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable point's nearest seed under Euclidean distance, per seed set."""
    pts = points(spark, folder)
    parts = []
    for seed_set, seeds in seed_sets(spark, folder).items():
        near = cluster.nearest(pts, seeds, 2, DIM, ["point_id"])
        parts.append(near.select("point_id", F.lit(seed_set).alias("seed_set"), "cid", "distance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_seed_distances(spark: SparkSession, folder: str) -> DataFrame:
    """L1, L2 and L3 distance from every usable point to every seed.

    The seeds (a small fixed table) are attached to each point as a literal
    array, and the distances are plain arithmetic over array elements.
    """
    seeds = [
        F.struct(F.lit(s).alias("seed_set"), F.lit(cid).cast("long").alias("cid"),
                 F.array(*[F.lit(float(x)) for x in vec]).alias("c"))
        for s, cs in seed_sets(spark, folder).items() for cid, vec in sorted(cs.items())
    ]
    x = points(spark, folder).select("point_id", "vec", F.explode(F.array(*seeds)).alias("s"))
    diffs = [F.abs(F.col("vec")[i] - F.col("s.c")[i]) for i in range(DIM)]

    def total(terms):
        acc = terms[0]
        for t in terms[1:]:
            acc = acc + t
        return acc

    return x.select(
        "point_id",
        F.col("s.seed_set").alias("seed_set"),
        F.col("s.cid").alias("cid"),
        total(diffs).alias("l1"),
        F.sqrt(total([d * d for d in diffs])).alias("l2"),
        F.pow(total([d * d * d for d in diffs]), F.lit(1.0 / 3.0)).alias("l3"),
    )


POINT_SEED_DISTANCES_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, vec FROM feature_points
           WHERE vec IS NOT NULL AND len(vec) = 20 AND list_count(vec) = 20)
SELECT p.point_id, s.seed_set, s.cid,
  list_sum(list_transform(list_zip(p.vec, s.vec), lambda z: abs(z[1] - z[2]))) AS l1,
  sqrt(list_sum(list_transform(list_zip(p.vec, s.vec), lambda z: (z[1] - z[2]) ^ 2))) AS l2,
  list_sum(list_transform(list_zip(p.vec, s.vec), lambda z: abs(z[1] - z[2]) ^ 3)) ^ (1.0 / 3) AS l3
FROM p CROSS JOIN seed_centroids s
"""

NEAREST_SEED_ASSIGNMENT_SQL = """
WITH p AS (SELECT DISTINCT ON (point_id) point_id, vec FROM feature_points
           WHERE vec IS NOT NULL AND len(vec) = 20 AND list_count(vec) = 20),
d AS (SELECT p.point_id, s.seed_set, s.cid,
        list_sum(list_transform(list_zip(p.vec, s.vec), lambda z: (z[1] - z[2]) ^ 2)) AS d2
      FROM p CROSS JOIN seed_centroids s)
SELECT point_id, seed_set, arg_min(cid, (d2, cid)) AS cid, sqrt(min(d2)) AS distance
FROM d GROUP BY point_id, seed_set
"""


def cluster_target_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Target statistics per final Euclidean cluster of seed set 'a'."""
    assigned = _assignments(spark, folder, ["a"]).where(F.col("seed_set") == "a")
    ys = points(spark, folder).select("point_id", "y")
    return assigned.join(ys, "point_id").groupBy("cid").agg(
        F.count(F.lit(1)).alias("points"),
        F.count("y").alias("with_y"),
        F.avg("y").alias("mean_y"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def kmeans_on_svd_projection(spark: SparkSession, folder: str, components: int = 5) -> DataFrame:
    """Euclidean k-means in the space of the leading right singular vectors."""
    pts = points(spark, folder)
    spec = decompose.spectrum(pts, DIM)
    basis = spec.vectors[:, :components]
    projected = decompose.project(pts, basis, ["point_id"])
    seeds = seed_sets(spark, folder, ["a"])["a"]
    seeds_p = {cid: (np.array(v) @ basis).tolist() for cid, v in seeds.items()}
    _, trace, _ = cluster.kmeans(projected, [Run("a", 2, seeds_p)], components, PASSES)
    rows = [(int(t["iteration"]), float(t["cost"])) for t in trace]
    return spark.createDataFrame(rows, "iteration int, cost double")


# ---------------------------------------------------------------- decomposition

USABLE_POINTS_SQL = """
SELECT DISTINCT ON (point_id) point_id, vec, y, sample_set FROM feature_points
WHERE vec IS NOT NULL AND len(vec) = 20 AND list_count(vec) = 20
"""


def gramian_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentered 20 x 20 Gramian of the usable points; written as a table."""
    g = decompose.gramian_entries(points(spark, folder), DIM)
    return write_table(g, f"{job_dir(spark, 'gramian_entries', folder)}/entries")


GRAMIAN_ENTRIES_SQL = f"""
WITH p AS ({USABLE_POINTS_SQL}), r AS (SELECT range AS k FROM range(20))
SELECT a.k::INT AS i, b.k::INT AS j, sum(p.vec[a.k + 1] * p.vec[b.k + 1]) AS value
FROM p, r a, r b GROUP BY a.k, b.k
"""


def svd_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalues, singular values and signed right vectors; written as tables."""
    spec = decompose.spectrum(points(spark, folder), DIM)
    rows = [
        (c + 1, float(spec.eigenvalues[c]), float(spec.singular_values[c]), spec.vectors[:, c].tolist())
        for c in range(DIM)
    ]
    df = spark.createDataFrame(rows, "component int, eigenvalue double, singular_value double, v array<double>")
    out = job_dir(spark, "svd_spectrum", folder)
    write_table(df.select("component", "singular_value"), f"{out}/singular_values")
    write_table(df.select("component", "v"), f"{out}/right_vectors")
    return write_table(df, f"{out}/spectrum")


def svd_left_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``u`` of every usable point and kept component; written as a table."""
    pts = points(spark, folder)
    u = decompose.left_vectors(pts, decompose.spectrum(pts, DIM))
    return write_table(u, f"{job_dir(spark, 'svd_left_vectors', folder)}/u")


def target_triangles(spark: SparkSession, folder: str) -> dict[str | None, decompose.Triangle]:
    """The usable points with a target, factored by sample set; ``A`` and ``B`` are always there."""
    rows = points(spark, folder).where(F.col("y").isNotNull())
    found = decompose.triangles(rows, DIM, F.upper(F.trim(F.col("sample_set"))), "y")
    return {name: decompose.stack([], DIM + 1) for name in "AB"} | found


def _projections(spark: SparkSession, folder: str) -> list[tuple[int, float, float]]:
    """``(component, z_a, z_b)`` for kept components."""
    sets = target_triangles(spark, folder)
    spec = decompose.spectrum_of(sets.values(), DIM)
    sums = [decompose.target_sums(sets[name], spec).tolist() for name in "AB"]
    return [(c + 1, a, b) for c, a, b in zip(spec.kept(), *sums)]


def target_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Target projected on each left singular vector over sample sets A and B."""
    return spark.createDataFrame(_projections(spark, folder), "component int, z_a double, z_b double")


def predict_target_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting the target from the k leading singular directions, for every k.

    The prediction is fitted on sample set B and tested on set A.  One pass
    over the points serves all k.
    """
    sets = target_triangles(spark, folder)
    spec = decompose.spectrum_of(sets.values(), DIM)
    rows = []
    for k in range(1, len(spec.kept()) + 1):
        weights = decompose.fit_target(sets["B"], spec.vectors[:, :k])
        rows.append((k, decompose.fit_error(sets["B"], weights), decompose.fit_error(sets["A"], weights)))
    return spark.createDataFrame(rows, "k int, rmse_b double, rmse_a double")


def rank_sweep_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """``r(k) = -sum_{c <= k} z_a[c] z_b[c]`` for every rank k; written as a table."""
    rows, acc = [], 0.0
    for k, (_, za, zb) in enumerate(_projections(spark, folder), start=1):
        acc += za * zb
        rows.append((k, -acc))
    df = spark.createDataFrame(rows, "k int, r double")
    return write_table(df, f"{job_dir(spark, 'rank_sweep_residuals', folder)}/sweep")


def low_rank_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the rank-k reconstruction for k = 0..20, and its share."""
    spec = decompose.spectrum(points(spark, folder), DIM)
    tail = np.concatenate([np.cumsum(spec.eigenvalues[::-1])[::-1], [0.0]])
    total = tail[0]
    rows = [(k, float(tail[k]), float(tail[k] / total) if total > 0 else 0.0) for k in range(DIM + 1)]
    return spark.createDataFrame(rows, "k int, residual double, share double")
