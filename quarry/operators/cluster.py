"""Seeded k-means under Lp distance.

Points are ``(id..., vec array<double>)`` rows of one fixed dimension; the
centroid sets are small (k rows per run) and travel to the tasks inside the
task closure.  One pass is one Spark job over the cached points:

1. each task assigns its points to the nearest centroid of every run with a
   vectorized NumPy kernel over Arrow batches, and emits only one partial row
   per (run, centroid): point count, summed distance and coordinate sums;
2. Spark sums the partial rows by (run, centroid) - a shuffle of at most
   ``tasks x runs x k`` rows, whatever the number of points;
3. the driver receives ``runs x k`` rows and forms the next centroids.

Several runs (seed sets x norms) share each scan of the points.  Equal
distances go to the lower centroid id, a centroid that receives no point is
dropped, and ids never change.  The reported cost is the sum of unsquared
distances, recorded before the update, so pass 1 reports the seeds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.vectors import is_usable
from quarry.operators.state import PassStore


@dataclass
class Run:
    """One k-means run: a name, a norm and its current centroids."""

    name: str
    p: float
    centroids: dict = field(default_factory=dict)  # cid -> list[float]


def usable_points(points: DataFrame, dim: int, key: str = "point_id") -> DataFrame:
    """Rows with a non-null vec of exactly ``dim`` non-null values, one per key.

    Copies of a key are identical rows, so any one of them stands for all;
    the distinct runs with a map-side partial aggregate.
    """
    good = points.where(is_usable("vec", dim))
    return good.dropDuplicates([key])


def classify_points(points: DataFrame, dim: int, key: str = "point_id") -> DataFrame:
    """Tag feature rows with their first failing check, or 'accepted'.

    Rejected rows keep all their columns.  Usable copies of one key collapse
    to one 'accepted' row and one 'repeat' row whose ``rows`` holds the
    number of extra copies; the collapse is a keyed aggregate, so a key with
    very many copies never gathers its rows in one place.
    """
    v = F.col("vec")
    reason = (
        F.when(v.isNull(), "null_vec")
        .when(F.size(v) != dim, "wrong_length")
        .when(F.exists(v, lambda x: x.isNull()), "null_element")
    )
    tagged = points.withColumn("outcome", reason)
    others = [c for c in points.columns if c != key]
    bad = tagged.where(F.col("outcome").isNotNull()).withColumn("rows", F.lit(1).cast("long"))
    good = (
        tagged.where(F.col("outcome").isNull())
        .groupBy(key)
        .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("_n"))
    )
    accepted = good.select(*points.columns, F.lit("accepted").alias("outcome"), F.lit(1).cast("long").alias("rows"))
    repeats = good.where(F.col("_n") > 1).select(
        *points.columns, F.lit("repeat").alias("outcome"), (F.col("_n") - 1).cast("long").alias("rows")
    )
    return bad.unionByName(accepted).unionByName(repeats)


def _check_size(runs: list[Run], dim: int) -> None:
    for r in runs:
        if not (r.p >= 1 and math.isfinite(r.p)):
            raise ValueError(f"Lp distance needs a finite p >= 1, got {r.p} in run {r.name}")


def _kernel_runs(runs: list[Run]) -> list[tuple]:
    """Plain (p, cids, matrix) tuples for the task closure, cids ascending."""
    import numpy as np

    out = []
    for r in runs:
        cids = sorted(r.centroids)
        mat = np.array([r.centroids[c] for c in cids], dtype="float64")
        out.append((float(r.p), np.array(cids, dtype="int64"), mat))
    return out


PARTIAL_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()),
    T.StructField("cid", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("total", T.ArrayType(T.DoubleType())),
])


def _partial_sums(vectors: DataFrame, kruns: list[tuple], dim: int) -> DataFrame:
    """Per task and (run, centroid): points, summed distance, coordinate sums."""

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        n_runs = len(kruns)
        counts = [np.zeros(len(c), dtype="int64") for _, c, _ in kruns]
        costs = [np.zeros(len(c)) for _, c, _ in kruns]
        totals = [np.zeros((len(c), dim)) for _, c, _ in kruns]
        for batch in batches:
            col = batch.column(0)
            if len(col) == 0:
                continue
            x = col.flatten().to_numpy(zero_copy_only=False).reshape(len(col), dim)
            for r in range(n_runs):
                p, cids, mat = kruns[r]
                if len(cids) == 0:
                    continue
                best_s = best_i = None
                # One centroid at a time keeps memory at O(batch x dim).
                for j in range(len(cids)):
                    diff = np.abs(x - mat[j])
                    if p == 1:
                        s = diff.sum(axis=1)
                    elif p == 2:
                        s = (diff * diff).sum(axis=1)
                    else:
                        s = (diff ** p).sum(axis=1)
                    if best_s is None:
                        best_s, best_i = s, np.zeros(len(s), dtype="int64")
                    else:
                        # Strictly smaller only: equal distances keep the lower cid.
                        closer = s < best_s
                        best_s = np.where(closer, s, best_s)
                        best_i = np.where(closer, j, best_i)
                dist = best_s if p == 1 else (np.sqrt(best_s) if p == 2 else best_s ** (1.0 / p))
                counts[r] += np.bincount(best_i, minlength=len(cids))
                costs[r] += np.bincount(best_i, weights=dist, minlength=len(cids))
                # Coordinate sums per centroid as one matrix product.
                onehot = np.zeros((len(best_i), len(cids)))
                onehot[np.arange(len(best_i)), best_i] = 1.0
                totals[r] += onehot.T @ x
        rows_run, rows_cid, rows_n, rows_cost, rows_total = [], [], [], [], []
        for r in range(n_runs):
            _, cids, _ = kruns[r]
            for j in np.nonzero(counts[r])[0]:
                rows_run.append(r)
                rows_cid.append(int(cids[j]))
                rows_n.append(int(counts[r][j]))
                rows_cost.append(float(costs[r][j]))
                rows_total.append(totals[r][j].tolist())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows_run, pa.int32()),
                pa.array(rows_cid, pa.int64()),
                pa.array(rows_n, pa.int64()),
                pa.array(rows_cost, pa.float64()),
                pa.array(rows_total, pa.list_(pa.float64())),
            ],
            schema=pa.schema([
                ("run", pa.int32()), ("cid", pa.int64()), ("n", pa.int64()),
                ("cost", pa.float64()), ("total", pa.list_(pa.float64())),
            ]),
        )

    return vectors.select("vec").mapInArrow(kernel, PARTIAL_SCHEMA)


def one_pass(vectors: DataFrame, runs: list[Run], dim: int) -> dict:
    """Assign every point for every run; return per-run cluster statistics.

    Result: ``{run_index: {cid: (n, cost, mean_vector)}}`` for clusters that
    received at least one point.
    """
    _check_size(runs, dim)
    kruns = _kernel_runs(runs)
    partial = _partial_sums(vectors, kruns, dim)
    summed = partial.groupBy("run", "cid").agg(
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        F.array(*[F.sum(F.col("total")[i]) for i in range(dim)]).alias("total"),
    )
    out: dict = {i: {} for i in range(len(runs))}
    for row in summed.collect():
        n = int(row["n"])
        out[row["run"]][int(row["cid"])] = (n, float(row["cost"]), [t / n for t in row["total"]])
    return out


def _state(runs: list[Run], trace: list) -> dict:
    return {
        "runs": [{"name": r.name, "p": r.p, "centroids": {str(k): v for k, v in r.centroids.items()}} for r in runs],
        "trace": trace,
    }


def _restore(meta: dict) -> tuple[list[Run], list]:
    runs = [Run(r["name"], r["p"], {int(k): v for k, v in r["centroids"].items()}) for r in meta["runs"]]
    return runs, meta["trace"]


def kmeans(vectors: DataFrame, runs: list[Run], dim: int, iterations: int = 20,
           store: PassStore | None = None) -> tuple[list[Run], list[dict], dict]:
    """Run ``iterations`` passes of every run over the same points.

    Returns the final runs (centroids after the last update), the trace -
    one dict per (run, iteration) with ``clusters`` (centroids at the start
    of the pass) and ``cost`` - and the last pass's cluster sizes per run.
    With a ``store`` every pass's centroids and trace are saved, and a
    restarted job continues from the newest saved pass.
    """
    cached = vectors.select("vec").persist(StorageLevel.MEMORY_AND_DISK)
    trace: list = []
    start = 0
    sizes: dict = {}
    if store is not None:
        found = store.latest()
        if found is not None:
            start = min(found[0], iterations)
            runs, trace = _restore(found[1])
            sizes = {int(k): {int(c): n for c, n in v.items()} for k, v in found[1].get("sizes", {}).items()}
    for t in range(start + 1, iterations + 1):
        stats = one_pass(cached, runs, dim)
        for i, r in enumerate(runs):
            trace.append({"run": r.name, "iteration": t, "clusters": len(r.centroids),
                          "cost": sum(s[1] for s in stats[i].values())})
            r.centroids = {cid: s[2] for cid, s in stats[i].items()}
        sizes = {i: {cid: s[0] for cid, s in stats[i].items()} for i in stats}
        if store is not None:
            meta = _state(runs, trace)
            meta["sizes"] = {str(i): {str(c): n for c, n in v.items()} for i, v in sizes.items()}
            store.mark(t, meta)
    cached.unpersist()
    return runs, trace, sizes


def centroid_shift(old: dict, new: dict) -> float:
    """Summed Euclidean distance between centroids present in both sets."""
    total = 0.0
    for cid in old.keys() & new.keys():
        total += math.sqrt(sum((a - b) ** 2 for a, b in zip(old[cid], new[cid])))
    return total


def kmeans_until(vectors: DataFrame, run: Run, dim: int, tol: float = 0.01,
                 max_iterations: int = 100) -> tuple[dict, int, bool]:
    """Euclidean-style k-means until the centroid shift is at most ``tol``.

    Pass t starts from C_t and forms C_t+1.  At the first t whose shift is
    at most ``tol`` the job returns C_t, t and True; after ``max_iterations``
    passes without that it returns C_max, max and False.
    """
    cached = vectors.select("vec").persist(StorageLevel.MEMORY_AND_DISK)
    current = dict(run.centroids)
    try:
        for t in range(1, max_iterations + 1):
            stats = one_pass(cached, [Run(run.name, run.p, current)], dim)[0]
            nxt = {cid: s[2] for cid, s in stats.items()}
            if centroid_shift(current, nxt) <= tol:
                return current, t, True
            if t == max_iterations:
                return current, t, False
            current = nxt
    finally:
        cached.unpersist()
    return current, 0, False


def centroid_literal(centroids: dict) -> list[tuple[int, list[float]]]:
    return sorted((int(c), list(map(float, v))) for c, v in centroids.items())


def nearest(points: DataFrame, centroids: dict, p: float, dim: int,
            keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``cid`` and ``distance`` of each point's nearest centroid."""
    cents = centroid_literal(centroids)
    _check_size([Run("x", p, centroids)], dim)
    schema = T.StructType(
        [f for f in points.select(*keep).schema.fields]
        + [T.StructField("cid", T.LongType()), T.StructField("distance", T.DoubleType())]
    )
    cids_list = [c for c, _ in cents]
    mat_list = [v for _, v in cents]

    def kernel(batches):
        import numpy as np
        import pyarrow as pa

        cids = np.array(cids_list, dtype="int64")
        mat = np.array(mat_list, dtype="float64").reshape(len(cids_list), dim)
        for batch in batches:
            vec = batch.column(batch.schema.get_field_index("vec"))
            n = len(vec)
            x = vec.flatten().to_numpy(zero_copy_only=False).reshape(n, dim)
            best_s = np.full(n, np.inf)
            best_i = np.zeros(n, dtype="int64")
            for j in range(len(cids)):
                diff = np.abs(x - mat[j])
                s = diff.sum(axis=1) if p == 1 else ((diff * diff).sum(axis=1) if p == 2 else (diff ** p).sum(axis=1))
                closer = s < best_s
                best_s = np.where(closer, s, best_s)
                best_i = np.where(closer, j, best_i)
            dist = best_s if p == 1 else (np.sqrt(best_s) if p == 2 else best_s ** (1.0 / p))
            arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            arrays += [pa.array(cids[best_i], pa.int64()), pa.array(dist, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["cid", "distance"])

    return points.select(*dict.fromkeys(keep + ["vec"])).mapInArrow(kernel, schema)
