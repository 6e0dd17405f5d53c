"""Link analysis and crawl-log jobs against SQL, brute force and small graphs."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for, write_table
from quarry.operators.state import PassStore
from quarry.plans import links

SQL_CASES = [
    (links.validate_links, links.VALIDATE_LINKS_SQL),
    (links.clean_link_table, links.CLEAN_LINK_TABLE_SQL),
    (links.merge_link_batches, links.CLEAN_LINK_TABLE_SQL),
    (links.link_adjacency_lists, links.LINK_ADJACENCY_LISTS_SQL),
    (links.transition_matrix_entries, links.TRANSITION_MATRIX_ENTRIES_SQL),
    (links.duplicate_page_addresses, links.DUPLICATE_PAGE_ADDRESSES_SQL),
    (links.node_degrees, links.NODE_DEGREES_SQL),
    (links.pagerank_sources_all_scores, links.PAGERANK_SOURCES_ALL_SCORES_SQL),
    (links.pagerank_fixed_all_scores, links.PAGERANK_FIXED_ALL_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same(job(spark, sf).toPandas(), duck.execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql", SQL_CASES[:3], ids=[c[0].__name__ for c in SQL_CASES[:3]])
def test_odd_rows_match_sql(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd).toPandas(), duck_for(odd).execute(sql).fetchdf())


def _edges(duck, known: bool):
    where = "dst IS NOT NULL"
    if known:
        where += " AND src IN (SELECT node_id FROM web_nodes) AND dst IN (SELECT node_id FROM web_nodes)"
    return duck.execute(f"SELECT DISTINCT src, dst FROM links WHERE {where}").fetchdf()


def test_hits_matches_dense_iteration(spark, sf, duck):
    nodes = duck.execute("SELECT node_id FROM web_nodes ORDER BY node_id").fetchdf().node_id.to_numpy()
    e = _edges(duck, known=True)
    pos = {n: i for i, n in enumerate(nodes)}
    s = np.array([pos[x] for x in e.src])
    d = np.array([pos[x] for x in e.dst])
    a = np.ones(len(nodes))
    for _ in range(40):
        h = np.zeros(len(nodes))
        np.add.at(h, s, a[d])
        h /= h.max()
        a = np.zeros(len(nodes))
        np.add.at(a, d, h[s])
        a /= a.max()
    got = links.hits_all_scores(spark, sf).toPandas().set_index("node_id").loc[nodes]
    np.testing.assert_allclose(got.hub.values, h, atol=1e-9)
    np.testing.assert_allclose(got.authority.values, a, atol=1e-9)


def test_extremes_follow_full_table(spark, sf):
    scores = links.pagerank_sources_all_scores(spark, sf).toPandas()
    ext = links.pagerank_sources_extremes(spark, sf).toPandas()
    top = scores.sort_values(["score", "node_id"], ascending=[False, True]).head(5)
    bottom = scores.sort_values(["score", "node_id"], ascending=[True, True]).head(5)
    got_top = ext[ext.side == "top"].sort_values("position")
    got_bottom = ext[ext.side == "bottom"].sort_values("position")
    assert list(got_top.node_id) == list(top.node_id)
    assert list(got_bottom.node_id) == list(bottom.node_id)
    assert list(got_top.position) == [1, 2, 3, 4, 5]


def test_fixed_extremes_quarantine_bad_links(spark, sf, duck):
    ext = links.pagerank_fixed_extremes(spark, sf).toPandas()
    full = links.pagerank_fixed_all_scores(spark, sf).toPandas()
    top = full.sort_values(["score", "node_id"], ascending=[False, True]).head(5)
    assert list(ext[ext.side == "top"].sort_values("position").node_id) == list(top.node_id)


def _small(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


def test_daily_merge_restarts_and_is_idempotent(spark, tmp_path):
    from quarry.operators.merge import DailyEdgeMerge

    ts = pd.to_datetime
    pdf = pd.DataFrame({
        "src": [1, 1, 2, 2, 3, 1],
        "dst": [2, 2, 3, None, 1, 2],
        "crawled_at": [ts("2026-01-02 10:00"), ts("2026-01-01 09:00"), ts("2026-01-02 11:00"),
                       ts("2026-01-03 00:00"), None, ts("2026-01-02 10:00")],
    })
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("crawled_at", pa.timestamp("us"))])
    write_table(str(tmp_path), "links", pdf, schema)
    log = spark.read.parquet(str(tmp_path / "links.parquet"))
    merge = DailyEdgeMerge(spark, str(tmp_path / "table"))
    merge.stage(log)
    # A stop after the first day: only that day is in the table.
    merge.merge_day(merge.batches()[0], set())
    first = merge.table().toPandas()
    assert set(zip(first.src, first.dst)) == {(1, 2)}
    merge.merge_log(log)
    merge.merge_log(log)
    got = merge.table().toPandas().sort_values(["src", "dst"]).reset_index(drop=True)
    con = duck_for(str(tmp_path))
    assert_same(got, con.execute(links.CLEAN_LINK_TABLE_SQL).fetchdf())
    row = got[(got.src == 3) & (got.dst == 1)].iloc[0]
    assert pd.isna(row.first_crawled_at) and row.crawls == 0


def test_host_totals_add_up_to_pagerank_mass(spark, sf):
    hosts = links.host_rank_totals(spark, sf).toPandas()
    scores = links.pagerank_fixed_all_scores(spark, sf).toPandas()
    assert hosts.pages.sum() == len(scores)
    assert hosts.total_score.sum() == pytest.approx(scores.score.sum(), rel=1e-9)


def test_sketches_are_within_bounds(spark, sf, duck):
    exact = duck.execute(
        "SELECT count(DISTINCT x) FROM (SELECT src AS x FROM links UNION ALL "
        "SELECT dst FROM links WHERE dst IS NOT NULL)").fetchone()[0]
    est = links.approx_distinct_nodes(spark, sf).first()["distinct_nodes"]
    assert abs(est - exact) / exact <= 0.02
    heavy = links.approx_heavy_linked_pages(spark, sf).toPandas()
    shares = duck.execute(
        "SELECT dst AS node_id, count(*) / (SELECT count(*) FROM links WHERE dst IS NOT NULL) AS share "
        "FROM links WHERE dst IS NOT NULL GROUP BY dst HAVING share >= 0.01").fetchdf()
    assert_same(heavy, shares)
    degrees = np.sort(duck.execute(
        "SELECT count(DISTINCT dst) AS d FROM links GROUP BY src").fetchdf().d.to_numpy())
    for row in links.approx_out_degree_quantiles(spark, sf).collect():
        lo = np.searchsorted(degrees, row.out_degree, "left") / len(degrees)
        hi = np.searchsorted(degrees, row.out_degree, "right") / len(degrees)
        assert lo - 0.01 <= row.q <= hi + 0.01


def test_sparse_matrix_operators_match_dense(spark):
    from quarry.operators import matrix as M

    rng = np.random.default_rng(2)
    a = (rng.random((6, 5)) < 0.5) * rng.integers(1, 4, (6, 5))
    b = (rng.random((5, 4)) < 0.5) * rng.integers(1, 4, (5, 4))

    def entries(x):
        i, j = np.nonzero(x)
        return spark.createDataFrame([(int(p), int(q), float(x[p, q])) for p, q in zip(i, j)],
                                     "i long, j long, value double")

    def dense(df, shape):
        out = np.zeros(shape)
        for r in df.collect():
            out[r.i, r.j] = r.value
        return out

    np.testing.assert_allclose(dense(M.matmul(entries(a), entries(b)), (6, 4)), a @ b)
    np.testing.assert_allclose(dense(M.transpose(entries(a)), (5, 6)), a.T)
    rows = M.marginals(entries(a), "i")
    cols = M.marginals(entries(a), "j")
    norm = dense(M.degree_normalize(entries(a), rows, cols), (6, 5))
    p, q = a.sum(1), a.sum(0)
    with np.errstate(all="ignore"):
        exp = np.where(np.outer(p, q) > 0, a / np.sqrt(np.outer(p, q)), 0.0)
    np.testing.assert_allclose(norm, exp)
    x = spark.createDataFrame([(j, float(j + 1)) for j in range(5)], "id long, score double")
    y = {r.id: r.score for r in M.matvec(entries(a), x).collect()}
    full = a @ np.arange(1, 6)
    assert all(y.get(i, 0.0) == pytest.approx(full[i]) for i in range(6))
    ids = spark.createDataFrame([(i,) for i in range(8)], "id long")
    filled = {r.id: r.score for r in M.fill_scores(M.max_normalize(M.matvec(entries(a), x)), ids).collect()}
    assert len(filled) == 8 and max(filled.values()) == pytest.approx(1.0)


def test_submatrix_and_result_export(spark, tmp_path):
    from quarry.operators import matrix as M
    from quarry.sources.sinks import write_result

    entries = spark.createDataFrame([(i, j, float(i * 10 + j)) for i in range(5) for j in range(5)],
                                    "i long, j long, value double")
    ids = spark.createDataFrame([(1,), (3,)], "id long")
    got = M.submatrix(entries, rows=(1, 2), cols=ids).orderBy("i", "j").collect()
    assert [(r.i, r.j) for r in got] == [(1, 1), (1, 3), (2, 1), (2, 3)]
    write_result(entries.where("i = 0"), str(tmp_path / "lines"), "%d -> %d: %.1f", ["i", "j", "value"], ["j"])
    lines = [r.value for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert lines == [f"0 -> {j}: {float(j):.1f}" for j in range(5)]


@pytest.fixture(scope="module")
def small_crawl(spark, tmp_path_factory):
    """A made-up crawl of 30 pages, some never crawled, with links of two months."""
    rng = np.random.default_rng(12)
    folder = tmp_path_factory.mktemp("crawl")
    log = pd.DataFrame({"src": rng.integers(0, 25, 200), "dst": pd.array(rng.integers(0, 34, 200), "Int64"),
                        "crawled_at": pd.to_datetime(rng.choice(["2026-03-31 23:59", "2026-04-01 00:00", "2026-05-01 00:00"], 200))})
    log.loc[:3, "dst"], log.loc[4:9, "crawled_at"] = None, None
    log.astype({"crawled_at": "datetime64[us]"}).to_parquet(folder / "links.parquet")
    pd.DataFrame({"node_id": range(30), "url": None, "first_seen": pd.Timestamp("2026-01-01")}).astype(
        {"url": "string"}).to_parquet(folder / "web_nodes.parquet")
    return str(folder), log


def plain_pagerank(edges: set, start: np.ndarray, added: np.ndarray) -> np.ndarray:
    score, n = start, len(start)
    degree = np.bincount([u for u, _ in edges], minlength=n)
    for _ in range(40):
        new = np.zeros(n)
        for v in {v for _, v in edges}:
            new[v] = 0.8 * sum(score[u] / degree[u] for u, w in edges if w == v) + added[v]
        score = new
    return score


def known_links(log: pd.DataFrame) -> set:
    return {(int(u), int(v)) for u, v in zip(log.src, log.dst) if not pd.isna(v) and v < 30}


def test_movers_since_a_day(spark, small_crawl):
    folder, log = small_crawl
    even = np.full(30, 1 / 30)
    after = plain_pagerank(known_links(log), even, even * 0.2)
    before = plain_pagerank(known_links(log[log.crawled_at < "2026-04-01"]), even, even * 0.2)
    order = sorted(range(30), key=lambda v: (-(after - before)[v], v))
    found = links.pagerank_movers_since(spark, folder).toPandas().sort_values(["side", "position"], ascending=[False, True])
    assert list(found.node_id[:5]) == order[:5]
    assert set(found.node_id[5:]) == set(order[-5:])
    np.testing.assert_allclose(found.score_after, after[found.node_id], atol=1e-12)
    np.testing.assert_allclose(found.score_before, before[found.node_id], atol=1e-12)


def test_rank_from_trusted_pages(spark, small_crawl):
    folder, log = small_crawl
    share = np.isin(np.arange(30), [3, 8]) / 2
    even = np.full(30, 1 / 30)
    found = links.rank_from_trusted_pages(spark, folder, [3, 8]).toPandas().sort_values("node_id")
    np.testing.assert_allclose(found.trust, plain_pagerank(known_links(log), share, share * 0.2), atol=1e-12)
    np.testing.assert_allclose(found.score, plain_pagerank(known_links(log), even, even * 0.2), atol=1e-12)
    assert found.ratio.isna().sum() == (found.score == 0).sum()


def test_pages_to_crawl_next(spark, small_crawl):
    folder, log = small_crawl
    scores = {r.node_id: r.score for r in links.source_pagerank_scores(spark, folder).collect()}
    waiting = {int(v) for v in log.dst.dropna()} - set(log.src) - set(range(30))
    order = sorted(waiting, key=lambda v: (-round(scores.get(v, -1), 15), v))
    found = links.pages_to_crawl_next(spark, folder).orderBy("position").collect()
    assert [(r.node_id, r.position) for r in found] == [(v, i + 1) for i, v in enumerate(order)] and order
    assert all(r.linking_pages == log.src[log.dst == r.node_id].nunique() and r.score == scores.get(r.node_id) for r in found)


def test_convergence_trace_matches_sql(spark, small_crawl):
    folder, _ = small_crawl
    assert_same(links.pagerank_convergence_trace(spark, folder).toPandas(),
                duck_for(folder).execute(links.PAGERANK_CONVERGENCE_TRACE_SQL).fetchdf())


def test_saved_passes_leave_no_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        files = disk.getAllFiles()
        return {n for n in (files.apply(i).getName() for i in range(files.size())) if n.startswith("shuffle_")}

    before = shuffles()
    store = PassStore(spark, str(tmp_path))
    scores = spark.range(1000).groupBy((F.col("id") % 7).alias("node_id")).agg(F.sum("id").alias("score"))
    store.save(1, {"scores": scores})
    # Spark deletes them in the background.
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
