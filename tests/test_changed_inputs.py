"""Jobs that save state give the new answer once their input is rewritten under the same name."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from conftest import write_table

from quarry.plans import links, points
from quarry.sources.sinks import write_tsv


def crawl(edges):
    day = [datetime(2026, 1, 1 + i % 3) for i in range(len(edges))]
    return pd.DataFrame({"src": [a for a, _ in edges], "dst": [b for _, b in edges], "crawled_at": pd.Series(day).astype("datetime64[us]")})


def test_link_jobs_follow_a_rewritten_log(spark, tmp_path):
    folder = str(tmp_path)
    write_table(folder, "links", crawl([(1, 2), (2, 1)]))
    assert links.merge_link_batches(spark, folder).count() == 2
    first = {r[0]: r for r in links.pagerank_sources_all_scores(spark, folder).collect()}
    write_table(folder, "links", crawl([(1, 2), (2, 1), (3, 1), (2, 3)]))
    merged = links.merge_link_batches(spark, folder)
    assert sorted(merged.collect()) == sorted(links.clean_link_table(spark, folder).select(merged.columns).collect())
    second = {r[0]: r for r in links.pagerank_sources_all_scores(spark, folder).collect()}
    assert set(first) == {1, 2} and set(second) == {1, 2, 3}


def test_kmeans_follows_new_seeds_and_keeps_the_norm(spark, tmp_path):
    folder = str(tmp_path)
    vecs = [[float(i + j) for j in range(20)] for i in range(6)]
    write_table(folder, "feature_points", pd.DataFrame({
        "point_id": range(6), "vec": vecs, "y": 0.0, "sample_set": "A", "loaded_at": pd.Series([datetime(2026, 1, 1)] * 6).astype("datetime64[us]")}))
    costs = []
    for start in (0.0, 3.0):
        write_table(folder, "seed_centroids", pd.DataFrame({"seed_set": ["a"], "cid": [0], "vec": [[start] * 20]}))
        rows = points.kmeans_lp_traces(spark, folder, (1.5,)).collect()
        assert {r.p for r in rows} == {1.5}
        first = min(rows, key=lambda r: r.iteration)
        assert first.cost == pytest.approx(sum(sum(abs(x - start) ** 1.5 for x in v) ** (1 / 1.5) for v in vecs))
        costs.append(first.cost)
    assert costs[0] != costs[1]


def test_tab_separated_values_stay_as_they_are(spark, tmp_path):
    write_tsv(spark.createDataFrame([(1, '  Title "x"  ', None)], "id long, title string, other string"), f"{tmp_path}/out")
    assert [r.value for r in spark.read.text(f"{tmp_path}/out").collect()] == ['1\t  Title "x"  \t']
