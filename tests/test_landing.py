"""Text parsers and whole-from-text jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same, duck_for
from quarry.plans import landing as L
from quarry.sources import lines as T

SQL_CASES = [
    (L.read_edge_lines, L.READ_EDGE_LINES_SQL),
    (L.read_point_lines, L.READ_POINT_LINES_SQL),
    (L.read_seed_lines, L.READ_SEED_LINES_SQL),
    (L.read_rating_lines, L.READ_RATING_LINES_SQL),
    (L.read_watch_matrix_lines, L.READ_WATCH_MATRIX_LINES_SQL),
    (L.read_title_lines, L.READ_TITLE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder).toPandas(), duck_for(folder).execute(sql).fetchdf())


def made_up_lines(spark, name, lines):
    return spark.createDataFrame([(name, i, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")


def test_edge_parser_reasons(spark):
    # Made-up landed lines with the usual defects.
    df = made_up_lines(spark, "graph/a.tsv", [
        "1\t2", "3 4", "5\t6\textra", "7\t8\t", "9\t10\r", "", "# comment", "-1\t2", "x\t3", "11",
        "99999999999999999999\t1",
    ])
    parsed = T.parse_edges(df)
    rows = parsed.rows.toPandas()
    assert list(zip(rows.line_no, rows.src, rows.dst)) == [(0, 1, 2), (1, 3, 4), (2, 5, 6), (3, 7, 8), (4, 9, 10)]
    reasons = dict(parsed.rejected.select("line_no", "reason").collect())
    assert reasons == {5: "empty", 6: "not_an_id", 7: "not_an_id", 8: "not_an_id", 9: "too_few_fields",
                       10: "id_out_of_range"}
    tab_only = T.parse_edges(df, separator="\\t").rows.toPandas()
    assert 1 not in set(tab_only.line_no)


def test_vector_and_rating_parsers(spark):
    good = " ".join(["1.5"] * 19 + ["2e-3"])
    df = made_up_lines(spark, "points/p.txt", [
        good, good + " ", good.replace(" ", "\t", 3), ",".join(["1"] * 20), " ".join(["1"] * 19),
        " ".join(["nan"] * 20), " ".join(["1"] * 19 + ["-4"]),
    ])
    vec = T.parse_vectors(df, 20).rows.toPandas()
    assert list(vec.line_no) == [0, 1, 2, 6]
    assert vec.vec.iloc[0][-1] == pytest.approx(0.002)
    non_neg = T.parse_vectors(df, 20, non_negative=True)
    assert dict(non_neg.rejected.select("line_no", "reason").collect())[6] == "negative"
    rdf = made_up_lines(spark, "ratings/ratings-train-1.txt", ["1\t2\t3.5", "1 2 3", "1\t2", "1\t2\t3\t4", "1\t2\tfive"])
    rat = T.parse_ratings(rdf).rows.toPandas()
    assert list(zip(rat.seq, rat.dataset, rat.user_id, rat.item_id, rat.rating)) == [(0, "train", 1, 2, 3.5)]


def test_text_files_read_in_several_splits_round_trip(spark, tmp_path):
    # Made-up files, long enough to be cut into many splits.
    rng = np.random.default_rng(1)
    expected = []
    for f in ("a/one.txt", "b/two.txt"):
        path = tmp_path / f
        path.parent.mkdir(parents=True, exist_ok=True)
        content = [" ".join(map(str, rng.integers(0, 1000, rng.integers(1, 30)))) for _ in range(3000)]
        path.write_text("\n".join(content) + "\n")
        expected += [(f, i, s) for i, s in enumerate(content)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = T.read_text_lines(spark, str(tmp_path / "*" / "*.txt"), root=str(tmp_path))
        assert got.rdd.getNumPartitions() > 4
        got = got.toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert_same(got, pd.DataFrame(expected, columns=["file_name", "line_no", "line"]))


def test_text_kmeans_matches_brute_force(spark, sf):
    pts = L.read_point_lines(spark, sf).toPandas().sort_values(["file_name", "line_no"])
    seeds = L.read_seed_lines(spark, sf).toPandas()
    seeds = seeds[seeds.seed_set == "a"]
    x = np.stack(pts.vec.map(np.asarray).values)
    c = {r.cid: np.asarray(r.vec) for r in seeds.itertuples()}
    costs = []
    for _ in range(20):
        ids = sorted(c)
        d = np.abs(x[:, None, :] - np.array([c[i] for i in ids])[None]).sum(-1)
        a = d.argmin(1)
        costs.append(d[np.arange(len(x)), a].sum())
        c = {ids[j]: x[a == j].mean(0) for j in np.unique(a)}
    got = L.kmeans_l1_from_text_files(spark, sf).toPandas().sort_values("iteration")
    np.testing.assert_allclose(got.cost.values, costs, rtol=1e-9)


def test_text_recommendations_match_dense(spark, sf):
    viewers = L.parse_watch(spark, sf).rows.toPandas().sort_values(["file_name", "line_no"])
    r = np.stack(viewers.vec.map(np.asarray).values)
    q, p = r.sum(0), r.sum(1)
    with np.errstate(all="ignore"):
        s = np.where(np.outer(q, q) > 0, (r.T @ r) / np.sqrt(np.outer(q, q)), 0.0)
        t = np.where(np.outer(p, p) > 0, (r @ r.T) / np.sqrt(np.outer(p, p)), 0.0)
    got = L.recommend_shows_from_text(spark, sf).toPandas()
    for method, scores in (("item", r @ s), ("user", t @ r)):
        g = got[got.method == method].sort_values(["file_name", "line_no", "position"])
        g = g.groupby(["file_name", "line_no"]).show_id.apply(list)
        for k, key in enumerate(zip(viewers.file_name, viewers.line_no)):
            c = np.arange(100)
            sc = np.round(scores[k, c], 9)
            assert g[key] == list(c[np.lexsort((c, -sc))][:5])


def test_text_factorization_trace(spark, sf):
    got = L.factorize_from_text_ratings(spark, sf, epochs=5).toPandas().sort_values("epoch")
    assert len(got) == 5
    assert np.isfinite(got.objective).all() and np.isfinite(got.val_sse).all()
    assert got.objective.iloc[-1] < got.objective.iloc[0]


def test_text_lines_end_at_any_line_break(spark, tmp_path):
    # Made-up file mixing Windows, old Mac and Unix line breaks.
    (tmp_path / "mixed.txt").write_bytes(b"a\t1\r\nb\t2\rc\t3\n")
    got = T.read_text_lines(spark, str(tmp_path / "mixed.txt"), root=str(tmp_path)).toPandas()
    assert list(zip(got.file_name, got.line_no, got.line)) == [
        ("mixed.txt", 0, "a\t1"), ("mixed.txt", 1, "b\t2"), ("mixed.txt", 2, "c\t3")]


def test_kmeans_from_files_in_several_splits(spark, tmp_path):
    rng = np.random.default_rng(9)
    x = rng.random((900, 20)).round(3)
    lines = [" ".join(map(str, row)) for row in x]
    (tmp_path / "points").mkdir()
    # Made-up defects; a lone carriage return is no line break.
    (tmp_path / "points" / "one.txt").write_bytes("\n".join([*lines[:600], "1 2 3", lines[0] + "\r" + lines[1], ""]).encode())
    (tmp_path / "points" / "two.txt").write_bytes("\r\n".join([*lines[600:], ""]).encode())
    (tmp_path / "a").write_text("\n".join(["nan", lines[3], lines[3], lines[7].replace(" ", "\t")]))
    (tmp_path / "b").write_text("\n".join(lines[10:14]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = L.kmeans_from_files(spark, str(tmp_path / "points"), {s: str(tmp_path / s) for s in "ab"}, 1.5, 4).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wanted = []
    for name, c in (("a", x[[3, 3, 7]]), ("b", x[10:14])):
        for t in range(1, 5):
            d = (np.abs(x[:, None] - c) ** 1.5).sum(-1) ** (1 / 1.5)
            wanted.append((name, t, pytest.approx(d.min(1).sum())))
            c = np.array([x[d.argmin(1) == j].mean(0) for j in range(len(c)) if (d.argmin(1) == j).any()])
    assert sorted(map(tuple, got)) == wanted
    (tmp_path / "none").write_text("nan\n")
    with pytest.raises(ValueError, match="no seed line"):
        L.kmeans_from_files(spark, str(tmp_path / "points"), {"x": str(tmp_path / "none")})
