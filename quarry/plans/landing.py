"""Jobs over the landing zone of delimited text files (``raw_lines``).

Each reader parses one kind of file into a typed table and writes the lines
that do not parse, with file, line number and reason, to a quarantine.  The
whole-from-text jobs chain a reader with the matching analysis: PageRank and
HITS over edge files, L1 k-means over point and seed files, SGD over rating
files and collaborative filtering over viewing-matrix files.

Every job takes the lines table's folder and, as keyword arguments, the
paths (file name prefixes or names) of the files it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster, linkrank
from quarry.operators import factorize as mf
from quarry.operators import recommend as cf
from quarry.operators.cluster import Run
from quarry.operators.ranking import extremes, extremes_report
from quarry.operators.state import PassStore
from quarry.session import fingerprint, input_identity, work_dir
from quarry.sources import tables
from quarry.sources.lines import (
    parse_edges, parse_names, parse_ratings, parse_vectors, read_text_lines, under, write_parsed,
)
from quarry.sources.sinks import write_lines, write_table, write_tsv

DIM = 20
WIDTH = 600
BETA = 0.8
PASSES = 40


def job_dir(spark: SparkSession, job: str, folder: str, *extra) -> str:
    return work_dir(spark, job, fingerprint(folder, *extra))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_lines(spark, folder)


# ---------------------------------------------------------------- readers

def read_edge_lines(spark: SparkSession, folder: str, prefix: str = "graph/") -> DataFrame:
    """Edge files into ``(file_name, line_no, src, dst)``; bad lines quarantined."""
    out = job_dir(spark, "read_edge_lines", folder, prefix)
    parsed = parse_edges(under(lines(spark, folder), prefix))
    return write_parsed(parsed, f"{out}/edges", f"{out}/quarantine")


def read_point_lines(spark: SparkSession, folder: str, prefix: str = "points/") -> DataFrame:
    """Dense 20-value vector files into ``(file_name, line_no, vec)``; bad lines quarantined."""
    out = job_dir(spark, "read_point_lines", folder, prefix)
    parsed = parse_vectors(under(lines(spark, folder), prefix), DIM)
    return write_parsed(parsed, f"{out}/points", f"{out}/quarantine")


SEED_FILES = {"a": "seeds/seeds-a.txt", "b": "seeds/seeds-b.txt"}


def read_seed_lines(spark: SparkSession, folder: str, files: dict[str, str] | None = None) -> DataFrame:
    """Seed files into ``(seed_set, cid = line_no, vec)``; bad lines quarantined."""
    files = files or SEED_FILES
    out = job_dir(spark, "read_seed_lines", folder, sorted(files.items()))
    src = lines(spark, folder).where(F.col("file_name").isin(list(files.values())))
    parsed = parse_vectors(src, DIM)
    set_of = F.create_map(*[x for s, f in files.items() for x in (F.lit(f), F.lit(s))])
    parsed.rows = parsed.rows.select(
        set_of[F.col("file_name")].alias("seed_set"), F.col("line_no").alias("cid"), "vec"
    )
    return write_parsed(parsed, f"{out}/seeds", f"{out}/quarantine")


def read_rating_lines(spark: SparkSession, folder: str, prefix: str = "ratings/") -> DataFrame:
    """Tab-separated rating files into typed ratings with a file sequence number."""
    out = job_dir(spark, "read_rating_lines", folder, prefix)
    parsed = parse_ratings(under(lines(spark, folder), prefix))
    return write_parsed(parsed, f"{out}/ratings", f"{out}/quarantine")


def parse_watch(spark: SparkSession, folder: str, prefix: str = "watch/"):
    return parse_vectors(under(lines(spark, folder), prefix), WIDTH, separator=" +", non_negative=True)


def read_watch_matrix_lines(spark: SparkSession, folder: str, prefix: str = "watch/") -> DataFrame:
    """Dense viewing-matrix lines into sparse non-zero ``(file_name, line_no, show_id, value)``."""
    out = job_dir(spark, "read_watch_matrix_lines", folder, prefix)
    parsed = parse_watch(spark, folder, prefix)
    parsed.rows = cf.sparse_entries(parsed.rows, ["file_name", "line_no"], vec="vec")
    return write_parsed(parsed, f"{out}/entries", f"{out}/quarantine")


def read_title_lines(spark: SparkSession, folder: str, file: str = "shows/shows.txt") -> DataFrame:
    """The show-name file into ``(show_id = line_no, name)``, lines kept as stored."""
    out = job_dir(spark, "read_title_lines", folder, file)
    names = parse_names(lines(spark, folder).where(F.col("file_name") == file))
    return write_table(names, f"{out}/names")


# ---------------------------------------------------------------- whole jobs

def _state(spark: SparkSession, job: str, df: DataFrame, *params) -> PassStore:
    return PassStore(spark, work_dir(spark, "state", job, fingerprint(input_identity(df), *params)), every=5)


def pagerank_from_text_edges(spark: SparkSession, folder: str, prefix: str = "graph/") -> DataFrame:
    """Tab-separated edge files -> source-set PageRank, 40 passes -> five highest and lowest."""
    out = job_dir(spark, "pagerank_from_text_edges", folder, prefix)
    parsed = parse_edges(under(lines(spark, folder), prefix), separator="\\t")
    edges = write_parsed(parsed, f"{out}/edges", f"{out}/quarantine").select("src", "dst").distinct()
    scores = linkrank.pagerank_sources(edges, BETA, PASSES, _state(spark, "text_pagerank", edges, BETA, PASSES))
    ext = write_table(extremes(scores, 5), f"{out}/extremes")
    write_lines(extremes_report(ext), f"{out}/report")
    return ext


def pagerank_hits_from_text_edges(spark: SparkSession, folder: str, prefix: str = "graph/") -> DataFrame:
    """Edge files -> fixed-set PageRank and HITS over all endpoints -> five highest and lowest of each."""
    out = job_dir(spark, "pagerank_hits_from_text_edges", folder, prefix)
    parsed = parse_edges(under(lines(spark, folder), prefix))
    edges = write_parsed(parsed, f"{out}/edges", f"{out}/quarantine").select("src", "dst").distinct()
    nodes = edges.select(F.col("src").alias("node_id")).union(edges.select(F.col("dst").alias("node_id"))).distinct()
    pr = linkrank.pagerank_fixed(edges, nodes, BETA, PASSES, _state(spark, "text_pagerank_fixed", edges, BETA, PASSES))
    hubs = linkrank.hits(edges, nodes, PASSES, _state(spark, "text_hits", edges, PASSES))
    parts = [
        extremes(pr, 5).select(F.lit("pagerank").alias("measure"), "*"),
        extremes(hubs.select("node_id", F.col("hub").alias("score")), 5).select(F.lit("hub").alias("measure"), "*"),
        extremes(hubs.select("node_id", F.col("authority").alias("score")), 5).select(
            F.lit("authority").alias("measure"), "*"),
    ]
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return write_table(result, f"{out}/extremes")


def kmeans_l1_from_text_files(spark: SparkSession, folder: str, points_prefix: str = "points/",
                              seeds_file: str = "seeds/seeds-a.txt", iterations: int = 20) -> DataFrame:
    """Point and seed files -> 20 passes of L1 k-means -> cost per pass."""
    out = job_dir(spark, "kmeans_l1_from_text_files", folder, points_prefix, seeds_file)
    raw = lines(spark, folder)
    pts = write_parsed(parse_vectors(under(raw, points_prefix), DIM), f"{out}/points", f"{out}/quarantine")
    seeds_parsed = parse_vectors(raw.where(F.col("file_name") == seeds_file), DIM)
    seed_table = write_parsed(seeds_parsed, f"{out}/seeds", f"{out}/seed_quarantine")
    seed_rows = seed_table.collect()
    seeds = {int(r["line_no"]): [float(x) for x in r["vec"]] for r in seed_rows}
    if not seeds:
        raise ValueError(f"no seed line of {seeds_file} parses")
    store = PassStore(spark, work_dir(spark, "state", "text_kmeans", fingerprint(input_identity(pts), sorted(seeds.items()), iterations)),
                      keep=1 << 30)
    _, trace, _ = cluster.kmeans(pts, [Run("a", 1, seeds)], DIM, iterations, store)
    return spark.createDataFrame([(int(t["iteration"]), float(t["cost"])) for t in trace], "iteration int, cost double")


def kmeans_from_files(spark: SparkSession, points_path: str, seed_paths: dict[str, str], norm: float = 2,
                      iterations: int = 20) -> DataFrame:
    """Text files of points, and one of seeds for each run -> k-means -> cost per pass of every run.

    ``seed_paths`` maps a run's name to its seed file; the runs share each pass
    over the points.  Only a newline ends a line.  Lines without exactly 20
    numbers are written to a quarantine with file, line number and reason.
    """
    out = job_dir(spark, "kmeans_from_files", points_path, sorted(seed_paths.items()))

    def vectors(path: str, name: str) -> DataFrame:
        lines = read_text_lines(spark, path, line_end="\n")
        return write_parsed(parse_vectors(lines, DIM), f"{out}/{name}", f"{out}/{name}-quarantine")

    points = vectors(points_path, "points")
    runs = []
    for name, path in seed_paths.items():
        seeds = vectors(path, f"seeds-{name}").orderBy("file_name", "line_no").collect()
        if not seeds:
            raise ValueError(f"no seed line of {path} parses")
        runs.append(Run(name, norm, {i: list(r["vec"]) for i, r in enumerate(seeds)}))
    _, trace, _ = cluster.kmeans(points, runs, DIM, iterations)
    return spark.createDataFrame([(t["run"], t["iteration"], float(t["cost"])) for t in trace],
                                 "seeds string, iteration int, cost double")


def factorize_from_text_ratings(spark: SparkSession, folder: str, prefix: str = "ratings/",
                                k: int = 20, epochs: int = 40, lam: float = 0.1, eta: float = 0.03,
                                seed: int = 7, blocks: int = mf.BLOCKS) -> DataFrame:
    """Rating files -> 40 SGD epochs in file order -> objective and validation error per epoch."""
    out = job_dir(spark, "factorize_from_text_ratings", folder, prefix)
    parsed = parse_ratings(under(lines(spark, folder), prefix))
    rows = write_parsed(parsed, f"{out}/ratings", f"{out}/quarantine").withColumnRenamed("item_id", "movie_id")
    files = [r[0] for r in rows.select("file_name").distinct().orderBy("file_name").collect()]
    rank = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(i))])
    train = rows.where(F.col("dataset") == "train").select(
        "user_id", "movie_id", "rating",
        (rank[F.col("file_name")].cast("long") * F.lit(1 << 40) + F.col("seq")).alias("file_order"),
    )
    val = rows.where(F.col("dataset") == "val").select("user_id", "movie_id", "rating")

    def val_sse(epoch, factors):
        return [float(mf.squared_error(val, factors).first()["sse"])]

    store = PassStore(spark, work_dir(spark, "state", "text_factorize",
                                      fingerprint(input_identity(train), k, epochs, lam, eta, seed, blocks)), keep=2)
    factors, trace = mf.factorize(train, k, epochs, lam, eta, seed, blocks, order="file_order",
                                  store=store, after_epoch=val_sse)
    write_table(factors.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), "vec"),
                f"{out}/user_factors")
    write_table(factors.where(F.col("kind") == "movie").select(F.col("id").alias("item_id"), "vec"),
                f"{out}/item_factors")
    return spark.createDataFrame([(int(t[0]), float(t[1]), float(t[2])) for t in trace],
                                 "epoch int, objective double, val_sse double")


def recommend_shows_from_text(spark: SparkSession, folder: str, matrix_prefix: str = "watch/",
                              names_file: str = "shows/shows.txt", top: int = 5,
                              candidates: list[int] | None = None) -> DataFrame:
    """Viewing-matrix and name files -> item- and user-based top five of shows 0-99 per viewer line."""
    candidates = candidates if candidates is not None else list(range(100))
    out = job_dir(spark, "recommend_shows_from_text", folder, matrix_prefix, names_file)
    viewers = write_parsed(parse_watch(spark, folder, matrix_prefix), f"{out}/viewers", f"{out}/quarantine")
    names = parse_names(lines(spark, folder).where(F.col("file_name") == names_file))
    sums = cf.co_viewing(viewers, WIDTH, vec="vec")
    keys = ["file_name", "line_no"]
    item = cf.top_scores(viewers, keys, sums.item_similarity(), candidates, WIDTH, top, vec="vec")
    user = cf.top_scores(viewers, keys, sums.weighted, candidates, WIDTH, top, user_scaled=True, vec="vec")
    both = item.select(F.lit("item").alias("method"), "*").unionByName(user.select(F.lit("user").alias("method"), "*"))
    result = both.join(names, "show_id", "left").select(
        "method", "file_name", "line_no", "position", "show_id", "name", "score"
    )
    result = write_table(result, f"{out}/recommendations")
    for method in ("item", "user"):
        write_tsv(result.where(F.col("method") == method).select(
            "file_name", "line_no", "show_id", "name", "score", "position"),
            f"{out}/{method}_based.tsv", partition_key="line_no", order=["file_name", "line_no", "position"],
            drop=["position"])
    return result


# Reference SQL for the readers, over the lines table.
_TOKENS = "string_split_regex(regexp_replace(line, '[ \\t\\r]+$', ''), '{sep}')"
_STRIPPED = "regexp_replace(line, '[ \\t\\r]+$', '')"

READ_EDGE_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS.format(sep='[ \\t]+')} AS t FROM raw_lines
           WHERE starts_with(file_name, 'graph/') AND {_STRIPPED} <> '')
SELECT file_name, line_no, t[1]::BIGINT AS src, t[2]::BIGINT AS dst FROM t
WHERE len(t) >= 2 AND regexp_full_match(t[1], '[0-9]+') AND regexp_full_match(t[2], '[0-9]+')
  AND try_cast(t[1] AS BIGINT) IS NOT NULL AND try_cast(t[2] AS BIGINT) IS NOT NULL
"""

_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

READ_POINT_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS.format(sep='[ \\t]+')} AS t FROM raw_lines
           WHERE starts_with(file_name, 'points/') AND {_STRIPPED} <> '')
SELECT file_name, line_no, list_transform(t, lambda x: x::DOUBLE) AS vec FROM t
WHERE len(t) = 20 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, {_NUMBER})))
  AND list_bool_and(list_transform(t, lambda x: isfinite(x::DOUBLE)))
"""

READ_SEED_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS.format(sep='[ \\t]+')} AS t FROM raw_lines
           WHERE file_name IN ('seeds/seeds-a.txt', 'seeds/seeds-b.txt') AND {_STRIPPED} <> '')
SELECT CASE file_name WHEN 'seeds/seeds-a.txt' THEN 'a' ELSE 'b' END AS seed_set, line_no AS cid,
       list_transform(t, lambda x: x::DOUBLE) AS vec FROM t
WHERE len(t) = 20 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, {_NUMBER})))
"""

READ_RATING_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS.format(sep='\\t')} AS t FROM raw_lines
           WHERE starts_with(file_name, 'ratings/') AND {_STRIPPED} <> '')
SELECT file_name, line_no AS seq,
       CASE WHEN contains(file_name, '-train-') THEN 'train' ELSE 'val' END AS dataset,
       t[1]::BIGINT AS user_id, t[2]::BIGINT AS item_id, t[3]::DOUBLE AS rating FROM t
WHERE len(t) = 3 AND regexp_full_match(t[1], '[0-9]+') AND regexp_full_match(t[2], '[0-9]+')
  AND regexp_full_match(t[3], {_NUMBER}) AND (contains(file_name, '-train-') OR contains(file_name, '-val-'))
"""

READ_WATCH_MATRIX_LINES_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS.format(sep=' +')} AS t FROM raw_lines
           WHERE starts_with(file_name, 'watch/') AND {_STRIPPED} <> ''),
ok AS (SELECT file_name, line_no, list_transform(t, lambda x: x::DOUBLE) AS v FROM t
       WHERE len(t) = 600 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, {_NUMBER})))),
good AS (SELECT * FROM ok WHERE list_min(v) >= 0)
SELECT file_name, line_no, (u.i - 1)::BIGINT AS show_id, u.x AS value
FROM good, unnest(good.v) WITH ORDINALITY AS u(x, i) WHERE u.x <> 0
"""

READ_TITLE_LINES_SQL = "SELECT line_no AS show_id, line AS name FROM raw_lines WHERE file_name = 'shows/shows.txt'"
