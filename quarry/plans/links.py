"""Jobs over the crawl log (``links``) and the page table (``web_nodes``).

Each public function takes the SparkSession and the folder holding the
tables, runs one job and returns its result DataFrame.  Side tables (clean
rows, quarantines, score tables, text reports) are written under the job's
folder in the shared checkpoint root.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalized_address, url_host
from quarry.operators import graph, linkrank
from quarry.operators.blocks import changes
from quarry.operators.ranking import extremes, extremes_report, global_rank
from quarry.operators.state import PassStore
from quarry.session import fingerprint, input_identity, work_dir
from quarry.sources import tables
from quarry.sources.sinks import split_outcomes, write_lines, write_table

BETA = 0.8
PASSES = 40


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    return work_dir(spark, job, fingerprint(folder))


# ---------------------------------------------------------------- validation

def classify_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Tag each crawl row with its first failing check, or 'accepted'.

    Checks in order: null target, source not a known page, target not a known
    page.  Repeats, self-loops and null crawl times are accepted.
    """
    ids = nodes.select("node_id").distinct()
    src_known = ids.select(F.col("node_id").alias("src"), F.lit(True).alias("_src_known"))
    dst_known = ids.select(F.col("node_id").alias("dst"), F.lit(True).alias("_dst_known"))
    tagged = links.join(src_known, "src", "left").join(dst_known, "dst", "left")
    outcome = (
        F.when(F.col("dst").isNull(), "null_dst")
        .when(F.col("_src_known").isNull(), "unknown_src")
        .when(F.col("_dst_known").isNull(), "unknown_dst")
        .otherwise("accepted")
    )
    return tagged.select("src", "dst", "crawled_at", outcome.alias("outcome"))


def validate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Split the crawl log into clean and quarantined rows; count per outcome."""
    out = job_dir(spark, "validate_links", folder)
    classified = classify_links(tables.links(spark, folder), tables.web_nodes(spark, folder))
    return split_outcomes(classified, f"{out}/clean_links", f"{out}/quarantine")


VALIDATE_LINKS_SQL = """
SELECT outcome, count(*) AS rows FROM (
  SELECT CASE WHEN l.dst IS NULL THEN 'null_dst'
              WHEN l.src NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_src'
              WHEN l.dst NOT IN (SELECT node_id FROM web_nodes) THEN 'unknown_dst'
              ELSE 'accepted' END AS outcome
  FROM links l) GROUP BY outcome
"""


# ---------------------------------------------------------------- clean edges

def collapse_links(links: DataFrame) -> DataFrame:
    """One row per distinct non-null link with first/last crawl and crawl count."""
    return (
        links.where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(
            F.min("crawled_at").alias("first_crawled_at"),
            F.max("crawled_at").alias("last_crawled_at"),
            F.count_distinct("crawled_at").alias("crawls"),
        )
    )


def clean_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the crawl log into the clean edge table and write it."""
    out = job_dir(spark, "clean_link_table", folder)
    return write_table(collapse_links(tables.links(spark, folder)), f"{out}/edges")


CLEAN_LINK_TABLE_SQL = """
SELECT src, dst, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
       count(DISTINCT crawled_at) AS crawls
FROM links WHERE dst IS NOT NULL GROUP BY src, dst
"""


def merge_link_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the crawl log into the edge table one crawl day at a time.

    A stopped merge goes on from its first unmerged day.  A log that has changed
    since is staged and merged anew, so late rows of old days are in the table.
    """
    from quarry.operators.merge import DailyEdgeMerge

    out = job_dir(spark, "merge_link_batches", folder)
    log = tables.links(spark, folder)
    merger = DailyEdgeMerge(spark, f"{out}/edge_table-{input_identity(log)}")
    merger.merge_log(log)
    return merger.table()


def link_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each source with its sorted distinct targets and out-degree."""
    return graph.adjacency(graph.link_edges(tables.links(spark, folder)))


LINK_ADJACENCY_LISTS_SQL = """
SELECT src, list_sort(list(dst)) AS neighbors, count(*) AS out_degree
FROM (SELECT DISTINCT src, dst FROM links WHERE dst IS NOT NULL) GROUP BY src
"""


def transition_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Column-stochastic link matrix; written as a table."""
    out = job_dir(spark, "transition_matrix_entries", folder)
    m = graph.transition_matrix(graph.link_edges(tables.links(spark, folder)))
    return write_table(m, f"{out}/entries")


TRANSITION_MATRIX_ENTRIES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM links WHERE dst IS NOT NULL),
     d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS i, e.src AS j, 1.0 / d.deg AS value FROM e JOIN d USING (src)
"""


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in/out degree of every page seen, with known/dangling flags."""
    edges = graph.link_edges(tables.links(spark, folder))
    known = tables.web_nodes(spark, folder).select("node_id", F.lit(True).alias("known"))
    outs = graph.out_degrees(edges).withColumnRenamed("src", "node_id")
    ins = graph.in_degrees(edges).withColumnRenamed("dst", "node_id")
    raw_ids = tables.links(spark, folder)
    seen = (
        raw_ids.select(F.col("src").alias("node_id"))
        .union(raw_ids.where(F.col("dst").isNotNull()).select(F.col("dst").alias("node_id")))
        .union(known.select("node_id"))
        .distinct()
    )
    return (
        seen.join(outs, "node_id", "left")
        .join(ins, "node_id", "left")
        .join(known, "node_id", "left")
        .select(
            "node_id",
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            F.coalesce("known", F.lit(False)).alias("known"),
            (F.coalesce("out_degree", F.lit(0)) == 0).alias("dangling"),
        )
    )


NODE_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM links WHERE dst IS NOT NULL),
     ids AS (SELECT src AS node_id FROM links UNION SELECT dst FROM links WHERE dst IS NOT NULL
             UNION SELECT node_id FROM web_nodes),
     o AS (SELECT src AS node_id, count(*) AS d FROM e GROUP BY src),
     i AS (SELECT dst AS node_id, count(*) AS d FROM e GROUP BY dst)
SELECT ids.node_id, coalesce(o.d, 0) AS out_degree, coalesce(i.d, 0) AS in_degree,
       ids.node_id IN (SELECT node_id FROM web_nodes) AS known, coalesce(o.d, 0) = 0 AS dangling
FROM ids LEFT JOIN o USING (node_id) LEFT JOIN i USING (node_id)
"""


def duplicate_page_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses stored under two or more page ids, after trimming and lower-casing."""
    nodes = tables.web_nodes(spark, folder).where(F.col("url").isNotNull())
    return (
        nodes.select(normalized_address("url").alias("address"), "node_id")
        .groupBy("address")
        .agg(
            F.sort_array(F.collect_set("node_id")).alias("ids"),
            F.count_distinct("node_id").alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_PAGE_ADDRESSES_SQL = """
SELECT lower(regexp_replace(url, '^[ \\t]+|[ \\t]+$', '', 'g')) AS address,
       list_sort(list(DISTINCT node_id)) AS ids, count(DISTINCT node_id) AS copies
FROM web_nodes WHERE url IS NOT NULL GROUP BY 1 HAVING count(DISTINCT node_id) >= 2
"""


# ---------------------------------------------------------------- link analysis

def _store(spark: SparkSession, job: str, *identity) -> PassStore:
    return PassStore(spark, work_dir(spark, "state", job, fingerprint(*identity)), every=5)


def source_pagerank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Source-set PageRank after 40 passes, ``(node_id, score)``; resumable."""
    edges = graph.link_edges(tables.links(spark, folder))
    store = _store(spark, "pagerank_sources", input_identity(edges), BETA, PASSES)
    return linkrank.pagerank_sources(edges, BETA, PASSES, store)


def fixed_set_inputs(spark: SparkSession, folder: str, quarantine: bool = False):
    """Known pages and the distinct links between them.

    With ``quarantine`` the links with a null or unknown endpoint are written
    to a quarantine table with the reason.
    """
    nodes = tables.web_nodes(spark, folder).select("node_id")
    links = tables.links(spark, folder)
    if quarantine:
        out = job_dir(spark, "fixed_set_links", folder)
        split_outcomes(classify_links(links, nodes), f"{out}/accepted", f"{out}/quarantine")
        accepted = spark.read.parquet(f"{out}/accepted")
        edges = accepted.select("src", "dst").distinct()
    else:
        edges = graph.known_edges(graph.link_edges(links), nodes)
    return nodes, edges


def fixed_pagerank_scores(spark: SparkSession, folder: str, quarantine: bool = False) -> DataFrame:
    """Fixed-set PageRank over all known pages, ``(node_id, score)``; resumable."""
    nodes, edges = fixed_set_inputs(spark, folder, quarantine)
    ident = input_identity(graph.known_edges(graph.link_edges(tables.links(spark, folder)), nodes))
    store = _store(spark, "pagerank_fixed", ident, BETA, PASSES)
    return linkrank.pagerank_fixed(edges, nodes, BETA, PASSES, store)


def hits_scores(spark: SparkSession, folder: str) -> DataFrame:
    """HITS over known pages after 40 passes, ``(node_id, hub, authority)``."""
    nodes, edges = fixed_set_inputs(spark, folder)
    store = _store(spark, "hits", input_identity(edges), PASSES)
    return linkrank.hits(edges, nodes, PASSES, store)


def pagerank_sources_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest and five lowest source-set PageRank scores; also as text."""
    ext = write_table(extremes(source_pagerank_scores(spark, folder), 5),
                      f"{job_dir(spark, 'pagerank_sources_extremes', folder)}/extremes")
    write_lines(extremes_report(ext), f"{job_dir(spark, 'pagerank_sources_extremes', folder)}/report")
    return ext


def pagerank_sources_all_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored node with its source-set PageRank and rank; written as a table."""
    scores = source_pagerank_scores(spark, folder)
    ranked = global_rank(scores, [F.col("score").desc(), F.col("node_id").asc()])
    out = job_dir(spark, "pagerank_sources_all_scores", folder)
    return write_table(ranked.select("node_id", "score", "rank"), f"{out}/scores").orderBy("rank")


PAGERANK_SOURCES_ALL_SCORES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM links WHERE dst IS NOT NULL),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src),
n AS (SELECT count(*)::DOUBLE AS n FROM d),
r(it, node_id, score) AS (
  SELECT 0, src, 1.0 / (SELECT n FROM n) FROM d
  UNION ALL
  SELECT r.it + 1, e.dst, 0.8 * sum(r.score / d.deg) + 0.2 / (SELECT n FROM n)
  FROM r JOIN e ON r.node_id = e.src JOIN d ON d.src = e.src
  WHERE r.it < 40 GROUP BY r.it, e.dst)
SELECT node_id, score, row_number() OVER (ORDER BY score DESC, node_id) AS rank FROM r WHERE it = 40
"""


def pagerank_fixed_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest and lowest fixed-set PageRank scores; bad links quarantined."""
    scores = fixed_pagerank_scores(spark, folder, quarantine=True)
    out = job_dir(spark, "pagerank_fixed_extremes", folder)
    return write_table(extremes(scores, 5), f"{out}/extremes")


def _fixed_ranked(spark: SparkSession, folder: str) -> DataFrame:
    scores = fixed_pagerank_scores(spark, folder)
    return global_rank(scores, [F.col("score").desc(), F.col("node_id").asc()])


def pagerank_fixed_all_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-set PageRank and rank for every known page; written as a table."""
    out = job_dir(spark, "pagerank_fixed_all_scores", folder)
    return write_table(_fixed_ranked(spark, folder).select("node_id", "score", "rank"), f"{out}/scores").orderBy("rank")


PAGERANK_FIXED_ALL_SCORES_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT node_id FROM web_nodes),
e AS (SELECT DISTINCT src, dst FROM links WHERE dst IS NOT NULL
      AND src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src),
n AS (SELECT count(*)::DOUBLE AS n FROM nodes),
r(it, node_id, score) AS (
  SELECT 0, node_id, 1.0 / (SELECT n FROM n) FROM nodes
  UNION ALL
  SELECT r.it + 1, e.dst, 0.8 * sum(r.score / d.deg) + 0.2 / (SELECT n FROM n)
  FROM e JOIN d ON d.src = e.src LEFT JOIN r ON r.node_id = e.src
  WHERE r.it < 40 GROUP BY r.it, e.dst)
SELECT nodes.node_id, coalesce(f.score, 0.0) AS score,
       row_number() OVER (ORDER BY coalesce(f.score, 0.0) DESC, nodes.node_id) AS rank
FROM nodes LEFT JOIN (SELECT node_id, score FROM r WHERE it = 40) f USING (node_id)
"""


def hits_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest and lowest hub and authority scores."""
    scores = hits_scores(spark, folder)
    hub = extremes(scores.select("node_id", F.col("hub").alias("score")), 5)
    auth = extremes(scores.select("node_id", F.col("authority").alias("score")), 5)
    both = hub.select(F.lit("hub").alias("measure"), "*").unionByName(
        auth.select(F.lit("authority").alias("measure"), "*")
    )
    out = job_dir(spark, "hits_extremes", folder)
    return write_table(both, f"{out}/extremes")


def hits_all_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Hub and authority of every known page; written as a table."""
    out = job_dir(spark, "hits_all_scores", folder)
    return write_table(hits_scores(spark, folder), f"{out}/scores")


def node_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known page: address, degrees, PageRank, rank, hub, authority."""
    nodes = tables.web_nodes(spark, folder)
    _, edges = fixed_set_inputs(spark, folder)
    outs = graph.out_degrees(edges).withColumnRenamed("src", "node_id")
    ins = graph.in_degrees(edges).withColumnRenamed("dst", "node_id")
    ranked = _fixed_ranked(spark, folder).select(
        "node_id", F.col("score").alias("pagerank"), F.col("rank").alias("pagerank_rank")
    )
    report = (
        nodes.select("node_id", "url")
        .join(outs, "node_id", "left")
        .join(ins, "node_id", "left")
        .join(ranked, "node_id", "left")
        .join(hits_scores(spark, folder), "node_id", "left")
        .select(
            "node_id",
            "url",
            F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
            "pagerank",
            "pagerank_rank",
            "hub",
            "authority",
        )
    )
    out = job_dir(spark, "node_rank_report", folder)
    return write_table(report, f"{out}/report")


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Summed score change of every pass, for the source-set and the fixed-set PageRank."""
    sources = graph.link_edges(tables.links(spark, folder))
    nodes, known = fixed_set_inputs(spark, folder)
    found = []
    for form, edges, run in (("sources", sources, linkrank.pagerank_sources),
                             ("fixed", known, lambda e, *rest: linkrank.pagerank_fixed(e, nodes, *rest))):
        ident = fingerprint(input_identity(edges), form, BETA, PASSES)
        store = PassStore(spark, work_dir(spark, "state", "pagerank_trace", ident), keep=PASSES + 1)
        run(edges, BETA, PASSES, store)
        passes = [store.load(t, "packed") for t in range(PASSES + 1)]
        found.append(changes(passes, "score").select(F.lit(form).alias("form"), "iteration", "change"))
    return found[0].unionByName(found[1])


PAGERANK_CONVERGENCE_TRACE_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT node_id FROM web_nodes),
e AS (SELECT DISTINCT 'sources' AS form, src, dst FROM links WHERE dst IS NOT NULL
      UNION ALL SELECT DISTINCT 'fixed', src, dst FROM links
      WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)),
d AS (SELECT form, src, count(*) AS deg FROM e GROUP BY form, src),
first AS (SELECT form, src AS node_id FROM d WHERE form = 'sources' UNION ALL SELECT 'fixed', node_id FROM nodes),
n AS (SELECT form, count(*)::DOUBLE AS n FROM first GROUP BY form),
r(it, form, node_id, score) AS (
  SELECT 0, form, node_id, 1.0 / n FROM first JOIN n USING (form)
  UNION ALL
  SELECT r.it + 1, e.form, e.dst, 0.8 * sum(r.score / d.deg) + 0.2 / any_value(n.n)
  FROM r JOIN e ON r.form = e.form AND r.node_id = e.src JOIN d ON d.form = e.form AND d.src = e.src JOIN n ON n.form = e.form
  WHERE r.it < 40 GROUP BY r.it, e.form, e.dst)
SELECT form, iteration, sum(abs(s)) AS change FROM (
  SELECT form, iteration, node_id, sum(s) AS s FROM (
    SELECT form, it AS iteration, node_id, score AS s FROM r UNION ALL SELECT form, it + 1, node_id, -score FROM r)
  GROUP BY form, iteration, node_id)
WHERE iteration BETWEEN 1 AND 40 GROUP BY form, iteration
"""


def pagerank_movers_since(spark: SparkSession, folder: str, since: datetime = datetime(2026, 4, 1)) -> DataFrame:
    """Five known pages whose PageRank rose most, and five whose fell most, through links first crawled since a UTC time."""
    nodes = tables.web_nodes(spark, folder).select("node_id")
    log = tables.links(spark, folder).where(F.col("dst").isNotNull())
    older = F.coalesce(F.max(F.col("crawled_at") < F.lit(since).cast("timestamp_ntz")), F.lit(False))
    ends = nodes.distinct()
    edges = log.groupBy("src", "dst").agg(older.alias("older")).join(
        ends.withColumnRenamed("node_id", "src"), "src", "left_semi").join(
        ends.withColumnRenamed("node_id", "dst"), "dst", "left_semi")
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("all"), F.count_if("older").alias("old"))
    weighted = edges.join(degrees, "src").select(
        "src", "dst", (1 / F.col("all")).alias("w"), F.when(F.col("older"), 1 / F.col("old")).alias("w_older"))
    n = max(ends.count(), 1)
    forms = {"score_before": linkrank.uniform("w_older", n, BETA), "score_after": linkrank.uniform("w", n, BETA)}
    store = _store(spark, "pagerank_movers", input_identity(weighted), BETA, PASSES)
    gains = linkrank.pagerank_forms(weighted, nodes, forms, BETA, PASSES, store).withColumn(
        "gain", F.col("score_after") - F.col("score_before"))
    found = extremes(gains, 5, score_col="gain").join(gains.drop("gain"), "node_id")
    return found.select(F.when(F.col("side") == "top", "up").otherwise("down").alias("side"),
                        "position", "node_id", "score_before", "score_after", "gain")


def rank_from_trusted_pages(spark: SparkSession, folder: str, trusted: list[int] | None = None) -> DataFrame:
    """PageRank of every known page beside one that starts only from trusted pages.

    A page with a low ``ratio`` of the two ranks high without their support.
    ``trusted`` is a list of page ids; by default, the ten best hubs.
    """
    nodes, edges = fixed_set_inputs(spark, folder)
    if trusted is None:
        best = hits_scores(spark, folder).orderBy(F.col("hub").desc(), "node_id").limit(10)
        trusted = [r["node_id"] for r in best.collect()]
    n, share, is_trusted = max(nodes.distinct().count(), 1), 1.0 / max(len(trusted), 1), F.col("node_id").isin(trusted)
    forms = {"score": linkrank.uniform("w", n, BETA),
             "trust": linkrank.Form("w", F.when(is_trusted, share).otherwise(0.0), F.when(is_trusted, (1 - BETA) * share).otherwise(0.0))}
    store = _store(spark, "pagerank_trusted", input_identity(edges), sorted(trusted), BETA, PASSES)
    scores = linkrank.pagerank_forms(linkrank.weighted(edges), nodes, forms, BETA, PASSES, store)
    return scores.select("node_id", "score", "trust", F.when(F.col("score") > 0, F.col("trust") / F.col("score")).alias("ratio"))


def pages_to_crawl_next(spark: SparkSession, folder: str) -> DataFrame:
    """Linked pages never crawled so far, ordered by the PageRank they already gather; written as a table."""
    log = tables.links(spark, folder)
    edges = graph.link_edges(log)
    waiting = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("linking_pages"))
    for crawled in (tables.web_nodes(spark, folder).select("node_id"), log.select(F.col("src").alias("node_id"))):
        waiting = waiting.join(crawled.distinct(), "node_id", "left_anti")
    scored = waiting.join(source_pagerank_scores(spark, folder), "node_id", "left")
    # Equal scores may differ in their last digits, which depend on the order of summing.
    queue = global_rank(scored, [F.round("score", 15).desc_nulls_last(), F.col("node_id").asc()], "position")
    return write_table(queue.select("node_id", "position", "score", "linking_pages"),
                       f"{job_dir(spark, 'pages_to_crawl_next', folder)}/queue")


def host_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total fixed-set PageRank per web host, with the best page of each."""
    scores = fixed_pagerank_scores(spark, folder)
    pages = tables.web_nodes(spark, folder).select("node_id", url_host("url").alias("host"))
    joined = pages.join(scores, "node_id", "left").select(
        "host", "node_id", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    return joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("score").alias("total_score"),
        F.min_by("node_id", F.struct(-F.col("score"), F.col("node_id"))).alias("best_node_id"),
    )


# ---------------------------------------------------------------- sketches

def approx_distinct_nodes(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the pages seen as src or non-null dst (0.5% standard error)."""
    log = tables.links(spark, folder)
    ids = log.select(F.col("src").alias("node_id")).unionAll(
        log.where(F.col("dst").isNotNull()).select(F.col("dst").alias("node_id"))
    )
    return ids.agg(F.approx_count_distinct("node_id", rsd).cast("double").alias("distinct_nodes"))


def approx_out_degree_quantiles(spark: SparkSession, folder: str,
                                quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of distinct out-degree over source pages (rank error 1/accuracy)."""
    log = tables.links(spark, folder)
    degrees = log.groupBy("src").agg(F.count_distinct("dst").alias("out_degree"))
    qs = list(quantiles)
    values = degrees.agg(F.percentile_approx("out_degree", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("d"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.d").cast("long").alias("out_degree"))


def approx_heavy_linked_pages(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Pages that are the target of at least ``threshold`` of all link rows, with their share.

    The per-target counts run as a partial aggregate before the shuffle, so a
    portal holding a tenth of the rows costs one row per task; the shares
    are exact.
    """
    log = tables.links(spark, folder).where(F.col("dst").isNotNull())
    total = log.count()
    if total == 0:
        return spark.createDataFrame([], "node_id long, share double")
    counts = log.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("rows"))
    shares = counts.select("node_id", (F.col("rows") / F.lit(float(total))).alias("share"))
    return shares.where(F.col("share") >= threshold)
