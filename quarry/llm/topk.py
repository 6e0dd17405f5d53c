"""Exact top-k search by inner product, one term at a time.

Candidates are held by term: for each dimension, the rows that have a weight
there.  A query's non-zero terms scatter their weighted postings into a dense
array of scores.  Each pair of a query block and a candidate block keeps its
best ``k`` rows of every query, and these short lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Rows of a candidate block and of a query block; a task holds one of each and their scores.
CANDIDATE_ROWS = 4096
QUERY_ROWS = 512


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` rows of a block for each query: query ids, row ids, scores."""
    postings = [(at := np.flatnonzero(weights), weights[at]) for weights in rows.T]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query, query_id in zip(queries, query_ids):
        scores = np.zeros(len(rows), np.int64)
        for term in np.flatnonzero(query):
            at, weights = postings[term]
            if len(at) == len(scores):
                scores += query[term] * weights
            else:
                scores[at] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        best = others[_best(scores[others], ids[others], k)]
        found.append((np.full(len(best), query_id), ids[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    ``vectors`` has ``vec_id long`` and ``terms array<long>``; ``is_query``
    picks the queries.  Every other row is a candidate.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  Null
    ids or vectors take no part.  Vectors of different lengths are compared
    as if zeros followed the shorter one.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND terms IS NOT NULL")
    spark = vectors.sparkSession
    counts = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    row_blocks = -(-counts["rows"] // CANDIDATE_ROWS) or 1
    query_blocks = -(-counts["queries"] // QUERY_ROWS) or 1
    deal = F.xxhash64("vec_id", F.lit(11))
    row = F.struct("vec_id", "terms")
    # Each row of a block goes to every block of the other side.
    queries = vectors.where(is_query).select(
        F.pmod(deal, F.lit(query_blocks)).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("c"),
        F.lit(True).alias("asks"), row.alias("row"))
    candidates = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"), F.pmod(deal, F.lit(row_blocks)).alias("c"),
        F.lit(False).alias("asks"), row.alias("row"))
    blocks = queries.union(candidates.select("q", "c", "asks", "row")).select("q", "c", "asks", "row.vec_id", "row.terms")

    def search(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group)
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        lists = table["terms"].combine_chunks()
        n = np.diff(lists.offsets.to_numpy())
        rows = np.zeros((len(ids), max(1, n.max())), np.int64)
        rows[np.arange(rows.shape[1]) < n[:, None]] = lists.flatten().to_numpy()
        if asks.any() and not asks.all():
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in search_block(rows[asks], ids[asks], rows[~asks], ids[~asks], k)],
                ["query_id", "vec_id", "score"])

    found = blocks.groupBy("q", "c").applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by inner product in steps of 1/1024, of every hundredth row."""
    table = read_table(spark, folder, "embeddings")
    whole = F.col("embedding").cast("array<double>")
    usable = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(whole, lambda x: F.floor(x * 1024)).alias("terms"))
    return top_k(vectors, F.pmod("vec_id", F.lit(100)) == 0, 10)
