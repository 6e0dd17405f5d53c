"""Similarity join of documents on the Jaccard index of their word n-grams.

Every pair of documents that is similar enough ends in one component, and no
pair within a large group is ever written out:

1. Documents with equal n-gram sets are one class, which its smallest id stands for.
2. Each class is filed under its least common n-grams.  Two sets that reach
   the wanted similarity share one of the first ``n - ceil(s * n) + 1`` n-grams
   of any common order, so that many are enough.
3. N-grams are hashed into groups, and the group counts of a class are a point.
   The points of a file are packed into tree nodes; the summed minima of a point
   and a node's corner bound the overlap with everything below it.
4. Only classes that pass the bound fetch their texts.  Those that aren't
   connected yet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import groups, stored
from quarry.llm.words import hash_words, pieces, shingles
from quarry.sources.tables import read_table

#: Documents from which common n-grams are estimated.  This only sets the order in
#: which n-grams are filed, so it changes the work, never the result.
ORDER_SAMPLE = 4000
#: Common n-grams that are kept for that order.
ORDER_SIZE = 1 << 16
#: N-grams that one task compares at once; larger files are dealt out in tiles.
TILE_NGRAMS = 400_000
#: Points of one tree node.
NODE = 32
#: Coordinates of the points of short texts and of the longest ones.
COORDINATES, MOST_COORDINATES = 64, 4096


def coordinates(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Coordinates that tell unrelated sets of these sizes apart.

    The counts of two unrelated sets of ``n`` entries differ by about
    ``1.13 * sqrt(n * coordinates)`` in all, which must be well above the
    difference that a link allows.
    """
    allowed = 2 * (100 - percent) / (100 + percent)
    steps = np.ceil(np.log(np.maximum(sizes * (1.5 * allowed / 1.13) ** 2 / COORDINATES, 1)) / np.log(4))
    return np.minimum(COORDINATES * 4 ** steps.astype(np.int64), MOST_COORDINATES)


def _common_ngrams(texts: DataFrame, width: int) -> np.ndarray:
    """Hashes of n-grams that occur in several documents of a sample, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(batch.column(0)):
                found = shingles(hash_words(part), width)
                once = np.unique(np.stack([found.row.astype(np.uint64), found.hash]), axis=1)[1] \
                    if len(found.hash) else found.hash
                value, n = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], ["ngram", "n"])

    share = min(1.0, ORDER_SAMPLE / max(1, texts.count()))
    rows = (texts.sample(share, seed=7).mapInArrow(count, "ngram long, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n")).where("n > 3")
            .orderBy(F.desc("n"), "ngram").limit(ORDER_SIZE).collect())
    return np.array([r["ngram"] for r in reversed(rows)], np.int64).view(np.uint64)


def _ngram_sets(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, 128-bit digest and filing n-grams of each document's n-gram set."""
    order = np.argsort(common)
    known = common[order]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in pieces(batch.column(1)):
                found = shingles(hash_words(part), width)
                row, value = found.row, found.hash
                rank = np.zeros(len(value), np.int64)
                if len(known):
                    near = np.minimum(np.searchsorted(known, value), len(known) - 1)
                    rank = np.where(known[near] == value, order[near] + 1, 0)
                by = np.lexsort((value, rank, row))
                row, value = row[by], value[by]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
                row, value = row[new], value[new]
                n = np.bincount(row, minlength=len(part))
                ends = np.cumsum(n)
                digests = []
                for factor in (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25):
                    mixed = value * np.uint64(factor)
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(29)))])
                    digests.append((total[ends] - total[ends - n]).view(np.int64))
                filed = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                place = np.arange(len(row)) - np.repeat(ends - n, n)
                keys = value[place < np.repeat(filed, n)].view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filed)), pa.int32()), pa.array(keys))
                own, finest = coordinates(n, percent), coordinates(n * 100 // percent + 1, percent)
                points = [np.bincount((value[end - k:end] % np.uint64(size)).astype(np.int64), minlength=size).astype(np.int32)
                          for k, end, size in zip(n, ends, finest)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array(n), *map(pa.array, digests), lists,
                     pa.array(own), pa.array(finest), pa.array([p.tobytes() for p in points], pa.binary())],
                    ["doc_id", "n_ngrams", "digest_a", "digest_b", "files", "coordinates", "finest", "point"])

    return docs.mapInArrow(
        describe, "doc_id long, n_ngrams long, digest_a long, digest_b long, files array<long>, "
                  "coordinates long, finest long, point binary")


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes of each set fall into each of the groups: one point per set."""
    return np.stack([np.bincount((s % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES)
                     for s in sets]).astype(np.int32)


def _near(points: np.ndarray, sizes: np.ndarray, root: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each point, the later points in other components that may overlap enough.

    Points come in order of size.  Consecutive points share a tree node whose
    corner is their greatest count in each coordinate.  Sets of ``a`` and ``b``
    entries with ``o`` in common are linked if ``o * (100 + percent) >= percent * (a + b)``,
    and ``o`` is at most the sum of the smaller counts.
    """
    k = len(points)
    firsts = np.arange(0, k, NODE)
    corners = np.maximum.reduceat(points, firsts)
    for i in range(k - 1):
        others = np.arange(i + 1, k)
        if k > NODE:
            most = np.minimum(points[i], corners).sum(1)
            nodes = np.flatnonzero(most * (100 + percent) >= percent * (sizes[i] + sizes[firsts]))
            others = (firsts[nodes, None] + np.arange(NODE)).ravel()
            others = others[(others > i) & (others < k)]
        others = others[root[others] != root[i]]
        if len(others):
            most = np.minimum(points[i], points[others]).sum(1)
            yield i, others[most * (100 + percent) >= percent * (sizes[i] + sizes[others])]


def similar_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sorted hash sets that connect all sets linked by enough overlap.

    Yields a spanning forest: sets that are connected already aren't compared again.
    """
    by = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in by]
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    for i, others in _near(group_counts(sets), sizes, root, percent):
        for j in others:
            if root[i] != root[j]:
                both = np.intersect1d(sets[i], sets[j], assume_unique=True).size
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    root[root == root[j]] = root[i]
                    yield by[i], by[j]


def _candidates(filed: DataFrame, percent: int) -> DataFrame:
    """Split each file into the groups that their points can't tell apart."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "file"):
            if len(group) < 2:
                continue
            sizes = group["n_ngrams"].to_numpy()
            by = np.argsort(sizes, kind="stable")
            # Finer points are folded to the coordinates of this file.
            size = group["coordinates"][0].as_py()
            points = np.stack([np.frombuffer(p, np.int32).reshape(-1, size).sum(0) for p in group["point"].to_pylist()])[by]
            root = np.arange(len(by))
            for i, others in _near(points, sizes[by], root, percent):
                if len(others):
                    root[np.isin(root, root[others])] = root[i]
            alike = np.bincount(root, minlength=len(root))[root] > 1
            if alike.any():
                ids = group["first_id"].to_numpy()[by]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(alike.sum(), group["file"][0].as_py())), pa.array(root[alike]), pa.array(ids[alike])],
                    ["file", "part", "doc_id"])

    return (filed.repartition("file").sortWithinPartitions("file").select("file", "first_id", "n_ngrams", "coordinates", "point")
            .mapInArrow(split, "file long, part long, doc_id long"))


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the documents of each group, from their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "group"):
            ids = group["doc_id"].to_numpy()
            sets: list[np.ndarray] = []
            for _, part in pieces(group["text"].combine_chunks()):
                found = shingles(hash_words(part), width)
                cuts = np.searchsorted(found.row, np.arange(1, len(part)))
                sets += [np.unique(x) for x in np.split(found.hash, cuts)]
            if pairs := list(similar_sets(sets, percent)):
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return (members.repartition("group").sortWithinPartitions("group")
            .select("group", "doc_id", "text").mapInArrow(compare, "a long, b long"))


def _tiles(rows: DataFrame, group: str) -> DataFrame:
    """Deal the sets of a large group into tiles, and each pair of tiles into a group of its own.

    ``total`` is the number of n-grams in the group of a row.
    """
    return (rows.withColumn("tiles", F.ceil(F.col("total") / TILE_NGRAMS).cast("int"))
            .withColumn("tile", F.pmod(F.xxhash64("first_id", F.lit(3)), F.col("tiles")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn(group, F.when(F.col("tiles") == 1, F.col(group)).otherwise(
                F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))))
            .drop("tiles", "tile", "other", "total"))


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard index of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_ngrams`` (distinct n-grams)
    and ``component_id`` (smallest id reachable over such links, itself
    included).  Words end at ASCII white space and A-Z count as a-z.  A text
    with fewer than ``width`` words is one n-gram; a null or blank text has
    none and stays alone, as does a row with a null id.  Equal rows stay equal
    rows.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common = _common_ngrams(docs.select("text"), width)
    sets = stored(_ngram_sets(docs, width, percent, common), "ngram-sets")
    same = ["n_ngrams", "digest_a", "digest_b"]
    classes = (sets.where("n_ngrams > 0 AND doc_id IS NOT NULL").groupBy(*same)
               .agg(F.min("doc_id").alias("first_id"), F.first("files").alias("files"),
                    *(F.first(c).alias(c) for c in ("coordinates", "finest", "point"))))
    # Points have more coordinates the larger the set, so sets are filed by that too.  A set that
    # may be linked with one of the next class is filed there as well.
    file = Window.partitionBy("ngram", "coordinates")
    filed = (classes.select("files", "first_id", "n_ngrams", F.explode(F.array_distinct(F.array("coordinates", "finest"))).alias("coordinates"))
             .select(F.explode("files").alias("ngram"), "first_id", "n_ngrams", "coordinates")
             .withColumn("size", F.count(F.lit(1)).over(file))
             .withColumn("total", F.sum("n_ngrams").over(file))
             .withColumn("members", F.bit_xor(F.xxhash64("first_id")).over(file))
             .where("size > 1"))
    # Files with the same members are compared once.
    filed = filed.select(F.xxhash64("size", "members", "coordinates").alias("file"), "first_id", "total", "coordinates").distinct()
    filed = _tiles(filed, "file")
    alike = _candidates(filed.join(classes.select("first_id", "n_ngrams", "point"), "first_id"), percent)
    # Copies of one text meet in many files.  They are brought together once, so each text is fetched once.
    hubs = alike.select("doc_id", F.min("doc_id").over(Window.partitionBy("file", "part")).alias("hub"))
    alike = connected_components(hubs.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))).select(
        F.col("node").alias("first_id"), F.col("component").alias("group")).join(classes.select("first_id", "n_ngrams"), "first_id")
    alike = _tiles(alike.withColumn("total", F.sum("n_ngrams").over(Window.partitionBy("group"))), "group")
    members = alike.select(F.col("first_id").alias("doc_id"), "group").join(docs, "doc_id")
    joined = connected_components(_links(members, width, percent))
    named = classes.select(*same, "first_id").join(
        joined.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(named, same, "left").select(
        "doc_id", "n_ngrams",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return ngram_components(read_table(spark, folder, "documents"), width=3, percent=90).withColumnRenamed(
        "n_ngrams", "n_shingles")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Near copies share 80% of their five-word shingles.  A row with a null id is kept.
    """
    found = ngram_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
