"""Loaders for the Parquet tables the jobs read.

Every job reads a folder that holds one ``<name>.parquet`` per table.  The
loaders select only the columns a job needs, so the Parquet scan prunes the
rest, and they cast ids and measures to the library's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def links(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl log: ``src long, dst long (nullable), crawled_at timestamp``."""
    return read_table(spark, folder, "links").select(
        F.col("src").cast("long"), F.col("dst").cast("long"), "crawled_at"
    )


def web_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_nodes").select(
        F.col("node_id").cast("long"), "url", "first_seen"
    )


def feature_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_points").select(
        F.col("point_id").cast("long"),
        F.col("vec").cast("array<double>"),
        F.col("y").cast("double"),
        "sample_set",
        "loaded_at",
    )


def seed_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seed_centroids").select(
        "seed_set", F.col("cid").cast("long"), F.col("vec").cast("array<double>")
    )


def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings").select(
        F.col("user_id").cast("long"),
        F.col("movie_id").cast("long"),
        F.col("rating").cast("double"),
        "rated_at",
        "dataset",
    )


def watch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_rows").select(
        F.col("user_id").cast("long"), F.col("watched").cast("array<double>")
    )


def show_titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "show_titles").select(
        F.col("show_id").cast("long"), "title"
    )


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines").select(
        "file_name", F.col("line_no").cast("long"), "line"
    )
