"""Writers: clean/quarantine splits, Parquet tables and text reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_outcomes(classified: DataFrame, clean_path: str, quarantine_path: str,
                   outcome: str = "outcome") -> DataFrame:
    """Write accepted rows and rejected rows to two tables; count rows per outcome.

    ``classified`` carries an ``outcome`` column ('accepted' or a reason) and,
    optionally, a ``rows`` column counting how many identical input rows a
    quarantined row stands for.  The counts are read back from the written
    tables, so they describe exactly what landed.
    """
    spark = classified.sparkSession
    if "rows" not in classified.columns:
        classified = classified.withColumn("rows", F.lit(1).cast("long"))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    accepted = classified.where(F.col(outcome) == "accepted")
    accepted.drop(outcome, "rows").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col(outcome) != "accepted").write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()
    clean = spark.read.parquet(clean_path)
    quarantine = spark.read.parquet(quarantine_path)
    counts = clean.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("accepted").alias("outcome"), "rows")
    rejected = quarantine.groupBy(outcome).agg(F.sum("rows").cast("long").alias("rows"))
    return counts.where(F.col("rows") > 0).unionByName(rejected)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``value`` DataFrame as text lines."""
    lines.coalesce(1).write.mode("overwrite").text(path)


def write_tsv(df: DataFrame, path: str, partition_key: str | None = None,
              order: list[str] | None = None, drop: list[str] | None = None) -> None:
    """Write tab-separated lines without a header; values stay as they are, and nulls are empty.

    With ``partition_key`` the rows of one key land together in one file,
    sorted by ``order`` within it; no global sort is needed.
    """
    out = df
    if partition_key:
        out = out.repartition(partition_key)
    if order:
        out = out.sortWithinPartitions(*order)
    if drop:
        out = out.drop(*drop)
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in out.columns]
    out.select(F.concat_ws("\t", *values).alias("value")).write.mode("overwrite").text(path)


def write_result(df: DataFrame, path: str, line_format: str | None = None,
                 columns: list[str] | None = None, order: list[str] | None = None) -> None:
    """Export a result: Parquet by default, or text lines in ``line_format``.

    ``line_format`` is a ``printf``-style format filled from ``columns``, for
    example ``"TOP: %d = %s"``.  ``order`` sorts the lines; use it only for
    small results such as rankings and traces.
    """
    if line_format is None:
        df.write.mode("overwrite").parquet(path)
        return
    out = df.orderBy(*order) if order else df
    cols = [F.col(c) for c in (columns or df.columns)]
    lines = out.select(F.format_string(line_format, *cols).alias("value"))
    if order:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)
