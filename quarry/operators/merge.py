"""Day-by-day upsert of the crawl log into the clean edge table.

Parquet has no in-place MERGE, and rewriting the whole edge table for every
crawl day would cost O(days x table).  The edge table is therefore kept as
one delta per merged crawl day, each holding that day's rows collapsed by
``(src, dst)``: first time, last time and number of distinct crawl times.
Reading the table folds the merged days' deltas by ``(src, dst)``: the
earliest first time, the latest last time and the sum of crawl counts.  The
sum is exact because a crawl time belongs to exactly one day.  Rows with a
null crawl time form the last batch; they add pairs but no times.

The log is cut into day batches by one shuffle that collapses every
(day, src, dst) and writes the deltas partitioned by day; merging a batch
then records it as the last merged day.  A stopped run restarts from the
first day after that record, and merging a day again changes nothing,
because the fold is idempotent.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_day

NULL_DAY = "none"


class DailyEdgeMerge:
    """Restartable day-at-a-time merge of crawl rows into an edge table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/deltas"
        self.progress = f"{self.root}/progress.json"

    def last_merged(self) -> str | None:
        """The last merged day batch, or None before the first merge."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.progress)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())["day"]
        finally:
            stream.close()

    def _record(self, day: str) -> None:
        """Atomically replace the progress record with ``day``."""
        jvm = self.spark.sparkContext._jvm
        final = jvm.org.apache.hadoop.fs.Path(self.progress)
        tmp = jvm.org.apache.hadoop.fs.Path(self.progress + ".tmp")
        fs = final.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps({"day": day}).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final):
            fs.delete(final, False)
        fs.rename(tmp, final)

    def merged_days(self) -> list[str]:
        """Labels of the day batches already merged, in merge order."""
        last = self.last_merged()
        order = self.batches()
        if last is None or last not in order:
            return []
        return order[: order.index(last) + 1]

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def stage(self, links: DataFrame) -> None:
        """Collapse the log by (day, src, dst) and write one delta folder per day."""
        if self._exists(f"{self.staging}/_SUCCESS"):
            return
        day = F.coalesce(F.date_format(utc_day("crawled_at"), "yyyy-MM-dd"), F.lit(NULL_DAY))
        (
            links.where(F.col("dst").isNotNull())
            .groupBy(day.alias("day"), "src", "dst")
            .agg(
                F.min("crawled_at").alias("first_crawled_at"),
                F.max("crawled_at").alias("last_crawled_at"),
                F.count_distinct("crawled_at").alias("crawls"),
            )
            # Contiguous (day, src) ranges per task: a day spreads over many
            # tasks and each task writes only a few day folders.
            .repartitionByRange("day", "src")
            .write.mode("overwrite").partitionBy("day").parquet(self.staging)
        )

    def batches(self) -> list[str]:
        """Day labels of the staged deltas in merge order; the null-time batch last."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.staging}/day=*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        days = sorted(st.getPath().getName()[len("day="):] for st in found)
        return [d for d in days if d != NULL_DAY] + [d for d in days if d == NULL_DAY]

    def merge_day(self, day: str, done: set[str]) -> None:
        """Add one staged day to the table; re-merging a merged day is a no-op."""
        if day in done:
            return
        self._record(day)
        done.add(day)

    def merge_log(self, links: DataFrame) -> None:
        """Merge every crawl day of ``links`` in day order, from the first unmerged day."""
        self.stage(links)
        done = set(self.merged_days())
        for day in self.batches():
            self.merge_day(day, done)

    def table(self) -> DataFrame:
        """The edge table: the merged days' deltas folded by ``(src, dst)``."""
        merged = self.merged_days()
        deltas = self.spark.read.parquet(self.staging).where(F.col("day").cast("string").isin(merged))
        return deltas.groupBy("src", "dst").agg(
            F.min("first_crawled_at").alias("first_crawled_at"),
            F.max("last_crawled_at").alias("last_crawled_at"),
            F.sum("crawls").cast("long").alias("crawls"),
        )
