"""A keyed table that keeps, per key, the latest row by an ordering.

Parquet files cannot be updated in place, and rewriting a whole table for
every batch would cost O(batches x table).  The table is therefore a
set of delta folders, one per merged batch.  Merging a batch writes
its rows, already reduced to one per key, as a delta named by the batch id;
writing the same batch again replaces its delta, so a replayed batch
changes nothing.  Reading folds the deltas by key with the same ordering,
which is associative and idempotent (a max), so the result does not depend
on the order or the number of merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



class LatestTable:
    """Keep the greatest row per ``keys`` under ``order`` (a list of columns)."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], columns: list[str],
                 order: list[Column]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.columns = columns
        self.order = order

    def reduce(self, rows: DataFrame) -> DataFrame:
        """One row per key: the greatest under ``order``.

        ``max_by`` over a struct of the ordering runs as a partial aggregate
        before the shuffle, so a key with very many rows is reduced in place.
        """
        values = [c for c in self.columns if c not in self.keys]
        rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(self.order)])
        best = F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_best")
        return rows.groupBy(*self.keys).agg(best).select(
            *self.keys, *[F.col(f"_best.{c}").alias(c) for c in values]
        )

    def _delta(self, batch_id: str) -> str:
        return f"{self.root}/deltas/batch={batch_id}"

    def merge(self, rows: DataFrame, batch_id: str) -> None:
        """Merge a batch of rows; re-merging the same batch id is a no-op."""
        self.reduce(rows.select(*self.columns)).write.mode("overwrite").parquet(self._delta(batch_id))

    def _parts(self) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/deltas/batch=*/_SUCCESS")
        found = pattern.getFileSystem(conf).globStatus(pattern) or []
        return sorted(st.getPath().getParent().toString() for st in found)

    def table(self) -> DataFrame:
        """The current table: every finished delta folded by key."""
        parts = self._parts()
        if not parts:
            schema = ", ".join(f"{c} string" for c in self.columns)
            return self.spark.createDataFrame([], schema)
        return self.reduce(self.spark.read.parquet(*parts).select(*self.columns))
