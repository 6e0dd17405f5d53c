"""Durable per-pass state for iterative jobs.

Passes of PageRank, HITS, k-means or SGD save their state (score vectors,
centroids, factor tables) as Parquet under a folder in the shared checkpoint
root, then write a small JSON marker naming the pass and a few scalars.  The
written tables cut the lineage, so 40 passes never build a 40-deep plan, and a
job that stops can restart from the newest marker with the same result.

A marker is written to a temporary name and renamed into place, so a reader
never sees a half-written one; state whose marker is missing is ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from quarry.session import delete_path, setting


class PassStore:
    """Saves and restores the state of numbered passes under ``root``.

    ``every`` sets how often a pass is saved; the passes in between are
    chained lazily into the next save's plan.  Only the newest ``keep`` saved
    passes written by this run are kept.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2, every: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.every = max(1, every)
        self._written: list[int] = []
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    # -- file-system helpers (Hadoop FileSystem, so any shared store works)
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def _state_path(self, t: int, name: str) -> str:
        return f"{self.root}/pass-{t:05d}/{name}"

    def _marker(self, t: int) -> str:
        return f"{self.root}/done-{t:05d}.json"

    def due(self, t: int, last: int) -> bool:
        """True when pass ``t`` should be saved (every ``every``-th and the last)."""
        return t % self.every == 0 or t == last

    def passes(self) -> list[int]:
        """Numbers of all passes marked complete, ascending."""
        pattern = self._path(f"{self.root}/done-*.json")
        statuses = self._fs(pattern).globStatus(pattern)
        if statuses is None:
            return []
        out = []
        for st in statuses:
            name = st.getPath().getName()
            out.append(int(name[len("done-"):-len(".json")]))
        return sorted(out)

    def meta(self, t: int) -> dict:
        p = self._path(self._marker(t))
        stream = self._fs(p).open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        return json.loads(text)

    def latest(self) -> tuple[int, dict] | None:
        """Newest completed pass and its scalars, or None for a fresh start."""
        done = self.passes()
        if not done:
            return None
        return done[-1], self.meta(done[-1])

    def load(self, t: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self._state_path(t, name))

    def write_frames(self, t: int, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables of pass ``t`` and return them read back.

        The shuffle files behind a table are deleted once it is written, so
        disk use doesn't grow with the number of passes.
        """
        with setting(self.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            for name, df in frames.items():
                df.write.mode("overwrite").parquet(self._state_path(t, name))
        # The schema is known, so no file is opened to find it.
        return {name: self.spark.read.schema(df.schema).parquet(self._state_path(t, name)) for name, df in frames.items()}

    def mark(self, t: int, meta: dict | None = None) -> None:
        """Record pass ``t`` as complete; drop this run's older passes."""
        final = self._path(self._marker(t))
        tmp = self._path(self._marker(t) + ".tmp")
        fs = self._fs(final)
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(meta or {}).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final):
            fs.delete(final, False)
        fs.rename(tmp, final)
        self._written.append(t)
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            delete_path(self.spark, f"{self.root}/pass-{old:05d}")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, every: int = 1) -> "PassStore":
        """A store in a new folder under the checkpoint root, for one run."""
        import uuid

        from quarry.session import work_dir

        return cls(spark, work_dir(spark, "state", job, uuid.uuid4().hex), every=every)

    def save(self, t: int, frames: dict[str, DataFrame], meta: dict | None = None) -> dict[str, DataFrame]:
        """Write pass ``t`` and mark it complete."""
        out = self.write_frames(t, frames)
        self.mark(t, meta)
        return out
