"""Session-level helpers: the shared work folder and durable state location.

Iterative jobs cut their lineage by writing each pass to a shared folder, and
side outputs (clean tables, quarantines, factor tables) land there too.  The
folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a local
session that has none gets a private temporary folder, so tests and laptops
work without configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` first (a stable base that survives an
    application restart, so jobs can resume), then the SparkContext's
    checkpoint folder.  A local-mode session with neither gets a fresh
    temporary folder; a cluster session with neither is an error, because a
    machine-local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "folder (e.g. on HDFS or object storage) to save their passes"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="quarry-ckpt-")
        sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def fingerprint(*parts) -> str:
    """Short stable hash of job parameters, used to name state folders."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def input_identity(df: DataFrame) -> str:
    """Identify a DataFrame's inputs and logic for naming resumable state.

    Combines the path, length and modification time of the files it reads with
    the semantic hash of its plan.  A re-run of the same job over unchanged
    files finds its earlier passes; one over rewritten or other files, or with
    other logic, does not.
    """
    return fingerprint(files_identity(df.sparkSession, sorted(df.inputFiles())), df.semanticHash())


def files_identity(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the path, length and modification time of files; their contents aren't read."""
    if not paths:
        return fingerprint([])
    from pyspark.sql import functions as F

    marks = spark.read.format("binaryFile").load(paths).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return fingerprint(list(marks))


_CODE_ID: list[str] = []


def code_identity() -> str:
    """Hash of the library's source files.

    Saved passes, stream checkpoints and side tables live under a folder
    named by it, so a job resumes only state written by the same code.
    """
    if not _CODE_ID:
        import pathlib

        root = pathlib.Path(__file__).parent
        h = hashlib.sha1()
        for f in sorted(root.rglob("*.py")):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
        _CODE_ID.append(h.hexdigest()[:12])
    return _CODE_ID[0]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's state and side tables under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "quarry", code_identity(), *parts])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run.

    Used only for superseded per-pass state; never for input or user paths.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def persist_partitioned(df: DataFrame) -> DataFrame:
    """Persist ``df`` and keep its hash partitioning visible to later plans.

    Adaptive execution may re-plan a cached query and change its output
    partitioning, so by default Spark treats a cached table's partitioning as
    unknown and re-shuffles it for every join or grouping on its key.  For
    tables that a loop joins many times on the key they were partitioned by
    (edge layouts, blocked ratings), the cache is built with that re-planning
    off, so each pass shuffles only the small side.
    """
    from pyspark import StorageLevel

    with setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "false"):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.count()
    return cached


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold one session setting at ``value`` for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
