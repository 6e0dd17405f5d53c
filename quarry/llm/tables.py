"""Intermediate tables in the shared folder, and groups of rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.session import checkpoint_root, setting


def stored(df: DataFrame, name: str, free: bool = False) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written table.

    What follows reads the files, so it neither repeats the work before nor
    depends on the executors that did it.  With ``free``, the shuffle files of
    that work are deleted as soon as the table is written, not when the
    driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/quarry/llm/{name}-{uuid4().hex}"
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", str(free).lower()):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield the rows of each key together, from batches that are sorted by ``key``.

    Holds one batch and one group at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)
