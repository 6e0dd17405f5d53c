"""Count the tokens of every document in flat token files.

A token file holds token ids of one width and nothing else; a separator id ends
each document, and no index says where.  Files are cut into blocks, each block
is searched for separators as one vector, and a running sum over the blocks of
a file joins the documents that block boundaries cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens of a block.
BLOCK_TOKENS = 1 << 19


def document_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of each document in the token files under ``path``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start``
    (offset of its first token) and ``n_tokens``, without the separator.  An
    empty document has no tokens; an empty file has no documents; tokens after
    the last separator are a document too, and bytes that don't fill a token at
    the end of a file are left out.  A file is read by one task and may hold up
    to 2 GB; larger corpora are many files.
    """
    kind = np.dtype(dtype)
    size = block_tokens * kind.itemsize
    blocks = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), F.posexplode(F.expr(
        f"transform(sequence(0L, (length - 1) div {size}), i -> substring(content, cast(i * {size} + 1 AS int), {size}))")).alias("block", "content"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, content in zip(batch.column("file"), batch.column("block"), batch.column("content")):
                raw = content.as_buffer()
                tokens = np.frombuffer(raw, kind, len(raw) // kind.itemsize)
                ends = np.flatnonzero(tokens == separator)
                starts = np.append(0, ends + 1)
                n = np.append(ends, len(tokens)) - starts
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()] * len(n)), pa.array(starts + block.as_py() * block_tokens), pa.array(n),
                     pa.array(np.arange(len(n)) < len(ends))], ["file", "start", "n_tokens", "ended"])

    pieces = blocks.mapInArrow(split, "file string, start long, n_tokens long, ended boolean")
    before = Window.partitionBy("file").orderBy("start", "ended").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumn("document", F.coalesce(F.sum(F.col("ended").cast("long")).over(before), F.lit(0)))
    return numbered.groupBy("file", "document").agg(
        F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens"), F.bool_or("ended").alias("ended")).where(
        "ended OR n_tokens > 0").drop("ended")
