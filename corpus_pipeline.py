"""Prepare a text corpus in stages, each written as Parquet and read again by the next.

A stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``folder`` holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.decontaminate import drop_contaminated
from quarry.llm.mixing import mix_documents
from quarry.llm.ngram_join import keep_one_of_each_group
from quarry.llm.pii import redact_documents
from quarry.llm.toxicity import drop_toxic
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_documents),
    ("mixing", mix_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the tables between them stay in the shared folder."""
    to = f"{checkpoint_root(spark)}/quarry/corpus-{uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{to}/{name}")
        docs = spark.read.parquet(f"{to}/{name}")
    return docs
