"""Language of whole texts by rank-order profiles of character n-grams.

The most frequent n-grams of a text are ranked and compared with the ranking of
each language; the language whose ranks are least out of place wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, text_bytes
from quarry.sources.tables import read_table

#: N-grams in the profile of a language and of a text.
PROFILE = 300
#: Texts of each language that its profile is learned from.
TRAINING_ROWS = 2_000
#: The language of texts without a letter.
UNKNOWN = "und"

_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_BYTES = np.full(256, 32, np.uint32)
_BYTES[97:123] = np.arange(97, 123)
_BYTES[128:] = np.arange(128, 256)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as a superscript two only count as word characters."""
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text))


def ranked_ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most frequent runs of one to three bytes of a text, and their counts, most frequent first.

    A-Z count as a-z, and what stands between words counts as one space.
    """
    text = _BYTES[LOWER[data]]
    inside = text != 32
    text = text[inside | np.append(True, inside[:-1])] if len(text) else text
    runs = np.concatenate([text, text[:-1] << 8 | text[1:], text[:-2] << 16 | text[1:-1] << 8 | text[2:]])
    ngrams, counts = np.unique(runs, return_counts=True)
    best = np.argsort(-counts, kind="stable")[:PROFILE]
    return ngrams[best], counts[best]


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Ranked n-grams of each language, from ``docs (doc_id, text, lang)``.

    About ``TRAINING_ROWS`` texts of each language are read, picked by a hash of their id.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    share = {r["lang"]: TRAINING_ROWS / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not share:
        return {}
    wanted = F.element_at(F.create_map(*(F.lit(x) for pair in share.items() for x in pair)), F.col("lang"))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * wanted).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for lang, a, b in zip(batch.column("lang").to_pylist(), at, at[1:]):
                ngrams, counts = ranked_ngrams(data[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.astype(np.int64)),
                     pa.array(counts / max(1, counts.sum()))], ["lang", "ngram", "share"])

    # Each text counts by the shares of its n-grams, so that long texts don't drown the others.
    total = sample.mapInArrow(count, "lang string, ngram long, share double").groupBy("lang", "ngram").agg(
        F.round(F.sum("share"), 9).alias("share"))
    order = Window.partitionBy("lang").orderBy(F.desc("share"), "ngram")
    rows = total.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE).collect()
    return {lang: np.array([r["ngram"] for r in sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["rank"])])
            for lang in sorted(share)}


def detect_language(profiles: dict[str, np.ndarray], text: Column) -> Column:
    """Language and score of a text column as a struct ``(lang, score)``.

    The score is 1 where all ranks agree and 0 where no n-gram is shared.  Null
    texts, texts without a letter, and all texts if no language was learned,
    are ``und`` with score 0.
    """
    langs = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int32)
    for i, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(known, profile), i] = np.arange(len(profile))

    def judge(data: np.ndarray) -> tuple[str, float]:
        if not langs or not has_letter(data.tobytes().decode()):
            return UNKNOWN, 0.0
        ngrams, _ = ranked_ngrams(data)
        at = np.searchsorted(known, ngrams)
        at[known[np.minimum(at, len(known) - 1)] != ngrams] = len(known)
        found = ranks[at]
        apart = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(ngrams))[:, None])).sum(0)
        best = int(np.argmin(apart))
        return langs[best], 1 - float(apart[best]) / (PROFILE * len(ngrams))

    @F.arrow_udf("struct<lang:string,score:double>")
    def detect(texts: pa.Array) -> pa.Array:
        data, at = text_bytes(texts)
        judged = [judge(data[a:b]) for a, b in zip(at, at[1:])]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in judged], pa.string()), pa.array([x[1] for x in judged], pa.float64())], ["lang", "score"])

    return detect(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by profiles that never saw a quarter of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = detect_language(fit_profiles(docs.where(~held_out)), F.col("text")).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
