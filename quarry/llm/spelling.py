"""Group the spelling variants of a vocabulary around their most frequent form.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  Near words are found over a reduced alphabet: letters are hashed to
a few symbols, so a word has few neighbours there.  Every reduced word meets
the vocabulary through its one-edit neighbourhood, and the original words of
each meeting are compared.  As an inserted symbol is a deleted one seen from
the longer word, neighbourhoods hold the word, its deletions and its
replacements.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored

#: Symbols that letters are hashed to.  Each one more adds a replacement for every letter of a word
#: and makes words that only look alike in reduced form rarer; large vocabularies want more.
SYMBOLS = 5


def letter_runs(text: Column | str, min_length: int = 1) -> Column:
    """Maximal runs of Latin letters (A-Z, and U+00C0 to U+00FF) with at least ``min_length`` letters, A-Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")),
                       lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough; ``words`` has one ``word`` per occurrence."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def reduced(word: Column | str, symbols: int = SYMBOLS) -> Column:
    """The word with every letter hashed to one of a few digits."""
    return F.array_join(F.transform(F.split(word, ""), lambda letter: (F.crc32(letter) % symbols).cast("string")), "")


def neighbourhood(word: Column, symbols: int = SYMBOLS) -> Column:
    """Distinct words one deletion or replacement away from a reduced word, and the word itself."""
    def around(i: Column) -> Column:
        before, after = F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))
        return F.array(*[F.concat(before, F.lit(middle), after) for middle in ["", *map(str, range(symbols))]])

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), around)))


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``(word, n, near, near_n)``: each word of ``(word, n)`` with every word one edit away, both ways round."""
    known = vocabulary.select("word", "n", reduced("word", symbols).alias("key"))
    asked = known.select(F.col("word").alias("near"), F.col("n").alias("near_n"),
                         F.explode(neighbourhood(F.col("key"), symbols)).alias("key"))
    longer = F.length("near") > F.length("word")
    met = known.select("word", "n", F.xxhash64("key").alias("key")).join(
        asked.select("near", "near_n", F.xxhash64("key").alias("key")), "key")
    # Words of one length meet from both sides, a shorter word only from the longer one.
    met = met.where((longer | (F.length("near") == F.length("word"))) & (F.levenshtein("word", "near", 1) == 1))
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.explode(F.when(longer, F.array(there, back)).otherwise(F.array(there))).alias("pair")).select("pair.*")


def variant_groups(vocabulary: DataFrame, ratio: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """The usual form of every word, and the word that its forms lead to.

    ``vocabulary`` has ``word`` and its count ``n``; counts of repeated words
    are added up.  Other columns are ignored, and so are rows with a null in
    either.  A word's ``form`` is its
    most frequent near word (of equals, the smallest in code-point order) if
    that is at least ``ratio`` times as frequent, else null; ``ratio`` exceeds 1.
    Returns ``word, form, root, n, n_near, form_n``, where ``root`` is the last
    form reached from the word, or the word itself.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, as words could be each other's form otherwise")
    vocabulary = stored(vocabulary.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(
        F.sum("n").cast("long").alias("n")), "vocabulary")
    best = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.max("near_n").alias("near_n"),
        F.min_by("near", F.struct(-F.col("near_n"), F.col("near"))).alias("near"))
    usual = F.col("near_n") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Every step leads to a much more frequent word, so chains are short; each pass doubles what is followed.
    step = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            break
        step = step.drop("moved")
    return found.join(step.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
