"""Toxicity of whole texts from a learned lexicon, misspellings and context.

Terms and stems that labelled toxic texts use far more often than others form a
trie.  Its product with an automaton that allows one edit is one table of
states, through which all words of a batch run together, byte by byte.  A hit
counts as abuse, or as quotation when quotation marks stand close on both sides.
The weight of each sort of hit comes from the labelled texts too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, hash_words, pieces, shingles, text_bytes
from quarry.sources.tables import read_table

#: Labelled texts of each class that the lexicon and the weights are learned from.
TRAINING_ROWS = 10_000
#: Terms and stems in the lexicon.
LEXICON_SIZE = 1_500
#: Bytes before and after a hit in which quotation marks make it a quotation.
CONTEXT = 40
#: Texts that reach this score are predicted toxic.
TOXIC_SCORE = 0.3
#: Shortest term and stem in which one edit is allowed.
EDIT_TERM, EDIT_STEM = 5, 6
#: Shortest term or stem in which that edit may be at the first byte.
EDIT_FIRST = 8

QUOTES = ('"', "“", "”", "„", "«", "»")
#: Sorts of hits: exact or misspelled, used or quoted.
SORTS = ("exact", "exact_quoted", "misspelled", "misspelled_quoted")

_LETTERS = np.zeros(256, bool)
_LETTERS[48:58] = _LETTERS[97:123] = _LETTERS[128:] = True
_MARKS = [q.encode() for q in QUOTES]


@dataclass(frozen=True)
class Automaton:
    """Transitions by state and byte class, and what a word that ends in a state is: 0 none, 1 misspelled, 2 exact."""

    classes: np.ndarray
    table: np.ndarray
    verdict: np.ndarray


@dataclass(frozen=True)
class Model:
    automaton: Automaton
    base: float
    weights: tuple[float, ...]


def build_automaton(terms: list[tuple[str, bool]]) -> Automaton:
    """Automaton of all words within one edit of a term; ``(text, True)`` is a stem that any ending may follow.

    Short terms allow no edit, and only long ones allow it at the first byte.
    """
    children: list[dict[int, int]] = [{}]
    # Whether a stem ends here, and the edits it allows: 0 none, 1 after the first byte, 2 anywhere.
    ends: list[set[tuple[bool, int]]] = [set()]
    for text, stem in terms:
        node, raw = 0, text.encode()
        for byte in raw:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(set())
            node = children[node][byte]
        ends[node].add((stem, (len(raw) >= (EDIT_STEM if stem else EDIT_TERM)) + (len(raw) >= EDIT_FIRST)))
    most = [max((edits for _, edits in end), default=0) for end in ends]
    for node in reversed(range(len(children))):
        most[node] = max([most[node], *(most[c] for c in children[node].values())])
    used = sorted({b for node in children for b in node})
    classes = np.zeros(256, np.int32)
    classes[used] = np.arange(1, len(used) + 1)

    # A state holds (trie node, edit so far: 0 none, 1 after the first byte, 2 at it); a finished stem is node -1.
    def settle(state: set[tuple[int, int]]) -> frozenset:
        done = {e for v, e in state if v < 0 or any(stem and e <= edits for stem, edits in ends[v])}
        return frozenset({(-1, min(done))} | {s for s in state if s[1] < min(done)} if done else state)

    def step(state: frozenset, byte: int) -> frozenset:
        after = set()
        for node, edits in state:
            if node < 0:
                after.add((node, edits))
                continue
            if byte in children[node]:
                after.add((children[node][byte], edits))
            if not edits:
                edit = 1 if node else 2
                after.add((node, edit))
                for child in children[node].values():
                    after.add((child, edit))
                    if byte in children[child]:
                        after.add((children[child][byte], edit))
        return settle({(node, edit) for node, edit in after if node < 0 or edit <= most[node]})

    def judge(state: frozenset) -> int:
        found = 0
        for node, edits in state:
            if node < 0 or any(not stem and edits <= allowed for stem, allowed in ends[node]):
                found = max(found, 1 if edits else 2)
            elif node and not edits and any(fuzzy for c in children[node].values() for _, fuzzy in ends[c]):
                found = max(found, 1)
        return found

    states = {frozenset(): 0, frozenset({(0, 0)}): 1}
    rows: list[list[int]] = []
    for state in (order := list(states)):
        row = []
        for byte in [-2, *used]:
            after = step(state, byte)
            if after not in states:
                states[after] = len(states)
                order.append(after)
            row.append(states[after])
        rows.append(row)
    return Automaton(classes, np.array(rows, np.int32), np.array([judge(s) for s in order], np.int8))


def match_words(automaton: Automaton, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Verdict on each word, given by its bytes ``data[start:end]``."""
    verdict = np.zeros(len(start), np.int8)
    word, at = np.arange(len(start)), start.copy()
    state = np.ones(len(start), np.int32)
    while len(word):
        state = automaton.table[state, automaton.classes[data[at]]]
        at += 1
        over = at == end[word]
        verdict[word[over]] = automaton.verdict[state[over]]
        on = ~over & (state > 0)
        word, at, state = word[on], at[on], state[on]
    return verdict


def _quoted(data: np.ndarray, start: int, end: int) -> bool:
    before, after = data[max(0, start - CONTEXT):start].tobytes(), data[end:end + CONTEXT].tobytes()
    return any(q in before for q in _MARKS) and any(q in after for q in _MARKS)


def count_hits(automaton: Automaton, text: Column) -> Column:
    """Hits of each sort in a text column, as an array in the order of ``SORTS``."""

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(SORTS)), np.int32)
        for first, part in pieces(texts):
            data, at = text_bytes(part)
            words = hash_words(part, _LETTERS)
            start, end = at[words.row] + words.start, at[words.row] + words.end
            verdict = match_words(automaton, LOWER[data], start, end)
            for i in np.flatnonzero(verdict):
                row = words.row[i]
                quoted = _quoted(data[at[row]:at[row + 1]], words.start[i], words.end[i])
                totals[first + row, 2 * (verdict[i] == 1) + quoted] += 1
        return pa.ListArray.from_arrays(
            pa.array(np.arange(0, totals.size + 1, len(SORTS)), pa.int32()), pa.array(totals.ravel()))

    return count(text)


def _first_of_copies(texts: DataFrame) -> DataFrame:
    """One text of each group of near copies, whose words would else count as often as the text.

    Near copies mostly agree in the smallest hash of their word pairs.  Three
    hashes in turn leave few of a group, and other texts seldom agree.
    """

    @F.arrow_udf("array<long>")
    def smallest(column: pa.Array) -> pa.Array:
        least = np.full((len(column), 3), np.iinfo(np.int64).max)
        for first, part in pieces(column):
            found = shingles(hash_words(part), 2)
            for i, factor in enumerate((1, 0x2545F4914F6CDD1D, 0x9FB21C651E98DF25)):
                np.minimum.at(least[:, i], first + found.row, (found.hash * np.uint64(factor)).view(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, 3), pa.int32()), pa.array(least.ravel()))

    texts = texts.withColumn("least", smallest("text")).select("*", *(F.col("least")[i].alias(f"least_{i}") for i in range(3)))
    for i in range(3):
        texts = texts.dropDuplicates(["toxic", f"least_{i}"])
    return texts.select("text", "toxic")


def _lexicon(texts: DataFrame, toxic: int, clean: int) -> list[tuple[str, bool]]:
    """Words and stems that set toxic texts apart, from rows ``(text, toxic)``."""
    words = _first_of_copies(texts).select("toxic", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^0-9a-z\x{80}-\x{10FFFF}]+"))).alias("term")).where("term <> ''")
    words = words.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    stems = words.select(
        F.explode(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.length("term"), F.lit(10))))).alias("n"), "*")
    stems = (stems.where("length(term) >= n").groupBy(F.substring("term", F.lit(1), F.col("n")).alias("term"))
             .agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.count_if(F.col("t") > 0).alias("words")))
    both = words.select("term", "t", "c", F.lit(False).alias("stem")).union(
        stems.where("words > 2").select("term", "t", "c", F.lit(True)))
    # Evidence that the two rates differ, as a log-likelihood ratio; a rate 100 times as high is wanted.
    share = toxic / (toxic + clean)
    part = F.col("t") / (F.col("t") + F.col("c"))
    evidence = F.col("t") * F.log(part / share) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - part) / (1 - share))).otherwise(0)
    rows = (both.where(f"t > 2 AND t * {clean} > 100 * c * {toxic}").withColumn("evidence", evidence)
            .where("evidence > 15").orderBy(F.desc("evidence"), "term", "stem").limit(LEXICON_SIZE).collect())
    kept: dict[str, bool] = {}
    for row in sorted(rows, key=lambda r: (len(r["term"]), not r["stem"])):
        if not any(kept.get(row["term"][:n]) for n in range(4, len(row["term"]) + 1)):
            kept[row["term"]] = row["stem"]
    return sorted(kept.items())


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn lexicon and weights from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most about ``TRAINING_ROWS`` labelled texts of each class are read, picked by
    a hash of their id.  If no word tells toxic from clean texts, as without texts of one kind, every text scores 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    wanted = F.when(F.col("toxic") == 1, F.lit(TRAINING_ROWS / max(1, counts.get(1, 0)))).otherwise(
        F.lit(TRAINING_ROWS / max(1, counts.get(0, 0))))
    # The sample is bounded, so it can travel to every task.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * wanted))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    toxic, clean = (min(TRAINING_ROWS, counts.get(k, 0)) for k in (1, 0))
    terms = _lexicon(texts, toxic, clean) if toxic and clean else []
    automaton = build_automaton(terms)
    if not terms:
        return Model(automaton, -math.inf, (-math.inf,) * len(SORTS))
    hits = texts.select("toxic", count_hits(automaton, F.col("text")).alias("hits"))
    seen = hits.groupBy("toxic", F.transform("hits", lambda n: n > 0).alias("sorts")).count().collect()

    # The sample holds other shares of the classes than all labels do.
    scale = {k: counts.get(k, 0) / max(1, min(TRAINING_ROWS, counts.get(k, 0))) for k in (0, 1)}

    def logit(rows: list) -> float:
        total = {k: sum(r["count"] for r in rows if r["toxic"] == k) * scale[k] + 0.5 for k in (0, 1)}
        return math.log(total[1] / total[0])

    # However common toxic texts are among the labelled ones, nothing speaks against a text without a hit.
    base = min(logit([r for r in seen if not any(r["sorts"])]), math.log(TOXIC_SCORE / 2))
    found = [[r for r in seen if r["sorts"][i]] for i in range(len(SORTS))]
    plain = [logit(rows) if rows else base for rows in found]
    # A quotation that was hardly seen counts half as much as plain use.
    for quoted, used in ((1, 0), (3, 2)):
        n = sum(r["count"] for r in found[quoted])
        plain[quoted] = (n * plain[quoted] + 10 * (base + plain[used]) / 2) / (n + 10)
    return Model(automaton, base, tuple(plain))


def toxicity(model: Model, text: Column) -> Column:
    """Score of a text column from 0 to 1; null and empty texts score as texts without a hit."""
    hits = count_hits(model.automaton, text)
    worst = F.array_max(F.transform(hits, lambda n, i: F.when(n > 0, F.element_at(F.lit(list(model.weights)), i + 1))))
    return 1 / (1 + F.exp(-F.greatest(F.coalesce(worst, F.lit(model.base)), F.lit(model.base))))


def _is_held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a quarter of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels").where(~_is_held_out("doc_id")))
    scored = docs.select("doc_id", _is_held_out("doc_id").alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text isn't predicted toxic, by a model of the folder's labels; null texts stay."""
    model = fit(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model, F.col("text")) < TOXIC_SCORE)
