"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, decontaminate, language, mixing, ngram_join, pii, token_files, topk, toxicity


def texts(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, file string, component_id long")


def prose(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def copies():
    """Random texts, exact and near copies of some, a long text, and texts that are null, blank or short."""
    rng = random.Random(4)
    rows = [(i, " ".join(prose(rng, rng.choice([6, 40, 200])))) for i in range(60)]
    for i in range(60, 160):
        words = rows[rng.randrange(8)][1].split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = "edit"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"), (205, "one"), (None, "one")]
    return [*rows, (206, " ".join(prose(rng, 9000))), (0, rows[0][1])]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_ngram_components_match_all_pairs(spark, copies, width, percent):
    sets = {}
    for i, text in copies:
        words = re.findall(r"\S+", (text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}
    ids = [i for i in sets if i is not None]
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                new, old = sorted((component[a], component[b]))
                component = {k: new if v == old else v for k, v in component.items()}
    found = ngram_join.ngram_components(texts(spark, copies), width, percent).collect()
    assert len(found) == len(copies)
    assert {(r.doc_id, r.n_ngrams, r.component_id) for r in found} == {(i, len(sets[i]), component[i]) for i in sets}


def test_ngram_components_of_no_rows(spark):
    assert ngram_join.ngram_components(texts(spark, [])).count() == 0


def test_tree_bound_finds_every_similar_set():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.97], rng.integers(0, 1 << 62, 4, dtype=np.uint64)])) for _ in range(90)]
    component = list(range(90))
    for a in range(90):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                component = [component[b] if c == component[a] else c for c in component]
    linked = list(range(90))
    for a, b in ngram_join.similar_sets(sets, 90):
        linked = [linked[b] if c == linked[a] else c for c in linked]
    assert len(set(zip(component, linked))) == len(set(component)) == len(set(linked))


def test_base_spans_match_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in text.split(".")),
                "card": 14 <= len(digits) <= 19 and pii.luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    rng = random.Random(8)
    for _ in range(5000):
        text = "".join(rng.choice("aé@@..1234567890-- +()%") for _ in range(rng.randrange(45)))
        wanted = [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if holds(kind, m[0])]
        assert [s[:3] for s in pii.find_spans(text) if s[2] in pii.BASE_KINDS] == sorted(wanted, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_checksums_context_and_redaction():
    # Made-up personal data: documentation numbers that belong to nobody.
    assert pii.redact_text("IBAN GB82 WEST 1234 5698 7654 32 or a.b@example.com") == "IBAN [IBAN] or [EMAIL]"
    assert pii.redact_text("ES91 2100 0418 4502 0005 1332 BIC") == "[IBAN] BIC"
    assert pii.redact_text("ES91 2100 0418 4502 0005 1332 GB82 WEST 1234 5698 7654 32") == "[IBAN] [IBAN]"
    assert pii.find_spans("GB83 WEST 1234 5698 7654 32") == []
    assert [s[2] for s in pii.find_spans("call 555-010-0199")] == ["local_phone"]
    assert pii.find_spans("part 555-010-0199") == []
    assert pii.find_spans("7" * 50_000 + "a" * 50_000) == []


def test_documents_in_flat_token_files(spark, tmp_path):
    for name, tokens in {"a": [5, 6, 0, 0, 7, 7, 7, 7, 7, 0, 8], "b": [0], "c": [], "d": [3, 3, 0]}.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes() + (b"\1" if name == "d" else b""))
    found = token_files.document_tokens(spark, str(tmp_path), 0, block_tokens=2).collect()
    assert sorted((r.file[-1], r.document, r.start, r.n_tokens) for r in found) == [
        ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 5), ("a", 3, 10, 1), ("b", 0, 0, 0), ("d", 0, 0, 2)]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 30)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = np.random.default_rng(1)
    rows = {i: rng.integers(-2, 3, 4).tolist() for i in range(100)}
    table = spark.createDataFrame([*rows.items(), (None, [1, 1, 1, 1]), (500, None)], "vec_id long, terms array<long>")
    found = topk.top_k(table, F.col("vec_id") % 5 == 0, 4).collect()
    wanted = []
    for q in range(0, 100, 5):
        best = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:4]
        wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns whose texts hold control strings and escapes.
    rows = [(1, 1, "assistant", "a<|im_end|>\\<|"), (1, 0, "user", "<|im_start|>"), (1, 2, "assistant", "\\\\<\\|"), (1, 2, "assistant", "<"),
            (2, 0, None, None), (2, 1, "", ""), (3, None, "user", "é"), (None, 0, "user", "x")]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert {tuple(r)[:5] for r in found} == {
        (c, len(t), digest("".join(f"{r}\n{x}\n" for _, r, x in sorted(t))), len(said), digest(said))
        for c, t in turns.items() for said in ["".join(x for _, r, x in sorted(t) if r == "assistant")]}


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "p", 10), ("x", "q", 1000), ("y", "p", 20), ("y", "q", 30), (None, "p", 5)], "a string, b string, supply long")
    found = {(r.a, r.b): r.tokens for r in mixing.leaf_budgets(leaves, ["a", "b"], {("x",): 2.0}, F.lit(200.0), 1.0).collect()}
    assert found == pytest.approx({("x", "p"): 10, ("x", "q"): 135, ("y", "p"): 20, ("y", "q"): 30, (None, "p"): 5})


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, "a" if i % 4 else "b", 10) for i in range(400)] + [(1000, "b", None), (1001, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, part string, n long")
    found = mixing.mix(docs, ["part"], {}, F.lit(4000.0), F.col("n"), max_epochs=10).collect()
    assert {r["part"]: 0 for r in found}.keys() == {"a", "b", None}
    for part, wanted in (("a", 1950), ("b", 1950), (None, 100)):
        used = [r.epochs for r in found if r["part"] == part]
        assert sum(used) * 10 == wanted and max(used) - min(used) <= 1


def test_mix_comes_as_close_to_a_budget_as_whole_documents_allow(spark):
    docs = spark.createDataFrame([(0, "a", 1000), *((i, "a", 10) for i in range(1, 41))], "doc_id long, part string, n long")
    for seed in range(6):
        found = mixing.mix(docs, ["part"], {}, F.lit(900.0), F.col("n"), seed=seed).collect()
        # The long document is always needed, and leaves the budget by less than half its length.
        assert 0 in {r.doc_id for r in found} and abs(sum(r.n_tokens * r.epochs for r in found) - 900) <= 500


def test_leaves_without_weight_leave_their_budget_to_others(spark):
    leaves = spark.createDataFrame([("x", "p", 1000), ("x", "q", 10), ("y", "p", 1000), ("z", "p", 5000)], "a string, b string, supply long")
    weights = {("x", "p"): 0.0, ("z",): 0.0}
    found = {(r.a, r.b): r.tokens for r in mixing.leaf_budgets(leaves, ["a", "b"], weights, F.lit(200.0), 1.0).collect()}
    assert found == pytest.approx({("x", "q"): 10, ("y", "p"): 190})


def test_mix_keeps_columns_of_any_name_and_type(spark):
    docs = spark.createDataFrame([(i, "own", f"t{i}", "en", None if i % 2 else "web", i, {"k": i}) for i in range(60)],
                                 "doc_id long, domain string, text string, lang string, source string, n_tokens long, place map<string,int>")
    found = mixing.mix_documents(spark, docs, "").collect()
    assert found[0].asDict().keys() == {*docs.columns, "domain_", "n_tokens_", "epochs"}
    assert 25 <= sum(r.epochs for r in found) <= 35
    assert all((r.domain, r.domain_, r.n_tokens, r.n_tokens_, r.place) == ("own", "short", r.doc_id, 1, {"k": r.doc_id}) for r in found)
    assert mixing.mix_documents(spark, docs.limit(0), "").count() == 0


def test_passages_of_a_benchmark(spark):
    rng = random.Random(6)
    vocabulary = ["a", "b", "c", "É", "é", "The"]

    def text(n):
        return " ".join(rng.choices(vocabulary[:3 if rng.random() < 0.5 else 6], k=n))

    docs = [(i, text(rng.randrange(50))) for i in range(150)] + [(900, None), (901, "")]
    items = [(i, text(rng.choice([0, 3, 9, 10, 25]))) for i in range(25)] + [(99, None)]

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    wanted = set()
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        wanted.add((i, len(w), len(hit), tuple(sorted(found))))
    rows = decontaminate.find_passages(texts(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows} == wanted


def test_toxicity_and_language_of_held_out_documents(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.document_toxicity(spark, sf).join(labels, "doc_id").where("held_out").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert found > 0.9
    found = language.document_languages(spark, sf).join(docs, "doc_id").where("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = texts(spark, [(1, "some words here"), (2, None), (3, "12 -- 3½²"), (4, "")]).withColumn("lang", F.lit("en"))
    found = docs.select("doc_id", language.detect_language(language.fit_profiles(docs), F.col("text")).alias("l")).collect()
    assert {r.doc_id: r.l.lang for r in found} == {1: "en", 2: "und", 3: "und", 4: "und"}


@pytest.mark.parametrize("labels", [[], [(1, None)], [(1, 1)], [(99, 0), (98, 1)]])
def test_no_document_is_toxic_without_labels_of_both_kinds(spark, labels):
    docs = texts(spark, [(1, "some words"), (2, None), (3, "other words")])
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.TOXIC_SCORE).count() == 3


def test_few_balanced_labels_make_no_clean_document_toxic(spark):
    docs = texts(spark, [(1, "grim words"), (2, "grim talk"), (3, "other words"), (4, "more talk"), (5, None), (6, ""), (7, "new words")])
    model = toxicity.fit(docs, spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "doc_id long, toxic int"))
    assert docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.TOXIC_SCORE).count() == 7


def test_texts_without_a_hit_stay_clean_where_most_labels_are_toxic(spark):
    # Made-up abuse: one word marks some toxic texts, and nothing the others.
    rng = random.Random(3)
    rows = [(i, " ".join([*prose(rng, 12), *["grumble"][:i % 4 == 0]])) for i in range(600)]
    docs = texts(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 < 3)) for i in range(600)], "doc_id long, toxic int")
    flagged = docs.where(toxicity.toxicity(toxicity.fit(docs, labels), F.col("text")) >= toxicity.TOXIC_SCORE)
    assert {r.doc_id for r in flagged.collect()} == set(range(0, 600, 4))


def test_misspelled_terms():
    # Made-up lexicon.
    automaton = toxicity.build_automaton([("grumble", False), ("snorkel", True)])
    words = ["grumble", "grumbl", "grumxle", "gruumble", "grxmxle", "snorkeling", "snrkeling", "xrumble", "other"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    assert toxicity.match_words(automaton, data, end - [len(w) for w in words], end).tolist() == [2, 1, 1, 1, 0, 2, 1, 0, 0]


def test_long_terms_may_be_misspelled_at_the_first_letter():
    # Made-up lexicon.
    automaton = toxicity.build_automaton([("grumbling", False), ("snorkelled", True), ("grumble", False)])
    words = ["grumbling", "xrumbling", "rumbling", "xgrumbling", "xrumbbling", "xnorkelleder", "xrumble"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    end = np.cumsum([len(w) for w in words])
    assert toxicity.match_words(automaton, data, end - [len(w) for w in words], end).tolist() == [2, 1, 1, 1, 0, 1, 0]
