"""Spelling variants, lexical search and vector search against plain statements.

All texts and vectors are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tvpulse.llm import lexical_search, spelling, vector_search


def docs_of(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n long")


# -- spelling -----------------------------------------------------------------


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(texts, min_length=7, ratio=10):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    words = {w: n for w, n in found.items() if n >= 2 and len(w) >= min_length}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def misspelled_texts(rng):
    texts = [None, "", " \n", "one", "ÉTÉ été", "chapter " * 3000]
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(7, 12))) for _ in range(30)]
    for stem in stems:
        other = stem
        for times in (400, 30, 2):  # each form is an edit away from the one before
            texts.append(" ".join([other.upper() if times == 30 else other] * times))
            at = rng.randrange(len(other))
            other = rng.choice([other[:at] + other[at + 1 :], other[:at] + "b" + other[at:], other[:at] + "c" + other[at + 1 :]])
    return texts


@pytest.mark.parametrize("crowd", [spelling.CHUNK_WORDS, 2])
def test_variants_equal_comparing_all_words(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CHUNK_WORDS", crowd)
    texts = misspelled_texts(random.Random(crowd))
    got = {tuple(r) for r in spelling.group_variants(docs_of(spark, texts)).collect()}
    assert got == variants(texts)
    assert any(form and root != form for _, form, root, *_ in got)


def test_no_words(spark):
    assert spelling.group_variants(docs_of(spark, [None, ""])).count() == 0


# -- lexical search ---------------------------------------------------------------


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, k=10):
    terms = lambda text: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))
    held = [(i, terms(text)) for i, text in docs]
    texts, words = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = []
    for item, text in items:
        score = lambda c: sum(
            m * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * sum(c.values()) * texts // words)))
            for t, m in terms(text).items() if c[t]
        )
        best = sorted((-score(c), i) for i, c in held)[:k]
        out += [(item, at + 1, i, -s) for at, (s, i) in enumerate(best) if s < 0]
    return out


@pytest.mark.parametrize("segment", [lexical_search.SEGMENT_WORDS, 3000])
def test_search_equals_scoring_all_documents(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT_WORDS", segment)
    rng = random.Random(5)
    word = lambda: "w" + str(int(rng.paretovariate(0.6)) % 500)
    texts = [" ".join(word() for _ in range(rng.randrange(120))) for _ in range(700)]
    texts += [None, "", "?!", "Ünder über ÜBER 7", "w1 " * 70_000, *["same text w3 w4"] * 400]
    docs = list(enumerate(texts))
    items = [(i, " ".join(word() for _ in range(15))) for i in range(25)] + [(30, "same same text"), (31, "über"), (32, None), (33, "unseen")]
    index = lexical_search.build_index(docs_of(spark, texts))
    got = lexical_search.rank(index, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(ranked(docs, items))


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank(lexical_search.build_index(docs_of(spark, [None]).limit(0)), items).count() == 0
    assert lexical_search.rank(lexical_search.build_index(docs_of(spark, ["a"])), items.limit(0)).count() == 0


# -- vector search ----------------------------------------------------------------


def test_most_of_the_nearest_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 500)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 3, size=(3000, 1))
    x[2000:2900] = x[2000]  # one vector in a third of the rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(3000, None, "x"), (3001, [0.0] * 24, "x"), (3002, [None] * 24, "x"), (3003, [float("nan")] * 24, "x"), (3004, [float("inf")] * 24, "x"), (None, x[0].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:20]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 20 and all(abs(s - score[i]) < 1e-9 for i, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
    assert hits >= 0.95 * 20 * len(got)


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, table.where("vec_id = 0"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    assert vector_search.nearest(table.limit(0), table).count() == 0
