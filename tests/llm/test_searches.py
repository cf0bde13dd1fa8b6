"""Word search and exact vector search against plain loops over all rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import lexical_search, one_bit_search
from marquee.llm.lexical_search import search
from marquee.llm.threshold_search import top_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _ranked(docs, items, k):
    """Every item's best documents, all of them scored."""
    counts = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_words = sum(c.total() for _, c in counts)
    holders = Counter(word for _, c in counts for word in c)
    found = []
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(SMALL)))
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_words, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w, times in asked.items()
            )
            if score > 0 and key is not None:
                scores.append((-score, key))
        found += [(item, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("max_words", [1_000_000, 10])
def test_ranked_documents(spark, monkeypatch, max_words):
    monkeypatch.setattr(lexical_search, "PIECE", 50)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30, 400])))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "--- !"), (None, "w1 w2"), (1003, "É é W1_w1\x00w1"),
             (1004, docs[0][1]), (1005, docs[0][1]), (1005, docs[0][1])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)]
    items += [(8, None), (9, "?"), (10, "É w1 W1 nowhere"), (None, "w3"), (0, "w2")]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, words string, n int")
    asked = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, item string")
    got = search(table, asked, k=5, max_words=max_words)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _ranked(docs, items, 5)


def test_ranked_documents_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def _products(rows, k, scale=256):
    whole = [(key, np.floor(np.array(v, float) * scale).astype(np.int64)) for key, v in rows]
    found = []
    for key, v in whole:
        if key % 5 == 0:
            scores = sorted((-int(v @ w), other) for other, w in whole if other != key)
            found += [(key, i + 1, other, -s) for i, (s, other) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_highest_products(spark, parts):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=7).tolist()) for i in range(200)]
    # Copies of a query's vector, opposite vectors and ones with much larger products.
    rows += [(200 + i, rows[5][1]) for i in range(40)] + [(300 + i, [0.0] * 7) for i in range(10)]
    rows += [(400, [-x for x in rows[5][1]]), (405, [3e5] * 7), (406, [-3e5] * 7)]
    odd = [(500, None), (505, []), (510, [1.0] * 6), (515, [None] * 7), (520, [math.nan] * 7),
           (525, [math.inf] * 7), (None, [1.0] * 7), (530, [1e30] * 7)]
    table = spark.createDataFrame(
        [(*r, "clash", 1) for r in rows + odd], "vec_id long, embedding array<double>, row string, part int")
    got = top_matches(table, F.col("vec_id") % 5 == 0, k=4, parts=parts)
    assert sorted(tuple(r) for r in got.collect()) == _products(rows, 4)


def test_highest_products_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-1.0, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0)]
    assert top_matches(few.limit(0), F.lit(True)).count() == 0


def test_one_bit_codes_choose_few_rows(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 64))
    rows = [(i, i, v.tolist(), i < 20) for i, v in enumerate(vectors)]
    points = spark.createDataFrame(rows, "row long, first long, vector array<double>, asked boolean")
    scored = one_bit_search.candidates(points, 64, 10).toPandas()
    assert len(scored) < 0.2 * 20 * 3000
    exact = vectors[:20] @ vectors.T
    assert np.allclose(scored.score, exact[scored["query"], scored["row"]])
    best = np.argsort(-exact, axis=1)[:, :10]
    found = set(zip(scored["query"], scored["row"]))
    assert sum((q, r) in found for q in range(20) for r in best[q]) >= 0.95 * 200


def test_one_bit_search_ranks_equal_vectors_by_key(spark):
    # Most rows are copies of one vector; the first query is one of them.
    rows = [(i, [1.0, 0.5]) for i in range(50)] + [(60, [2.0, 0.0]), (61, [-1.0, 3.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = one_bit_search.nearest(table, F.col("vec_id").isin(0, 61), k=4)
    rows = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    assert rows == [
        (0, 1, 60, 2.0), (0, 2, 1, 1.25), (0, 3, 2, 1.25), (0, 4, 3, 1.25),
        (61, 1, 0, 0.5), (61, 2, 1, 0.5), (61, 3, 2, 0.5), (61, 4, 3, 0.5),
    ]
