"""Ranked search against the scores computed term by term over small, made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from paylens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, top=20):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    texts, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m, score = 75 + 25 * c.total() * texts // max(length, 1), 0
            for w in terms(text):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[w] + 1)))
                score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m))
            if score:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "The", "x1", "Ünd"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(150)]
    texts += [texts[3]] * 40 + [None, "", "?!", "w1;w1-w2", " ".join(rng.choices(words, k=30_000))]
    items = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(12)]
    items += [texts[3], None, "", "nowhere", "w1 " * 400, "the É"]
    return list(enumerate(texts)), list(enumerate(items))


@pytest.mark.parametrize("small", [False, True])
def test_ranks_match_brute_force(spark, tables, monkeypatch, small):
    if small:  # many blocks, tiles and rows an item
        for name, value in dict(BLOCK_BYTES=900, TILE_ITEMS=3, TILE_TERMS=7, TILE_DOCUMENTS=16, LARGEST_ROW=5000).items():
            monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = lexical_search.best_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items))


def test_odd_rows(spark):
    docs = spark.createDataFrame([("b", "one two", 1), ("a", "one two", 2), (None, "one two", 3), ("a", "one two", 4), ("c", "six", 5)], "doc_id string, text string, score int")
    items = spark.createDataFrame([("q", "two"), ("q", "two"), (None, "six")], "item_id string, text string")
    found = lexical_search.best_documents(docs, items, top=4)
    assert sorted(((r.item_id, r["rank"], r.doc_id) for r in found.collect()), key=str) == sorted(
        [("q", 1, "a"), ("q", 2, "a"), ("q", 3, "b"), ("q", 4, None), (None, 1, "c")], key=str
    )


def test_empty_tables(spark):
    docs, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "one")], []))
    items, no_items = docs.withColumnRenamed("doc_id", "item_id"), none.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(docs, no_items).count() == 0
