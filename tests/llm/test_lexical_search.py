"""Ranked search against a search through everything, on small tables with odd rows built here."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from demandcast.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top):
    counts = {doc_id: Counter(words(text)) for doc_id, text in docs}
    counts = {k: c for k, c in counts.items() if c}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(w for c in counts.values() for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 100 - 75 + 75 * c.total() * n_docs // n_words
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w, n in Counter(words(text)).items() if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    """Invented texts with very common and rare words, ties, repeated rows, null and empty texts."""
    random = np.random.default_rng(3)
    names = [f"Word{k}" for k in range(300)] + ["É1", "日本", "x-y", "don't"]
    share = 1 / np.arange(1, len(names) + 1)
    text = lambda n: " ".join(random.choice(names, n, p=share / share.sum()))
    docs = [(k, text(int(random.integers(1, 120)))) for k in range(900)]
    docs += [(1000 + k, docs[k % 5][1]) for k in range(40)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(30_000))]
    items = [(f"q{k}", text(int(random.integers(1, 40)))) for k in range(30)] + [("none", None), ("rare", "unheard of"), ("copy", docs[3][1])]
    return docs, items


@pytest.mark.parametrize("batch", ["10000", "100"])
def test_results_equal_a_search_through_everything(spark, tables, batch, monkeypatch):
    docs, items = tables
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = lexical_search.rank_documents(
            spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int"),
            spark.createDataFrame([*items, items[0]], "item_id string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(r) for r in found) == brute(docs, items, 10)


def test_blocks_of_queries_give_the_same_result(spark, tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 200)
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items[:12], "item_id string, text string"), top=3).collect()
    assert sorted(tuple(r) for r in found) == brute(docs, items[:12], 3)


def test_trees_leave_out_most_documents_of_clustered_tables():
    random = np.random.default_rng(1)
    groups = random.integers(0, 40, 4000)
    terms = (groups[:, None] * 5 + np.arange(5)).ravel()
    tree = lexical_search.BallTree(np.arange(4000) * 5, terms, random.integers(400_000, 600_000, 20_000), 200)
    block = lexical_search.QueryBlock(["q"], np.array([0]), np.arange(5), np.full(5, 1000))
    seen = []
    entries = tree.entries
    tree.entries = lambda rows: seen.append(len(rows)) or entries(rows)
    best = [[]]
    lexical_search.search(tree, np.arange(4000), block, 10, best)
    assert len(best[0]) == 10 and sum(seen) < 2000


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0][:5], "doc_id long, text string")
    items = spark.createDataFrame(tables[1][:2], "item_id string, text string")
    assert lexical_search.rank_documents(docs.where("doc_id < 0"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("item_id = ''")).count() == 0
