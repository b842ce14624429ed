"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from coursestats.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(ASCII_LOWER)))


def score_everything(documents, items, limit):
    docs = {i: terms(text) for i, text in documents}
    n_docs, n_terms = sum(map(bool, docs.values())), sum(sum(c.values()) for c in docs.values())
    holders = Counter(t for counts in docs.values() for t in counts)
    best = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in docs.items():
            spread = 25 + 75 * sum(counts.values()) * n_docs // n_terms
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (10**9 * counts[t] // (1000 * counts[t] + 8 * spread))
                for t, repeats in terms(text).items() if t in counts)
            if score:
                scores.append((-score, doc_id))
        best += [(item_id, rank, doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(best)


@pytest.mark.parametrize("window_rows, block_bytes", [(8192, 16_000_000), (7, 200)])
def test_finds_the_documents_that_full_scoring_finds(spark, window_rows, block_bytes):
    """Made-up words; small windows and item blocks make thresholds carry over."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉCOLE", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice(" \t,.-").join(rng.choices(words, weights, k=n))

    documents = [(i, text(rng.randint(1, 80))) for i in range(150)]
    documents += [(200 + i, "w3 w9 W9 x1") for i in range(15)]  # equal scores
    documents += [(300, None), (301, ""), (302, " .,; "), (303, text(20_000))]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)]
    items += [(20, "w9 x1"), (21, None), (22, "unheard-of"), (23, "w0 w0 w0")]
    got = search.search_documents(
        spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, rank string"),
        spark.createDataFrame(items + items[:3], "item_id long, text string"),
        window_rows=window_rows, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == score_everything(documents, items, 10)


def test_empty_tables_and_rows_without_an_id(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a c")], "item_id long, text string")
    assert [(r.item_id, r.doc_id) for r in search.search_documents(documents, items).collect()] == [(None, 1)]
    assert search.search_documents(documents, items.limit(0)).count() == 0
    assert search.search_documents(documents.limit(0), items).count() == 0
