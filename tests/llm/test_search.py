"""Ranked search on small made-up rows, against scores of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tracefidelity.llm.search import Postings, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    in_docs = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, query in asked.items():
        scores = []
        for i, c in held:
            if c:
                m = 100 - 90 + 90 * c.total() * n_docs // total
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in query if t in c
                )
                scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def made_up(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{int(x)}" for x in rng.zipf(1.3, n) % 500)


DOCS = [(i, made_up(i, 5 + i * 7 % 90)) for i in range(300)]
#: Null, empty and wordless texts, equal texts, a repeated row and a long text.
DOCS += [(1000, None), (1001, ""), (1002, "?! --"), (1003, "W7 w9 É"), (1004, "w7 W9 É"), (1004, "w7 W9 É"), (1005, made_up(5, 30_000))]
ITEMS = [(i, made_up(1000 + i, 12)) for i in range(20)] + [(50, "w7 w7 W9 É"), (51, None), (52, "nothing here"), (0, "É w3")]


@pytest.mark.parametrize("most_terms", [1 << 20, 30])
def test_search_equals_scoring_every_document(spark, most_terms):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item_id string").repartition(4)
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id int, text string, doc_id int")
    assert sorted(map(tuple, search(docs, items, most_terms=most_terms).collect())) == plain_search(DOCS, ITEMS)


def test_no_rows_on_either_side(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0


def test_accumulators_stop_without_losing_a_document():
    rng = np.random.default_rng(1)
    for _ in range(200):
        held = rng.random((40, 12)) < rng.random(12)
        adds = np.where(held, rng.integers(0, 4, held.shape) * np.arange(12, 0, -1) ** 2, 0)
        doc, term = np.nonzero(held)
        docs, scores = Postings.of(doc, term, adds[doc, term], 12, 40).rank(np.arange(12), 5)
        total = adds.sum(1)
        expected = np.flatnonzero((total > 0) & (total >= np.sort(total)[-5]))
        assert docs.tolist() == expected.tolist() and scores.tolist() == total[expected].tolist()
