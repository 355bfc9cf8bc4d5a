"""Removal of repeated passages on made-up texts, against every 200-byte string of them."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tracefidelity.llm import repeats
from tracefidelity.llm.repeats import remove_repeats, sort_names


def plain_removal(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    rows = []
    for t in raw:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        spans = int(np.count_nonzero(gone[1:] < gone[:-1]))
        rows.append((len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return rows


def made_up() -> list[str | None]:
    """Passages of 150 to 400 characters in ever new surroundings, runs, copies and odd texts."""
    rng = np.random.default_rng(8)
    noise = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [noise(n) for n in (150, 199, 200, 201, 260, 400)]
    texts = [noise(rng.integers(0, 250)) + shared[i % 6] + noise(rng.integers(0, 250)) for i in range(60)]
    texts += [noise(150) + shared[4][20:] + shared[5] + shared[5][:230], "x" * 700, "ab" * 101, noise(2000), noise(200)]
    return [*texts, texts[3], texts[3], None, "", "short"]


#: The second limit sends seeds with many surroundings through the comparison by hash.
@pytest.mark.parametrize("most_contexts", [5_000, 3])
def test_removal_equals_comparing_all_strings(spark, monkeypatch, most_contexts):
    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", most_contexts)
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_removal(texts)


def test_names_are_sorted_as_suffixes():
    rng = np.random.default_rng(2)
    for n in (1, 2, 50, 300):
        names = rng.integers(0, 3, n)
        assert sort_names(names).tolist() == sorted(range(n), key=lambda i: names[i:].tolist())
