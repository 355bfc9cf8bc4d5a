"""Quality scores on made-up texts: held-out accuracy, odd rows and calibration."""

from __future__ import annotations

import numpy as np
import pytest

from tracefidelity.llm.quality import DIMENSIONS, fit_network, learn_quality


def made_up(seed: int, good: bool) -> str:
    """Good texts run on; bad ones shout or put signs between their words."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioutrnsl"), rng.integers(2, 8))) for _ in range(rng.integers(20, 80))]
    if good:
        return " ".join(words) + "."
    return " | ".join(words) if seed % 3 else "!! ".join(words).upper()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up(i, i % 4 > 0), "x") for i in range(800)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "?!", "x"), (903, "long " * 50_000, "x"), (903, "long " * 50_000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string")


def test_held_out_texts(spark, docs):
    #: Made-up labels, with a null, a repeated row, a second opinion and an unknown document.
    rows = [(i, int(i % 4 > 0)) for i in range(600)] + [(601, None), (3, 1), (3, 0), (5000, 1), (None, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    found = docs.select("doc_id", learn_quality(docs.where("doc_id < 600"), labels)("text").alias("score")).collect()
    assert len(found) == 805 and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found if 600 <= r.doc_id < 800]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize(("rows", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, None)], 0.5)])
def test_labels_without_a_difference(spark, docs, rows, expected):
    score = learn_quality(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
    assert {r.score for r in docs.select(score("text").alias("score")).collect()} == {expected}


def test_no_documents(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    none = docs.limit(0)
    assert none.select(learn_quality(none, labels)("text")).count() == 0


def test_probabilities_match_how_often_the_label_is_one():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, DIMENSIONS))
    y = (rng.random(6000) < 1 / (1 + np.exp(-2 * x[:, 0]))).astype(float)
    network = fit_network(x[:3000], y[:3000])
    chance = 1 / (1 + np.exp(-network.logit(x[3000:])))
    for low in (0.0, 0.25, 0.5, 0.75):
        of = (chance >= low) & (chance < low + 0.25)
        assert abs(chance[of].mean() - y[3000:][of].mean()) < 0.1
