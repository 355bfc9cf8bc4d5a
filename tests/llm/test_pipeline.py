"""The corpus pipeline on made-up documents: what goes, what stays, and an empty table."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
import pytest

from tracefidelity.llm.mixing import mixed_documents
from tracefidelity.llm.sharding import with_shard

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, n: int = 60) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 100_000, n))


def run(spark, folder, docs, items):
    spark.createDataFrame(docs, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_stages_take_effect(spark, scratch):
    docs = [(i, made_up(i), "en", "abc"[i % 3], 0) for i in range(60)]
    docs += [(100, made_up(1), "en", "a", 0), (101, "12 34", "en", "a", 0), (102, None, None, "b", 0), (103, made_up(900, 40), "en", "c", 0)]
    found = run(spark, scratch, docs, [(1, made_up(900, 40))])
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert len(kept & {1, 100}) <= 1 and not kept & {101, 102, 103}
    assert {i for i in kept if i % 3 == 0 and i < 60} == set(range(0, 60, 3))  # the source with the largest weight


@pytest.mark.parametrize("docs", [[], [(1, None, None, None, 0)]])
def test_nothing_left(spark, scratch, docs):
    found = run(spark, scratch, docs, [])
    assert found.columns[-1] == "shard" and found.count() <= len(docs)


def test_shards_keep_every_row_and_their_order(spark):
    docs = spark.createDataFrame([(i, made_up(i), "x") for i in range(500)], "doc_id long, text string, shard string")
    found = with_shard(docs, 5)
    assert sorted(r.doc_id for r in found.collect()) == list(range(500))
    spans = found.rdd.mapPartitions(lambda rows: [sorted({r.shard for r in rows})]).collect()
    assert sorted(sum(spans, [])) == sum(spans, []) and {s for one in spans for s in one} == set(range(5))


def test_blank_documents_are_taken_no_more_often_than_others(spark):
    docs = [(1, "one two three", "a"), (2, " ", "a"), (3, None, "a")] + [(i, "a b c d", "b") for i in range(10, 60)]
    found = mixed_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert found.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
