"""From raw documents to training shards: five stages, each working on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefidelity.llm.decontamination import without_contaminated
from tracefidelity.llm.language import UNDETERMINED, learn_profiles, nearest_profile
from tracefidelity.llm.mixing import mixed_documents
from tracefidelity.llm.near_duplicates import without_near_duplicates
from tracefidelity.llm.sharding import with_shard
from tracefidelity.session import TableStore


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    If no document has its language noted, there is nothing to compare with, and all stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    nearest = nearest_profile(profiles)
    return docs.where(nearest("text")["lang"] != UNDETERMINED)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is alike in four fifths of its word 5-grams."""
    return without_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their weights."""
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the number of the training shard, of 40 with equal bytes."""
    return with_shard(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark_documents),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each stage's result is written and read again."""
    store = TableStore(spark, name="corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
