"""Score texts for toxicity with a classifier learned from positive and unlabelled texts.

Only confirmed toxic texts serve as labels.  The rest is unlabelled and holds toxic texts too,
in the share of the class prior; the risk estimate subtracts what they add, and stays at or
above zero so that the classifier can't profit from memorising (non-negative PU learning).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.llm.language import fold
from tracefidelity.llm.tokens import ALPHANUMERIC, Block, blocks, prefix_hash, range_hash, words, LOWER

STEM_BYTES = (4, 5, 6)
MOST_EXAMPLES = 20_000
MOST_FEATURES = 4_000


@dataclass
class Classifier:
    """Feature hashes in order, the weight of each, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each different word and word beginning of each text."""
    found = words(block, ALPHANUMERIC)
    sums = prefix_hash(LOWER[block.data])
    text, hashes = [found.text], [found.hash]
    for n in STEM_BYTES:
        long = found.end - found.start >= n
        start = found.start[long]
        text.append(found.text[long])
        hashes.append(range_hash(sums, start, start + n) ^ np.uint64(n))
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"]):
            text, hashes = text_features(block)
            feature, inverse = np.unique(hashes, return_inverse=True)
            is_toxic = toxic[block.first + text]
            yield pa.RecordBatch.from_pydict(
                {
                    "feature": feature.view(np.int64),
                    "toxic": np.bincount(inverse[is_toxic], minlength=len(feature)),
                    "other": np.bincount(inverse[~is_toxic], minlength=len(feature)),
                }
            )


def fit_positive_unlabelled(
    rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, width: int, prior: float, steps: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier over binary features, by Adam on the PU risk.

    (rows, columns) are the set features of the examples; `toxic` marks the confirmed ones.
    """
    weights = np.zeros(width + 1)
    weights[-1] = -1.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    n_toxic, n_other = max(1, toxic.sum()), max(1, (~toxic).sum())
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], len(toxic)) + weights[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)
        rest = as_clean[~toxic].sum() / n_other - prior * as_clean[toxic].sum() / n_toxic
        pull = np.where(toxic, -prior * chance / n_toxic, chance / n_other)  # slope of `rest`
        slope = np.where(toxic, prior * (chance - 1) / n_toxic, 0) + pull if rest >= 0 else -pull
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum()) + 1e-5 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES, most_features: int = MOST_FEATURES
) -> Classifier:
    """Fit a classifier on `docs` (doc_id, text) with `labels` (doc_id, toxic).

    It is fitted on a sample, by hash, of about `most_examples` confirmed toxic texts and as
    many others; the class prior is the toxic share of all labels.  Without a toxic text every
    text gets a low score.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    if not n_toxic:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    toxic_ids = known.where("toxic = 1").where(draw < most_examples / n_toxic).select("doc_id")
    texts = docs.select("doc_id", "text")
    confirmed = texts.join(F.broadcast(toxic_ids), "doc_id").withColumn("toxic", F.lit(True))
    unlabelled = texts.where(draw < most_examples / max(1, docs.count())).withColumn("toxic", F.lit(False))
    examples = confirmed.union(unlabelled).select("text", "toxic")

    counts = examples.mapInArrow(_count_features, "feature long, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    sizes = dict(examples.groupBy("toxic").count().collect())
    in_toxic = (F.col("toxic") + 0.01) / sizes.get(True, 1)
    in_other = (F.col("other") + 1.0) / max(1, sizes.get(False, 1))
    surplus = (in_toxic - in_other) / F.sqrt(in_toxic / sizes.get(True, 1) + in_other / max(1, sizes.get(False, 1)))
    best = counts.where("toxic >= 3").withColumn("surplus", surplus).where("surplus > 4").orderBy(F.desc("surplus"), "feature")
    features = np.sort(np.array([row.feature for row in best.limit(most_features).collect()], np.int64).view(np.uint64))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                text, column = known_features(block, features)
                edges = np.searchsorted(text, np.arange(len(block) + 1))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(column, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(block.first, len(block)), lists], ["toxic", "columns"])

    sample = examples.mapInArrow(chosen, "toxic boolean, columns array<int>").toArrow()
    lists = sample["columns"].combine_chunks()
    rows = np.repeat(np.arange(len(sample)), lists.value_lengths().to_numpy())
    toxic = sample["toxic"].to_numpy()
    weights, bias = fit_positive_unlabelled(rows, lists.flatten().to_numpy(), toxic, len(features), n_toxic / n_known)
    return Classifier(features, weights, bias)


def known_features(block: Block, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place in `features` of the features that occur in each text."""
    text, hashes = text_features(block)
    place = np.searchsorted(features, hashes)
    known = np.append(features, 0)[place] == hashes if len(features) else np.zeros(len(hashes), bool)
    return text[known], place[known]


def toxicity_score(model: Classifier) -> Callable[[Column], Column]:
    """A column function from a text to its score from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for block in blocks(texts):
            text, place = known_features(block, model.features)
            found.append(np.bincount(text, model.weights[place], len(block)) + model.bias)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(found), -30, 30))))

    return score


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    score = toxicity_score(learn_toxicity(docs.where(~held_out), labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
