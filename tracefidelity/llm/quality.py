"""Score texts for quality from word vectors that were learned by random indexing.

Every word has a fixed sparse random vector.  A word's own vector is the sum of those of its
neighbours, over all texts, so words used alike get vectors that point alike.  A text is the
mean of its words' vectors, and a network of two layers, fitted on labelled texts,
turns that into a probability.  A temperature, set on labelled texts kept apart, makes the
probabilities match how often the label is 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.llm.language import fold
from tracefidelity.llm.tokens import ALPHANUMERIC, NON_SPACE, Block, blocks, mix, words

#: Words are told apart by a hash of so many values, so the vectors take the same room for any corpus.
WORDS = 1 << 13
DIMENSIONS = 64
NEIGHBOURS = 2
#: A word's random vector has so many entries of 1 or -1; the rest are 0.
ENTRIES = 4
#: Labelled texts that the network is fitted on, drawn by hash from all of them, about.
MOST_EXAMPLES = 20_000
HIDDEN = 32
#: The vector of a word that occurs this often has half its length, as fewer neighbours say less.
SURE = 20

SYMBOL = NON_SPACE & ~ALPHANUMERIC
#: Stands for a word that repeats the one before.
AGAIN = np.uint64(0x2545F4914F6CDD1D)


def word_stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and number (below `WORDS`) of all words and runs of symbols, in order.

    A word that begins and ends with capitals differs from the same word in small letters.
    """
    found, symbols = words(block, ALPHANUMERIC), words(block, SYMBOL)
    hashes = found.hash.copy()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (found.text[1:] == found.text[:-1])
    first, last = block.data[found.start], block.data[found.end - 1]
    loud = (found.end - found.start > 1) & (first >= 65) & (first <= 90) & (last >= 65) & (last <= 90)
    hashes[loud] = mix(hashes[loud])
    hashes[again] = AGAIN
    order = np.argsort(np.concatenate([found.start, symbols.start]), kind="stable")
    number = np.concatenate([hashes, symbols.hash])[order] >> np.uint64(40)
    return np.concatenate([found.text, symbols.text])[order], (number % np.uint64(WORDS)).astype(np.int64)


def random_vectors(seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the entries of each word's random vector."""
    rng = np.random.default_rng(seed)
    places = rng.permuted(np.tile(np.arange(DIMENSIONS), (WORDS, 1)), axis=1)[:, :ENTRIES]
    return places, rng.choice([-1.0, 1.0], (WORDS, ENTRIES))


def _index_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a task's texts, and the sum of its neighbours' random vectors."""
    places, signs = random_vectors()
    total, times = np.zeros(WORDS * DIMENSIONS), np.zeros(WORDS, np.int64)
    for batch in batches:
        for block in blocks(batch["text"]):
            text, word = word_stream(block)
            times += np.bincount(word, minlength=WORDS)
            for step in range(1, NEIGHBOURS + 1):
                near = text[step:] == text[:-step]
                left, right = word[:-step][near], word[step:][near]
                for own, other in ((left, right), (right, left)):
                    for entry in range(ENTRIES):
                        at = own * DIMENSIONS + places[other, entry]
                        total += np.bincount(at, signs[other, entry], len(total))
    used = np.flatnonzero(times)
    sums = total.reshape(WORDS, DIMENSIONS)[used].astype(np.int64)
    names = ["word", "times", *[f"d{i}" for i in range(DIMENSIONS)]]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, times[used], *sums.T)], names)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each word from all texts of `docs`, shorter for rare words."""
    names = ["times", *[f"d{i}" for i in range(DIMENSIONS)]]
    found = docs.select("text").mapInArrow(_index_contexts, ", ".join(f"{name} long" for name in ("word", *names)))
    found = found.groupBy("word").agg(*[F.sum(name).alias(name) for name in names]).toArrow()  # at most WORDS rows
    vectors = np.zeros((WORDS, DIMENSIONS), np.float32)
    if len(found):
        times, *sums = (found[name].to_numpy().astype(float) for name in names)
        mean = np.stack(sums, 1) / times[:, None]
        mean -= times @ mean / times.sum()
        length = np.linalg.norm(mean, axis=1) * (1 + SURE / times)
        vectors[found["word"].to_numpy()] = mean / np.maximum(length, 1e-9)[:, None]
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
    """The mean of each text's word vectors; zeros for a text without words."""
    pooled = [np.zeros((0, DIMENSIONS))]
    for block in blocks(texts):
        text, word = word_stream(block)
        total = np.zeros((len(block), DIMENSIONS))
        for i in range(0, len(text), chunk):
            first = np.flatnonzero(np.diff(text[i : i + chunk], prepend=-1))
            total[text[i + first]] += np.add.reduceat(vectors[word[i : i + chunk]], first)
        pooled.append(total / np.maximum(np.bincount(text, minlength=len(block)), 1)[:, None])
    return np.concatenate(pooled)


@dataclass
class Network:
    """Scales its inputs, then a layer of `HIDDEN` units, then one unit, divided by the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        first, first_bias, second, bias = self.layers
        return (np.tanh((x - self.centre) / self.scale @ first + first_bias) @ second + bias[0]) / self.temperature


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit on four fifths of the examples by Adam; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    apart = rng.random(len(y)) < 0.2
    if apart.all() or not apart.any():
        apart = np.zeros(len(y), bool)
    layers = [rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    network = Network(x[~apart].mean(0), x[~apart].std(0) + 1e-6, layers)
    inputs, label = (x[~apart] - network.centre) / network.scale, y[~apart]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3][0], -30, 30))) - label) / len(label)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        slopes = [inputs.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-5 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if apart.any():
        logit, side = network.logit(x[apart]), 1 - 2 * y[apart]
        tried = np.logspace(-0.5, 1, 61)
        network.temperature = float(tried[np.argmin([np.logaddexp(0, side * logit / t).mean() for t in tried])])
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Callable[[Column], Column]:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, quality) a score from 0 to 1.

    Word vectors come from all of `docs`; the network is fitted on about `most_examples` labelled
    texts, drawn by hash.  Of several labels of a document the highest holds, and null ones don't
    count.  Returns a column function from a text to the chance that its label is 1; a null text
    is scored as an empty one.  With no label, or only one value among them, every text gets the
    share of ones, or a half.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(draw < most_examples / max(1, known.count()))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    vectors = learn_word_vectors(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch["text"], vectors).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * DIMENSIONS, pa.int32()), pa.array(pooled))
            yield pa.RecordBatch.from_arrays([batch["place"], lists, batch["quality"].cast(pa.float64())], ["place", "x", "y"])

    numbered = texts.select(F.xxhash64("doc_id", "text").alias("place"), "text", "quality")
    examples = numbered.mapInArrow(describe, "place long, x array<double>, y double").toArrow().sort_by("place")
    y = examples["y"].to_numpy()
    if len(set(y)) < 2:
        share = float(y.mean()) if len(y) else 0.5
        return lambda text: F.lit(share)
    x = examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    network = fit_network(x, y)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(network.logit(pool(texts, vectors)), -30, 30))))

    return score


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    score = learn_quality(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
