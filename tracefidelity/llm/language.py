"""Name the language of texts by ranked n-gram profiles.

A profile lists the most frequent letter sequences of a language in order.  A text gets the
language whose profile puts the text's own most frequent sequences least out of place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefidelity.llm.tokens import Block, blocks

PROFILE_SIZE = 400
UNDETERMINED = "und"

_BITS = 6  # a symbol; sequences of one to three symbols make 18-bit codes
_CODES = 1 << (3 * _BITS)
_NONE = 63
#: Symbols of byte values: 0 for what is no letter, 1-26 for a-z and A-Z, and for the bytes of
#: other characters 27-58 (continuation) and 59-62 (first byte).
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[0x80:0xC0] = 27 + np.arange(64) % 32
_SYMBOL[0xC0:] = 59 + np.arange(64) % 4


def sequence_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and count of every sequence of one to three symbols, by text and code."""
    symbols = _SYMBOL[block.data]
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    gap = symbols == 0
    gap[1:] &= (symbols[:-1] == 0) & (text[1:] == text[:-1])
    gap[:1] = False
    symbols, text = symbols[~gap], text[~gap]
    parts = []
    for n in (1, 2, 3):
        code = np.full(max(0, len(symbols) - n + 1), (_NONE << _BITS | _NONE) << _BITS | _NONE)
        for i in range(n):
            code = (code << _BITS | symbols[i : len(symbols) - n + 1 + i]) & (_CODES - 1)
        same = text[: len(code)] == text[n - 1 :]
        same &= (symbols[: len(code)] != 0) | (n > 1)
        parts.append(text[: len(code)][same] << (3 * _BITS) | code[same])
    if len(block) == 1:  # may be long: count in place instead of sorting
        found = sum(np.bincount(part, minlength=_CODES) for part in parts)
        codes = np.flatnonzero(found)
        return np.zeros(len(codes), np.int64), codes, found[codes]
    keys = np.sort(np.concatenate(parts))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] >> (3 * _BITS), keys[first] & (_CODES - 1), np.diff(first, append=len(keys))


def top_sequences(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and rank (from 0) of each text's most frequent sequences; ties by code."""
    text, code, count = sequence_counts(block)
    most = (1 << 24) - 1
    order = np.sort(text << (24 + 3 * _BITS) | (most - np.minimum(count, most)) << (3 * _BITS) | code)
    text, code = order >> (24 + 3 * _BITS), order & (_CODES - 1)
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    return text[rank < size], code[rank < size], rank[rank < size]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            codes = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "n": counts[codes]})
        totals.clear()

    for batch in batches:
        langs = batch["lang"].to_pylist()
        for block in blocks(batch["text"], 1 << 20):
            text, code, count = sequence_counts(block)
            edges = np.searchsorted(text, np.arange(len(block) + 1))
            for i in range(len(block)):
                part = slice(edges[i], edges[i + 1])
                counts = totals.setdefault(langs[block.first + i], np.zeros(_CODES, np.int64))
                counts[code[part]] += count[part]
            if len(totals) > 100:
                yield from flush()
    yield from flush()


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The `size` most frequent sequences of each language over all of `docs` (text, lang).

    Rows without a text or a language teach nothing.  Only the profiles come to the driver.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(_count_by_language, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    rows = ranked.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "code"))).alias("ranks")).collect()
    return {row.lang: [x.code for x in row.ranks] for row in sorted(rows)}


def nearest_profile(profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[Column], Column]:
    """A column function from a text to struct(lang, score).

    The score is 1 less the mean out-of-place distance, as a share of the largest possible.
    A text that is null or has no letter gets `und` and 0; equal distances go to the first
    language by name.
    """
    langs = np.array([*profiles, UNDETERMINED], object)
    ranks = np.full((len(profiles), _CODES), size, np.int16)
    for i, codes in enumerate(profiles.values()):
        ranks[i, codes] = np.arange(len(codes))

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, score = np.full(len(texts), len(profiles)), np.zeros(len(texts))
        for block in blocks(texts, 1 << 20) if profiles else ():
            text, code, rank = top_sequences(block, size)
            n = np.maximum(np.bincount(text, minlength=len(block)), 1)
            away = [np.bincount(text, np.where(r[code] < size, np.abs(r[code] - rank), size), len(block)) for r in ranks]
            away = np.array(away) / n / size
            latin = np.add.reduceat(np.append((_SYMBOL[block.data] > 0) & (block.data < 128), False), block.offsets[:-1]) > 0
            for i in np.flatnonzero(~latin | (np.diff(block.offsets) == 0)):
                latin[i] = any(map(str.isalpha, texts[block.first + int(i)].as_py() or ""))
            here = slice(block.first, block.first + len(block))
            best[here] = np.where(latin, away.argmin(0), len(profiles))
            score[here] = np.where(latin, 1 - away.min(0), 0)
        return pa.StructArray.from_arrays([pa.array(langs[best], pa.string()), pa.array(score)], ["lang", "score"])

    return nearest


def fold(doc_id: Column, folds: int) -> Column:
    """A stable number from 0 to folds - 1 for each doc_id (null like an empty one)."""
    return (F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    nearest = nearest_profile(learn_profiles(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), nearest("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
