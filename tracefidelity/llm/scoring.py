"""Score texts with an n-gram language model kept as an Elias-Fano trie in shared files.

The first level of the trie holds the words, the second the words that follow each of them.
Either level is one rising sequence of numbers: word hashes, and word number times a fixed
width plus the follower.  Elias-Fano coding stores the upper bits of such a sequence as
pointers in unary and packs the lower bits, and finds a follower within its context's stretch.
Levels are split into parts by hash, files that tasks map into memory and read where needed.
"""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.llm.language import fold
from tracefidelity.llm.tokens import NON_SPACE, Block, blocks, words
from tracefidelity.session import run_folder

#: Text bytes that one part of a level is counted from, about.
PART_BYTES = 64 << 20
DISCOUNT = 0.75
#: Smoothed shares of followers are kept as 16-bit steps of their logarithm.
LOG_STEP = 1 / 4096
END = np.uint64(0x5DEECE66D1234567)

_ONES = np.array([bin(x).count("1") for x in range(256)], np.int64)
_PLACE = np.array([[([i for i in range(8) if x >> i & 1] + [0] * 8)[r] for r in range(8)] for x in range(256)], np.int64)


@dataclass
class RisingSequence:
    """Elias-Fano code of a sorted array of different uint64 values."""

    low_bits: int
    low: np.ndarray  # the lower bytes of each value
    high: np.ndarray  # one bit for each value, after as many zeros as its upper bits count
    ones: np.ndarray  # bits set before each word of `high`

    @classmethod
    def encode(cls, values: np.ndarray) -> RisingSequence:
        n = len(values)
        spare = max(0, int(values[-1]).bit_length() - max(1, n).bit_length()) if n else 0
        n_low = -(-spare // 8)
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(n, 8)[:, :n_low]
        upper = (values >> np.uint64(8 * n_low)).astype(np.int64) if n_low < 8 else np.zeros(n, np.int64)
        bits = np.zeros((int(upper[-1]) if n else 0) + n + 2, np.uint8)
        bits[upper + np.arange(n)] = 1
        packed = np.packbits(bits, bitorder="little")
        high = np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
        return cls(8 * n_low, np.ascontiguousarray(low), high, ones)

    def upto(self, upper: np.ndarray) -> np.ndarray:
        """How many values have upper bits below `upper`."""
        zeros = np.arange(len(self.high), dtype=np.int64) * 64 - self.ones
        rank = upper - 1
        word = np.maximum(np.searchsorted(zeros, rank, "right") - 1, 0)
        left, place, rest = rank - zeros[word], np.zeros(len(upper), np.int64), ~self.high[word]
        for _ in range(7):
            here = _ONES[(rest & np.uint64(255)).astype(np.int64)]
            skip = left >= here
            left, place = left - here * skip, place + 8 * skip
            rest = np.where(skip, rest >> np.uint64(8), rest)
        place = place + _PLACE[(rest & np.uint64(255)).astype(np.int64), np.clip(left, 0, 7)]
        return np.where(upper > 0, word * 64 + place - rank, 0)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1."""
        n = len(self.low)
        if not n:
            return np.full(len(wanted), -1)
        upper = (wanted >> np.uint64(self.low_bits)).astype(np.int64) if self.low_bits < 64 else np.zeros(len(wanted), np.int64)
        most = len(self.high) * 64 - int(self.ones[-1]) - int(np.bitwise_count(self.high[-1])) - 1
        there = upper < most
        upper = np.where(there, upper, 0)
        first, last = self.upto(upper), np.minimum(self.upto(upper + 1), n)
        mask = np.uint64((1 << self.low_bits) - 1)
        goal, end = wanted & mask, last
        while (open_ := first < last).any():
            middle = (first + last) // 2
            less = open_ & (self.lower(np.minimum(middle, n - 1)) < goal)
            first, last = np.where(less, middle + 1, first), np.where(open_ & ~less, middle, last)
        found = there & (first < end)
        return np.where(found & (self.lower(np.minimum(first, n - 1)) == goal), first, -1)

    def lower(self, places: np.ndarray) -> np.ndarray:
        out = np.zeros(len(places), np.uint64)
        for i in range(self.low_bits // 8):
            out |= self.low[places, i].astype(np.uint64) << np.uint64(8 * i)
        return out


class Levels:
    """The files of one model: named arrays in a shared folder.

    In a folder that is mounted on the executors they are mapped into memory; from any other
    file system they are read whole.
    """

    def __init__(self, folder: str, parts: int, total: int = 0, vocabulary: int = 0):
        self.folder, self.parts, self.total, self.vocabulary = folder, parts, total, vocabulary
        self.opened: dict[str, np.ndarray | RisingSequence] = {}

    def write(self, name: str, array: np.ndarray) -> None:
        """Write beside the final name and rename, so that a repeated task leaves a whole file."""
        system, folder = fs.FileSystem.from_uri(self.folder)
        system.create_dir(folder)
        held = io.BytesIO()
        np.save(held, array)
        with system.open_output_stream(path := f"{folder}/{name}-{uuid.uuid4().hex}") as out:
            out.write(held.getbuffer())
        system.move(path, f"{folder}/{name}.npy")

    def read(self, name: str) -> np.ndarray:
        if name not in self.opened:
            system, folder = fs.FileSystem.from_uri(self.folder)
            path = f"{folder}/{name}.npy"
            if os.path.exists(path):
                self.opened[name] = np.load(path, mmap_mode="r")
            else:
                with system.open_input_file(path) as source:
                    self.opened[name] = np.load(io.BytesIO(source.read()))
        return self.opened[name]

    def write_sequence(self, name: str, values: np.ndarray) -> None:
        code = RisingSequence.encode(values)
        for field in ("low", "high", "ones"):
            self.write(f"{name}.{field}", getattr(code, field))

    def read_sequence(self, name: str) -> RisingSequence:
        if name not in self.opened:
            low, high, ones = (self.read(f"{name}.{field}") for field in ("low", "high", "ones"))
            self.opened[name] = RisingSequence(8 * low.shape[1], low, high, ones)
        return self.opened[name]

    def part(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.int64)

    def word_places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part, number in the part (-1 if unknown) and count of each word."""
        part = self.part(hashes)
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for p in np.unique(part):
            of = np.flatnonzero(part == p)
            number[of] = found = self.read_sequence(f"words-{p}").find(hashes[of])
            if (found >= 0).any():
                count[of[found >= 0]] = self.read(f"counts-{p}")[found[found >= 0]]
        return part, number, count


def token_stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each token: the words of a text, then its end.

    So the token before a text's first is an end, but for the first text of a block, where the
    callers put one.
    """
    found = words(block, NON_SPACE)
    ends = np.cumsum(found.per_text)
    return np.insert(found.text, ends, np.arange(len(block))), np.insert(found.hash, ends, END)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count, first) if len(key) else count


def _packed(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per part, with its sorted keys and their counts as bytes."""
    order = np.argsort(part, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(part))
    slices = [order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array([int(part[s[0]]) for s in slices], pa.int64()),
            "keys": pa.array([keys[s].tobytes() for s in slices], pa.binary()),
            "counts": pa.array([counts[s].astype(np.uint32).tobytes() for s in slices], pa.binary()),
        }
    )


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _merge(
        [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]],
        [np.frombuffer(x.as_py(), np.uint32).astype(np.int64) for x in table["counts"]],
    )


_PACKED = "part long, keys binary, counts binary"
#: Different n-grams that a task gathers before it passes them on.
_HELD = 4_000_000


def _summed(pieces: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Add up (part, key, count) pieces as far as memory goes and pack them."""
    held: dict[int, list] = {}
    size = 0

    def pack() -> Iterator[pa.RecordBatch]:
        for part, found in held.items():
            key, count = _merge([k for k, _ in found], [c for _, c in found])
            yield _packed(np.full(len(key), part), key, count)
        held.clear()

    for part, key, count in pieces:
        for p in np.unique(part):
            of = part == p
            held.setdefault(int(p), []).append((key[of], count[of]))
        size += len(key)
        if size > 2 * _HELD:
            held = {p: [_merge([k for k, _ in f], [c for _, c in f])] for p, f in held.items()}
            size = sum(len(f[0][0]) for f in held.values())
            if size > _HELD:
                yield from pack()
                size = 0
    yield from pack()


def train_model(docs: DataFrame) -> Levels:
    """Count the words and word pairs of all of `docs` (text) and write them as a trie."""
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2, math.ceil(math.sqrt(n_bytes / PART_BYTES)))
    levels = Levels(run_folder(spark, "language-model"), parts)
    texts = docs.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                for block in blocks(batch["text"]):
                    word, count = np.unique(token_stream(block)[1], return_counts=True)
                    yield levels.part(word), word, count

        return _summed(pieces())

    def write_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        word, count = _unpacked(table)
        levels.write_sequence(f"words-{part}", word)
        levels.write(f"counts-{part}", count)
        return pa.table({"part": [part], "n": [len(word)], "total": [int(count.sum())]})

    written = texts.mapInArrow(count_words, _PACKED).groupBy("part").applyInArrow(write_words, "part long, n long, total long")
    sizes = written.collect()  # a row per part
    levels.total, levels.vocabulary = sum(row.total for row in sizes), sum(row.n for row in sizes)
    for part in set(range(parts)) - {row.part for row in sizes}:
        levels.write_sequence(f"words-{part}", np.zeros(0, np.uint64))
        levels.write(f"counts-{part}", np.zeros(0, np.int64))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                for block in blocks(batch["text"]):
                    word, place = np.unique(np.append(END, token_stream(block)[1]), return_inverse=True)
                    pair, count = np.unique(place[:-1] * len(word) + place[1:], return_counts=True)
                    part, number, _ = levels.word_places(word)
                    first, second = pair // len(word), pair % len(word)
                    key = number[first].astype(np.uint64) << np.uint64(32) | number[second].astype(np.uint64)
                    yield part[first] * parts + part[second], key, count

        return _summed(pieces())

    def write_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        pair, count = _unpacked(table)
        context = (pair >> np.uint64(32)).astype(np.int64)
        seen = levels.read(f"counts-{part // parts}")[context]
        share = -np.log10((count - DISCOUNT) / seen) / LOG_STEP
        levels.write_sequence(f"pairs-{part}", levels_key(pair, len(levels.read(f"counts-{part % parts}"))))
        levels.write(f"shares-{part}", np.clip(np.round(share), 0, 65535).astype(np.uint16))
        number, followers = np.unique(context, return_counts=True)
        return pa.table(_packed(np.full(len(number), part // parts), number.astype(np.uint64), followers).to_pydict(), schema=packed_schema())

    followers = texts.mapInArrow(count_pairs, _PACKED).groupBy("part").applyInArrow(write_pairs, _PACKED)

    def write_followers(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        number, count = _unpacked(table)
        n_followers = np.zeros(len(levels.read(f"counts-{part}")), np.int64)
        n_followers[number.astype(np.int64)] = count
        levels.write(f"followers-{part}", n_followers.astype(np.uint32))
        return pa.table({"part": [part]})

    followers.groupBy("part").applyInArrow(write_followers, "part long").collect()
    return levels


def packed_schema() -> pa.Schema:
    return pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def levels_key(pair: np.ndarray, width: int) -> np.ndarray:
    """Context number times the number of possible followers, plus the follower."""
    return (pair >> np.uint64(32)) * np.uint64(max(width, 1)) + (pair & np.uint64(0xFFFFFFFF))


def score_block(block: Block, levels: Levels) -> dict[str, np.ndarray]:
    """n_tokens, n_known, base_score and score of each text of a block."""
    text, tokens = token_stream(block)
    word, place = np.unique(np.append(END, tokens), return_inverse=True)
    part, number, count = levels.word_places(word)
    alone = (count + 0.5) / (levels.total + 0.5 * (levels.vocabulary + 1))

    # A word has (followers * DISCOUNT) / count of its mass left for what was never seen after it.
    left = np.ones(len(word))
    for p in np.unique(part[number >= 0]):
        of = np.flatnonzero((part == p) & (number >= 0))
        left[of] = DISCOUNT * levels.read(f"followers-{p}")[number[of]] / np.maximum(count[of], 1)

    pair, at = np.unique(place[:-1] * len(word) + place[1:], return_inverse=True)
    first, second = pair // len(word), pair % len(word)
    share = np.zeros(len(pair))
    file = np.where((number[first] >= 0) & (number[second] >= 0), part[first] * levels.parts + part[second], -1)
    for f in np.unique(file[file >= 0]):
        of = np.flatnonzero(file == f)
        width = len(levels.read(f"counts-{f % levels.parts}"))
        found = levels.read_sequence(f"pairs-{f}").find(number[first[of]].astype(np.uint64) * np.uint64(width) + number[second[of]].astype(np.uint64))
        kept = found >= 0
        share[of[kept]] = 10.0 ** (levels.read(f"shares-{f}")[found[kept]] * -LOG_STEP)
    chance = np.log10(share + left[first] * alone[second])
    n = len(block)
    return {
        "n_tokens": np.bincount(text, minlength=n),
        "n_known": np.bincount(text, count[place[1:]] > 0, n).astype(np.int64),
        "base_score": np.bincount(text, np.log10(alone)[place[1:]], n),
        "score": np.bincount(text, chance[at], n),
    }


def score_texts(docs: DataFrame, levels: Levels) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of each row.

    Tokens are the words, with A-Z lower-cased, and the end of the text; a null text is only its
    end.  `base_score` looks at single words, `score` at each word after the one before.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                ids = batch["doc_id"].slice(block.first, len(block))
                scored = score_block(block, levels)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, scored.values())], ["doc_id", *scored])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a language model of four fifths of the documents finds each of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 5) == 1
    levels = train_model(docs.where(~held_out))
    return score_texts(docs, levels).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(levels.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
