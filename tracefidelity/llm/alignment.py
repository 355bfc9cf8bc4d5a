"""Align the tokens of two tokenizers and count, over all documents, which tokens stand for each other.

Tokens of both sides end at some of the same bytes of a text.  These shared ends cut the text
into groups, and every token of one side is linked to every token of the other side in its group.
How many documents link two ids tells how usual that pairing is.

The counting is external.  Tasks cut their (pair, document) records by the first side's id into
parts and leave each part's records as a sorted, compressed run.  Runs are merged a few at a
time, however many there are; the merged counts of a part are ordered by the first side's id, so
each id's highest count shows in one pass.  Then the runs are read again beside the counts and
give every document what its links add up to.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracefidelity.llm.tokens import blocks
from tracefidelity.session import TableStore

#: Text bytes whose records one run holds, about.
RUN_BYTES = 2 << 20
#: Parts that the first side's ids are dealt into.  A part's counts fit in memory, since the two
#: vocabularies bound them.
PARTS = 64
#: Runs merged at a time, and compressed bytes of runs that one task reads beside the counts.
MERGED_RUNS = 256
TASK_BYTES = 64 << 20
#: Groups with more links than this are counted by different ids first.
WIDE_GROUP = 1 << 10
CHUNK = 1 << 16

#: How byte-level vocabularies cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be
    printed, else the next free one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Spelling:
    """The bytes of every token: token i is the `length[i]` bytes of `data` from `start[i]`."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        length = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length)

    def join(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.data[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


class ByteTokenizer:
    """A byte-level BPE tokenizer, from the text of its JSON file."""

    def __init__(self, definition: bytes):
        model = json.loads(definition)
        special = {t["content"] for t in model.get("added_tokens", [])}
        of, vocabulary = printable_bytes(), model["model"]["vocab"]
        ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        merged = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        order = [vocabulary[a + b] for a, b in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary isn't numbered in the order of its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.spelling = Spelling.of(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokenizer:
    """A sentence-piece tokenizer, from the bytes of its model file."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.spelling = Spelling.of([
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers below 2**32, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(held: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(held), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


@dataclass
class Aligned:
    """The tokens of some texts and the groups they form; `at_*` is the group of each token."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    text: np.ndarray  # of each group

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(self.at_a, minlength=len(self.text)), np.bincount(self.at_b, minlength=len(self.text))


def align(texts: list[bytes | None], side_a: ByteTokenizer, side_b: PieceTokenizer) -> Aligned:
    """Encode texts on both sides and group tokens between shared ends.

    Null and empty texts, and texts that either side can't spell exactly, have no tokens.
    """
    place = [i for i, text in enumerate(texts) if text]
    present = [texts[i] for i in place]
    readable = [text.decode(errors="replace") for text in present]
    tokens, exact = [], np.ones(len(place), bool)
    for side in (side_a, side_b):
        encoded = side.encode(readable)
        ids = np.concatenate(encoded).astype(np.int64) if encoded else np.zeros(0, np.int64)
        edges = np.cumsum([0, *map(len, encoded)])
        spelt = side.spelling.join(ids)
        ends = np.append(0, np.cumsum(side.spelling.length[ids]))[edges]
        exact &= [spelt[a:b] == b" " + t for a, b, t in zip(ends[:-1], ends[1:], present, strict=True)]
        tokens.append((ids, np.diff(edges)))
    (ids_a, ids_b), counts = [ids[np.repeat(exact, n)] for ids, n in tokens], [n[exact] for _, n in tokens]
    end_a, end_b = np.cumsum(side_a.spelling.length[ids_a]), np.cumsum(side_b.spelling.length[ids_b])
    meets = np.searchsorted(end_b, end_a)
    shared_a = end_b[meets] == end_a if len(end_b) else np.zeros(0, bool)
    shared_b = np.zeros(len(end_b), bool)
    shared_b[meets[shared_a]] = True
    text = np.repeat(np.array(place, np.int64)[exact], counts[0])
    return Aligned(ids_a, ids_b, np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b, text[shared_a])


def links(found: Aligned, width: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Every different (id of A, id of B, text), as one number, with how often it is linked."""
    in_a, in_b = found.sizes()
    wide = in_a * in_b > WIDE_GROUP
    first_b = np.cumsum(in_b) - in_b
    kept = ~wide[found.at_a]
    group = found.at_a[kept]
    times = in_b[group]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    b = found.ids_b[np.repeat(first_b[group], times) + nth]
    key = (np.repeat(found.ids_a[kept], times) * width + b) * n_texts + np.repeat(found.text[group], times)
    key, count = np.unique(key, return_counts=True)
    keys, counts = [key], [count]
    first_a = np.cumsum(in_a) - in_a
    for g in np.flatnonzero(wide):
        a, n_a = np.unique(found.ids_a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
        b, n_b = np.unique(found.ids_b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
        keys.append(((a[:, None] * width + b) * n_texts + found.text[g]).ravel())
        counts.append((n_a[:, None] * n_b).ravel())
    return (key, count) if len(keys) == 1 else add_up(np.concatenate(keys), np.concatenate(counts))


def decimal_rows(size: int) -> np.ndarray:
    """Row i holds the decimal digits of i, zero bytes before them, and room for a separator."""
    digits = len(str(size))
    value = np.arange(size)[:, None] // 10 ** np.arange(digits - 1, -1, -1)
    rows = np.where(value > 0, value % 10 + 48, 0).astype(np.uint8)
    rows[0, -1] = 48
    return np.hstack([rows, np.zeros((size, 1), np.uint8)])


def write_groups(found: Aligned, n_texts: int, digits: np.ndarray) -> list[bytes]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`, with the ids in decimal."""
    in_a, in_b = found.sizes()
    place_a = np.arange(len(found.ids_a)) + (np.cumsum(in_b) - in_b)[found.at_a]
    place_b = np.arange(len(found.ids_b)) + np.cumsum(in_a)[found.at_b]
    rows = np.empty((len(place_a) + len(place_b), digits.shape[1]), np.uint8)
    rows[place_a], rows[place_b] = digits[found.ids_a], digits[found.ids_b]
    rows[:, -1] = ord(",")
    ends = np.cumsum(in_a + in_b)
    rows[ends - in_b - 1, -1] = ord("|")
    rows[ends - 1, -1] = ord(";")
    per_text = np.bincount(found.text, in_a + in_b, n_texts).astype(np.int64)
    stops = np.cumsum(per_text)
    rows[stops[per_text > 0] - 1, -1] = 0
    bounds = np.append(0, np.cumsum(np.count_nonzero(rows, axis=1)))[np.append(0, stops)]
    written = rows[rows > 0].tobytes()
    return [written[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def spread(ids: np.ndarray, per_part: int) -> np.ndarray:
    """Number the first side's ids anew, so that neighbours lie in different parts."""
    return ids % PARTS * per_part + ids // PARTS


Run = Iterator[tuple[np.ndarray, np.ndarray]]


def merge_runs(runs: list[Run]) -> Run:
    """Merge sorted runs of (keys, counts) chunks, adding up equal keys, with a chunk of each in memory."""
    heap, held = [], {}

    def advance(i: int) -> None:
        if chunk := next(runs[i], None):
            held[i] = chunk
            heapq.heappush(heap, (int(chunk[0][-1]), i))

    for i in range(len(runs)):
        advance(i)
    while heap:
        # The chunk that ends first: up to its last key, all runs' keys are in memory.
        last, _ = heap[0]
        cuts = {i: int(np.searchsorted(keys, last, "right")) for i, (keys, _) in held.items()}
        yield add_up(*(np.concatenate([held[i][side][:n] for i, n in cuts.items()]) for side in (0, 1)))
        held = {i: (held[i][0][n:], held[i][1][n:]) for i, n in cuts.items() if n < len(held[i][0])}
        while heap and heap[0][0] == last:
            advance(heapq.heappop(heap)[1])


def write_run(keys: np.ndarray, counts: np.ndarray) -> dict[str, list[bytes]]:
    """Chunks of a sorted run: steps from key to key, and counts."""
    cuts = range(0, len(keys), CHUNK)
    return {
        "keys": [pack(np.diff(keys[i : i + CHUNK], prepend=0)) for i in cuts],
        "counts": [pack(counts[i : i + CHUNK]) for i in cuts],
    }


def read_run(keys: list[bytes], counts: list[bytes]) -> Run:
    return ((np.cumsum(unpack(k)), unpack(c)) for k, c in zip(keys, counts, strict=True))


_RUN = "keys array<binary>, counts array<binary>"


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs = [read_run(*run) for run in zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True)]
    merged = list(merge_runs(runs))
    return np.concatenate([k for k, _ in merged]), np.concatenate([c for _, c in merged])


def count_pairs(runs: DataFrame, n_runs: int, width: int, store: TableStore, most_runs: int = MERGED_RUNS) -> DataFrame:
    """One row a part: its pairs in order, how many documents link each, and whether no other
    pair of the same first id has more.

    `runs` has a row for each run and part; at most about `most_runs` are merged at a time.
    """

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        run = write_run(*_merged(table))
        return pa.table({"part": [key[0].as_py()], "run": [key[1].as_py()], "keys": [run["keys"]], "counts": [run["counts"]]})

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        pair, count = _merged(table)
        first = np.flatnonzero(np.append(True, np.diff(pair // width) > 0))
        most = np.repeat(np.maximum.reduceat(count, first), np.diff(np.append(first, len(pair))))
        run = write_run(pair, count)
        best = pack(count == most)
        return pa.table({"part": [key[0].as_py()], "keys": [run["keys"]], "counts": [run["counts"]], "best": [best]})

    while n_runs > most_runs:
        n_runs = math.ceil(n_runs / most_runs)
        group = F.pmod(F.xxhash64("run"), F.lit(n_runs)).alias("run")
        merged = runs.select("part", group, "keys", "counts").groupBy("part", "run").applyInArrow(merge, f"part long, run long, {_RUN}")
        runs = store.save(merged, "merged")
    return runs.groupBy("part").applyInArrow(finish, f"part long, {_RUN}, best binary")


def align_tokens(
    docs: DataFrame,
    byte_tokenizer: bytes,
    piece_tokenizer: bytes,
    run_bytes: int = RUN_BYTES,
    most_runs: int = MERGED_RUNS,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Align both tokenizers on every row of `docs` (doc_id, text), given the contents of their files.

    Returns doc_id; n_a, n_b, n_groups and n_links of the row; n_best, its links whose pair is in
    as many documents as any of that first id; count_sum, the documents of its links' pairs added
    up; and groups_sha256, a hash of the groups' ids.  Null and empty texts, and texts that a
    tokenizer changes, have zeros and an empty hash.  Equal rows count as documents of their own,
    and an empty table gives an empty result.  Other columns are ignored.
    """
    store = TableStore(docs.sparkSession, name="alignment")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    width = len(sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = ByteTokenizer(byte_tokenizer), PieceTokenizer(piece_tokenizer)
        per_part = math.ceil(len(side_a.spelling.length) / PARTS)
        digits = decimal_rows(max(len(side_a.spelling.length), width))
        pieces = ((batch, block) for batch in batches for block in blocks(batch["text"], run_bytes))
        for number, (batch, block) in enumerate(pieces):
            run, n = TaskContext.get().partitionId() << 32 | number, len(block)
            found = align(batch["text"].slice(block.first, n).cast(pa.large_binary()).to_pylist(), side_a, side_b)
            in_a, in_b = found.sizes()
            totals = {
                name: pa.array(np.bincount(found.text, of, n).astype(np.int64))
                for name, of in {"n_a": in_a, "n_b": in_b, "n_groups": None, "n_links": in_a * in_b}.items()
            }
            hashes = [hashlib.sha256(x).hexdigest() if x else "" for x in write_groups(found, n, digits)]
            rows = {"run": [run] * n, "place": range(n), "doc_id": batch["doc_id"].slice(block.first, n), **totals}
            yield _batch(schema, rows | {"groups_sha256": hashes})

            found.ids_a = spread(found.ids_a, per_part)
            key, times = links(found, width, n)
            pair, text = key // n, key % n
            edges = np.searchsorted(pair, np.arange(PARTS + 1) * per_part * width)
            for part in np.flatnonzero(np.diff(edges)):
                of = slice(edges[part], edges[part + 1])
                pairs, n_docs = np.unique(pair[of] - part * per_part * width, return_counts=True)
                records = {name: [chunks] for name, chunks in write_run(pairs, n_docs).items()}
                records |= {"texts": [pack(text[of])], "links": [pack(times[of])]}
                yield _batch(schema, {"run": [run], "place": [n], "part": [part]} | records)

    counted = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    described = f"run long, place int, doc_id {id_type}, {counted}, part long, {_RUN}, texts binary, links binary"
    # A text's row has its place in the run; a part's row has the number of texts there.
    schema = pa.schema([
        ("run", pa.int64()), ("place", pa.int32()), ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)),
        *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()),
        ("part", pa.int64()), ("keys", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())),
        ("texts", pa.binary()), ("links", pa.binary()),
    ])
    written = store.save(docs.select("doc_id", "text").mapInArrow(describe, described), "runs")
    rows = written.where("part is null").select("run", "place", "doc_id", *[c.split()[0] for c in counted.split(", ")])
    runs = written.where("part is not null")

    n_bytes = F.sum(F.octet_length("texts") + F.octet_length("links"))
    parts = runs.groupBy("part").agg(F.count("*").alias("runs"), n_bytes.alias("bytes")).collect()  # at most PARTS rows
    counts = count_pairs(runs.select("part", "run", "keys", "counts"), max([p.runs for p in parts], default=0), width, store, most_runs)
    shares = docs.sparkSession.createDataFrame([(p.part, math.ceil(p.bytes / task_bytes)) for p in parts], "part long, shares int")

    def contribute(key: tuple, records: pa.Table, counted: pa.Table) -> pa.Table:
        table = list(read_run(counted["keys"][0].as_py(), counted["counts"][0].as_py())) if len(records) else []
        pair, count = (np.concatenate([x[side] for x in table]) if table else np.zeros(0, np.int64) for side in (0, 1))
        best = unpack(counted["best"][0].as_py()) if table else None
        out = {"run": records["run"], "n_best": [], "count_sum": []}
        for record in records.drop(["part", "share"]).to_pylist():
            own, n_docs = (np.concatenate(x) for x in zip(*read_run(record["keys"], record["counts"]), strict=True))
            at = np.repeat(np.searchsorted(pair, own), n_docs)
            text, times = unpack(record["texts"]), unpack(record["links"])
            for name, weight in (("n_best", best), ("count_sum", count)):
                total = np.bincount(text, times * weight[at], record["place"]).astype(np.int64)
                out[name].append(_pack_long(total))
        return pa.table(out, schema=contribution)

    contribution = pa.schema([("run", pa.int64()), ("n_best", pa.binary()), ("count_sum", pa.binary())])
    left = runs.join(F.broadcast(shares), "part").withColumn("share", F.pmod(F.xxhash64("run"), "shares").cast("int"))
    left = left.select("part", "share", "run", "place", "keys", "counts", "texts", "links")
    right = counts.join(F.broadcast(shares), "part").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    added = left.groupBy("part", "share").cogroup(right.drop("shares").groupBy("part", "share"))
    added = added.applyInArrow(contribute, "run long, n_best binary, count_sum binary")

    def total(key: tuple, rows: pa.Table, added: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy()
        sums = {}
        for name in ("n_best", "count_sum"):
            whole = np.zeros(int(place.max(initial=-1)) + 1, np.int64)
            for held in added[name]:
                whole += _unpack_long(held.as_py())
            sums[name] = pa.array(whole[place])
        columns = {name: rows[name] for name in rows.column_names if name not in ("run", "place", "groups_sha256")}
        return pa.table(columns | sums | {"groups_sha256": rows["groups_sha256"]})

    result = f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("run").cogroup(added.groupBy("run")).applyInArrow(total, result)


def _batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """A batch of `schema`, with nulls in the columns not given."""
    n = len(columns["run"])
    arrays = [columns.get(f.name, pa.nulls(n, f.type)) for f in schema]
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(arrays, schema, strict=True)], schema=schema
    )


def _pack_long(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack_long(held: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(held), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer on every document.

    `tokenizers` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as source:
            files.append(source.read())
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files)
