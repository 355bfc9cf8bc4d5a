"""Remove passages of 200 bytes or more that occur again anywhere in the corpus.

Every stretch of 200 bytes holds a seed, a short string that its own content picks.  Only seeds
that occur again matter.  The surroundings of equal seeds go to one shard, where a suffix array
built by induced sorting and the common prefixes of its neighbours show which stretches of 200
bytes occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.llm.tokens import Block, blocks, mix, powers, prefix_hash, range_hash
from tracefidelity.session import TableStore

LENGTH = 200
SEED = 50
MARGIN = LENGTH - SEED
#: Bytes of surroundings in one suffix array.
SHARD_BYTES = 2 << 20
#: Seeds with more different surroundings than this are compared by the hash of each stretch.
SHARD_CONTEXTS = 5_000


def pick_seeds(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and hash of the least seed in every 200 bytes of a text, leftmost first."""
    n = len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    starts = np.arange(n - SEED + 1)
    hashes = range_hash(prefix_hash(block.data), starts, starts + SEED)
    place = np.uint64(n.bit_length())
    ranked = hashes >> place << place | starts.astype(np.uint64)
    width = MARGIN + 1
    rows = np.append(ranked, np.full(-len(ranked) % width, np.iinfo(np.uint64).max)).reshape(-1, width)
    from_left = np.minimum.accumulate(rows, 1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    stretches = n - LENGTH + 1
    least = np.minimum(from_right[:stretches], from_left[width - 1 : width - 1 + stretches])
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    least = least[text[:stretches] == text[LENGTH - 1 :]] & np.uint64((1 << int(place)) - 1)
    seeds = np.unique(least).astype(np.int64)
    return text[seeds], seeds, hashes[seeds]


def surroundings(block: Block, text: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what lies within reach of each seed's stretches."""
    return np.maximum(seeds - MARGIN, block.offsets[text]), np.minimum(seeds + SEED + MARGIN, block.offsets[text + 1])


def _list_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["text_key"].to_numpy()
        for block in blocks(batch["text"], SHARD_BYTES):
            text, seeds, hashes = pick_seeds(block)
            start, end = surroundings(block, text, seeds)
            around = mix(range_hash(prefix_hash(block.data), start, end) + (seeds - start).astype(np.uint64))
            at = (seeds - block.offsets[text]).astype(np.int32)
            columns = (hashes.view(np.int64), around.view(np.int64), keys[block.first + text], at)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["seed", "around", "text_key", "at"])


def induce(text: np.ndarray, smaller_next: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array, given the leftmost-smaller suffixes in order.

    `smaller_next` marks suffixes smaller than the one after them.  One pass over the byte values
    upwards places the others, one downwards places these.
    """
    n, top = len(text), int(text.max()) + 1
    larger: list[list[np.ndarray]] = [[] for _ in range(top)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(top)]
    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, top)))

    def deal(placed: np.ndarray, kind: bool, value: int, to: list[list[np.ndarray]]) -> None:
        before = placed[placed > 0] - 1
        before = before[(smaller_next[before] == kind) & (text[before] != value)]
        values = text[before]
        before = before[np.argsort(values, kind="stable")]
        counts = np.bincount(values, minlength=top)
        ends = np.cumsum(counts)
        for v in np.flatnonzero(counts):
            to[v].append(before[ends[v] - counts[v] : ends[v]])

    def settle(waiting: list[np.ndarray], kind: bool, value: int) -> np.ndarray:
        """Those dealt to a value, followed by what repeats the value before them."""
        wave, placed = np.concatenate(waiting) if waiting else np.zeros(0, np.int64), []
        while len(wave):
            placed.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == value) & (smaller_next[before] == kind)]
        return np.concatenate(placed) if placed else np.zeros(0, np.int64)

    larger[text[-1]].append(np.array([n - 1]))
    ups = []
    for value in range(top):
        ups.append(settle(larger[value], False, value))
        deal(np.concatenate([ups[value], seeds[value]]), False, value, larger)
    downs = [np.zeros(0, np.int64)] * top
    for value in range(top - 1, -1, -1):
        downs[value] = settle(smaller[value], True, value)
        deal(np.concatenate([downs[value], ups[value][::-1]]), True, value, smaller)
    return np.concatenate([part for up, down in zip(ups, downs, strict=True) for part in (up, down[::-1])])


def sort_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names, by ranks of ever longer prefixes.

    A suffix's rank is the first place of those that start like it; only shared ranks are sorted on.
    """
    order, rank = np.argsort(names, kind="stable"), np.empty(len(names), np.int64)
    places, key, reach = np.arange(len(names)), names[order], 1
    while len(places):
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(heads, append=len(places))
        rank[order[places]] = np.repeat(places[heads], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        starts = order[places]
        after = np.where(starts + reach < len(names), rank[np.minimum(starts + reach, len(names) - 1)] + 1, 0)
        key = rank[starts] * (len(names) + 2) + after
        by = np.argsort(key)
        order[places], key, reach = starts[by], key[by], reach * 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte string in order, by induced sorting."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    changes = np.flatnonzero(step)
    smaller_next = step[changes[np.searchsorted(changes, np.arange(n))]] > 0
    leftmost = np.flatnonzero(smaller_next[1:] & ~smaller_next[:-1]) + 1
    if len(leftmost) < 2:
        return induce(text, smaller_next, leftmost)
    # Sorting them by their first byte only and inducing puts the substrings between them in order.
    rough = induce(text, smaller_next, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    end = np.full(n, n)
    end[leftmost[:-1]] = leftmost[1:] + 1
    content = range_hash(prefix_hash(text), rough, end[rough])
    name = np.empty(n, np.int64)
    name[rough] = np.append(0, np.cumsum(content[1:] != content[:-1]))
    return induce(text, smaller_next, leftmost[sort_names(name[leftmost])])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to `most`, each suffix of `order` shares with the one before it there.

    The result is in text order (permuted common prefixes).
    """
    here = np.sort(order)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    before = before[here]
    here, before = here[before >= 0], before[before >= 0]
    sums, shared = prefix_hash(text), np.zeros(len(text), np.int64)
    level, reach = powers(len(sums))[1], np.zeros(len(here), np.int64)
    fixed = [(start, sums[start], level[start]) for start in (here, before)]
    room = np.minimum(most, len(text) - np.maximum(here, before))
    for bit in range(most.bit_length() - 1, -1, -1):
        longer = np.minimum(reach + (1 << bit), room)
        one, other = ((sums[start + longer] - first) * scale for start, first, scale in fixed)
        reach = np.where(one == other, longer, reach)
    shared[here] = reach
    return shared


def repeated_starts(contexts: list[bytes], places: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context number and offset of each stretch of 200 bytes that occurs in two places.

    `places` numbers the first byte of each context in the corpus, so that a stretch found in
    two overlapping contexts of one text counts once; `known` contexts occur twice as a whole.
    """
    text = np.frombuffer(b"\0".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    first = np.cumsum(sizes + 1) - sizes - 1
    long_enough = np.zeros(len(text), bool)
    for start, size in zip(first, sizes, strict=True):
        long_enough[start : start + max(0, size - LENGTH + 1)] = True
    order = suffix_array(text)
    order = order[long_enough[order]]
    context = np.searchsorted(first, order, "right") - 1
    offset = order - first[context]
    if not len(order):
        return context, offset
    run = np.cumsum(common_prefixes(text, order, LENGTH)[order] < LENGTH)
    heads = np.flatnonzero(np.diff(run, prepend=-1))
    place = places[context] + offset.astype(np.uint64)
    again = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    again |= np.logical_or.reduceat(known[context], heads)
    again = np.repeat(again, np.diff(heads, append=len(run)))
    return context[again], offset[again]


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of the listed seeds of each text; copies of a text are passed over."""
    done = set()
    for batch in batches:
        seeds, contexts, keys, starts, known, crowded = [], [], [], [], [], []
        for text, key, wanted in zip(batch["text"], batch["text_key"].to_pylist(), batch["wanted"], strict=True):
            if key in done:
                continue
            done.add(key)
            text = text.as_py()
            for seed in wanted.as_py():
                start = max(0, seed["at"] - MARGIN)
                seeds.append(seed["seed"])
                contexts.append(text[start : seed["at"] + SEED + MARGIN])
                keys.append(key)
                starts.append(start)
                known.append(seed["known"])
                crowded.append(seed["crowded"])
        columns = (pa.array(seeds, pa.int64()), pa.array(contexts, pa.binary()), pa.array(keys, pa.int64()))
        columns += (pa.array(starts, pa.int32()), pa.array(known, pa.bool_()), pa.array(crowded, pa.bool_()))
        yield pa.RecordBatch.from_arrays([*columns], ["seed", "context", "text_key", "start", "known", "crowded"])


def _spans(keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Join stretches of one text that touch."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order].astype(np.int64)
    heads = np.ones(len(keys), bool)
    heads[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + LENGTH)
    heads = np.flatnonzero(heads)
    ends = starts[np.append(heads[1:], len(keys)) - 1] + LENGTH if len(keys) else starts
    return pa.RecordBatch.from_arrays([pa.array(keys[heads]), pa.array(starts[heads]), pa.array(ends)], ["text_key", "start", "end"])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole groups of equal seeds, which arrive together."""
    held: list[tuple] = []
    size, last = 0, None

    def search() -> pa.RecordBatch:
        _, contexts, keys, starts, known = zip(*held, strict=True)
        keys, starts = np.array(keys, np.int64), np.array(starts, np.int64)
        context, offset = repeated_starts(contexts, mix(keys.view(np.uint64)) + starts.astype(np.uint64), np.array(known))
        return _spans(keys[context], starts[context] + offset)

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size > SHARD_BYTES and row[0] != last:
                yield search()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[1]), row[0]
    if held:
        yield search()


def _hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch of 200 bytes of the given contexts by its hash."""
    for batch in batches:
        keys, starts, known = (batch[name].to_numpy(zero_copy_only=False) for name in ("text_key", "start", "known"))
        for block in blocks(batch["context"]):
            text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
            at = np.flatnonzero(text[: max(0, len(text) - LENGTH + 1)] == text[LENGTH - 1 :])
            hashes, context = range_hash(prefix_hash(block.data), at, at + LENGTH), block.first + text[at]
            start = (starts[context] + at - block.offsets[text[at]]).astype(np.int32)
            columns = (hashes.view(np.int64), keys[context], start, known[context])
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["stretch", "text_key", "start", "known"])


def repeated_spans(texts: DataFrame, store: TableStore) -> DataFrame:
    """text_key, start and end of repeated stretches; `texts` has (text_key, text as bytes)."""
    listed = texts.mapInArrow(_list_seeds, "seed long, around long, text_key long, at int")
    some = F.min(F.struct("text_key", "at")).alias("some")
    around = store.save(listed.groupBy("seed", "around").agg(F.count("*").alias("n"), some), "around")
    totals = around.groupBy("seed").agg(F.sum("n").alias("total"), F.count("*").alias("contexts")).where("total > 1")
    seeds = store.save(around.join(totals, "seed").select("seed", "around", "n", "some", "contexts"), "seeds")

    # Equal surroundings occur twice as a whole, in every text that has them.
    whole = listed.join(seeds.where("n > 1").select("seed", "around"), ["seed", "around"])
    start = F.greatest(F.col("at") - MARGIN, F.lit(0)).cast("long")
    spans = whole.select("text_key", start.alias("start"), (F.col("at") + SEED + MARGIN).cast("long").alias("end"))

    # One of each different surroundings is enough to find the others that share part of it.
    differ = seeds.where("contexts > 1")
    wanted = F.struct("seed", "some.at", (F.col("n") > 1).alias("known"), (F.col("contexts") > SHARD_CONTEXTS).alias("crowded"))
    wanted = differ.groupBy(F.col("some.text_key").alias("text_key")).agg(F.collect_list(wanted).alias("wanted"))
    cut = texts.join(wanted, "text_key").mapInArrow(
        _cut_contexts, "seed long, context binary, text_key long, start int, known boolean, crowded boolean"
    )
    cut = store.save(cut, "contexts")
    shards = cut.where("not crowded").select("seed", "context", "text_key", "start", "known")
    shards = shards.repartition("seed").sortWithinPartitions("seed")
    spans = spans.union(shards.mapInArrow(_search_shards, "text_key long, start long, end long"))

    stretches = cut.where("crowded").mapInArrow(_hash_stretches, "stretch long, text_key long, start int, known boolean")
    place = F.struct("text_key", "start")
    again = stretches.groupBy("stretch").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("known").alias("known"))
    again = stretches.join(again.where("known or a != b").select("stretch"), "stretch")
    start = F.col("start").cast("long")
    return spans.union(again.select("text_key", start, start + LENGTH))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            text, kept, done, removed, runs = text.as_py() or b"", [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                start, stop = span[0], min(span[1], len(text))
                if start > end:
                    runs += 1
                    kept.append(text[done:start])
                removed += max(0, stop - max(start, end))
                end = done = max(end, stop)
            kept.append(text[done:])
            rows.append((len(text), removed, runs, b"".join(kept)))
        n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
        columns = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
        digests = pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *columns, digests, pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without bytes in any 200-byte stretch that also starts somewhere else.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 and kept (the remaining bytes; a cut may fall
    inside a character).  A null text is empty.  All occurrences go, so nothing is left of
    repeated rows of 200 bytes or more.
    """
    store = TableStore(docs.sparkSession, name="repeats")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    spans = repeated_spans(texts.select("text_key", "text"), store)
    per_text = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cleaned = texts.join(per_text, "text_key", "left").select("doc_id", "text", "spans")
    return cleaned.mapInArrow(
        _remove_spans, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left without passages that occur elsewhere."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
