"""Exact duplicates by an extendible-hash index on shared files.

Texts are filed under a hash.  A directory over the first bits of the hash doubles until no
bucket is overfull; each bucket is then one key range with one owner task, which reads its
entries in hash order, chains different texts of one hash and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.session import TableStore

#: Bits of the hash that the driver's directory can tell apart; slots that are still overfull go on splitting by themselves.
MAX_DEPTH = 14


def _file_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each different text of a batch, with the doc_ids of its copies."""
    for batch in batches:
        copies: dict[bytes, list] = {}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            copies.setdefault((text or b"").lower(), []).append(doc_id)
        digests = [hashlib.sha256(text).digest() for text in copies]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([int.from_bytes(d[:8], "big") >> 1 for d in digests], pa.int64()),
                pa.array([d.hex() for d in digests], pa.string()),
                pa.array([len(text) for text in copies], pa.int64()),
                pa.array(copies.values(), pa.list_(batch["doc_id"].type)),
                pa.array(copies, pa.binary()),
            ],
            ["hash", "text_sha256", "n_bytes", "doc_ids", "text"],
        )


def _chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts of each hash; entries arrive in hash order."""
    current, chain = None, []
    for batch in batches:
        links = []
        for key, text in zip(batch["hash"].to_pylist(), batch["text"], strict=True):
            if key != current:
                current, chain = key, []
            text = text.as_py()
            if text not in chain:
                chain.append(text)
            links.append(chain.index(text))
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(links, pa.int32())], [*kept, "link"])


def grow_directory(load: dict[int, int], capacity: int) -> list[int]:
    """Double a directory until each of its buckets fits.

    `load` has the bytes under each value of the hash's first MAX_DEPTH bits.  Returns the
    bucket of each slot.  A bucket splits while it holds more than `capacity` and its entries
    still differ in those bits; slots that needn't split go on sharing a bucket.
    """
    directory, depth = [0], 0
    loads, over = {0: sum(load.values())}, True
    while over and depth < MAX_DEPTH:
        over = {bucket for bucket, size in loads.items() if size > capacity}
        if over:
            depth += 1
            directory = [bucket for bucket in directory for _ in (0, 1)]
            for slot in range(1, len(directory), 2):
                if directory[slot] in over:
                    directory[slot - 1], directory[slot] = 2 * slot, 2 * slot + 1
            names = {bucket: n for n, bucket in enumerate(dict.fromkeys(map(str, directory)))}
            directory = [names[str(bucket)] for bucket in directory]
            loads = dict.fromkeys(directory, 0)
            for prefix, size in load.items():
                loads[directory[prefix >> (MAX_DEPTH - depth)]] += size
    return directory


def further_bits(load: dict[int, int], capacity: int, depth: int) -> dict[int, int]:
    """How many more bits of the hash divide each slot that is overfull when the directory is full."""
    if depth < MAX_DEPTH:
        return {}
    return {slot: min(63 - depth, (-(-size // capacity) - 1).bit_length()) for slot, size in load.items() if size > capacity}


def duplicate_groups(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id,
    keep_id (the largest doc_id of the group), group_size, kept and text_sha256 (of the text
    with A-Z lower-cased).  A null text counts as empty.  If rows repeat a doc_id, one of them
    is kept.  Copies are merged where they are read, so even a text that a third of all rows
    share reaches its owner as one entry per batch, without the doc_ids.
    """
    spark, store = docs.sparkSession, TableStore(docs.sparkSession, name="exact-duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    filed = f"hash long, text_sha256 string, n_bytes long, doc_ids array<{id_type}>"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    entries = texts.mapInArrow(_file_texts, f"{filed}, text binary").withColumn("entry", F.monotonically_increasing_id())
    entries = store.save(entries, "entries")

    slot = F.shiftright("hash", 63 - MAX_DEPTH)
    load = {row[0]: row[1] for row in entries.groupBy(slot).agg(F.sum("n_bytes")).collect()}  # at most 2**MAX_DEPTH rows
    directory = grow_directory(load, bucket_bytes)
    depth = len(directory).bit_length() - 1
    further = further_bits(load, bucket_bytes, depth)
    slots = [(slot, bucket, further.get(slot, 0)) for slot, bucket in enumerate(directory)]
    buckets = spark.createDataFrame(slots, "slot long, bucket int, further int")
    part = F.when(F.col("further") > 0, F.expr(f"shiftright(hash, {63 - depth} - further)")).otherwise(0)
    owned = (
        entries.withColumn("slot", F.shiftright("hash", 63 - depth))
        .join(F.broadcast(buckets), "slot")
        .repartition("bucket", part)
        .sortWithinPartitions("bucket", "hash")
        .select("hash", "entry", F.array_max("doc_ids").alias("last_id"), F.size("doc_ids").alias("n"), "text")
    )
    chained = owned.mapInArrow(_chain_texts, f"hash long, entry long, last_id {id_type}, n int, link int")
    chained = store.save(chained, "chained")

    last = F.max(F.struct(F.col("last_id").alias("doc_id"), "entry")).alias("last")
    groups = chained.groupBy("hash", "link").agg(last, F.sum("n").alias("group_size"))
    # The doc_ids join by entry, so those of a large group never meet in one task.
    group_of_entry = chained.join(groups, ["hash", "link"]).select("entry", "last", "group_size")
    rows = entries.select("entry", "doc_ids", "text_sha256").join(group_of_entry, "entry").select(
        F.posexplode("doc_ids").alias("position", "doc_id"), "doc_ids", "entry", "last", "group_size", "text_sha256"
    )
    place = F.greatest(F.coalesce(F.array_position("doc_ids", F.col("last.doc_id")), F.lit(1)), F.lit(1)) - 1
    kept = (F.col("entry") == F.col("last.entry")) & (F.col("position") == place)
    return rows.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
