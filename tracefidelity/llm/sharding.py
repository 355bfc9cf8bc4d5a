"""Deal documents into shards of equal size by ranges of a key, with splitters from a sample.

A size-weighted sample of keys gives the first range boundaries.  Ranges that hold too much,
and ranges in which one shard must end and the next begin, are sampled again and subdivided.
Equal texts have neighbouring keys, so they share a shard unless a boundary falls among them,
and a text repeated in a third of all rows is split like any other stretch of keys.
"""

from __future__ import annotations

import bisect

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefidelity.session import TableStore

KEY_BITS = 52  # a double, which the range lookup works on, holds these exactly
ROW_BYTES = 16


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_key(doc_id: Column, text: Column) -> Column:
    """Half the bits from the text, half from the doc_id: equal texts lie together."""
    half = 1 << (KEY_BITS // 2)
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(half)) * half + F.pmod(F.xxhash64(doc_id), F.lit(half))


def in_ranges(df: DataFrame, splitters: list[int], name: str) -> DataFrame:
    """Add the number of the key range that each row's `key` falls into."""
    if not splitters:
        return df.withColumn(name, F.lit(0))
    edges = [float("-inf"), *map(float, splitters), float("inf")]
    cut = Bucketizer(splits=edges, inputCol="_position", outputCol="_range")
    placed = cut.transform(df.withColumn("_position", F.col("key").cast("double")))
    return placed.withColumn(name, F.col("_range").cast("int")).drop("_position", "_range")


def sample_splitters(items: DataFrame, splitters: list[int], shares: dict[int, int], totals: dict[int, int]) -> list[int]:
    """Keys that cut each range of `shares` into about that many parts of equal size.

    A row is drawn with a probability in proportion to its size, about 8 rows for each part,
    so at most 16 times the number of parts comes to the driver.  The draw is by hash and so
    the same in a rerun.
    """
    wanted = F.create_map(*[F.lit(x) for r, n in shares.items() for x in (r, 8.0 * n / totals[r])])
    chance = F.pmod(F.xxhash64("key", F.lit(len(splitters))), F.lit(1 << 30)) / float(1 << 30)
    placed = in_ranges(items, splitters, "range").where(F.col("range").isin(*shares))
    drawn = placed.where(chance < F.col("size") * F.element_at(wanted, F.col("range"))).select("range", "key", "size")
    found: dict[int, list[tuple[int, float]]] = {r: [] for r in shares}
    for r, key, size in drawn.collect():
        found[r].append((key, max(size, totals[r] / (8.0 * shares[r]))))
    new = []
    for r, rows in found.items():
        step, seen = sum(weight for _, weight in rows) / shares[r], 0.0
        for key, weight in sorted(rows):
            if int(seen / step) != int((seen + weight) / step):
                new += [key, key + 1]  # a key that fills a part stands alone
            seen += weight
    return new


def balanced_splitters(
    items: DataFrame, shards: int, range_rows: int = 1_000_000, tolerance: float = 0.002, rounds: int = 8
) -> tuple[list[int], list[int], dict[int, tuple[int, int]]]:
    """Range boundaries, the first range of each shard but the first, and (size, rows) by range.

    Ranges hold about `range_rows` rows at most.  A shard's end is placed within `tolerance`
    of a shard's size, or beside the one key that is larger than that.
    """
    splitters: list[int] = []
    for _ in range(rounds + 1):
        counted = in_ranges(items, splitters, "range").groupBy("range").agg(F.sum("size"), F.count("*")).collect()
        ranges = {r: (size, rows) for r, size, rows in counted}
        total = sum(size for size, _ in ranges.values())
        edges, shares, starts, before, goal = [-1, *splitters, 1 << KEY_BITS], {}, [], 0, 1
        for r in range(len(splitters) + 1):
            size, rows = ranges.get(r, (0, 0))
            parts = -(-2 * rows // range_rows) if rows > range_rows else 0
            while goal < shards and before + size >= total * goal / shards:
                if size > total / shards * tolerance:
                    parts += 16
                nearer_end = total * goal / shards - before > size / 2
                starts.append(r + nearer_end)
                goal += 1
            if parts and edges[r + 1] - edges[r] > 1:
                shares[r] = parts
            before += size
        new = sample_splitters(items, splitters, shares, {r: s for r, (s, _) in ranges.items()}) if shares else []
        if not (new := sorted(set(new) - set(splitters))):
            break
        if _ < rounds:
            splitters = sorted({*splitters, *new})
    return splitters, starts, ranges


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        (text_bytes(F.col("text")) + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        shard_key(F.col("doc_id"), F.col("text")).alias("key"),
    )


def place_in_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of each document and its place there.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id, size
    (bytes of the text and 16 for the row; a null text has none), text_crc32, shard (from 0)
    and slot (from 0, without gaps).  Rows alike in doc_id and text take neighbouring slots of
    one shard.  With fewer documents than shards some shards stay empty.
    """
    items = TableStore(docs.sparkSession, name="sharding").save(keyed(docs), "items")
    splitters, starts, ranges = balanced_splitters(items, shards)
    offsets, seen, shard = [], 0, 0
    for r in range(len(splitters) + 1):
        now = bisect.bisect_right(starts, r)
        if now != shard:
            shard, seen = now, 0
        offsets.append((r, shard, seen))
        seen += ranges.get(r, (0, 0))[1]
    places = docs.sparkSession.createDataFrame(offsets, "range int, shard int, before long")
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    numbered = in_ranges(items, splitters, "range").withColumn("number", F.row_number().over(order) - 1)
    return numbered.join(places, "range").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot")
    )


def with_shard(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The documents with all their columns and their `shard`, each shard's rows together.

    A large shard's rows lie in several partitions that follow one another.  A column that was
    called `shard` before is replaced.  An empty table stays empty and gets the column.
    """
    items = TableStore(docs.sparkSession, name="sharding").save(keyed(docs), "items")
    splitters, starts, ranges = balanced_splitters(items, shards)
    if not ranges:
        return docs.drop("shard").withColumn("shard", F.lit(0))
    firsts = [splitters[r - 1] if r <= len(splitters) else 1 << KEY_BITS for r in starts]
    key = shard_key(F.col("doc_id"), F.col("text"))
    placed = in_ranges(docs.select(key.alias("key"), F.struct("*").alias("row")), sorted(set(firsts)), "part")
    numbers = [0, *(bisect.bisect_right(firsts, first) for first in sorted(set(firsts)))]
    number = F.get(F.array(*map(F.lit, numbers)), F.col("part"))
    columns = [F.col(f"row.`{name}`") for name in docs.columns if name != "shard"]
    return placed.repartitionByRange(number, "key").select(*columns, number.alias("shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = place_in_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
