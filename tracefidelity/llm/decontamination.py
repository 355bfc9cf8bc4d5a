"""Find and remove documents that contain passages of benchmark items.

A passage counts when 13 consecutive words of an item stand in a document.  A hash set of
the items' word runs is sent to all tasks, which look up runs of the documents in it; around
each hit the windows of 13 words are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.session import TableStore

WINDOW = 13
#: What parts words: all but digits, letters and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: 8 bytes each; beyond this many the lookup is an ordinary join.
BROADCAST_HASHES = 4_000_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def loosely_lower(text: Column) -> Column:
    """Lower-case all letters; a sigma at the end of a word becomes like any other."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once a row, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def windows(words: Column, length: int | Column, step: int = 1) -> Column:
    """Runs of `length` consecutive words, as an array of arrays, from every `step`-th word on."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(step)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(words, i, length))


def probe_hashes(words: Column, length: int, step: int) -> Column:
    return F.transform(windows(words, length, step), lambda run: F.xxhash64(F.lit(length), run))


def item_windows(items: DataFrame) -> DataFrame:
    """item_id, n and the words of each window; an item of fewer words than a window is one."""
    words = items.select("item_id", word_list(F.translate("text", _UPPER, _UPPER.lower())).alias("words"))
    n = F.least(F.size("words"), F.lit(WINDOW))
    return words.where(F.size("words") > 0).select("item_id", n.alias("n"), F.explode(windows(F.col("words"), n)).alias("window"))


def covered_words(places: Column) -> Column:
    """How many words the (position, n) places cover together."""
    return F.aggregate(
        F.array_sort(places),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda so_far, x: F.struct(
            F.greatest(so_far["end"], x["position"] + x["n"]).alias("end"),
            (so_far["covered"] + F.greatest(F.lit(0), x["position"] + x["n"] - F.greatest(so_far["end"], x["position"]))).alias("covered"),
        ),
    )["covered"]


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark passages in each document.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id,
    text_key (a hash of the text), n_words, n_hit (words inside any window of an item),
    item_ids (sorted, of the items with such windows) and contaminated (at least a twentieth
    of the words is hit).  Null and empty texts have no words.  Rows alike in doc_id and text
    get the same result.
    """
    store = TableStore(docs.sparkSession, name="decontamination")
    found_in = item_windows(items).groupBy("n", "window").agg(F.collect_set("item_id").alias("item_ids"))
    found_in = store.save(found_in, "item-windows")

    # A window of n words, wherever it stands, holds a run of half its length that starts at a
    # multiple of that length.  So the documents are probed at those places only.  Lower-casing
    # all letters is quick and finds at least what is equal when only A-Z are lower-cased; the
    # comparison below settles it.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lower_words = word_list(loosely_lower(F.col("text")))
    hits = keyed.select("doc_id", "text_key", F.lit(0).alias("place"), F.lit(0).alias("n")).where(F.lit(False))
    for row in found_in.select("n").distinct().collect():  # at most WINDOW rows
        half = (row.n + 1) // 2
        probes = F.explode(probe_hashes(F.transform("window", loosely_lower), half, 1)).alias("hash")
        known = store.save(found_in.where(F.col("n") == row.n).select(probes).distinct(), f"probes-{row.n}")
        known = F.broadcast(known) if known.count() <= BROADCAST_HASHES else known
        hashes = let(lower_words, lambda words: probe_hashes(words, half, half))
        found = keyed.select("doc_id", "text_key", F.posexplode(hashes).alias("probe", "hash")).join(known, "hash")
        hits = hits.union(found.select("doc_id", "text_key", F.col("probe") * half, F.lit(row.n)))
    hits = hits.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("place", "n")).alias("places"))
    hits = store.save(hits, "hits")

    same_row = F.col("k.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("k.text_key") == F.col("h.text_key"))
    hit_texts = keyed.alias("k").join(hits.alias("h"), same_row).select("h.*", "k.text").dropDuplicates(["doc_id", "text_key"])
    around = F.transform(
        "places",
        lambda x: F.transform(
            F.sequence(F.greatest(x["place"] - F.floor(x["n"] / 2).cast("int"), F.lit(0)), x["place"]),
            lambda start: F.struct(start.alias("position"), x["n"].alias("n")),
        ),
    )
    starts = F.array_distinct(F.flatten(around))
    read = let(
        word_list(F.translate("text", _UPPER, _UPPER.lower())),
        lambda words: F.transform(
            starts, lambda x: F.struct(x["position"].alias("position"), F.slice(words, x["position"] + 1, x["n"]).alias("window"))
        ),
    )
    read = hit_texts.select("doc_id", "text_key", F.explode(read).alias("x")).select("doc_id", "text_key", "x.*")
    verified = read.join(found_in, "window").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("position", "n")).alias("places"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")
    )
    sized = keyed.select("doc_id", "text_key", F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(covered_words(F.col("h.places")), F.lit(0)).cast("long")
    no_items = F.array().cast(found_in.schema["item_ids"].dataType)
    return (
        sized.alias("k")
        .join(verified.alias("h"), same_row, "left")
        .select("k.doc_id", "k.text_key", "n_words", n_hit.alias("n_hit"), F.coalesce(F.array_sort("item_ids"), no_items).alias("item_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows and columns of `docs` without the contaminated documents."""
    found = find_contamination(docs, items).where("contaminated").select("doc_id", "text_key").distinct().alias("c")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_key"))
    return docs.alias("d").join(found, same_row, "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        "contaminated",
    )
