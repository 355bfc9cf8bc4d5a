"""Join documents whose word 5-grams overlap, by an LSH forest with exact verification.

Each tree of the forest sorts texts by a signature of MinHash values into a trie, in which texts
with a common prefix share a node.  Prefixes start short; where many texts share one, it is the
longest with which all of them still meet the wanted part of their similar texts, over all trees.
In a node every text is compared with every other by their whole sets of 5-grams, however many
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.llm.tokens import ALPHANUMERIC, Block, blocks, mix, runs, words
from tracefidelity.session import TableStore

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 14
#: MinHash values in the shortest prefix and in a whole signature.
SHORTEST, LONGEST = 3, 6
#: Texts that may share a shortest prefix without a search for a longer one.
CROWD = 50
#: Texts, and bytes of their 5-grams, that one task compares; larger nodes are compared block by block.
TASK_TEXTS = 4_000
TASK_BYTES = 128 << 20
#: Cells of the matrices that texts are compared by.
_CELLS = 1 << 24

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, TREES * LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

if 1 - (1 - SIMILARITY**SHORTEST) ** TREES < RECALL:
    raise ValueError("too few trees for the wanted recall")


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of five words; a shorter text is one run."""
    found = words(block, ALPHANUMERIC)
    hashes, text = runs(found, SHINGLE)
    short = [runs(found, n) for n in range(1, SHINGLE) if (found.per_text == n).any()]
    for n, (run, of) in zip([n for n in range(1, SHINGLE) if (found.per_text == n).any()], short, strict=True):
        whole = found.per_text[of] == n
        hashes, text = np.append(hashes, run[whole]), np.append(text, of[whole])
    order = np.argsort(text, kind="stable")
    return text[order], hashes[order]


_SIGNED = ["doc_id", "text_key", "nodes", "rest", "shingles"]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text the hash of all its shingles, its signatures and the shingle set.

    `nodes` has the node of the shortest prefix in each tree, `rest` the later values tree by tree.
    """
    for batch in batches:
        for block in blocks(batch["text"]):
            text, hashes = shingles(block)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            some, n = text[first], len(block)
            least = np.array([np.minimum.reduceat(hashes * factor, first) if len(first) else hashes for factor in _FACTORS])
            nodes = np.zeros((len(some), TREES), np.int64)
            for tree in range(TREES):
                node = np.full(len(some), tree, np.uint64)
                for i in range(SHORTEST):
                    node = mix(node * np.uint64(31) + least[tree * LONGEST + i])
                nodes[:, tree] = node.view(np.int64)
            later = np.arange(TREES * LONGEST).reshape(TREES, LONGEST)[:, SHORTEST:].ravel()
            # A byte of each later value tells texts of one node apart well enough; equal bytes only add comparisons.
            rest = (mix(least[later]) >> np.uint64(56)).astype(np.uint8).view(np.int8).T
            whole = np.add.reduceat(mix(hashes), first) if len(first) else hashes
            keys = pa.array(whole.view(np.int64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(nodes.ravel()), TREES).cast(pa.list_(pa.int64()))
            tails = pa.FixedSizeListArray.from_arrays(pa.array(rest.ravel()), len(later)).cast(pa.list_(pa.int8()))
            small = (hashes >> np.uint64(32)).astype(np.uint32)
            sets = pa.array([np.unique(part).tobytes() for part in np.split(small, first[1:])] if len(first) else [], pa.binary())
            place = np.full(n, -1)
            place[some] = np.arange(len(some))
            take = pa.array(place, mask=place < 0)
            ids = batch["doc_id"].slice(block.first, n)
            yield pa.RecordBatch.from_arrays([ids, *(x.take(take) for x in (keys, lists, tails, sets))], _SIGNED)


def _common(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some of `rows` at a time, with how many shingles each shares with each of `columns`."""
    sizes = np.array([len(s) for s in sets])
    known, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(sets)), sizes)
    text, ids = text[counts[ids] > 1], ids[counts[ids] > 1]
    # The most frequent shingles are counted by a matrix product, the others text by text.
    width = min(int((counts > 1).sum()), _CELLS // len(sets))
    place = np.full(len(known), -1)
    place[np.argsort(-counts, kind="stable")[:width]] = np.arange(width)
    frequent = place[ids] >= 0
    has = np.zeros((len(sets), width), np.float32)
    has[text[frequent], place[ids[frequent]]] = 1
    text, ids = text[~frequent], ids[~frequent]
    edges = np.searchsorted(text, np.arange(len(sets) + 1))
    mark = np.zeros(len(known), bool)
    across = has[columns].T
    strip = max(1, _CELLS // 16 // len(columns))
    for some in np.split(rows, np.arange(strip, len(rows), strip)):
        common = has[some] @ across
        for i in np.flatnonzero(edges[some + 1] > edges[some]):
            mine = ids[edges[some[i]] : edges[some[i] + 1]]
            mark[mine] = True
            common[i] += np.bincount(text[mark[ids]], minlength=len(sets))[columns]
            mark[mine] = False
        yield some, common


def _link_texts(table: pa.Table) -> pa.Table:
    """Links among the texts of a node, or between two blocks of them.

    Of each text the number of documents it is linked to here, and the least text that its links
    lead to.  A pair that shares a node in an earlier tree as well is left to that one.
    """
    order = np.argsort(table["text_key"].to_numpy())
    keys, copies, block = (table[name].to_numpy()[order] for name in ("text_key", "copies", "block"))
    tree, low, high = (table[name][0].as_py() for name in ("tree", "low", "high"))
    shingle_sets = table["shingles"].combine_chunks()
    sets = [np.frombuffer(shingle_sets[i].as_py(), np.uint32) for i in order]
    earlier = np.array(table["nodes"].combine_chunks().flatten()).reshape(-1, TREES)[order, :tree]
    sizes = np.array([len(s) for s in sets])
    rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
    n_links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
    if len(rows) and len(columns):
        for some, common in _common(sets, rows, columns):
            similar = common >= SIMILARITY * (sizes[some, None] + sizes[columns] - common)
            similar &= some[:, None] != columns
            if not similar.any():
                continue
            for nodes in earlier.T:
                similar &= nodes[some, None] != nodes[columns]
            n_links[some] += similar @ copies[columns]
            if low != high:
                n_links[columns] += copies[some] @ similar
            for i in np.flatnonzero(similar.any(1)):
                met = np.append(root[columns[similar[i]]], root[some[i]])
                if (met != met[0]).any():
                    joined = np.zeros(len(keys), bool)
                    joined[met] = True
                    root[joined[root]] = met.min()
    linked = n_links > 0
    return pa.table({"text_key": keys[linked], "root": keys[root[linked]], "n": n_links[linked]})


def prefix_length(n_crowded: Column) -> Column:
    """The longest prefix for the crowded nodes of a text that still gives the wanted recall.

    In its other trees the text has the shortest prefix.
    """
    found = F.lit(SHORTEST)
    for length in range(SHORTEST + 1, LONGEST + 1):
        missed = [(1 - SIMILARITY**SHORTEST) ** (TREES - n) * (1 - SIMILARITY**length) ** n for n in range(TREES + 1)]
        most = max(n for n in range(TREES + 1) if missed[n] <= 1 - RECALL)
        found = F.when(n_crowded <= most, length).otherwise(found)
    return found


def lengthen_prefixes(texts: DataFrame, store: TableStore, crowd: int = CROWD) -> DataFrame:
    """(text_key, nodes, n_bytes): the node of each text in each tree.

    `texts` has text_key, nodes (of the shortest prefixes), rest and n_bytes.  A node with more
    than `crowd` texts is divided by longer prefixes, as long as each of its texts can do with.
    """
    placed = texts.select("text_key", F.posexplode("nodes").alias("tree", "node"))
    crowded = store.save(placed.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("node"), "crowded")
    inside = store.save(placed.join(crowded, "node"), "inside")
    lengths = inside.groupBy("text_key").agg(prefix_length(F.count("*")).alias("length"))
    cuts = inside.join(lengths, "text_key").groupBy("node").agg(F.min("length").alias("length"))
    of_text = inside.join(cuts, "node").groupBy("text_key")
    of_text = of_text.agg(F.map_from_entries(F.collect_list(F.struct("tree", "length"))).alias("lengths"))  # at most one a tree

    def node(short: Column, tree: Column) -> Column:
        more = F.coalesce(F.col("lengths")[tree], F.lit(SHORTEST)) - SHORTEST
        values = F.slice("rest", tree * (LONGEST - SHORTEST) + 1, more)
        return F.when(more > 0, F.xxhash64(short, values)).otherwise(short)

    found = texts.join(of_text, "text_key", "left")
    nodes = F.when(F.col("lengths").isNull(), F.col("nodes")).otherwise(F.transform("nodes", node))
    return found.select("text_key", nodes.alias("nodes"), "n_bytes")


def forest_nodes(texts: DataFrame, store: TableStore, task_texts: int = TASK_TEXTS) -> DataFrame:
    """(node, tree, low, high, block, text_key): which texts are to be compared.

    Nodes of one text are left out, and so are nodes with the same texts as one of an earlier
    tree.  A node of more than `task_texts`, or of too many bytes, is dealt into blocks of half
    as many; each pair of blocks (low, high) is compared on its own, so that every two texts of
    the node meet once.
    """
    placed = texts.select("text_key", "n_bytes", F.posexplode("nodes").alias("tree", "node"))
    sizes = placed.groupBy("node").agg(
        F.first("tree").alias("tree"),
        F.count("*").alias("n"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.xxhash64("text_key") % (1 << 40)).alias("members"),
        F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("mixed"),
    )
    first = sizes.where("n > 1").groupBy("n", "n_bytes", "members", "mixed").agg(F.min_by("node", "tree").alias("node"))
    load = F.greatest(F.col("n") / task_texts, F.col("n_bytes") / TASK_BYTES)
    n_blocks = F.when(load <= 1, 1).otherwise(F.least(F.ceil(load * 2), "n")).cast("int")
    found = placed.drop("n_bytes").join(store.save(first.select("node", n_blocks.alias("n_blocks")), "sizes"), "node")
    found = found.withColumn("block", F.pmod(F.xxhash64("text_key", "node"), "n_blocks").cast("int"))
    met = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return met.select("node", "tree", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text_key")


def connect(links: DataFrame, store: TableStore) -> DataFrame:
    """(member, root) for each connected group of the links (a > b); the root is its least key.

    Links are redirected to ever smaller neighbours until every member points to its root.
    """
    before = None
    for round_ in count():
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a")
        links = moved.select("a", F.col("least").alias("b")).union(moved.where("b > least").select("b", "least")).distinct()
        links = store.save(links, f"links-{round_}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("member"), F.col("b").alias("root"))


def similar_documents(docs: DataFrame, task_texts: int = TASK_TEXTS, crowd: int = CROWD) -> DataFrame:
    """Classes of documents that are connected by a 5-gram Jaccard similarity of 0.8 or more.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored): doc_id,
    class_id (the least doc_id of the class), class_size, n_links and kept.  `n_links` counts the
    other documents that are similar to this one, those with the same 5-grams included.  One
    task compares up to `task_texts` different texts; prefixes that more than `crowd` share are
    lengthened.  One row of each class is kept, one with the class_id.  Words are runs of
    letters, digits and non-ASCII characters with A-Z lower-cased.  A text of one to four words
    is one 5-gram; a null text, or one without words, is like no other and has a class of its
    own.  Rows that repeat a doc_id count as documents of their own.
    """
    store = TableStore(docs.sparkSession, name="near-duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(
        _sign, f"doc_id {id_type}, text_key long, nodes array<long>, rest array<tinyint>, shingles binary"
    )
    signed = store.save(signed.withColumn("row", F.monotonically_increasing_id()), "signed")
    texts = signed.where("text_key is not null").groupBy("text_key").agg(
        F.first("nodes").alias("nodes"), F.first("rest").alias("rest"), F.first(F.length("shingles")).alias("n_bytes")
    )
    texts = store.save(lengthen_prefixes(store.save(texts, "texts"), store, crowd), "forest")
    nodes = store.save(forest_nodes(texts, store, task_texts), "nodes")

    # Joined by merging at every size: on large inputs the candidates are too many to send around.
    candidates = nodes.select("text_key").distinct().hint("merge")
    sets = signed.select("text_key", "shingles").join(candidates, "text_key", "left_semi").groupBy("text_key")
    sets = sets.agg(F.first("shingles").alias("shingles"), F.count("*").alias("copies")).join(texts.drop("n_bytes"), "text_key")
    grouped = nodes.join(store.save(sets, "sets"), "text_key").groupBy("node", "low", "high")
    links = store.save(grouped.applyInArrow(_link_texts, "text_key long, root long, n long"), "links")
    roots = connect(links.where("text_key != root").select(F.col("text_key").alias("a"), F.col("root").alias("b")).distinct(), store)
    degrees = links.groupBy("text_key").agg(F.sum("n").alias("n_text_links"))

    # A row without words is a class of its own.
    text = F.coalesce("text_key", "row")
    rows = signed.select("doc_id", "row", "text_key").join(roots.withColumnRenamed("member", "text_key"), "text_key", "left")
    rows = rows.select("doc_id", "row", "text_key", F.coalesce("root", text).alias("root"), F.col("text_key").isNull().alias("wordless"))
    rows = store.save(rows, "rows")
    classes = rows.groupBy("root", "wordless").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("class_size"))
    copies = rows.where("not wordless").groupBy("text_key").agg((F.count("*") - 1).alias("n_copies"))
    per_text = copies.join(degrees, "text_key", "left")
    n_links = F.coalesce("n_copies", F.lit(0)) + F.coalesce("n_text_links", F.lit(0))
    return (
        rows.join(classes, ["root", "wordless"])
        .join(per_text, "text_key", "left")
        .select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", n_links.alias("n_links"), (F.col("row") == F.col("first.row")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows and columns of `docs`, with one document of each class of similar ones."""
    store = TableStore(docs.sparkSession, name="deduplicated")
    name = "_row"
    while name in docs.columns:
        name += "_"
    numbered = store.save(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
    kept = similar_documents(numbered.select(F.col(name).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(name))
    return numbered.join(kept, name, "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of similar documents and the one of each that stays."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
