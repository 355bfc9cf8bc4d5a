"""Ranked lexical search: the documents that share the rarest terms with a query, best first.

Every document is read once for the terms that some query has.  Each task then scores its own
documents term at a time, the rarest first, adding into one accumulator per document.  Once the
terms that remain can't lift a new document to the k-th best partial score, no accumulator is
added any more, and only those that can still get there are updated to the end.  So each task's
best k are exact, and the best k of all tasks are too.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracefidelity.llm.tokens import ALPHANUMERIC, blocks, words
from tracefidelity.session import TableStore

BEST = 10
#: Terms of queries that are searched for together; more are searched in several passes.
MOST_TERMS = 1 << 20


@dataclass
class Queries:
    """Queries with their terms' places in `terms`, the sorted hashes of all different terms."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, found: dict[object, list[int]]) -> Queries:
        hashes = [np.unique(np.array(terms, np.int64).view(np.uint64)) for terms in found.values()]
        terms = np.unique(np.concatenate(hashes))
        return cls(list(found), terms, [np.searchsorted(terms, one) for one in hashes])


def query_blocks(items: DataFrame, most_terms: int) -> Iterator[Queries]:
    """All queries, in blocks of about `most_terms` terms."""

    def term_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = words(block, ALPHANUMERIC)
                ids = batch["item_id"].take(pa.array(block.first + found.text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.hash.view(np.int64))], ["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    terms = items.select("item_id", "text").mapInArrow(term_hashes, f"item_id {id_type}, term long").distinct()
    found, n = {}, 0
    for item_id, term in terms.orderBy("item_id", "term").toLocalIterator():
        if n >= most_terms and item_id not in found:
            yield Queries.of(found)
            found, n = {}, 0
        found.setdefault(item_id, []).append(term)
        n += 1
    if found:
        yield Queries.of(found)


def read_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """doc_id, n (terms with repeats), and the places and counts of the terms that queries have."""
    terms = queries.terms

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = words(block, ALPHANUMERIC)
                place = np.minimum(np.searchsorted(terms, found.hash), len(terms) - 1)
                asked = terms[place] == found.hash
                key, count = np.unique(found.text[asked] * len(terms) + place[asked], return_counts=True)
                edges = pa.array(np.searchsorted(key, np.arange(len(block) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (key % len(terms), count)]
                ids = batch["doc_id"].slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.per_text), *lists], ["doc_id", "n", "terms", "counts"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, n long, terms array<int>, counts array<int>")


@dataclass
class Postings:
    """For each term the documents that hold it, in order, and what it adds to their scores."""

    start: np.ndarray
    doc: np.ndarray
    adds: np.ndarray
    most: np.ndarray  # the most that each term adds to any document
    n_docs: int

    @classmethod
    def of(cls, doc: np.ndarray, term: np.ndarray, adds: np.ndarray, n_terms: int, n_docs: int) -> Postings:
        order = np.argsort(term, kind="stable")
        term, adds = term[order], adds[order]
        start = np.searchsorted(term, np.arange(n_terms + 1))
        most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(start))
        if len(held):
            most[held] = np.maximum.reduceat(adds, start[held])
        return cls(start, doc[order], adds, most, n_docs)

    def rank(self, terms: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best k for `terms`, given rarest first, ties included.

        Documents that score less than `least` may be left out, and those without a score are.
        """
        ahead = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        total, nth = np.zeros(self.n_docs, np.int64), max(least, 1)
        i = 0
        while i < len(terms) and ahead[i] >= nth:
            of = slice(self.start[terms[i]], self.start[terms[i] + 1])
            total[self.doc[of]] += self.adds[of]
            if self.n_docs >= k:
                nth = max(nth, int(np.partition(total, -k)[-k]))
            i += 1
        docs = np.flatnonzero((total > 0) & (total + ahead[i] >= nth))
        score = total[docs]
        for j in range(i, len(terms)):
            of = slice(self.start[terms[j]], self.start[terms[j] + 1])
            holds = self.doc[of]
            if len(holds):
                at = np.minimum(np.searchsorted(holds, docs), len(holds) - 1)
                score += np.where(holds[at] == docs, self.adds[of][at], 0)
        if len(score) > k:
            nth = max(nth, int(np.partition(score, -k)[-k]))
        return docs[score >= nth], score[score >= nth]


def search(docs: DataFrame, items: DataFrame, k: int = BEST, most_terms: int = MOST_TERMS) -> DataFrame:
    """The k best documents of `docs` (doc_id, text) for each query of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A term is a run of letters, digits and
    non-ASCII characters, with A-Z lower-cased; a query's repeated terms count once.  Rare terms
    and terms repeated in short documents weigh more.  Equal scores are ranked by doc_id.  Rows of
    `items` with the same item_id are one query; equal rows of `docs` are ranked one by one.
    Null and wordless texts match nothing, so an empty table on either side gives no rows.
    Other columns are ignored.
    """
    store = TableStore(docs.sparkSession, name="search")
    item_type, doc_type = items.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    result = f"item_id {item_type.simpleString()}, doc_id {doc_type.simpleString()}, score long"
    arrow = pa.schema([("item_id", to_arrow_type(item_type)), ("doc_id", to_arrow_type(doc_type)), ("score", pa.int64())])
    best = docs.sparkSession.createDataFrame([], result)
    for queries in query_blocks(items, most_terms):
        held = store.save(read_terms(docs, queries), "terms")
        n_docs, n_terms = held.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if n_docs:
            best = best.union(held.mapInArrow(_scorer(held, queries, n_docs, n_terms, k, arrow), result))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _scorer(held: DataFrame, queries: Queries, n_docs: int, n_terms: int, k: int, schema: pa.Schema):
    """A function that gives the best k of a task's documents for each query."""
    in_docs = np.zeros(len(queries.terms), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        in_docs[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in in_docs.tolist()], np.int64)
    rarest_first = [places[np.argsort(in_docs[places], kind="stable")] for places in queries.places]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in rarest_first]
        for batch in batches:
            # Python's numbers, since a long text times a large corpus can pass 64 bits.
            length = np.array([10 + 90 * n * n_docs // n_terms for n in batch["n"].to_pylist()], np.int64)
            doc = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            term, count = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            adds = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            postings = Postings.of(doc, term, adds, len(weight), len(batch))
            place = pc.rank(batch["doc_id"], tiebreaker="first").to_numpy()
            for i, terms in enumerate(rarest_first):
                docs, scores = postings.rank(terms, k, best[i][-1][0] if len(best[i]) == k else 0)
                first = np.lexsort((place[docs], -scores))[:k]
                ids = batch["doc_id"].take(pa.array(docs[first])).to_pylist()
                found = best[i] + list(zip(scores[first].tolist(), ids, strict=True))
                best[i] = heapq.nsmallest(k, found, key=lambda x: (-x[0], x[1] is None, x[1]))
        rows = [(item, doc, score) for item, found in zip(queries.ids, best, strict=True) for score, doc in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return score


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
