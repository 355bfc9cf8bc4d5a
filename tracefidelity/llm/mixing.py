"""Mix sources to target weights by thresholds on a document hash, without sorting documents.

Every source gets a word budget.  Words are summed by source and hash bucket, the bucket in
which the budget runs out is looked up, and only the documents of that bucket are counted
again in finer buckets.  A document is taken when its hash lies below its source's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracefidelity.session import TableStore

HASH_BITS = 30
STEP_BITS = 10
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but white space) in a text; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    `sizes` has one row per source (source, source_size).  Sources in code point order, null
    last, get the given weights in turn.  Together the targets are `share` of all words; a
    target stops at `most` times its source, and what it leaves is dealt to the others by
    weight.  Returns source, source_size, target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    weighed = weighed.withColumn("most", F.col("source_size") * most)
    # Sources fill up in order of most / weight.  `level` is the words per unit of weight when
    # exactly the earlier ones are full; it is highest when those that must be full are.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level)
    return levelled.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def budget_thresholds(items: DataFrame, budgets: DataFrame, store: TableStore) -> DataFrame:
    """For each source the hash below which its items' sizes add up to its budget.

    `items` has (source, hash, size), `budgets` (source, budget).  Returns source, threshold,
    unused (budget less the sum below the threshold) and next_size (the size at the threshold,
    which would overrun the budget; null if all items fit).
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("low"), F.col("budget").alias("unused"))
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        s, i = state.alias("s"), items.alias("i")
        inside = i.join(
            s,
            F.col("i.source").eqNullSafe(F.col("s.source"))
            & (F.col("i.hash") >= F.col("s.low"))
            & (F.col("i.hash") < F.col("s.low") + (1 << (shift + STEP_BITS))),
        )
        bucket = F.shiftright(F.col("i.hash"), shift).alias("bucket")
        buckets = inside.groupBy(F.col("i.source").alias("source"), bucket).agg(F.sum("i.size").alias("size"))
        running = Window.partitionBy("source").orderBy("bucket")
        buckets = buckets.withColumn("until", F.sum("size").over(running))
        b = buckets.alias("b")
        over = F.col("b.until") > F.col("s.unused")
        state = (
            s.join(b, F.col("b.source").eqNullSafe(F.col("s.source")), "left")
            .groupBy(F.col("s.source").alias("source"), F.col("s.low").alias("was"), F.col("s.unused").alias("budget"))
            .agg(
                F.min(F.when(over, F.struct("b.bucket", "b.size"))).alias("first"),
                F.max(F.when(~over, F.col("b.until"))).alias("used"),
            )
            .select(
                "source",
                F.coalesce(
                    F.shiftleft(F.col("first.bucket"), shift), F.col("was") + (1 << (shift + STEP_BITS))
                ).alias("low"),
                (F.col("budget") - F.coalesce("used", F.lit(0))).alias("unused"),
                F.col("first.size").alias("next_size"),
            )
        )
        state = store.save(state, f"thresholds-{shift}")
    return state.withColumnRenamed("low", "threshold")


def sized(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as the column `row`, with what the mix depends on."""
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << HASH_BITS))
    return docs.select("source", word_count(F.col("text")).alias("size"), key.alias("hash"), F.struct("*").alias("row"))


def plan_mix(items: DataFrame, weights: tuple[float, ...], share: float, most: float, store: TableStore) -> DataFrame:
    """One row per source: source_size, target, full passes and the thresholds of the rest."""
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = store.save(targets.withColumn("passes", passes.cast("long")), "targets")

    budget = (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget")
    first = budget_thresholds(items, targets.select("source", budget), store)
    t, i = first.alias("t"), items.alias("i")
    same = F.col("i.source").eqNullSafe(F.col("t.source"))
    fitting = i.join(t, same & (F.col("i.hash") >= F.col("t.threshold")) & (F.col("i.size") <= F.col("t.unused")))
    fitting = fitting.select("i.*")
    second = budget_thresholds(fitting, first.select("source", F.col("unused").alias("budget")), store)
    i, f = fitting.where("size > 0").alias("i"), second.alias("f")
    edge = i.join(f, F.col("i.source").eqNullSafe(F.col("f.source")) & (F.col("i.hash") == F.col("f.threshold")), "right")
    second = edge.groupBy(F.col("f.source"), F.col("f.threshold").alias("fill_threshold"), F.col("f.unused").alias("rest")).agg(
        F.count("i.hash").alias("n_edge")
    )

    g = targets.alias("g")
    plan = (
        g.join(t, F.col("g.source").eqNullSafe(F.col("t.source")))
        .join(second.alias("f"), F.col("g.source").eqNullSafe(F.col("f.source")))
        .select("g.*", "t.threshold", "t.unused", "f.fill_threshold", "f.rest", "f.n_edge")
    )
    return store.save(plan, "plan")


def with_copies(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan of its source to each item and say how often the mix takes it.

    Where the second threshold ends, items are taken while that ends nearer to the target.
    """
    joined = items.alias("i").join(plan.alias("p"), F.col("i.source").eqNullSafe(F.col("p.source")))
    filling = (F.col("i.hash") >= F.col("p.threshold")) & (F.col("i.size") <= F.col("p.unused"))
    edge = filling & (F.col("i.hash") == F.col("p.fill_threshold")) & (F.col("i.size") > 0)
    taken = (F.col("i.hash") < F.col("p.threshold")) | (filling & (F.col("i.hash") < F.col("p.fill_threshold")))
    taken |= edge & (F.col("i.size") < 2 * F.col("p.rest"))
    # A text without words fits any budget, but needs no more copies than full passes bring.
    taken &= (F.col("i.size") > 0) | (F.col("p.passes") == 0)
    kept = ["i.*", "p.source_size", "p.target"]
    found = joined.select(*kept, (F.col("p.passes") + taken.cast("long")).alias("copies"))
    if plan.where("n_edge > 1").isEmpty():
        return found
    shared = edge & (F.col("p.n_edge") > 1)
    return joined.where(~shared).select(*kept, (F.col("p.passes") + taken.cast("long")).alias("copies")).union(
        _share_edge(joined.where(shared).select(*kept, "p.passes", "p.rest"))
    )


def _share_edge(edge: DataFrame) -> DataFrame:
    """Copies of the items that share the hash at which the budget of their source runs out.

    Most are repeated rows.  They are counted where they are read, so however many there are,
    only one row for each partition is put in order; then each count becomes rows again.
    """
    alike = edge.withColumn("_part", F.spark_partition_id()).groupBy(*edge.columns, "_part").agg(F.count("*").alias("_n"))
    item = F.to_json(F.struct(*[c for c in edge.columns if c not in ("passes", "rest")]))
    earlier = Window.partitionBy("source").orderBy(item, "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("_n") * F.col("size")).over(earlier), F.lit(0))
    alike = alike.withColumn("_taken", F.ceil((F.col("rest") - before) / F.col("size") - 0.5))
    rows = alike.withColumn("_number", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
    copies = F.col("passes") + (F.col("_number") <= F.col("_taken")).cast("long")
    return rows.withColumn("copies", copies).drop("passes", "rest", "_part", "_n", "_taken", "_number")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often a weighted mix takes each document.

    Returns one row per row of `docs` (doc_id, text, source; other columns are ignored):
    doc_id, size, source_size, target and copies.  Copies are whole documents: as many full
    passes over a source as its target holds, then those with the lowest hashes.  A second
    threshold fills what the first document too large for the budget would leave open, from
    documents that fit.  Null or empty texts have size 0.  Of repeated rows as many are
    taken as the target needs.  An empty table gives an empty result.  The choice depends on the rows only,
    so a rerun repeats it.
    """
    store = TableStore(docs.sparkSession, name="mixing")
    items = sized(docs.select("doc_id", "text", "source")).select("row.doc_id", "source", "size", "hash")
    items = store.save(items, "items")
    mixed = with_copies(items, plan_mix(items, weights, share, most, store))
    return mixed.select("doc_id", "size", "source_size", "target", "copies")


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The rows of `docs`, with all columns, as often as `mix_sources` takes them."""
    store = TableStore(docs.sparkSession, name="mixing")
    items = store.save(sized(docs.select("doc_id", "text", "source")).select("source", "size", "hash"), "items")
    mixed = with_copies(sized(docs), plan_mix(items, weights, share, most, store)).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
