"""The six distances that score a real profile against a synthetic one, as DataFrame kernels.

Each kernel takes a long table with one row per (unit, side, [key], value), where the unit
columns identify one comparison (a metric name, plus for example a job id), and returns
one row per unit with the raw distance ``raw``.  A kernel runs once for all metrics that
use it, grouped by unit, instead of once per metric.  A unit with no input rows on
either side gets no output row; the caller turns that into an error score.

Codes: RE relative error, TK top-N key overlap, TV top-N value distance, JK keyed
Jensen-Shannon, JR rank-aligned Jensen-Shannon, W1 scaled earth mover's distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.functions.scalar import js_distance, js_term, relative_error
from tracefidelity.operators.prefix import in_blocks, running_totals

TOP_N = 10
# Added to the denominator of the top-N value distance.
TOPN_EPS = 1e-12
# Groups that values are dealt to, at least, when the largest are looked for.
VALUE_GROUPS = 320
# Ranks per block when rank-aligning distributions; bounds the rows of one window task.
RANK_BLOCK = 1 << 20


def _side_value(side: str, value: str = "value"):
    return F.when(F.col("side") == side, F.col(value))


def _maybe_broadcast(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast a per-unit table only when units are catalog metrics (a fixed count)."""
    return F.broadcast(df) if bounded else df


def relative_error_kernel(scalars: DataFrame, unit: Sequence[str]) -> DataFrame:
    """RE over one value per unit and side: min(|r - s| / r, 1) with the zero rules."""
    unit = list(unit)
    piv = scalars.groupBy(*unit).agg(
        F.max(_side_value("real")).alias("r"), F.max(_side_value("synthetic")).alias("s")
    )
    return piv.select(*unit, relative_error("r", "s").alias("raw"))


def top_n(df: DataFrame, unit: Sequence[str], order, n: int) -> DataFrame:
    """The first n rows per unit and side in the given order, with their 1-based rank.

    Filtering directly on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each task sends at most n rows per unit and side.
    """
    w = Window.partitionBy(*unit, "side").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)


def topn_keys_kernel(keyed: DataFrame, unit: Sequence[str], n: int = TOP_N) -> DataFrame:
    """TK: 1 - (keys in both top-n sets) / n.  Ties by key order ascending, null keys last."""
    unit = list(unit)
    top = top_n(keyed, unit, [F.col("value").desc(), F.col("korder").asc_nulls_last(), F.col("k").asc_nulls_last()], n)
    per_key = top.groupBy(*unit, "k").agg(
        F.max(F.when(F.col("side") == "real", 1)).alias("_r"),
        F.max(F.when(F.col("side") == "synthetic", 1)).alias("_s"),
    )
    hits = F.sum(F.when((F.col("_r") == 1) & (F.col("_s") == 1), 1).otherwise(0))
    return per_key.groupBy(*unit).agg((F.lit(1.0) - hits / F.lit(float(n))).alias("raw"))


def largest_counts(values: DataFrame, unit: Sequence[str], n: int) -> DataFrame:
    """Different values and their counts ``_c`` per unit and side: few, the n largest values among them.

    The values are dealt to groups.  The largest values of n groups are n values, so none of the n
    largest lies below the least of those.  Equal values are counted, so that only few are sorted.
    """
    group = [*unit, "side"]
    dealt = F.pmod(F.xxhash64("value"), F.lit(max(VALUE_GROUPS, 2 * n))).alias("_g")
    largest = values.groupBy(*group, dealt).agg(F.max("value").alias("_max"))
    least = largest.groupBy(*group).agg(F.get(F.sort_array(F.collect_list("_max"), asc=False), F.lit(n - 1)).alias("_least"))
    high = values.join(_maybe_broadcast(least, list(unit) == ["metric"]), group, "left").where(F.col("_least").isNull() | (F.col("value") >= F.col("_least")))
    return high.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_c"))


def largest_values(values: DataFrame, unit: Sequence[str], n: int) -> DataFrame:
    """At most some hundred rows per unit and side, the n largest values among them."""
    if is_ranked(values):
        counts = values.where(F.col("end_rank") - F.col("c") < n).withColumnRenamed("c", "_c")
    else:
        counts = largest_counts(values, unit, n)
    repeated = F.explode(F.array_repeat("value", F.least("_c", F.lit(n)).cast("int")))
    return counts.select(*unit, "side", repeated.alias("value"))


def topn_value_pairs(values: DataFrame, unit: Sequence[str], n: int = TOP_N) -> DataFrame:
    """Both sides' n largest values aligned by rank, the shorter list padded with 0."""
    unit = list(unit)
    top = top_n(largest_values(values, unit, n), unit, [F.col("value").desc()], n)
    return top.groupBy(*unit, F.col("_rank").alias("rank")).agg(
        F.coalesce(F.sum(_side_value("real")), F.lit(0.0)).alias("real"),
        F.coalesce(F.sum(_side_value("synthetic")), F.lit(0.0)).alias("synthetic"),
    )


def topn_values_kernel(values: DataFrame, unit: Sequence[str], n: int = TOP_N) -> DataFrame:
    """TV: mean over the aligned ranks of |r - s| / (r + s + 1e-12)."""
    unit = list(unit)
    pairs = topn_value_pairs(values, unit, n)
    rel = F.try_divide(F.abs(F.col("real") - F.col("synthetic")), F.col("real") + F.col("synthetic") + TOPN_EPS)
    return pairs.groupBy(*unit).agg(F.avg(rel).alias("raw"))


def keyed_shares(keyed: DataFrame, unit: Sequence[str], bounded_units: bool = True, clip: bool = True) -> DataFrame:
    """Both sides aligned on the union of keys, with side totals; ``clip`` sets negatives to 0."""
    unit = list(unit)
    least = F.lit(0.0 if clip else float("-inf"))
    aligned = keyed.groupBy(*unit, "k").agg(
        F.greatest(F.coalesce(F.sum(_side_value("real")), F.lit(0.0)), least).alias("r"),
        F.greatest(F.coalesce(F.sum(_side_value("synthetic")), F.lit(0.0)), least).alias("s"),
        F.min("korder").alias("korder"),
    )
    totals = aligned.groupBy(*unit).agg(F.sum("r").alias("rt"), F.sum("s").alias("st"))
    return aligned.join(_maybe_broadcast(totals, bounded_units), on=unit)


def js_keyed_kernel(keyed: DataFrame, unit: Sequence[str], bounded_units: bool = True) -> DataFrame:
    """JK: Jensen-Shannon distance between key-aligned shares; a missing key counts 0."""
    unit = list(unit)
    sh = keyed_shares(keyed, unit, bounded_units)
    p = F.when(F.col("rt") > 0, F.col("r") / F.col("rt")).otherwise(F.lit(0.0))
    q = F.when(F.col("st") > 0, F.col("s") / F.col("st")).otherwise(F.lit(0.0))
    agg = sh.groupBy(*unit).agg(
        F.sum(js_term(p, q)).alias("_d"), F.max("rt").alias("rt"), F.max("st").alias("st")
    )
    return agg.select(*unit, js_distance("_d", "rt", "st").alias("raw"))


def _identity(df: DataFrame, name: str) -> DataFrame:
    return df


def is_ranked(values: DataFrame) -> bool:
    """Whether ``values`` comes from ``rank_runs``, which every function of values by rank takes too."""
    return "end_rank" in values.columns


def rank_runs(values: DataFrame, unit: Sequence[str], keep=_identity) -> DataFrame:
    """Each side's values collapsed to runs of ``c`` equal values with their last rank.

    Values are sorted descending; ``end_rank`` is the run's last 1-based position.  Equal values
    are interchangeable, so runs need no tie order.
    """
    if is_ranked(values):
        return values
    group = [*unit, "side"]
    runs = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(in_blocks(runs, *group, F.desc("value")), group, "value", ["c"], descending=True)
    return keep(ranked.withColumnRenamed("cum_c", "end_rank"), "ranked_runs")


def rank_segments(
    values: DataFrame, unit: Sequence[str], block: int = RANK_BLOCK, bounded_units: bool = True, keep=_identity
) -> DataFrame:
    """Rank-aligned segments: both sides' values constant over [rank, rank + width).

    Returns unit, rank, width, real and synthetic (0 past a side's end) and the side
    totals ``rt``/``st``.  Each side contributes an event where a run starts and one
    past its last rank; a forward fill over events gives the current value of each
    side at every event.  The fill runs in blocks of ``block`` ranks, each of which has at
    most two events a rank.
    """
    unit = list(unit)
    # Negative values come last, so as zeros they keep their ranks.
    runs = rank_runs(values, unit, keep).withColumn("value", F.greatest("value", F.lit(0.0)))
    tot = runs.groupBy(*unit).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "real", F.col("c"))), F.lit(0)).alias("nr"),
        F.coalesce(F.sum(F.when(F.col("side") == "synthetic", F.col("c"))), F.lit(0)).alias("ns"),
        F.coalesce(F.sum(F.when(F.col("side") == "real", F.col("value") * F.col("c"))), F.lit(0.0)).alias("rt"),
        F.coalesce(F.sum(F.when(F.col("side") == "synthetic", F.col("value") * F.col("c"))), F.lit(0.0)).alias("st"),
    )
    starts = runs.select(*unit, "side", (F.col("end_rank") - F.col("c") + 1).alias("rank"), "value")
    ends = tot.select(
        *unit,
        F.explode(
            F.array(
                F.struct(F.lit("real").alias("side"), (F.col("nr") + 1).alias("rank")),
                F.struct(F.lit("synthetic").alias("side"), (F.col("ns") + 1).alias("rank")),
            )
        ).alias("_e"),
    ).select(*unit, "_e.side", "_e.rank", F.lit(0.0).alias("value"))
    ev = starts.unionByName(ends).withColumn("_blk", F.floor((F.col("rank") - 1) / F.lit(block)))

    def last_of(side):
        return F.max(F.when(F.col("side") == side, F.struct("rank", "value"))).getField("value")

    blocks = ev.groupBy(*unit, "_blk").agg(
        F.min("rank").alias("_first"), last_of("real").alias("_lr"), last_of("synthetic").alias("_ls")
    )
    following = Window.partitionBy(*unit).orderBy("_blk")
    prior = following.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *unit,
        "_blk",
        F.last("_lr", ignorenulls=True).over(prior).alias("_cr"),
        F.last("_ls", ignorenulls=True).over(prior).alias("_cs"),
        F.lead("_first").over(following).alias("_nf"),
    )
    inblk = Window.partitionBy(*unit, "_blk").orderBy("rank")
    upto = inblk.rowsBetween(Window.unboundedPreceding, 0)
    seg = ev.join(blocks, on=[*unit, "_blk"]).select(
        *unit,
        "rank",
        F.coalesce(F.last(_side_value("real"), ignorenulls=True).over(upto), F.col("_cr")).alias("real"),
        F.coalesce(F.last(_side_value("synthetic"), ignorenulls=True).over(upto), F.col("_cs")).alias("synthetic"),
        F.coalesce(F.coalesce(F.lead("rank").over(inblk), F.col("_nf")) - F.col("rank"), F.lit(0)).alias("width"),
    )
    return seg.join(_maybe_broadcast(tot.select(*unit, "rt", "st"), bounded_units), on=unit)


def js_ranked_kernel(
    values: DataFrame, unit: Sequence[str], block: int = RANK_BLOCK, bounded_units: bool = True, keep=_identity
) -> DataFrame:
    """JR: Jensen-Shannon distance after sorting each side descending and padding with 0.

    The values themselves are the masses.  No global sort: equal values collapse into
    runs, ranks come from blocked running totals, and each constant segment adds
    ``width * term``.  ``keep(df, name)`` may materialize the reused run tables.
    """
    unit = list(unit)
    seg = rank_segments(values, unit, block, bounded_units, keep)
    p = F.when(F.col("rt") > 0, F.col("real") / F.col("rt")).otherwise(F.lit(0.0))
    q = F.when(F.col("st") > 0, F.col("synthetic") / F.col("st")).otherwise(F.lit(0.0))
    agg = seg.groupBy(*unit).agg(
        F.sum(F.col("width") * js_term(p, q)).alias("_d"), F.max("rt").alias("rt"), F.max("st").alias("st")
    )
    return agg.select(*unit, js_distance("_d", "rt", "st").alias("raw"))


def position_cdfs(weighted: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Cumulative weights of both sides over ascending positions ``x``.

    Input rows: unit, side, x, w.  Output: unit, x, cum_r, cum_s, next_x, with the side
    totals ``rt``/``st`` and the extent ``xmin``/``xmax`` of the positions.
    """
    unit = list(unit)
    pos = weighted.groupBy(*unit, "x").agg(
        F.coalesce(F.sum(_side_value("real", "w")), F.lit(0.0)).alias("r"),
        F.coalesce(F.sum(_side_value("synthetic", "w")), F.lit(0.0)).alias("s"),
    )
    pos = in_blocks(pos, *unit, "x")
    cum = running_totals(pos, unit, "x", ["r", "s"], next_col="next_x")
    tot = pos.groupBy(*unit).agg(
        F.sum("r").alias("rt"), F.sum("s").alias("st"), F.min("x").alias("xmin"), F.max("x").alias("xmax")
    )
    return cum.join(F.broadcast(tot) if not unit or unit == ["metric"] else tot, on=unit)


def wasserstein_scaled_kernel(weighted: DataFrame, unit: Sequence[str]) -> DataFrame:
    """W1 with positions min-max scaled over both sides together.

    Each side's weights are normalised to 1; the score is the integral of
    |F_real - F_synthetic| over [0, 1].  One shared position gives 0, and a side
    without weight gives no score.
    """
    unit = list(unit)
    c = position_cdfs(weighted, unit)
    fr = F.col("cum_r") / F.col("rt")
    fs = F.col("cum_s") / F.col("st")
    valid = (F.col("rt") > 0) & (F.col("st") > 0)
    area = F.when(valid, F.abs(fr - fs) * F.coalesce(F.col("next_x") - F.col("x"), F.lit(0.0)))
    agg = c.groupBy(*unit).agg(
        F.sum(area).alias("_a"),
        F.max("rt").alias("rt"),
        F.max("st").alias("st"),
        F.max("xmin").alias("xmin"),
        F.max("xmax").alias("xmax"),
    )
    raw = (
        F.when((F.col("rt") <= 0) | (F.col("st") <= 0), F.lit(None).cast("double"))
        .when(F.col("xmax") == F.col("xmin"), F.lit(0.0))
        .otherwise(F.col("_a") / (F.col("xmax") - F.col("xmin")))
    )
    return agg.select(*unit, raw.alias("raw"))


def wasserstein_samples_kernel(samples: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Unweighted, unscaled earth mover's distance between two samples ``x``.

    The integral over all x of |F_real(x) - F_synthetic(x)| in the units of x.  1 when
    the synthetic side has no sample; null when only the real side has none.
    """
    unit = list(unit)
    weighted = samples.groupBy(*unit, "side", "x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    c = position_cdfs(weighted, unit)
    fr = F.when(F.col("rt") > 0, F.col("cum_r") / F.col("rt"))
    fs = F.when(F.col("st") > 0, F.col("cum_s") / F.col("st"))
    area = F.abs(fr - fs) * F.coalesce(F.col("next_x") - F.col("x"), F.lit(0.0))
    agg = c.groupBy(*unit).agg(F.sum(area).alias("_a"), F.max("rt").alias("rt"), F.max("st").alias("st"))
    raw = (
        F.when(F.col("st") <= 0, F.lit(1.0))
        .when(F.col("rt") <= 0, F.lit(None).cast("double"))
        .otherwise(F.col("_a"))
    )
    return agg.select(*unit, raw.alias("raw"))
