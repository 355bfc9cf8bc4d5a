"""Report roll-ups of scored metrics, per job and phase.

The input is a table of metric entries (``job_id, phase, position, query_id, section,
metric, score``) holding only real scores: failed and NaN entries are left out, never
counted as 0.  ``position`` is the catalog or document order and breaks ties.  All
statistics are rounded to 4 decimals, half up, except the root mean square.

Every roll-up is a grouped aggregate or a window partitioned by (job, phase), whose
size is bounded by the catalog; ranking all jobs uses blocked running totals instead of
a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.functions.scalar import (
    metric_category,
    metric_type,
    quality_band,
    quality_label,
    round4,
    similarity_percent,
)
from tracefidelity.operators.prefix import in_blocks, running_totals

PERCENTILES = (5, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95)
TOP_K = 5


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on keys where null equals null (a single evaluation has a null job id)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def _stats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        round4(F.avg("score")).alias("mean"),
        round4(F.min("score")).alias("min"),
        round4(F.max("score")).alias("max"),
        F.count(F.lit(1)).alias("count"),
    )


def report_scores(scores: DataFrame) -> DataFrame:
    return scores.select("job_id", "phase", "position", "query_id", "section", "metric", "score")


def report_overall(scores: DataFrame) -> DataFrame:
    return scores.groupBy("job_id", "phase").agg(
        round4(F.avg("score")).alias("mean"),
        round4(F.median("score")).alias("median"),
        round4(F.min("score")).alias("min"),
        round4(F.max("score")).alias("max"),
        round4(F.stddev_pop("score")).alias("std"),
        F.count(F.lit(1)).alias("count"),
    )


def report_percentiles(scores: DataFrame) -> DataFrame:
    """Exact, linearly interpolated percentiles of each job's phase scores."""
    fractions = [p / 100.0 for p in PERCENTILES]
    per = scores.groupBy("job_id", "phase").agg(F.percentile("score", fractions).alias("_v"))
    pcts = F.array(*[F.lit(p) for p in PERCENTILES])
    return per.select(
        "job_id", "phase", F.explode(F.arrays_zip(pcts.alias("pct"), F.col("_v").alias("value"))).alias("_z")
    ).select("job_id", "phase", F.col("_z.pct").cast("int").alias("pct"), round4(F.col("_z.value")).alias("value"))


def report_by_category(scores: DataFrame) -> DataFrame:
    return _stats(scores.withColumn("category", metric_category("metric")), ["job_id", "phase", "category"])


def report_by_metric_type(scores: DataFrame) -> DataFrame:
    return _stats(scores.withColumn("metric_type", metric_type("metric")), ["job_id", "phase", "metric_type"])


def phase_summaries(scores: DataFrame, keys=("job_id",)) -> DataFrame:
    """All statistics of each phase, metric family and metric type, from one aggregate.

    One row per key, phase, ``part`` ('overall', 'by_category' or 'by_metric_type') and ``item``,
    with mean, median, min, max, std, count, percentiles (in the order of ``PERCENTILES``) and the
    best and worst metrics with their scores.  A group never holds more than the catalog.
    """
    whole = [*keys, "phase"]
    tagged = scores.withColumn("category", metric_category("metric")).withColumn("metric_type", metric_type("metric"))
    sets = tagged.groupingSets([whole, [*whole, "category"], [*whole, "metric_type"]], *whole, "category", "metric_type")
    found = sets.agg(
        *[round4(f("score")).alias(name) for name, f in
          {"mean": F.avg, "median": F.median, "min": F.min, "max": F.max, "std": F.stddev_pop}.items()],
        F.count(F.lit(1)).alias("count"),
        F.percentile("score", [p / 100.0 for p in PERCENTILES]).alias("_percentiles"),
        F.sort_array(F.collect_list(F.struct("score", "position", "metric"))).alias("_up"),
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("_down"), "position", "metric", "score"))).alias("_down"),
        F.grouping("category").alias("_c"),
        F.grouping("metric_type").alias("_t"),
    )
    first = lambda ranked: F.transform(F.slice(ranked, 1, TOP_K), lambda x: F.struct(x["metric"], x["score"]))
    return found.select(
        *whole,
        F.when(F.col("_c") == 0, "by_category").when(F.col("_t") == 0, "by_metric_type").otherwise("overall").alias("part"),
        F.when(F.col("_c") == 0, F.col("category")).when(F.col("_t") == 0, F.col("metric_type")).otherwise("all").alias("item"),
        "mean", "median", "min", "max", "std", "count",
        F.transform("_percentiles", round4).alias("percentiles"),
        first("_up").alias("best"),
        first("_down").alias("worst"),
    )


def phase_reports(summaries: DataFrame) -> dict[str, DataFrame]:
    """The single reports as views of ``phase_summaries``, each as its own function returns it."""
    overall = summaries.where("part = 'overall'")
    group = lambda part: summaries.where(F.col("part") == part).withColumnRenamed("item", part.removeprefix("by_"))
    ranked = lambda kind: overall.select("job_id", "phase", F.posexplode(kind).alias("_i", "_m")).select(
        "job_id", "phase", (F.col("_i") + 1).alias("rank"), "_m.metric", "_m.score"
    )
    pcts = F.posexplode("percentiles").alias("_i", "value")
    at = F.array(*[F.lit(p) for p in PERCENTILES])
    return {
        "overall": overall.select("job_id", "phase", "mean", "median", "min", "max", "std", "count"),
        "percentiles": overall.select("job_id", "phase", pcts).select("job_id", "phase", at[F.col("_i")].alias("pct"), "value"),
        "by_category": group("by_category").select("job_id", "phase", "category", "mean", "min", "max", "count"),
        "by_metric_type": group("by_metric_type").select("job_id", "phase", "metric_type", "mean", "min", "max", "count"),
        "best": ranked("best"),
        "worst": ranked("worst"),
    }


def nested_reports(summaries: DataFrame, keys=("job_id",)) -> DataFrame:
    """One row per key and phase with the whole phase report as one struct, ``report``."""
    stats = F.struct("mean", "min", "max", "count")
    of = lambda part, value: F.first(F.when(F.col("part") == part, value), ignorenulls=True)
    grouped = lambda part: F.map_from_entries(
        F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct("item", stats.alias("stats")))))
    ).alias(part)
    names = F.array(*[F.lit(str(p)) for p in PERCENTILES])
    wide = summaries.groupBy(*keys, "phase").agg(
        of("overall", F.struct("mean", "median", "min", "max", "std", "count")).alias("summary"),
        of("overall", F.map_from_arrays(names, "percentiles")).alias("percentiles"),
        grouped("by_category"),
        grouped("by_metric_type"),
        of("overall", F.col("best")).alias("best"),
        of("overall", F.col("worst")).alias("worst"),
    )
    parts = [c for c in wide.columns if c not in (*keys, "phase")]
    return wide.select(*keys, "phase", F.struct(*parts).alias("report"))


def overall_rms(summary_means) -> F.Column:
    """Root mean square of the phase means in an array, nulls left out; null if none is left."""
    means = F.filter(summary_means, lambda x: x.isNotNull())
    squares = F.aggregate(means, F.lit(0.0), lambda total, x: total + x * x)
    return F.sqrt(F.try_divide(squares, F.size(means)))


def report_by_section(scores: DataFrame) -> DataFrame:
    """Statistics per section and per full metric name, in one grouping-sets aggregate."""
    g = scores.groupingSets([["job_id", "phase", "section"], ["job_id", "phase", "metric"]], "job_id", "phase", "section", "metric")
    agg = g.agg(
        round4(F.avg("score")).alias("mean"),
        round4(F.min("score")).alias("min"),
        round4(F.max("score")).alias("max"),
        F.count(F.lit(1)).alias("count"),
        F.grouping("metric").alias("_gm"),
    )
    return agg.select(
        "job_id",
        "phase",
        F.when(F.col("_gm") == 1, F.lit("section")).otherwise(F.lit("metric")).alias("grouping"),
        F.when(F.col("_gm") == 1, F.col("section")).otherwise(F.col("metric")).alias("name"),
        "mean",
        "min",
        "max",
        "count",
    )


def _ranked(scores: DataFrame, descending: bool) -> DataFrame:
    order = F.col("score").desc() if descending else F.col("score").asc()
    w = Window.partitionBy("job_id", "phase").orderBy(order, F.col("position").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_K)
        .select("job_id", "phase", F.col("rank").cast("int").alias("rank"), "metric", "score")
    )


def report_best(scores: DataFrame) -> DataFrame:
    return _ranked(scores, descending=False)


def report_worst(scores: DataFrame) -> DataFrame:
    return _ranked(scores, descending=True)


def phase_means(scores: DataFrame) -> DataFrame:
    return scores.groupBy("job_id", "phase").agg(round4(F.avg("score")).alias("mean"))


def report_overall_rms(scores: DataFrame, jobs: DataFrame) -> DataFrame:
    """Root mean square of each job's rounded phase means; null when no phase has scores.

    ``jobs`` lists every job with an evaluation, so a job without scores still gets a row.
    """
    rms = phase_means(scores).groupBy("job_id").agg(F.sqrt(F.avg(F.col("mean") * F.col("mean"))).alias("rms"))
    return join_null_safe(jobs.select("job_id").distinct(), rms, ["job_id"], "left")


def rank_jobs(rms: DataFrame) -> DataFrame:
    """Rank jobs by rms ascending, ties by job_id, without a single-partition window."""
    scored = rms.where(F.col("rms").isNotNull()).withColumn("_one", F.lit(1))
    scored = scored.withColumn("_order", F.struct("rms", "job_id"))
    ranked = running_totals(in_blocks(scored, "rms", "job_id"), [], "_order", ["_one"], prefix="_cum")
    return ranked.withColumn("rank", F.col("_cum_one").cast("int")).drop("_one", "_order", "_cum_one")


def report_failures(entries: DataFrame, metrics: DataFrame) -> DataFrame:
    """Failed query entries (no metric, no position) and failed or unscored metric entries."""
    failed_queries = entries.where(F.col("query_status") == "error").select(
        "job_id",
        "phase",
        "query_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("metric"),
        F.col("query_error").alias("error"),
    )
    failed_metrics = metrics.where((F.col("status") == "error") | F.col("score").isNull()).select(
        "job_id", "phase", "query_id", "position", "metric", "error"
    )
    return failed_queries.unionByName(failed_metrics)


def report_quality_band(scores: DataFrame) -> DataFrame:
    return scores.select(
        "job_id", "position", "metric", "score", quality_band("score").alias("band"), quality_label("score").alias("label")
    )


def report_similarity_percent(metrics: DataFrame) -> DataFrame:
    return metrics.select("job_id", "position", "metric", similarity_percent("score").alias("percent"))
