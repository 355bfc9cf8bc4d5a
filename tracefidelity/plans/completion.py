"""Complete saved evaluation documents with the reports that older ones lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.functions.scalar import finite_or_null
from tracefidelity.plans import reports as RP
from tracefidelity.plans.catalog import PHASES
from tracefidelity.sources import saved_results as SR

UNKNOWN_ERROR = "unknown error"


def complete_documents(saved: DataFrame) -> DataFrame:
    """One whole document per different row of ``saved`` (job_id, saved_at, body).

    ``run`` numbers a job's documents from 1 by time, then text.  Everything a document held stays,
    with non-finite scores as null; each phase gains its report, failures included, and the
    document the overall root mean square.
    """
    order = Window.partitionBy("job_id").orderBy("saved_at", "body")
    numbered = saved.select("job_id", "saved_at", "body").distinct().withColumn("run", F.row_number().over(order))
    # A job's documents are told apart by making the run part of the id for the reports.
    docs = SR.parse_documents(numbered).withColumn("job_id", F.struct("job_id", "run"))
    metrics = SR.metric_entries(docs)
    scored = metrics.where((F.col("status") == "success") & F.col("score").isNotNull())
    failures = RP.report_failures(SR.query_entries(docs), metrics).groupBy("job_id", "phase").agg(
        F.sort_array(F.collect_list(F.struct("position", F.col("query_id").alias("id"), "metric", "error"))).alias("failures")
    )
    reports = RP.nested_reports(RP.phase_summaries(scored)).join(failures, ["job_id", "phase"], "full")
    failed = F.coalesce(F.size("failures"), F.lit(0)).alias("failed")
    reports = reports.select("job_id", "phase", F.struct("report.*", "failures", failed).alias("report"))
    per_phase = reports.groupBy("job_id").agg(
        *[F.first(F.when(F.col("phase") == p, F.col("report")), ignorenulls=True).alias(f"_{p}") for p in PHASES]
    )

    def phase(name: str):
        clean = lambda m: m.withField("score", finite_or_null(m["score"]))
        results = F.transform(f"doc.{name}.results", lambda r: r.withField("metrics", F.transform(r["metrics"], clean)))
        return F.when(F.col(f"doc.{name}").isNotNull(), F.struct(results.alias("results"), F.col(f"_{name}").alias("report")))

    return docs.join(per_phase, "job_id", "left").select(
        "job_id.job_id", "job_id.run", "saved_at", F.col("doc.mode").alias("mode"),
        *[phase(name).alias(name) for name in PHASES],
        RP.overall_rms(F.array(*[F.col(f"_{p}.summary.mean") for p in PHASES])).alias("overall_rms"),
        F.col("doc.timings").alias("timings"),
    )


def flatten_reports(documents: DataFrame) -> DataFrame:
    """Statistics of each document's phases, groups and failures: one row per part and item."""
    of_phase = [F.struct(F.lit(p).alias("phase"), F.col(f"{p}.report").alias("r")) for p in PHASES]
    reports = documents.select("job_id", "run", F.inline(F.array(*of_phase))).where("r is not null")
    keys = ["job_id", "run", "phase"]
    stats = lambda x: F.struct(x["mean"], x["min"], x["max"], x["count"])
    grouped = lambda part: F.transform(
        F.map_entries(F.col(f"r.{part}")), lambda e: F.struct(F.lit(part).alias("part"), e["key"].alias("item"), stats(e["value"]).alias("s"))
    )
    overall = F.struct(F.lit("overall").alias("part"), F.lit("all").alias("item"), stats(F.col("r.summary")).alias("s"))
    whole = F.when(F.col("r.summary").isNotNull(), F.array(overall))
    parts = F.flatten(F.filter(F.array(whole, grouped("by_category"), grouped("by_metric_type")), lambda x: x.isNotNull()))
    found = reports.select(*keys, F.inline(parts)).select(*keys, "part", "item", "s.*")
    errors = reports.select(*keys, F.explode("r.failures").alias("f"))
    failed = errors.groupBy(*keys, F.coalesce("f.error", F.lit(UNKNOWN_ERROR)).alias("item")).agg(F.count(F.lit(1)).alias("count"))
    return found.unionByName(failed.withColumn("part", F.lit("failed")), allowMissingColumns=True)
