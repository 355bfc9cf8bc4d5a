"""Batch evaluation of every job that is queued or was interrupted.

All ready jobs are scored in one plan keyed by ``job_id``, so a thousand small jobs
cost one set of stages rather than a thousand.  The job keeps its own state under a
folder: a status log (appended: running, then done or failed, each with the time of the
event that made the job ready) and the score table
partitioned by job, overwritten one job partition at a time.  Running again after a
stop skips jobs the log already shows finished and rewrites any partial partition, so
results are the same and no job is repeated.  A job queued again later is evaluated again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracefidelity.plans.evaluate import score_table
from tracefidelity.session import TableStore
from tracefidelity.sources import job_log as JL
from tracefidelity.sources import uploads as U

JOB_SCORES = "phase string, ordinal int, query_id string, metric string, score double, status string, job_id bigint"
STATUS_LOG = "job_id bigint, status string, at timestamp, detail string, since timestamp"
JOB_SCORE_COLUMNS = ("job_id", "phase", "ordinal", "query_id", "metric", "score", "status")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def evaluate_ready_jobs(
    spark: SparkSession,
    events: DataFrame,
    uploads: DataFrame,
    lines: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Evaluate ready jobs from their current uploads; return their scores.

    ``state_dir`` holds ``status_log`` and ``scores``; reuse it to resume.
    """
    log_path = os.path.join(state_dir, "status_log")
    scores_path = os.path.join(state_dir, "scores")
    store = TableStore(spark, os.path.join(state_dir, f"work-{uuid.uuid4().hex[:12]}"))
    ready = store.save(JL.ready_jobs(events).select("job_id", "since"), "ready")
    finished = _read_or_empty(spark, log_path, STATUS_LOG).where(F.col("status").isin("done", "failed"))
    handled = finished.groupBy("job_id").agg(F.max("since").alias("handled"))
    todo = ready.join(handled, "job_id", "left").where("handled is null or handled < since").select("job_id", "since")
    todo = store.save(todo, "todo")

    def log(jobs: DataFrame, status: str, detail: str | None = None) -> None:
        entries = JL.status_events(jobs, status, detail).join(todo, "job_id")
        entries.write.mode("append").parquet(log_path)

    if not todo.isEmpty():
        log(todo, "running")
        mine = uploads.join(todo, "job_id", "left_semi")
        ingest = U.ingest(lines.join(mine, "upload_id", "left_semi"), keep=store.save)
        paired = U.pair_jobs(mine, ingest)
        pair = store.save(paired.pairs, "pairs")
        jobs = store.save(paired.jobs, "paired_jobs")
        without_upload = todo.join(mine, "job_id", "left_anti").select("job_id", F.lit("no upload").alias("reason"))
        failed = store.save(paired.failed.unionByName(without_upload), "failed")
        scores = score_table(pair, scope=["job_id"], store=store, units=jobs).select(*JOB_SCORE_COLUMNS)
        (
            scores.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("job_id")
            .parquet(scores_path)
        )
        log(failed, "failed", "reason")
        log(jobs, "done")
    # A job that failed when it ran last may have scores of an earlier run.
    done = _read_or_empty(spark, log_path, STATUS_LOG).where("status = 'done'").join(ready, ["job_id", "since"], "left_semi")
    written = _read_or_empty(spark, scores_path, JOB_SCORES)
    return written.join(done, "job_id", "left_semi").select(*JOB_SCORE_COLUMNS)
