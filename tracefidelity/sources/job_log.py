"""The job status log: which evaluation jobs are ready to run, and recording progress.

Events arrive late and some twice, so file order means nothing: identical events
count once, and a job's latest event is the one with the greatest time, ties going
to the later status in the life cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Life-cycle order of statuses; done and failed are both final.
STATUS_ORDER = {"created": 0, "uploading": 1, "queued": 2, "running": 3, "done": 4, "failed": 4}
READY_STATUSES = ("queued", "running")


def _status_rank(c: str = "status"):
    expr = None
    for name, rank in STATUS_ORDER.items():
        expr = (F.when if expr is None else expr.when)(F.col(c) == name, F.lit(rank))
    return expr.otherwise(F.lit(-1))


def latest_status(events: DataFrame) -> DataFrame:
    """One row per job: its latest status and the time it entered it."""
    ev = events.select("job_id", "status", "at", "detail").distinct()
    latest = ev.groupBy("job_id").agg(F.max(F.struct("at", _status_rank().alias("rank"), "status")).alias("_l"))
    return latest.select("job_id", F.col("_l.status").alias("last_status"), F.col("_l.at").alias("since"))


def ready_jobs(events: DataFrame) -> DataFrame:
    """Jobs whose latest status is queued or running: never finished, to be (re)started.

    ``mode`` is the detail of the job's latest queued event at or before that time.
    """
    latest = latest_status(events).where(F.col("last_status").isin(*READY_STATUSES))
    queued = (
        events.where(F.col("status") == "queued")
        .join(latest.select("job_id", "since"), on="job_id")
        .where(F.col("at") <= F.col("since"))
        .groupBy("job_id")
        .agg(F.max(F.struct("at", "detail")).alias("_q"))
        .select("job_id", F.col("_q.detail").alias("mode"))
    )
    return latest.join(queued, on="job_id", how="left").select("job_id", "last_status", "since", "mode")


def status_events(jobs: DataFrame, status: str, detail=None) -> DataFrame:
    """New status events for the given jobs, stamped with the current time."""
    d = F.lit(None).cast("string") if detail is None else (F.col(detail) if isinstance(detail, str) else detail)
    return jobs.select("job_id", F.lit(status).alias("status"), F.current_timestamp().alias("at"), d.alias("detail"))
