"""Spark session and shared working folder for the jobs of this library."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (coalescing small shuffles,
# splitting skewed join partitions, switching to broadcast at run time on measured
# sizes) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# What one task takes of files or of a shuffle while a table is written.  Grouped or sorted rows need
# up to some twenty times the memory of their compressed bytes, whatever the size of the whole.
TASK_BYTES = 16 << 20
TASK_SIZES = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def build_session(master: str | None = None, app_name: str = "tracefidelity", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is set as the
    checkpoint folder; on a cluster an unset folder is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    local = tempfile.mkdtemp(prefix="tracefidelity-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def size_in_bytes(size: str) -> int:
    """A size as Spark's settings have it, such as ``64m``, ``64MB`` or ``67108864b``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "_kmgtp".index(unit or "_")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this block a job's tasks take at most ``TASK_BYTES`` each, or less if the session says so."""
    before = {name: spark.conf.get(name) for name in TASK_SIZES}
    for name, size in before.items():
        spark.conf.set(name, f"{min(size_in_bytes(size), TASK_BYTES)}b")
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


class TableStore:
    """Writes intermediate tables as Parquet under one run folder and reads them back.

    A written table is computed once, however many later plans read it, and cuts the
    lineage so a lost executor never forces the upstream work to run again.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = "run"):
        self.spark = spark
        self.folder = folder or run_folder(spark, name)
        self._n = 0

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def save(self, df, name: str, partition_by=None):
        self._n += 1
        path = self.path(f"{self._n:03d}-{name}")
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with small_tasks(self.spark):
            writer.parquet(path)
        # Read with the written schema, so an empty table reads back as well.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
