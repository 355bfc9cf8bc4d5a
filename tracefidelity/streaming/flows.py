"""Incremental flow table and whole-trace profile over packet streams.

Both traces are read as append-only file streams.  A stateful streaming aggregation
keeps one state row per key (flows never time out, and no packet is dropped as late,
so no watermark applies).  A micro-batch takes new files up to a number of bytes, so there are
few batches however many files a trace has; state lies on the executors' disks, not in their heaps.
Each micro-batch's updated rows are appended to an upsert
log partitioned by batch id; a batch that is re-run after a failure overwrites its own
partition, so the log is idempotent.  Reading the current table keeps, per key, the
row of the latest batch.  Progress lives in the stream's checkpoint folder, so a
restart resumes where it stopped without counting a packet twice.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tracefidelity.operators.profiles import FLOW
from tracefidelity.sources.packets import REAL_TABLE, SIDES, SYNTHETIC_TABLE, project_trace, table_path

# Bytes of each trace's files that one micro-batch takes.  A batch has fixed costs for each state partition.
BATCH_BYTES = 256 << 20

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def packet_streams(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Both packet tables as one stream of trace-pair rows, in file order."""
    parts = []
    for side, name in (("real", REAL_TABLE), ("synthetic", SYNTHETIC_TABLE)):
        path = table_path(data_dir, name)
        table = spark.read.parquet(path)
        reader = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", batch_bytes)
        # A file stream watches a folder: the table's own, or for a table of one file the one it
        # lies in, where the glob keeps other tables out.
        if any(file.endswith(f"/{os.path.basename(path)}") for file in table.inputFiles()):
            stream = reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
        else:
            stream = reader.parquet(path)
        parts.append(project_trace(stream).select(F.lit(side).alias("side"), "*"))
    return parts[0].unionByName(parts[1])


def run_upserts(updates: DataFrame, keys: Sequence[str], state_dir: str, name: str) -> str:
    """Run an update-mode streaming aggregation until the input is consumed.

    Returns the path of the upsert log.  Reuse ``state_dir`` to resume.
    """
    log_path = os.path.join(state_dir, f"{name}_log")
    checkpoint = os.path.join(state_dir, f"{name}_checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    # A query takes its settings from the session as it starts.
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        query = writer.start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
    return log_path


def latest_rows(spark: SparkSession, log_path: str, keys: Sequence[str], schema) -> DataFrame:
    """The current table: per key, the row written by the latest batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        log = spark.read.schema(full).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def stream_flow_records(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The flow table maintained from packet streams; equals the batch flow records."""
    packets = packet_streams(spark, data_dir)
    keys = ["side", *FLOW]
    updates = packets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("pkt_len").alias("bytes"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    log = run_upserts(updates, keys, state_dir, "flows")
    schema = updates.schema
    return latest_rows(spark, log, keys, schema)


_PROFILE_COLUMNS = ("srcip", "dstip", "srcport", "dstport", "proto")
_TOTAL = "_total"


def stream_global_profile(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Whole-trace profile maintained from packet streams; equals the batch profile.

    Distinct counts stay exact: the stream keeps one state row per (side, column,
    value), and the profile counts those rows.  Totals ride on a row per side.
    """
    packets = packet_streams(spark, data_dir)
    kinds = F.array(
        F.struct(F.lit(_TOTAL).alias("kind"), F.lit("").alias("value"), F.col("pkt_len").alias("len")),
        *[
            F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value"), F.lit(None).cast("double").alias("len"))
            for c in _PROFILE_COLUMNS
        ],
    )
    exploded = packets.select("side", F.explode(kinds).alias("x")).select("side", "x.kind", "x.value", "x.len")
    keys = ["side", "kind", "value"]
    updates = exploded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("len").alias("bytes"), F.count("len").alias("n_len")
    )
    log = run_upserts(updates, keys, state_dir, "profile")
    state = latest_rows(spark, log, keys, updates.schema)
    agg = state.groupBy("side").agg(
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("n"))).alias("packets"),
        *[F.count(F.when((F.col("kind") == c) & F.col("value").isNotNull(), 1)).alias(f"n_{c}") for c in _PROFILE_COLUMNS],
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("bytes"))).alias("bytes"),
        F.sum(F.when(F.col("kind") == _TOTAL, F.col("n_len"))).alias("n_len"),
    )
    sides = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"))
    out = sides.join(agg, "side", "left")
    return out.select(
        "side",
        F.coalesce(F.col("packets"), F.lit(0)).cast("bigint").alias("packets"),
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in _PROFILE_COLUMNS],
        "bytes",
        F.when(F.col("n_len") > 0, F.col("bytes") / F.col("n_len")).alias("avg_len"),
    )
