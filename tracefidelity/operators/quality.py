"""Data-quality counts of a trace pair, computed before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracefidelity.sources.packets import TRACE_COLUMNS

PORT_RANGE = (0, 65535)


def validate_trace(pair: DataFrame) -> DataFrame:
    """One row per side and check: nulls per column, ports out of range, lengths at or
    below zero, and duplicate rows (rows beyond the first of each group of equal rows).

    The counts come from one grouped aggregate per side plus one over distinct rows;
    every (side, check, column) combination appears, with 0 when nothing is found.
    """
    lo, hi = PORT_RANGE
    counts = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null:{c}") for c in TRACE_COLUMNS]
    counts += [
        F.count(F.when((F.col(c) < lo) | (F.col(c) > hi), 1)).alias(f"port_out_of_range:{c}")
        for c in ("srcport", "dstport")
    ]
    counts.append(F.count(F.when(F.col("pkt_len") <= 0, 1)).alias("length_not_positive:pkt_len"))
    counts.append(F.count(F.lit(1)).alias("_rows"))
    per_side = pair.groupBy("side").agg(*counts)
    distinct_rows = pair.select("side", *TRACE_COLUMNS).distinct().groupBy("side").agg(F.count(F.lit(1)).alias("_distinct"))
    sides = pair.sparkSession.range(1).select(F.explode(F.array(F.lit("real"), F.lit("synthetic"))).alias("side"))
    wide = sides.join(per_side, "side", "left").join(distinct_rows, "side", "left")
    names = [c for c in per_side.columns if ":" in c]
    stacked = wide.select(
        "side",
        F.explode(
            F.array(
                *[F.struct(F.lit(n.split(":")[0]).alias("check"), F.lit(n.split(":")[1]).alias("column"),
                           F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias("rows")) for n in names],
                F.struct(F.lit("duplicate_row").alias("check"), F.lit("*").alias("column"),
                         F.coalesce(F.col("_rows") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("rows")),
            )
        ).alias("x"),
    )
    return stacked.select("side", "x.check", "x.column", "x.rows")
