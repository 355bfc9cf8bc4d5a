"""Running totals over an ordered column without a single-partition window.

A window ordered over a whole group sorts the group in one task.  Here Spark's range
partitioning samples the order and cuts it into blocks with about the same number of rows,
however the values are spread.  Each block is totalled, the block offsets come from a
window over the (small) table of block totals, and the running sum inside a block comes
from a window partitioned by block.  The result equals the plain running sum, but no task
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.session import TableStore


def in_blocks(df: DataFrame, *order: str | Column, blocks: int | None = None) -> DataFrame:
    """``df`` with ``_blk``, the number of each row's block in the given order.

    There are up to ``blocks`` of them, or else up to ``spark.sql.shuffle.partitions``, of which
    adaptive execution merges small ones.  The table is written, so that all later reads see the same blocks.
    """
    cut = df.repartitionByRange(*([blocks] if blocks else []), *order).withColumn("_blk", F.spark_partition_id())
    return TableStore(df.sparkSession, name="blocks").save(cut, "ordered")


def running_totals(
    blocks: DataFrame,
    part: Sequence[str],
    order: str,
    weights: Sequence[str],
    descending: bool = False,
    next_col: str | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``cum_<w>`` of each weight column along ``order``.

    ``blocks`` comes from ``in_blocks`` with the order ``part``, then ``order`` in the same
    direction; ``order`` must be unique within ``part``.  With ``next_col`` set, that column
    receives the next value of ``order`` in the same direction (null for the last row).
    """
    part = list(part)
    row_order = F.col(order).desc() if descending else F.col(order).asc()
    first_in_block = F.max(order) if descending else F.min(order)
    totals = blocks.groupBy(*part, "_blk").agg(
        first_in_block.alias("_first"), *[F.sum(w).alias(f"_t_{w}") for w in weights]
    )
    along = Window.partitionBy(*part).orderBy("_blk")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        "_blk",
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
        F.lead("_first").over(along).alias("_next_first"),
    )
    inside = Window.partitionBy(*part, "_blk").orderBy(row_order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    following = [F.coalesce(F.lead(order).over(inside), F.col("_next_first")).alias(next_col)] if next_col else []
    return blocks.join(offsets, on=[*part, "_blk"]).select(
        *[c for c in blocks.columns if c != "_blk"],
        *[(F.col(f"_o_{w}") + F.sum(w).over(upto)).alias(f"{prefix}{w}") for w in weights],
        *following,
    )
