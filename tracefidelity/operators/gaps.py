"""Inter-arrival gaps per entity, also where one entity holds a large share of all packets.

A gap is a packet's time minus the previous time of the same entity on the same side: a lag over
a window partitioned by the entity.  A busy entity (a gateway can send a third of a trace) would
put all its packets into one task, so entities with more than ``hot_rows`` packets are looked
for first.  Only if there are any, their packets go another way:

* ``inter_arrival_gaps`` cuts them into slices of about equal size along their order in time,
  also within a burst at one time, and gives each slice the last time before it.
* ``gap_statistics`` needs no row per packet.  It keeps a state for each slice of time (first and
  last time, count, and the mean and variance of the gaps inside) and merges an entity's states.

Packets with a null time get a null gap and are skipped when other packets look for
their previous time.  Equal times give a gap of 0, so tie order never changes the gaps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.operators.prefix import in_blocks
from tracefidelity.session import TableStore

# Entity name -> key columns.  Flows are directional 5-tuples that never time out.
ENTITY_KEYS = {
    "srcip": ("srcip",),
    "dstip": ("dstip",),
    "ippair": ("srcip", "dstip"),
    "fivetuple": ("srcip", "dstip", "srcport", "dstport", "proto"),
}

# Packets of one entity that one window task may hold before the entity is sliced.
DEFAULT_HOT_ROWS = 2_000_000

# Packets that one task puts in order, if no single entity has more.  Sorted packets take far more
# memory than their shuffle files, whose sizes adaptive execution would go by.
TASK_ROWS = 1 << 18

# Slices of time per ``hot_rows`` packets of a busy entity; its packets aren't spread evenly.
SLICES = 8


def task_count(rows: DataFrame) -> int:
    """How many tasks put ``rows`` in order."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def busy_entities(
    pair: DataFrame, group: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS, totals: DataFrame | None = None
) -> DataFrame | None:
    """Entities with more than ``hot_rows`` packets, with their first and last time, or None.

    ``totals`` has packets, first_time and last_time for each entity or part of one, such as the
    flow table; without it the packets are counted, unless the traces are too small for a busy one.
    """
    if totals is None:
        if pair.count() <= hot_rows:
            return None
        totals = pair.select(
            *group, F.lit(1).alias("packets"), F.col("time").alias("first_time"), F.col("time").alias("last_time")
        )
    totals = totals.groupBy(*group).agg(
        F.sum("packets").alias("packets"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    busy = totals.where(F.col("packets") > hot_rows)
    return None if busy.isEmpty() else TableStore(pair.sparkSession, name="gaps").save(busy, "busy")


def split_busy(rows: DataFrame, busy: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of all other entities, and those of busy ones with their slice of time."""
    b = busy.select(*[F.col(c).alias(f"_b_{c}") for c in group], "first_time", "last_time", F.col("packets").alias("_n"))
    same = reduce(lambda x, y: x & y, [rows[c].eqNullSafe(b[f"_b_{c}"]) for c in group])
    return rows.join(b, same, "left_anti"), rows.join(b, same).drop(*[f"_b_{c}" for c in group])


def previous_gap(group: Sequence[str]) -> Column:
    """Time since the previous packet of the same group.

    The hash comes first in the sort order, since comparing numbers settles most of the sort; rows
    dealt by the group's columns beforehand aren't dealt again.
    """
    w = Window.partitionBy(F.xxhash64(*group), *group).orderBy(F.col("time").asc_nulls_first())
    return F.col("time") - F.lag("time").over(w)


def inter_arrival_gaps(
    pair: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """One row per packet: scope, side, keys, time and ``gap``.

    ``scope`` columns (for example a job id) separate independent trace pairs.
    """
    group = [*scope, "side", *keys]
    rows = pair.select(*group, "time")
    busy = busy_entities(rows, group, hot_rows)
    if busy is None:
        return rows.repartition(task_count(rows), *group).withColumn("gap", previous_gap(group))
    quiet, hot = split_busy(rows, busy, group)
    found = quiet.repartition(task_count(rows), *group).withColumn("gap", previous_gap(group))
    return found.unionByName(_sliced_gaps(hot.select(*rows.columns), group))


def _sliced_gaps(busy: DataFrame, group: Sequence[str]) -> DataFrame:
    """Gaps within slices of about equal size.

    The first packet of a slice takes its previous time from a marker row that carries the last
    time of the slices before; markers are removed after the window.
    """
    tasks = task_count(busy)
    busy = in_blocks(busy.withColumn("_tie", F.monotonically_increasing_id()), *group, "time", "_tie", blocks=tasks).drop("_tie")
    per_slice = busy.groupBy(*group, "_blk").agg(F.max("time").alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    markers = per_slice.select(*group, F.max("_last").over(earlier).alias("time"), "_blk", F.lit(True).alias("_marker"))
    rows = busy.withColumn("_marker", F.lit(False)).unionByName(markers.where(F.col("time").isNotNull()))
    # A marker is no later than the packets of its slice and comes before those of its own time.
    w = Window.partitionBy(*group, "_blk").orderBy(F.col("time").asc_nulls_first(), F.col("_marker").desc())
    rows = rows.repartition(tasks, *group, "_blk").withColumn("gap", F.col("time") - F.lag("time").over(w))
    return rows.where(~F.col("_marker")).drop("_marker", "_blk")


def gap_statistics(
    pair: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Per entity: packets, times (packets with one), t0 and t1 (first and last time), bytes and
    std_gap, the population deviation of its gaps.  ``totals`` is passed to ``busy_entities``."""
    group = [*scope, "side", *keys]
    rows = pair.select(*group, "time", "pkt_len")
    busy = busy_entities(rows, group, hot_rows, totals)
    quiet, hot = (rows, None) if busy is None else split_busy(rows, busy, group)
    found = quiet.repartition(task_count(rows), *group).withColumn("gap", previous_gap(group)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count("time").alias("times"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
        F.sum("pkt_len").alias("bytes"),
        F.stddev_pop("gap").alias("std_gap"),
    )
    return found if hot is None else found.unionByName(merge_gap_states(gap_states(hot, group, hot_rows), group))


def gap_states(hot: DataFrame, group: Sequence[str], hot_rows: int) -> DataFrame:
    """One state per busy entity and slice of time: packets, times, t0, t1 and bytes, the number
    of different times (moments), and mean and variance of the steps between those.

    Packets at one time are added up before they meet, so a burst fills no task either.
    """
    width = (F.col("last_time") - F.col("first_time")) / F.ceil(SLICES * F.col("_n") / hot_rows)
    part = F.coalesce(F.floor(F.try_divide(F.col("time") - F.col("first_time"), width)), F.lit(0))
    moments = hot.groupBy(*group, part.alias("_slice"), "time").agg(
        F.count(F.lit(1)).alias("packets"), F.sum("pkt_len").alias("bytes")
    )
    steps = moments.repartition(task_count(hot), *group, "_slice").withColumn("step", previous_gap([*group, "_slice"]))
    return steps.groupBy(*group, "_slice").agg(
        F.sum("packets").alias("packets"),
        F.coalesce(F.sum(F.when(F.col("time").isNotNull(), F.col("packets"))), F.lit(0)).alias("times"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
        F.sum("bytes").alias("bytes"),
        F.count("time").alias("moments"),
        F.count("step").alias("steps"),
        F.avg("step").alias("mean"),
        F.var_pop("step").alias("variance"),
    )


def squares_around(n: Column, mean: Column, variance: Column, centre: Column) -> Column:
    """Squared distances from ``centre``, added up over n values with this mean and variance."""
    return n * (variance + F.pow(mean - centre, F.lit(2)))


def gap_deviation() -> Column:
    """Population deviation of an entity's gaps, from their squares around the mean gap."""
    return F.when(F.col("times") > 1, F.sqrt(F.try_divide(F.col("squares"), F.col("times") - 1)))


def merge_gap_states(states: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge each entity's states in the order of time, in the layout of ``gap_statistics``.

    All squares are taken around the entity's mean gap, so that equal gaps give no deviation.
    """
    in_time = Window.partitionBy(*group).orderBy(F.col("t0").asc_nulls_first())
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = F.sum("times").over(whole) - 1
    mean = F.try_divide(F.max("t1").over(whole) - F.min("t0").over(whole), gaps)
    linked = states.withColumn("all_mean", mean).withColumn("between", F.col("t0") - F.lag("t1").over(in_time))
    inside = squares_around(*[F.col(x) for x in ("steps", "mean", "variance", "all_mean")])
    between = F.pow(F.col("between") - F.col("all_mean"), F.lit(2))
    bursts = (F.col("times") - F.col("moments")) * F.col("all_mean") * F.col("all_mean")
    squares = sum((F.coalesce(x, F.lit(0.0)) for x in (inside, between)), F.coalesce(bursts, F.lit(0.0)))
    merged = linked.withColumn("squares", squares).groupBy(*group).agg(
        F.sum("packets").alias("packets"),
        F.sum("times").alias("times"),
        F.min("t0").alias("t0"),
        F.max("t1").alias("t1"),
        F.sum("bytes").alias("bytes"),
        F.sum("squares").alias("squares"),
    )
    return merged.withColumn("std_gap", gap_deviation()).drop("squares")


def entity_gaps(pair: DataFrame, entity: str, scope: Sequence[str] = (), hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The gap table of one entity: scope, side, entity keys, time and gap."""
    return inter_arrival_gaps(pair, ENTITY_KEYS[entity], scope, hot_rows)
