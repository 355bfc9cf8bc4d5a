"""Entity profiles of a trace pair: one grouped aggregate per entity and side.

Every entity key and every fan-out target is part of the flow 5-tuple, so the flow table
(one row per side and flow) is built once and every stateless profile rolls up from it:
the packet table is aggregated a single time, and the roll-ups read far fewer rows.
Timing profiles come from the packets; only the deviation of gaps needs them in order.

Null key values form their own group everywhere.  A column's distinct count skips
nulls, while a tuple's distinct count counts tuples that contain nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracefidelity.operators.gaps import DEFAULT_HOT_ROWS, ENTITY_KEYS, gap_deviation, gap_statistics, previous_gap, squares_around, task_count
from tracefidelity.sources.packets import SIDES

FLOW = ENTITY_KEYS["fivetuple"]

# Entity -> (key columns, fan-out columns counted as n_<c>, fan-out tuples counted as n_<name>).
PROFILE_SPECS = {
    "srcport": (("srcport",), ("srcip", "dstip", "dstport"), (("dstipport", ("dstip", "dstport")),)),
    "dstport": (("dstport",), ("dstip", "srcip", "srcport"), (("srcipport", ("srcip", "srcport")),)),
    "srcip": (("srcip",), ("srcport", "dstip", "dstport"), (("dstipport", ("dstip", "dstport")),)),
    "dstip": (("dstip",), ("dstport", "srcip", "srcport"), (("srcipport", ("srcip", "srcport")),)),
    "ippair": (("srcip", "dstip"), ("srcport", "dstport"), ()),
}

PORTS = {"srcport", "dstport"}

# Mean gap is reported only for entities with more than this many packets.
MEAN_GAP_MIN_PACKETS = {"srcip": 10, "dstip": 1, "ippair": 1, "fivetuple": 1}

# One second of trace time, in microseconds.
MICROS_PER_SECOND = 1_000_000


def _flow_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("packets"),
        F.sum("pkt_len").alias("bytes"),
        F.count("pkt_len").alias("n_len"),
        F.count("time").alias("n_time"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ]


def flow_table(pair: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Directional flows: packets, bytes, how many have a length or time, first and last time."""
    return pair.groupBy(*scope, "side", *FLOW).agg(*_flow_totals())


def flow_records(flows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return flows.select(*scope, "side", *FLOW, "packets", "bytes", "first_time", "last_time")


def _count_tuple(cols: Sequence[str]) -> Column:
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def _count_ports(port: str) -> Column:
    return F.size(F.collect_set(port)).cast("bigint")


def entity_profile(flows: DataFrame, entity: str, scope: Sequence[str] = ()) -> DataFrame:
    """Packets, bytes and fan-out per entity, rolled up from the flow table."""
    if entity == "fivetuple":
        return flows.select(*scope, "side", *FLOW, "packets", "bytes")
    keys, singles, tuples = PROFILE_SPECS[entity]
    aggs = [F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes")]
    # Where only ports are counted, sets of them (at most 65,536) save a copy of each row per count.
    count = _count_ports if PORTS.issuperset(singles) and not tuples else F.count_distinct
    aggs += [count(c).alias(f"n_{c}") for c in singles]
    aggs += [_count_tuple(cols).alias(f"n_{name}") for name, cols in tuples]
    # Each flow row is one distinct 5-tuple, so distinct flows are flow rows.
    aggs.append(F.count(F.lit(1)).alias("n_flows"))
    return flows.groupBy(*scope, "side", *keys).agg(*aggs)


def direct_profile(pair: DataFrame, entity: str, scope: Sequence[str] = ()) -> DataFrame:
    """The same profile as ``entity_profile``, aggregated straight from the packets.

    Cheaper when a single profile is wanted (no flow table in between); unused
    measures are pruned by the optimizer.
    """
    if entity == "fivetuple":
        return pair.groupBy(*scope, "side", *FLOW).agg(
            F.count(F.lit(1)).alias("packets"), F.sum("pkt_len").alias("bytes")
        )
    keys, singles, tuples = PROFILE_SPECS[entity]
    aggs = [F.count(F.lit(1)).alias("packets"), F.sum("pkt_len").alias("bytes")]
    aggs += [F.count_distinct(c).alias(f"n_{c}") for c in singles]
    aggs += [_count_tuple(cols).alias(f"n_{name}") for name, cols in tuples]
    aggs.append(_count_tuple(FLOW).alias("n_flows"))
    return pair.groupBy(*scope, "side", *keys).agg(*aggs)


def direct_global_profile(pair: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``global_profile`` aggregated straight from the packets."""
    agg = pair.groupBy(*scope, "side").agg(
        F.count(F.lit(1)).alias("packets"),
        *[F.count_distinct(c).alias(f"n_{c}") for c in FLOW],
        F.sum("pkt_len").alias("bytes"),
        F.count("pkt_len").alias("n_len"),
    )
    out = sides_frame(pair, scope).join(agg, on=[*scope, "side"], how="left")
    return out.select(
        *scope,
        "side",
        F.coalesce(F.col("packets"), F.lit(0)).cast("bigint").alias("packets"),
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in FLOW],
        "bytes",
        F.when(F.col("n_len") > 0, F.col("bytes") / F.col("n_len")).alias("avg_len"),
    )


def sides_frame(flows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Every (scope, side) combination, so an empty side still gets a row."""
    both = F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side")
    if scope:
        return flows.select(*scope).distinct().select(*scope, both)
    return flows.sparkSession.range(1).select(both)


def global_profile(flows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Whole-trace profile per side: packets, five distinct counts, bytes, mean length."""
    agg = flows.groupBy(*scope, "side").agg(
        F.sum("packets").alias("packets"),
        *[F.count_distinct(c).alias(f"n_{c}") for c in FLOW],
        F.sum("bytes").alias("bytes"),
        F.sum("n_len").alias("n_len"),
    )
    out = sides_frame(flows, scope).join(agg, on=[*scope, "side"], how="left")
    return out.select(
        *scope,
        "side",
        F.coalesce(F.col("packets"), F.lit(0)).cast("bigint").alias("packets"),
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in FLOW],
        "bytes",
        F.when(F.col("n_len") > 0, F.col("bytes") / F.col("n_len")).alias("avg_len"),
    )


def proto_counts(flows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return flows.groupBy(*scope, "side", "proto").agg(F.sum("packets").alias("packets"))


def length_histogram(pair: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Packets per whole-byte length bucket; a null length is a bucket of its own."""
    return pair.groupBy(*scope, "side", F.floor("pkt_len").alias("len_bucket")).agg(
        F.count(F.lit(1)).alias("packets")
    )


def time_histogram(pair: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Packets per second of trace time; packets without a time are left out."""
    return (
        pair.where(F.col("time").isNotNull())
        .groupBy(*scope, "side", F.floor(F.col("time") / MICROS_PER_SECOND).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("packets"))
    )


# The entities whose packets lie together once they are dealt by source address.
SOURCE_ENTITIES = ("srcip", "ippair", "fivetuple")


def timed_flow_table(pair: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The flow table with ``gaps_<entity>`` for sources, address pairs and flows.

    That is the number, mean and variance of the gaps that the flow's packets have within the
    entity, from which any entity made of whole flows gets its own.  The packets are dealt once,
    by source address, for all three.
    """
    rows = pair.repartition(task_count(pair), *scope, "side", "srcip")
    for entity in SOURCE_ENTITIES:
        rows = rows.withColumn(f"_gap_{entity}", previous_gap([*scope, "side", *ENTITY_KEYS[entity]]))

    def state(gap: str) -> Column:
        return F.struct(F.count(gap).alias("n"), F.avg(gap).alias("mean"), F.var_pop(gap).alias("variance"))

    return rows.groupBy(*scope, "side", *FLOW).agg(
        *_flow_totals(), *[state(f"_gap_{entity}").alias(f"gaps_{entity}") for entity in SOURCE_ENTITIES]
    )


def timing_profile(
    pair: DataFrame,
    entity: str,
    scope: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    deviation: bool = True,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Mean gap, duration, byte rate, gap deviation and gap variation per entity.

    Without ``deviation`` the packets aren't put in order, and the deviation and variation of
    gaps are left out.  ``totals`` is passed on to ``gap_statistics``.
    """
    keys = ENTITY_KEYS[entity]
    if deviation:
        return _timing_measures(gap_statistics(pair, keys, scope, hot_rows, totals), entity, scope)
    found = pair.groupBy(*scope, "side", *keys).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count("time").alias("times"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
        F.sum("pkt_len").alias("bytes"),
    )
    return _timing_measures(found, entity, scope)


def timing_from_flows(flows: DataFrame, entity: str, scope: Sequence[str] = ()) -> DataFrame:
    """``timing_profile`` rolled up from the flow table; with gap deviations if it is a timed one."""
    group, gaps = [*scope, "side", *ENTITY_KEYS[entity]], f"gaps_{entity}"
    if timed := gaps in flows.columns:
        whole = Window.partitionBy(*group)
        duration = F.max("last_time").over(whole) - F.min("first_time").over(whole)
        mean = F.try_divide(duration, F.sum("n_time").over(whole) - 1) if entity != "fivetuple" else F.col(f"{gaps}.mean")
        flows = flows.withColumn("_mean", mean)
        flows = flows.withColumn("_squares", squares_around(*[F.col(f"{gaps}.{x}") for x in ("n", "mean", "variance")], F.col("_mean")))
    found = flows.groupBy(*group).agg(
        F.sum("packets").alias("packets"),
        F.sum("n_time").alias("times"),
        F.min("first_time").alias("t0"),
        F.max("last_time").alias("t1"),
        F.sum("bytes").alias("bytes"),
        *([F.sum("_squares").alias("squares")] if timed else []),
    )
    return _timing_measures(found.withColumn("std_gap", gap_deviation()) if timed else found, entity, scope)


def _timing_measures(found: DataFrame, entity: str, scope: Sequence[str]) -> DataFrame:
    """What the timing checks compare, from the totals of each entity.

    Units stay microseconds and bytes per microsecond.  A zero duration counts as 1 in
    the byte rate.  Flows also get ``byte_rate_all``, the rate without the two-packet
    condition, so a one-packet flow's rate is its length.
    """
    duration = F.col("t1") - F.col("t0")
    # The gaps of an entity add up to its duration.
    mean = F.when(F.col("times") > 1, F.try_divide(duration, F.col("times") - 1))
    rate = F.col("bytes") / F.when(duration == 0, F.lit(1.0)).otherwise(duration)
    cols = [
        *scope,
        "side",
        *ENTITY_KEYS[entity],
        "packets",
        F.when(F.col("packets") > MEAN_GAP_MIN_PACKETS[entity], mean).alias("avg_gap"),
        duration.alias("duration"),
        F.when(F.col("packets") > 1, rate).alias("byte_rate"),
    ]
    if "std_gap" in found.columns:
        cols += ["std_gap", F.when(mean > 0, F.try_divide(F.col("std_gap"), mean)).alias("cv_gap")]
    if entity == "fivetuple":
        cols.append(rate.alias("byte_rate_all"))
    return found.select(*cols)
