"""Approximate profiles and scores for traces too large for exact counting or sorting.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which merge
map-side and never hold the distinct values.  A count whose estimate is small is then
counted exactly on just the groups that need it, where the distinct set is small by
construction; so small counts are exact and large ones carry the sketch's error.

The rank-aligned Jensen-Shannon score is approximated by snapping values to a
logarithmic grid before ranking: equal snapped values collapse into runs, so the rank
alignment touches a few thousand runs per side instead of every flow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracefidelity.operators import distances as D

# Relative standard deviation of the sketches: a 5% bound is five deviations away.
SKETCH_RSD = 0.01
# Estimates below this are replaced by exact counts.
EXACT_BELOW = 2000
# Grid steps per power of two for snapping values, and the value below which
# (whole-number counts, mostly) values are kept as they are.
GRID_STEPS = 128
GRID_FLOOR = 256.0


def _exact_small(df: DataFrame, keys: Sequence[str], targets: dict[str, Column], est: DataFrame) -> dict[str, DataFrame]:
    """Per target, exact distinct counts on only the groups where its estimate is small.

    The distinct set of such a group is small by construction, so the exact count's
    state stays bounded; other targets of the same group keep their estimates.
    """
    out = {}
    for name, expr in targets.items():
        small = est.where(F.col(f"est_{name}") < EXACT_BELOW).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
        rows = df.join(small, [df[k].eqNullSafe(small[f"_s_{k}"]) for k in keys], "left_semi")
        out[name] = rows.groupBy(*keys).agg(F.count_distinct(expr).alias(f"exact_{name}"))
    return out


def _identity(df: DataFrame, name: str) -> DataFrame:
    return df


def approx_distinct(
    df: DataFrame, keys: Sequence[str], targets: dict[str, Column], exact: dict[str, Column], keep=_identity
) -> DataFrame:
    """Per group: exact aggregates from ``exact`` and a distinct count per target.

    A group with fewer rows than ``EXACT_BELOW`` cannot have more distinct values than
    rows, so it is counted exactly with bounded state.  Only larger groups carry
    sketches, and their estimates below the threshold are made exact as well.
    ``keep(df, name)`` may materialize the group sizes and the estimates, each read twice.
    """
    keys = list(keys)
    sizes = keep(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), "group_sizes")
    big = sizes.where(F.col("_rows") >= EXACT_BELOW).select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], F.lit(True).alias("_big")
    )
    tagged = df.join(big, [df[k].eqNullSafe(big[f"_b_{k}"]) for k in keys], "left")
    tagged = tagged.withColumn("_big", F.coalesce(F.col("_big"), F.lit(False))).drop(*[f"_b_{k}" for k in keys])
    small_rows = tagged.where(~F.col("_big")).drop("_big")
    big_rows = tagged.where(F.col("_big")).drop("_big")
    small = small_rows.groupBy(*keys).agg(
        *[e.alias(n) for n, e in exact.items()],
        *[F.count_distinct(expr).cast("bigint").alias(f"n_{name}") for name, expr in targets.items()],
    )
    est = big_rows.groupBy(*keys).agg(
        *[e.alias(n) for n, e in exact.items()],
        *[F.approx_count_distinct(expr, SKETCH_RSD).alias(f"est_{name}") for name, expr in targets.items()],
    )
    est = keep(est, "estimates")
    joined = est
    for name, fix in _exact_small(big_rows, keys, targets, est).items():
        r = fix.select(*[F.col(k).alias(f"_f_{k}") for k in keys], f"exact_{name}")
        joined = joined.join(r, [joined[k].eqNullSafe(r[f"_f_{k}"]) for k in keys], "left").drop(
            *[f"_f_{k}" for k in keys]
        )
    large = joined.select(
        *keys,
        *exact.keys(),
        *[
            F.when(F.col(f"est_{n}") < EXACT_BELOW, F.coalesce(F.col(f"exact_{n}"), F.col(f"est_{n}")))
            .otherwise(F.col(f"est_{n}"))
            .cast("bigint")
            .alias(f"n_{n}")
            for n in targets
        ],
    )
    return small.unionByName(large)


def snap_to_grid(value: Column) -> Column:
    """Values at or above ``GRID_FLOOR`` rounded to the nearest of GRID_STEPS steps
    per power of two (relative error below 0.3%); smaller values kept."""
    snapped = F.pow(F.lit(2.0), F.round(F.log2(value) * GRID_STEPS) / GRID_STEPS)
    return F.when(value >= GRID_FLOOR, snapped).otherwise(value)


def approx_js_ranked(values: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Rank-aligned Jensen-Shannon distance over grid-snapped values (raw, unrounded)."""
    snapped = values.select(*unit, "side", snap_to_grid(F.col("value")).alias("value"))
    return D.js_ranked_kernel(snapped, unit)
