"""Column expressions shared by the profiles, the distance kernels and the reports.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and report statistics are rounded to 4 decimals with an explicit half-up rule,
# so that every engine that evaluates the same formula lands on the same value.
ROUND_SCALE = 10000.0
ROUND_NUDGE = 0.500001

# Quality bands for a score (lower is closer): upper bound, short label, long label.
QUALITY_BANDS = (
    (0.20, "Excellent", "Excellent Match"),
    (0.40, "Moderate", "Acceptable Deviation"),
)
QUALITY_BAND_ELSE = ("Poor", "Significant Divergence")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round4(c: str | Column) -> Column:
    """Round to 4 decimals, halves up: floor(x * 10000 + 0.500001) / 10000."""
    x = col_of(c)
    return F.floor(x * F.lit(ROUND_SCALE) + F.lit(ROUND_NUDGE)) / F.lit(ROUND_SCALE)


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become null; other values pass unchanged."""
    x = col_of(c)
    inf = F.lit(float("inf"))
    return F.when(~F.isnan(x) & (F.abs(x) != inf), x)


def relative_error(r: str | Column, s: str | Column) -> Column:
    """min(|r - s| / r, 1); with r = 0 it is 1 when s > 0 else 0; null when either is null."""
    r, s = col_of(r), col_of(s)
    return (
        F.when(r.isNull() | s.isNull(), F.lit(None).cast("double"))
        .when(r == 0, F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.least(F.abs(r - s) / r, F.lit(1.0)))
    )


def js_term(p: str | Column, q: str | Column) -> Column:
    """Contribution of one aligned position to the Jensen-Shannon divergence (base 2).

    With m = (p + q) / 2 the term is (p log2(p/m) + q log2(q/m)) / 2; a zero share adds
    nothing.  Callers sum the terms and take the square root of the (clamped) total.
    """
    p, q = col_of(p), col_of(q)
    m = (p + q) / 2.0
    tp = F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))
    tq = F.when(q > 0, q * F.log2(q / m)).otherwise(F.lit(0.0))
    return (tp + tq) / 2.0


def js_distance(divergence_sum: str | Column, real_total: str | Column, synth_total: str | Column) -> Column:
    """Final Jensen-Shannon distance from the summed terms and the two side totals.

    Both totals 0 gives 0, exactly one 0 gives 1, otherwise the square root of the
    divergence, clamped at 0 against rounding below zero.
    """
    d, rt, st = col_of(divergence_sum), col_of(real_total), col_of(synth_total)
    return (
        F.when((rt == 0) & (st == 0), F.lit(0.0))
        .when((rt == 0) | (st == 0), F.lit(1.0))
        .otherwise(F.sqrt(F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0))))
    )


def quality_band(score: str | Column) -> Column:
    s = col_of(score)
    expr = None
    for bound, short, _ in QUALITY_BANDS:
        expr = (F.when if expr is None else expr.when)(s <= bound, F.lit(short))
    return expr.otherwise(F.lit(QUALITY_BAND_ELSE[0]))


def quality_label(score: str | Column) -> Column:
    s = col_of(score)
    expr = None
    for bound, _, long in QUALITY_BANDS:
        expr = (F.when if expr is None else expr.when)(s <= bound, F.lit(long))
    return expr.otherwise(F.lit(QUALITY_BAND_ELSE[1]))


def similarity_percent(score: str | Column) -> Column:
    """max(0, (1 - score) * 100) as a whole number, halves up; 0 for a missing score."""
    s = finite_or_null(score)
    pct = F.greatest(F.lit(0.0), (F.lit(1.0) - s) * 100.0)
    return F.coalesce(F.floor(pct + 0.5).cast("int"), F.lit(0))


def metric_category(metric: str | Column) -> Column:
    """First two '_'-separated tokens of a packet_ or flow_ metric name, else 'other'."""
    m = col_of(metric)
    return F.when(
        m.startswith("packet_") | m.startswith("flow_"), F.substring_index(m, "_", 2)
    ).otherwise(F.lit("other"))


def metric_type(metric: str | Column) -> Column:
    m = col_of(metric)
    return (
        F.when(m.endswith("distribution"), F.lit("distribution"))
        .when(m.endswith("topnkey"), F.lit("topnkey"))
        .when(m.endswith("topnvalue"), F.lit("topnvalue"))
        .otherwise(F.lit("other"))
    )
