"""A whole evaluation: written scores, reports, RMS and a document that round-trips as JSON."""

from __future__ import annotations

import os

import pytest

from tracefidelity import commands as C
from tracefidelity.session import TableStore
from tests.helpers import  norm


def test_charts_hold_every_point_of_the_series(spark, small_dir):
    found = {r.metric: (r.points, norm(r.real_sum), norm(r.synthetic_sum)) for r in C.result_document_charts(spark, small_dir).collect()}
    assert len(found) == 135
    expected = {}

    def add(rows, metric, real, synthetic):
        groups = {}
        for r in rows:
            groups.setdefault(metric or r.metric, []).append((r[real], r[synthetic]))
        for name, points in groups.items():
            sides = [[float(x) for x in side if x is not None] for side in zip(*points, strict=True)]
            expected[name] = (len(points), *[sum(side) if side else None for side in sides])

    add(C.series_scalar_pair(spark, small_dir).collect(), None, "real", "synthetic")
    add(C.series_topn_values(spark, small_dir).collect(), None, "real", "synthetic")
    add(C.series_topn_key_overlap(spark, small_dir).collect(), None, "in_real", "in_synthetic")
    for name in ("top_categories", "dominant_categories", "rank_share_head", "rank_share_log"):
        add(getattr(C, f"series_{name}")(spark, small_dir).collect(), None, "real_share", "synthetic_share")
    add(C.series_time_histogram(spark, small_dir).collect(), "packet_stateless_time_distribution", "real_share", "synthetic_share")
    add(C.series_length_histogram(spark, small_dir).collect(), "packet_stateless_pktlen_distribution", "real_share", "synthetic_share")
    assert set(expected) == set(found)
    for metric, (n, *sums) in expected.items():
        assert found[metric] == (n, *[pytest.approx(x, rel=1e-8) for x in sums]), metric
