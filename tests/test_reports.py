"""Reports over saved evaluation documents, with hand-computed expectations."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import sorted_rows
from tracefidelity import commands as C


def _doc(job, scores, mode="parallel", failed_query=False):
    """A made-up evaluation document; scores are (phase, metric, score-text or None)."""
    phases = {"packet": [], "flow_stateless": [], "flow_stateful": []}
    for i, (phase, metric, score) in enumerate(scores):
        if score is None:
            m = {"metric": metric, "status": "error", "error": "boom"}
        else:
            m = {"metric": metric, "score": "__%s__" % score, "status": "success"}
        phases[phase].append({"id": f"Q{i}", "section": f"S-{phase}", "status": "success", "metrics": [m]})
    if failed_query:
        phases["packet"].append({"id": "QX", "section": "S-packet", "status": "error", "error": "division by zero"})
    body = json.dumps({"job_id": str(job), "mode": mode, **{p: {"results": r} for p, r in phases.items()}})
    # Scores are written as bare number tokens, NaN included, as saved documents have them.
    for token in ("NaN", "Infinity"):
        body = body.replace(f'"__{token}__"', token)
    return body.replace('"__', "").replace('__"', "")


SCORES = [
    ("packet", "packet_stateless__count", "0.2"),
    ("packet", "flow_srcport_stateless_packet_topnkey", "0.4"),
    ("packet", "flow_srcport_stateless_bytes_distribution", "0.1"),
    ("packet", "packet_stateless_srcip_distribution", "NaN"),
    ("packet", "flow_dstport_stateless_packet_topnvalue", "0.1"),
    ("packet", "flow_dstport_stateless_bytes_topnkey", None),
    ("flow_stateless", "flow_srcip_stateless_packet_topnvalue", "0.5"),
    ("flow_stateful", "flow_srcip_stateful_flowduration_topnvalue", "0.3"),
    ("flow_stateful", "flow_srcip_stateful_flowduration_distribution", "0.9"),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_completed_documents_say_what_the_reports_say(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = C.complete_saved_documents(spark, data).cache()
    last = {r.job_id: r.run for r in found.groupBy("job_id").agg(F.max("run").alias("run")).collect()}
    now = [r for r in found.collect() if r.run == last[r.job_id]]
    for part, report, item in (
        ("overall", C.report_overall, None), ("by_category", C.report_by_category, "category"),
        ("by_metric_type", C.report_by_metric_type, "metric_type"),
    ):
        rows = [(r.job_id, r.phase, r[item] if item else "all", r.mean, r.min, r.max, r["count"]) for r in report(spark, data).collect()]
        mine = [(r.job_id, r.phase, r.item, r.mean, r.min, r.max, r["count"]) for r in now if r.part == part]
        assert sorted_rows(mine) == sorted_rows(rows)
    failures = Counter((r.job_id, r.phase, r.error or "unknown error") for r in C.report_failures(spark, data).collect())
    assert {(r.job_id, r.phase, r.item): r["count"] for r in now if r.part == "failed"} == failures
