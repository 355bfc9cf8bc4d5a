"""The job batch, user-supplied checks and chart shares on made-up packets."""

from __future__ import annotations

import datetime as dt

import pytest
from tracefidelity.plans.batch import evaluate_ready_jobs
from tracefidelity.plans.evaluate import score_table
from tracefidelity.sources.packets import TRACE_COLUMNS

HEADER = "time,pkt_len,srcip,dstip,srcport,dstport,proto"
PACKETS = ["1,60,a,b,1,80,TCP", "2,90,a,c,1,80,TCP", "4,70,b,a,2,53,UDP"]
OTHERS = ["1,50,a,b,1,80,TCP", "3,90,d,c,7,80,UDP"]


def at(minute):
    return dt.datetime(2026, 1, 1, 12, minute)


def test_requeued_and_empty_jobs(spark, tmp_path):
    # Made-up uploads: job 1 has packets, job 2 only headers, job 3 first lacks a side.
    files = {1: PACKETS, 2: OTHERS, 3: [], 4: [], 5: PACKETS, 6: OTHERS}
    lines = [(u, n, line) for u, rows in files.items() for n, line in enumerate([HEADER, *rows], 1)]
    lines = spark.createDataFrame(lines, "upload_id bigint, line_no int, line string")
    uploads = [(u, (u + 1) // 2, "real" if u % 2 else "synthetic", at(0)) for u in files]
    upload_type = "upload_id bigint, job_id bigint, side string, uploaded_at timestamp"
    events = [(job, "queued", at(1), None) for job in (1, 2, 3)]
    event_type = "job_id bigint, status string, at timestamp, detail string"

    def run(uploads, events):
        events = spark.createDataFrame(events, event_type)
        scores = evaluate_ready_jobs(spark, events, spark.createDataFrame(uploads, upload_type), lines, str(tmp_path))
        assert dict(scores.dtypes)["job_id"] == "bigint"
        found = {}
        for row in scores.collect():
            found.setdefault(row.job_id, {})[row.metric] = row.score
        return found

    first = run(uploads[:5], events)
    assert {job: len(scores) for job, scores in first.items()} == {1: 135, 2: 135}
    assert run(uploads, events) == first
    second = run(uploads, [*events, (3, "queued", at(2), None)])
    assert second == first | {3: first[1]}

    sides = [(side, *line.split(",")) for side, rows in (("real", PACKETS), ("synthetic", OTHERS)) for line in rows]
    pair = spark.createDataFrame(sides, ["side", *HEADER.split(",")])
    pair = pair.selectExpr("side", "double(time) time", "double(pkt_len) pkt_len", "srcip", "dstip", "int(srcport) srcport",
                           "int(dstport) dstport", "proto").select("side", *TRACE_COLUMNS)
    assert first[1] == {row.metric: row.score for row in score_table(pair).collect()}
