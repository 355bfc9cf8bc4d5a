"""Parsing uploaded CSV text, pairing uploads per job, and the job status log."""

from __future__ import annotations

import datetime as dt

from tracefidelity.sources import job_log as JL

# Made-up uploaded files for the test: ids, lines and values are invented.
LINES = [
    (1, 1, "time,pkt_len,srcip,dstip,srcport,dstport,proto"),
    (1, 2, "10,60,10.0.0.1,10.0.0.2,80,443,TCP"),
    (1, 3, "10,60,10.0.0.1,10.0.0.2,80,443,TCP"),
    (1, 4, "   "),
    (1, 5, "1.5e3,,\"2001:db8::1\",10.0.0.2,80.0,53,UDP"),
    (1, 6, "11,60,10.0.0.1,10.0.0.2,N/A,443,TCP"),
    (1, 7, "12,60,10.0.0.1,10.0.0.2,80,443"),
    (1, 8, "13,60,10.0.0.1,10.0.0.2,80.5,443,TCP"),
    (2, 1, "SRCIP; DstIP ;srcport;dstport;proto;TIME;pkt_len;ttl\r"),
    (2, 2, "10.0.0.9;10.0.0.8;1;2;ICMP;5.25;40.5;64\r"),
    (3, 1, "time,srcip,dstip,srcport,dstport,proto"),
    (3, 2, "1,a,b,1,2,TCP"),
    (4, 1, "time,pkt_len,srcip,dstip,srcport,dstport,proto"),
]
UPLOADS = [
    (1, 100, "real", "a.csv", 10, dt.datetime(2026, 1, 1, 10)),
    (2, 100, "synthetic", "b.CSV", 10, dt.datetime(2026, 1, 1, 10)),
    (3, 101, "real", "c.csv", 10, dt.datetime(2026, 1, 1, 10)),
    (4, 101, "synthetic", "d.csv", 10, dt.datetime(2026, 1, 1, 10)),
    (5, 102, "real", "e.csv", 10, dt.datetime(2026, 1, 1, 10)),
]


def test_ready_jobs(spark):
    t = lambda m: dt.datetime(2026, 1, 1, 12, m)
    # Made-up status log: job 1 queued and running at the same time (running wins),
    # job 2 done, job 3 re-queued after done, job 4 only uploading; a duplicate row.
    events = [
        (1, "created", t(0), None), (1, "queued", t(5), "parallel"), (1, "running", t(5), None),
        (2, "queued", t(1), "sequential"), (2, "running", t(2), None), (2, "done", t(3), None),
        (3, "queued", t(1), "sequential"), (3, "done", t(4), None), (3, "queued", t(9), "parallel"),
        (3, "queued", t(9), "parallel"), (4, "uploading", t(2), None),
    ]
    df = spark.createDataFrame(events, "job_id bigint, status string, at timestamp, detail string")
    got = {r["job_id"]: (r["last_status"], r["mode"]) for r in JL.ready_jobs(df).collect()}
    assert got == {1: ("running", "parallel"), 3: ("queued", "parallel")}
