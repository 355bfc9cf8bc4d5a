"""Streaming equals batch, approximations stay in bounds, series stay bounded, plans stay JVM-side."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tracefidelity import commands as C
from tracefidelity.plans.catalog import checks_of
from tracefidelity.plans.evaluate import score_table
from tracefidelity.sources.packets import load_trace_pair
from tests.helpers import  sorted_rows


def test_stream_flow_records_equals_batch_and_resumes(spark, small_dir):
    state = tempfile.mkdtemp(prefix="stream-test-")
    batch = sorted_rows(C.flow_records(spark, small_dir).collect())
    first = sorted_rows(C.stream_flow_records(spark, small_dir, state).collect())
    again = sorted_rows(C.stream_flow_records(spark, small_dir, state).collect())
    assert first == batch and again == batch


def test_stream_global_profile_equals_batch(spark, small_dir):
    state = tempfile.mkdtemp(prefix="stream-test-")
    assert sorted_rows(C.stream_global_profile(spark, small_dir, state).collect()) == sorted_rows(
        C.profile_global(spark, small_dir).collect()
    )


def test_approx_counts_exact_when_small(spark, small_dir):
    exact = {r["side"]: r for r in C.profile_global(spark, small_dir).collect()}
    for r in C.approx_global_distinct(spark, small_dir).collect():
        e = exact[r["side"]]
        for c in ("packets", "n_srcip", "n_dstip", "n_srcport", "n_dstport", "n_proto"):
            assert r[c] == e[c]


def test_approx_js_close_to_exact(spark, small_dir):
    exact = {r["metric"]: r["score"] for r in C.ft_pkt(spark, small_dir).collect()}
    exact.update({r["metric"]: r["score"] for r in C.run_checks(spark, small_dir, "FT-BYTE").collect()})
    for r in C.approx_js_ranked_flows(spark, small_dir).collect():
        assert abs(r["score"] - exact[r["metric"]]) <= max(0.005, 0.05 * exact[r["metric"]])


def test_series_are_bounded(spark, small_dir):
    head = C.series_rank_share_head(spark, small_dir)
    assert head.groupBy("metric").agg(F.max("rank").alias("m")).where("m > 500").count() == 0
    assert head.select("metric").distinct().count() == 39
    log = C.series_rank_share_log(spark, small_dir)
    assert log.groupBy("metric").count().where("count > 500").count() == 0
    hist = C.series_time_histogram(spark, small_dir).collect()
    assert len(hist) <= 50 and abs(sum(r["real_share"] for r in hist) - 1.0) < 1e-9
    top = C.series_top_categories(spark, small_dir)
    assert top.groupBy("metric").count().where("count > 10").count() == 0
    overlap = C.series_topn_key_overlap(spark, small_dir).select("metric").distinct().count()
    assert overlap == 14


def test_plans_have_no_python_udf_and_limit_top_n_early(spark, small_dir):
    pair = load_trace_pair(spark, small_dir)
    df = score_table(pair, checks_of(query_ids={"SI-PKT", "SP-PKT"}))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_batch_evaluation_of_ready_jobs_resumes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    state = tempfile.mkdtemp(prefix="ready-test-")
    first = sorted_rows(C.evaluate_ready_jobs(spark, folder, state).collect())
    again = sorted_rows(C.evaluate_ready_jobs(spark, folder, state).collect())
    assert first == again


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = C.si_pkt(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split()[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(s == "struct<srcip:string>" for s in schemas)


def test_stream_reads_a_table_of_several_part_files(spark, small_dir, scratch):
    for name in ("real_packets", "synthetic_packets"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    streamed = C.stream_flow_records(spark, scratch)
    assert streamed.count() == C.flow_records(spark, small_dir).count()


def _streamed_in_two_runs(spark, small_dir, scratch, job, log):
    """Rows of ``job`` after each half of the packets, the second appended, and the number of batches."""
    found = []
    for half in (0, 1):
        for name in ("real_packets", "synthetic_packets"):
            mine = spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.pmod(F.coalesce("srcport", F.lit(0)), F.lit(2)) == half)
            mine.repartition(5).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        found.append(sorted_rows(job(spark, scratch, f"{scratch}/state").collect()))
    return found, spark.read.parquet(f"{scratch}/state/{log}").select("batch_id").distinct().count()


def test_flow_stream_takes_many_files_in_one_batch_and_resumes(spark, small_dir, scratch):
    found, batches = _streamed_in_two_runs(spark, small_dir, scratch, C.stream_flow_records, "flows_log")
    assert batches == 2 and len(found[0]) < len(found[1])
    assert found[1] == sorted_rows(C.flow_records(spark, small_dir).collect())


def test_profile_stream_takes_many_files_in_one_batch_and_resumes(spark, small_dir, scratch):
    found, batches = _streamed_in_two_runs(spark, small_dir, scratch, C.stream_global_profile, "profile_log")
    assert batches == 2 and found[0] != found[1]
    assert found[1] == sorted_rows(C.profile_global(spark, small_dir).collect())
