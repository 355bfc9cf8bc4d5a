"""Each job equals its DuckDB reference statement, on clean and on dirty tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tracefidelity import commands as C
from tracefidelity import reference_sql as R
from tests.helpers import sorted_rows

TABLES = ("real_packets", "synthetic_packets", "saved_results", "job_events", "trace_uploads", "trace_csv_lines")

JOBS = [
    "p_count", "p_len_avg", "p_srcport_cd", "p_srcip_dist", "p_proto_dist", "p_len_dist", "p_time_dist",
    "sp_pkt", "sp_byte", "sp_cd_dstipport", "dp_cd_flow", "si_pkt", "si_byte", "di_cd_srcipport",
    "pr_cd_flow", "ft_pkt", "si_aint", "si_dur", "si_sint", "di_aint", "pr_brate", "ft_cint",
    "ft_brate_dist", "ft_brate_topn", "profile_global", "profile_srcport", "profile_ippair",
    "profile_fivetuple", "gaps_ippair", "flow_records", "validate_trace", "wasserstein_raw_lengths",
    "series_scalar_pair", "series_topn_values", "series_topn_key_overlap", "series_top_categories",
    "series_dominant_categories", "series_rank_share_head", "series_rank_share_log", "series_time_histogram",
    "series_length_histogram", "resume_interrupted_jobs", "sanitize_saved_results", "report_scores",
    "report_overall", "report_percentiles", "report_by_category", "report_by_metric_type", "report_by_section",
    "report_best", "report_worst", "report_overall_rms", "rank_jobs_by_fidelity", "report_quality_band",
    "report_similarity_percent", "report_failures", "ingest_trace_csv", "trace_csv_to_parquet", "pair_job_traces",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _plain(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def compare(spark, folder, name, tol=6):
    df = getattr(C, name)(spark, folder)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    sql = getattr(R, name.upper() + "_SQL")
    expect = duck(folder).execute(f"SELECT {cols} FROM ({sql})").fetchall()
    got = [tuple(_plain(v) for v in r) for r in df.collect()]
    assert sorted_rows(got) == sorted_rows([tuple(_plain(v) for v in r) for r in expect])


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_small_tables(spark, small_dir, name):
    compare(spark, small_dir, name)


@pytest.mark.parametrize("name", ["p_count", "p_proto_dist", "sp_byte", "si_byte", "ft_cint", "profile_dstip",
                                  "timing_fivetuple", "validate_trace", "suite_flow_stateless", "report_failures",
                                  "report_percentiles", "resume_interrupted_jobs", "ingest_trace_csv",
                                  "pair_job_traces"])
def test_matches_reference_on_dirty_tables(spark, odd_dir, name):
    compare(spark, odd_dir, name)
