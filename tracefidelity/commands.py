"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

Every function reads the tables it needs from ``data_dir`` (``real_packets``,
``synthetic_packets``, ``trace_uploads``, ``trace_csv_lines``, ``job_events``,
``saved_results``) and returns a DataFrame.  Jobs that must write data sets (flow
records, evaluations, conversions) write under the session's checkpoint folder.
Run one from the shell with ``python -m tracefidelity <job> <data_dir>``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefidelity.operators import approx as AP
from tracefidelity.operators import distances as D
from tracefidelity.operators import profiles as P
from tracefidelity.operators import quality as QC
from tracefidelity.operators import series as S
from tracefidelity.plans import batch as BT
from tracefidelity.plans import custom as CU
from tracefidelity.plans import evaluation as EV
from tracefidelity.plans import reports as RP
from tracefidelity.sources import job_log as JL
from tracefidelity.sources import saved_results as SR
from tracefidelity.sources import uploads as U
from tracefidelity.streaming import flows as ST
from tracefidelity.operators.gaps import DEFAULT_HOT_ROWS, ENTITY_KEYS, entity_gaps
from tracefidelity.plans.catalog import CATALOG, PHASES, checks_of
from tracefidelity.plans.charts import charts_of_document
from tracefidelity.plans.completion import complete_documents, flatten_reports
from tracefidelity.plans.evaluate import ProfileSet, compared_measures, long_table, metric_inputs, score_table
from tracefidelity.session import TableStore, checkpoint_dir
from tracefidelity.sources.packets import TRACE_COLUMNS, load_trace_pair, read_table

CHECK_COLUMNS = ("query_id", "metric", "score")


def run_checks(spark: SparkSession, data_dir: str, *query_ids: str) -> DataFrame:
    """Score the given catalog checks on the folder's trace pair."""
    pair = load_trace_pair(spark, data_dir)
    return score_table(pair, checks_of(query_ids=set(query_ids))).select(*CHECK_COLUMNS)


def check_job(query_id: str) -> Callable[[SparkSession, str], DataFrame]:
    """A job that scores one check of the catalog."""

    def job(spark, data_dir):
        return run_checks(spark, data_dir, query_id)

    job.__name__ = job.__qualname__ = query_id.lower().replace("-", "_")
    job.__doc__ = f"Scores of {query_id}: {checks_of(query_ids={query_id})[0].description}."
    return job


p_count = check_job("P-COUNT")
p_len_avg = check_job("P-LEN-AVG")
p_srcport_cd = check_job("P-SRCPORT-CD")
p_srcip_dist = check_job("P-SRCIP-DIST")
p_proto_dist = check_job("P-PROTO-DIST")
p_len_dist = check_job("P-LEN-DIST")
p_time_dist = check_job("P-TIME-DIST")
sp_pkt = check_job("SP-PKT")
sp_byte = check_job("SP-BYTE")
sp_cd_dstipport = check_job("SP-CD-DSTIPPORT")
dp_cd_flow = check_job("DP-CD-FLOW")
si_pkt = check_job("SI-PKT")
si_byte = check_job("SI-BYTE")
di_cd_srcipport = check_job("DI-CD-SRCIPPORT")
pr_cd_flow = check_job("PR-CD-FLOW")
ft_pkt = check_job("FT-PKT")
si_aint = check_job("SI-AINT")
si_dur = check_job("SI-DUR")
si_sint = check_job("SI-SINT")
di_aint = check_job("DI-AINT")
pr_brate = check_job("PR-BRATE")
ft_cint = check_job("FT-CINT")
p_srcip_cd = check_job("P-SRCIP-CD")
p_dstip_cd = check_job("P-DSTIP-CD")
p_dstip_dist = check_job("P-DSTIP-DIST")
p_srcport_dist = check_job("P-SRCPORT-DIST")
p_dstport_cd = check_job("P-DSTPORT-CD")
p_dstport_dist = check_job("P-DSTPORT-DIST")
p_proto_cd = check_job("P-PROTO-CD")
p_len_sum = check_job("P-LEN-SUM")
sp_cd_srcip = check_job("SP-CD-SRCIP")
sp_cd_dstip = check_job("SP-CD-DSTIP")
sp_cd_dstport = check_job("SP-CD-DSTPORT")
sp_cd_flow = check_job("SP-CD-FLOW")
dp_pkt = check_job("DP-PKT")
dp_byte = check_job("DP-BYTE")
dp_cd_dstip = check_job("DP-CD-DSTIP")
dp_cd_srcip = check_job("DP-CD-SRCIP")
dp_cd_srcport = check_job("DP-CD-SRCPORT")
dp_cd_srcipport = check_job("DP-CD-SRCIPPORT")
si_cd_srcport = check_job("SI-CD-SRCPORT")
si_cd_dstip = check_job("SI-CD-DSTIP")
si_cd_dstport = check_job("SI-CD-DSTPORT")
si_cd_dstipport = check_job("SI-CD-DSTIPPORT")
si_cd_flow = check_job("SI-CD-FLOW")
di_pkt = check_job("DI-PKT")
di_byte = check_job("DI-BYTE")
di_cd_dstport = check_job("DI-CD-DSTPORT")
di_cd_srcip = check_job("DI-CD-SRCIP")
di_cd_srcport = check_job("DI-CD-SRCPORT")
di_cd_flow = check_job("DI-CD-FLOW")
pr_pkt = check_job("PR-PKT")
pr_byte = check_job("PR-BYTE")
pr_cd_srcport = check_job("PR-CD-SRCPORT")
pr_cd_dstport = check_job("PR-CD-DSTPORT")
ft_byte = check_job("FT-BYTE")
si_brate = check_job("SI-BRATE")
si_cint = check_job("SI-CINT")
di_dur = check_job("DI-DUR")
di_brate = check_job("DI-BRATE")
di_sint = check_job("DI-SINT")
di_cint = check_job("DI-CINT")
pr_aint = check_job("PR-AINT")
pr_dur = check_job("PR-DUR")
pr_sint = check_job("PR-SINT")
pr_cint = check_job("PR-CINT")
ft_aint = check_job("FT-AINT")
ft_dur = check_job("FT-DUR")
ft_sint = check_job("FT-SINT")


# ---- single checks of the catalog -------------------------------------------------

def _ft_brate(spark, data_dir, metric):
    pair = load_trace_pair(spark, data_dir)
    return score_table(pair, checks_of(metrics={metric})).select(*CHECK_COLUMNS)


def ft_brate_dist(spark, data_dir):
    """Rank-aligned distribution of per-flow byte rates, one-packet flows dropped."""
    return _ft_brate(spark, data_dir, "flow_fivetuple_stateful_byterate_distribution")


def ft_brate_topn(spark, data_dir):
    """Ten largest per-flow byte rates, one-packet flows kept at their length."""
    return _ft_brate(spark, data_dir, "flow_fivetuple_stateful_byterate_topnvalue")


# ---- suites ------------------------------------------------------------------------

def _suite(spark, data_dir, phase):
    pair = load_trace_pair(spark, data_dir)
    scores = score_table(pair, checks_of(phases={phase}), store=TableStore(spark, name=f"suite-{phase}"))
    return scores.select("phase", F.col("phase_ordinal").alias("ordinal"), "query_id", "metric", "score", "status")


def suite_packet(spark, data_dir):
    """The 55 packet-phase metrics: whole trace, source ports, destination ports."""
    return _suite(spark, data_dir, "packet")


def suite_flow_stateless(spark, data_dir):
    """The 40 stateless flow metrics: source, destination, address pair, flow."""
    return _suite(spark, data_dir, "flow_stateless")


def suite_flow_stateful(spark, data_dir):
    """The 40 timing metrics: gaps, durations and byte rates per entity."""
    return _suite(spark, data_dir, "flow_stateful")


# ---- profiles and gap tables ---------------------------------------------------------

def _gaps(spark, data_dir, entity):
    return entity_gaps(load_trace_pair(spark, data_dir), entity)


def gaps_srcip(spark, data_dir):
    """Inter-arrival gap of every packet within its source address."""
    return _gaps(spark, data_dir, "srcip")


def gaps_dstip(spark, data_dir):
    """Inter-arrival gap of every packet within its destination address."""
    return _gaps(spark, data_dir, "dstip")


def gaps_ippair(spark, data_dir):
    """Inter-arrival gap of every packet within its address pair."""
    return _gaps(spark, data_dir, "ippair")


def gaps_fivetuple(spark, data_dir):
    """Inter-arrival gap of every packet within its flow."""
    return _gaps(spark, data_dir, "fivetuple")


def _flows(spark, data_dir):
    return P.flow_table(load_trace_pair(spark, data_dir))


def profile_global(spark, data_dir):
    """Whole-trace profile of each side."""
    return P.global_profile(_flows(spark, data_dir))


def _entity(spark, data_dir, entity):
    return P.entity_profile(_flows(spark, data_dir), entity)


def profile_srcport(spark, data_dir):
    """Per source port: packets, bytes and fan-out."""
    return _entity(spark, data_dir, "srcport")


def profile_dstport(spark, data_dir):
    """Per destination port: packets, bytes and fan-out."""
    return _entity(spark, data_dir, "dstport")


def profile_srcip(spark, data_dir):
    """Per source address: packets, bytes and fan-out."""
    return _entity(spark, data_dir, "srcip")


def profile_dstip(spark, data_dir):
    """Per destination address: packets, bytes and fan-out."""
    return _entity(spark, data_dir, "dstip")


def profile_ippair(spark, data_dir):
    """Per address pair: packets, bytes and fan-out."""
    return _entity(spark, data_dir, "ippair")


def profile_fivetuple(spark, data_dir):
    """Per flow: packets and bytes."""
    return _entity(spark, data_dir, "fivetuple")


def _timing(spark, data_dir, entity):
    prof = P.timing_profile(load_trace_pair(spark, data_dir), entity)
    keys = ENTITY_KEYS[entity]
    cols = ["side", *keys, "packets", "avg_gap", "duration", "byte_rate", "std_gap", "cv_gap"]
    if entity == "fivetuple":
        cols.append("byte_rate_all")
    return prof.select(*cols)


def timing_srcip(spark, data_dir):
    """Per source address timing profile."""
    return _timing(spark, data_dir, "srcip")


def timing_dstip(spark, data_dir):
    """Per destination address timing profile."""
    return _timing(spark, data_dir, "dstip")


def timing_ippair(spark, data_dir):
    """Per address pair timing profile."""
    return _timing(spark, data_dir, "ippair")


def timing_fivetuple(spark, data_dir):
    """Per flow timing profile."""
    return _timing(spark, data_dir, "fivetuple")


def flow_records(spark, data_dir):
    """The directional flow table of both traces, written once as a reusable data set."""
    store = TableStore(spark, name="flow-records")
    return store.save(P.flow_records(_flows(spark, data_dir)), "flow_records")


# ---- saved evaluations and their reports ---------------------------------------------

def _saved(spark, data_dir):
    return read_table(spark, data_dir, "saved_results")


def _current(spark, data_dir):
    return SR.current_documents(_saved(spark, data_dir))


def _scored(spark, data_dir):
    return SR.scored_entries(_current(spark, data_dir))


def sanitize_saved_results(spark, data_dir):
    """Every saved evaluation flattened to metric rows, NaN and infinite scores as null."""
    return SR.sanitize_saved_results(_saved(spark, data_dir))


def report_scores(spark, data_dir):
    """One row per successful metric score of each job's current evaluation."""
    return RP.report_scores(_scored(spark, data_dir))


def report_failures(spark, data_dir):
    """Failed checks and failed or unscored metrics of each job's current evaluation."""
    docs = _current(spark, data_dir)
    return RP.report_failures(SR.query_entries(docs), SR.metric_entries(docs))


def report_overall(spark, data_dir):
    """Mean, median, extremes, deviation and count of scores per job and phase."""
    return RP.report_overall(_scored(spark, data_dir))


def report_percentiles(spark, data_dir):
    """Thirteen interpolated percentiles of scores per job and phase."""
    return RP.report_percentiles(_scored(spark, data_dir))


def report_by_category(spark, data_dir):
    """Score statistics per metric family."""
    return RP.report_by_category(_scored(spark, data_dir))


def report_by_metric_type(spark, data_dir):
    """Score statistics per comparison kind."""
    return RP.report_by_metric_type(_scored(spark, data_dir))


def report_by_section(spark, data_dir):
    """Score statistics per check section and per metric name."""
    return RP.report_by_section(_scored(spark, data_dir))


def report_best(spark, data_dir):
    """Five lowest scores per job and phase."""
    return RP.report_best(_scored(spark, data_dir))


def report_worst(spark, data_dir):
    """Five highest scores per job and phase."""
    return RP.report_worst(_scored(spark, data_dir))


def report_overall_rms(spark, data_dir):
    """Root mean square of each job's rounded phase means."""
    docs = _current(spark, data_dir)
    return RP.report_overall_rms(SR.scored_entries(docs), docs)


def rank_jobs_by_fidelity(spark, data_dir):
    """All evaluated jobs ranked by overall fidelity, best first."""
    docs = _current(spark, data_dir)
    rms = RP.report_overall_rms(SR.scored_entries(docs), docs)
    ranked = RP.rank_jobs(rms)
    return ranked.join(docs.select("job_id", F.col("doc.mode").alias("mode")), on="job_id", how="left").select(
        "job_id", "rms", "rank", "mode"
    )


def report_quality_band(spark, data_dir):
    """Each scored metric labelled Excellent, Moderate or Poor."""
    return RP.report_quality_band(_scored(spark, data_dir))


def report_similarity_percent(spark, data_dir):
    """Each metric as a whole-number similarity percentage, 0 when unscored."""
    return RP.report_similarity_percent(SR.metric_entries(_current(spark, data_dir)))


def complete_saved_documents(spark, data_dir):
    """Every saved document rewritten with its reports and failures, and what these then say."""
    store = TableStore(spark, name="complete-documents")
    whole = EV.write_document_json(complete_documents(_saved(spark, data_dir)), store.path("documents_json"))
    return flatten_reports(whole)


# ---- whole evaluations -----------------------------------------------------------------

def evaluate_folder(spark, data_dir, name="evaluation", charts=False):
    """Evaluate the folder's trace pair, writing scores, reports and the document."""
    store = TableStore(spark, name=name)
    return EV.evaluate(load_trace_pair(spark, data_dir), store, charts=charts), store


def evaluate_trace_pair(spark, data_dir):
    """All 135 catalog scores of the trace pair, with reports and a result document written."""
    ev, _ = evaluate_folder(spark, data_dir)
    return ev.scores.select(*EV.SCORE_COLUMNS)


def export_result_document(spark, data_dir):
    """The evaluation as one nested JSON document with all chart series, written and read back."""
    ev, store = evaluate_folder(spark, data_dir, name="export", charts=True)
    return EV.write_document_json(ev.document, store.path("document_json"))


def result_document_charts(spark, data_dir):
    """What each metric's chart shows, as the evaluation's written JSON document holds it."""
    return charts_of_document(export_result_document(spark, data_dir), PHASES)


# ---- uploads, pairing and the job queue ------------------------------------------------

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "trace_csv_lines")


def _uploads(spark, data_dir):
    return read_table(spark, data_dir, "trace_uploads")


def ingest_trace_csv(spark, data_dir):
    """Typed trace rows of every uploaded CSV; rejected files and quarantined lines written."""
    store = TableStore(spark, name="ingest")
    res = U.ingest(_lines(spark, data_dir), keep=store.save)
    store.save(res.rejected, "rejected_files")
    store.save(res.quarantine, "quarantine")
    store.save(U.accepted_counts(res), "accepted_counts")
    return res.rows


def trace_csv_to_parquet(spark, data_dir):
    """One Parquet data set of the seven trace columns per valid upload, with its row count."""
    store = TableStore(spark, name="csv-to-parquet")
    res = U.ingest(_lines(spark, data_dir), keep=store.save)
    path = store.path("uploads")
    res.rows.select("upload_id", *TRACE_COLUMNS).write.mode("overwrite").partitionBy("upload_id").parquet(path)
    counts = store.save(U.accepted_counts(res), "accepted_counts")
    # A partitioned write makes no folder without rows; files with only a header are rare.
    nothing = spark.createDataFrame([], res.rows.select(*TRACE_COLUMNS).schema)
    for row in counts.where("rows = 0").toLocalIterator():
        nothing.write.parquet(os.path.join(path, f"upload_id={row.upload_id}"))
    return counts


def pair_job_traces(spark, data_dir):
    """Each job's current real and synthetic uploads as one trace pair; failures written."""
    store = TableStore(spark, name="pairing")
    res = U.ingest(_lines(spark, data_dir), keep=store.save)
    paired = U.pair_jobs(_uploads(spark, data_dir), res)
    store.save(paired.failed, "failed_jobs")
    return paired.pairs


def resume_interrupted_jobs(spark, data_dir):
    """Jobs whose latest status is queued or running, with the mode they were queued in."""
    return JL.ready_jobs(read_table(spark, data_dir, "job_events"))


def evaluate_ready_jobs(spark, data_dir, state_dir=None):
    """Evaluate every ready job from its current uploads; resumable through ``state_dir``."""
    if state_dir is None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        state_dir = os.path.join(checkpoint_dir(spark), f"ready-jobs-{digest}")
    return BT.evaluate_ready_jobs(
        spark, read_table(spark, data_dir, "job_events"), _uploads(spark, data_dir), _lines(spark, data_dir), state_dir
    )


# ---- data quality and raw distances ----------------------------------------------------

def validate_trace(spark, data_dir):
    """Nulls, out-of-range ports, non-positive lengths and duplicate rows per side."""
    return QC.validate_trace(load_trace_pair(spark, data_dir))


def wasserstein_raw_lengths(spark, data_dir):
    """Unweighted, unscaled earth mover's distance between the two packet-length samples."""
    pair = load_trace_pair(spark, data_dir)
    samples = pair.where(F.col("pkt_len").isNotNull()).select(
        F.lit("pktlen_wasserstein_raw").alias("metric"), "side", F.col("pkt_len").alias("x")
    )
    raw = D.wasserstein_samples_kernel(samples, ["metric"])
    synth = (
        pair.where((F.col("side") == "synthetic") & F.col("pkt_len").isNotNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("pktlen_wasserstein_raw").alias("metric"), "n")
    )
    return synth.join(raw, "metric", "left").select(
        "metric", F.when(F.col("n") == 0, F.lit(1.0)).otherwise(F.col("raw")).alias("score")
    )


# ---- comparison series -----------------------------------------------------------------

def _series_long(spark, data_dir, rows):
    """What the metrics of one kernel compare, from profiles that share one written flow table."""
    (kernel,) = {r.kernel for r in rows}
    store = TableStore(spark, name="series")
    return metric_inputs(compared_measures(load_trace_pair(spark, data_dir), rows, (), DEFAULT_HOT_ROWS, store), rows, kernel)


def _catalog_where(pred):
    return [r for r in CATALOG if pred(r)]


def _query_ids(spark, rows):
    return spark.createDataFrame([(r.metric, r.query_id) for r in rows], "metric string, query_id string")


def series_scalar_pair(spark, data_dir):
    """Real and synthetic values behind each relative-error score of the packet phase."""
    rows = _catalog_where(lambda r: r.kernel == "RE")
    long = _series_long(spark, data_dir, rows)
    pairs = S.scalar_pairs(long, ["metric"]).join(F.broadcast(_query_ids(spark, rows)), "metric")
    return pairs.select("query_id", "metric", "real", "synthetic")


def series_topn_values(spark, data_dir):
    """Rank-aligned top-10 values of every top-N value metric, with a display unit."""
    rows = _catalog_where(lambda r: r.kernel == "TV")
    long = _series_long(spark, data_dir, rows)
    return S.topn_values(long, ["metric"], _query_ids(spark, rows))


def series_topn_key_overlap(spark, data_dir):
    """Both top-10 port sets of every top-N key metric, with membership flags."""
    long = _series_long(spark, data_dir, _catalog_where(lambda r: r.kernel == "TK"))
    return S.topn_key_overlap(long, ["metric"])


def series_top_categories(spark, data_dir):
    """Ten ports with the largest real share for each port-keyed distribution."""
    rows = _catalog_where(lambda r: r.kernel == "JK" and r.query_id[:3] in ("SP-", "DP-"))
    return S.top_categories(_series_long(spark, data_dir, rows), ["metric"])


DOMINANT_METRICS = {
    "packet_stateless_srcport_distribution": S.DOMINANT_PORTS,
    "packet_stateless_dstport_distribution": S.DOMINANT_PORTS,
    "packet_stateless_proto_distribution": None,
}


def series_dominant_categories(spark, data_dir):
    """Port and protocol keys ordered by the larger of their two shares."""
    long = _series_long(spark, data_dir, _catalog_where(lambda r: r.metric in DOMINANT_METRICS))
    limit = None
    for name, cap in DOMINANT_METRICS.items():
        if cap is not None:
            limit = (F.when if limit is None else limit.when)(F.col("metric") == name, F.lit(cap))
    return S.dominant_categories(long, ["metric"], limit)


def series_rank_share_head(spark, data_dir):
    """Shares at ranks 1..500 of every rank-aligned flow distribution."""
    rows = _catalog_where(lambda r: r.kernel == "JR" and r.phase != "packet")
    return S.rank_share_head(_series_long(spark, data_dir, rows).drop("k", "korder"), ["metric"])


def series_rank_share_log(spark, data_dir):
    """Shares at up to 500 log-spaced ranks of the two address distributions."""
    rows = _catalog_where(lambda r: r.kernel == "JR" and r.phase == "packet")
    return S.rank_share_log(_series_long(spark, data_dir, rows).drop("k", "korder"), ["metric"])


def series_time_histogram(spark, data_dir):
    """The per-second packet histograms downsampled to about 50 points."""
    long = _series_long(spark, data_dir, _catalog_where(lambda r: r.kernel == "W1"))
    hist = long.select("metric", "side", F.col("korder").alias("x"), F.col("value").alias("w"))
    out = S.downsampled_histogram(hist, ["metric"])
    return out.select("grp", F.round(F.col("mean_offset") / 3600.0, 2).alias("position"), "real_share", "synthetic_share")


def series_length_histogram(spark, data_dir):
    """The packet-length histograms downsampled to about 50 points."""
    long = _series_long(spark, data_dir, _catalog_where(lambda r: r.metric == "packet_stateless_pktlen_distribution"))
    hist = long.where(F.col("korder").isNotNull()).select(
        "metric", "side", F.col("korder").alias("x"), F.col("value").alias("w")
    )
    out = S.downsampled_histogram(hist, ["metric"])
    return out.select("grp", F.col("mean_x").cast("bigint").alias("label"), "real_share", "synthetic_share")


# ---- extension points -------------------------------------------------------------------

def run_named_metric(spark, data_dir, names=None):
    """Score a list of metric names (all catalog metrics by default); unknown names are errors."""
    return CU.named_metrics(load_trace_pair(spark, data_dir), names)


# A check that is not in the catalog: packets per (protocol, destination port) service.
SERVICE_MIX_TEMPLATE = (
    "SELECT concat_ws('/', coalesce(proto, ''), coalesce(cast(dstport AS STRING), '')) AS key, "
    "count(*) AS value FROM {table_name} GROUP BY proto, dstport"
)
SERVICE_MIX_METRICS = (
    ("custom_service_mix_topnkey", "topnkey"),
    ("custom_service_mix_distribution", "distribution"),
)


def run_custom_check(spark, data_dir, template=SERVICE_MIX_TEMPLATE, metrics=SERVICE_MIX_METRICS, query_id="CUSTOM-SERVICE"):
    """Run a query template on both traces and score the results with named kernels."""
    return CU.custom_check(load_trace_pair(spark, data_dir), template, metrics, query_id)


# ---- streaming ----------------------------------------------------------------------------

def _stream_state(spark, data_dir, name):
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), f"{name}-{digest}")


def stream_flow_records(spark, data_dir, state_dir=None):
    """The flow table kept current from packet streams; resumes from saved progress."""
    return ST.stream_flow_records(spark, data_dir, state_dir or _stream_state(spark, data_dir, "stream-flows"))


def stream_global_profile(spark, data_dir, state_dir=None):
    """The whole-trace profile kept current from packet streams; resumes from saved progress."""
    return ST.stream_global_profile(spark, data_dir, state_dir or _stream_state(spark, data_dir, "stream-profile"))


# ---- approximate forms ---------------------------------------------------------------------

def _flow_tuple():
    return F.struct(*[F.col(c) for c in ("srcip", "dstip", "srcport", "dstport", "proto")])


def approx_global_distinct(spark, data_dir):
    """Per side: exact packets and sketch-estimated distinct addresses, ports, protocols, flows."""
    pair = load_trace_pair(spark, data_dir)
    targets = {c: F.col(c) for c in ("srcip", "dstip", "srcport", "dstport", "proto")}
    targets["flows"] = _flow_tuple()
    store = TableStore(spark, name="approx-distinct")
    counts = AP.approx_distinct(pair, ["side"], targets, {"packets": F.count(F.lit(1))}, keep=store.save)
    sides = spark.createDataFrame([("real",), ("synthetic",)], "side string")
    return sides.join(counts, "side", "left").fillna(0)


def approx_port_fanout(spark, data_dir):
    """Per side and source port: exact packets and sketch-estimated fan-out counts."""
    pair = load_trace_pair(spark, data_dir)
    targets = {
        "srcip": F.col("srcip"),
        "dstip": F.col("dstip"),
        "dstport": F.col("dstport"),
        "dstipport": F.struct("dstip", "dstport"),
        "flows": _flow_tuple(),
    }
    store = TableStore(spark, name="approx-fanout")
    return AP.approx_distinct(pair, ["side", "srcport"], targets, {"packets": F.count(F.lit(1))}, keep=store.save)


def approx_js_ranked_flows(spark, data_dir):
    """Approximate rank-aligned Jensen-Shannon scores of packets and bytes per flow."""
    rows = [r for r in CATALOG if r.query_id in ("FT-PKT", "FT-BYTE") and r.kernel == "JR"]
    long = long_table(ProfileSet(load_trace_pair(spark, data_dir)), rows).select("metric", "side", "value")
    raw = AP.approx_js_ranked(long, ["metric"])
    return raw.join(F.broadcast(_query_ids(spark, rows)), "metric").select(
        "query_id", "metric", F.col("raw").alias("score")
    )
