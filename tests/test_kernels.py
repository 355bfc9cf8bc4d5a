"""Distance kernels on small hand-made inputs with hand-derived results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracefidelity.functions.scalar import round4
from tracefidelity.operators import distances as D
from tracefidelity.operators.prefix import in_blocks
from tracefidelity.plans.catalog import checks_of
from tracefidelity.plans.evaluate import score_table
from tests.helpers import HAND_REAL, HAND_SYNTHETIC, make_pair


def _values(spark, real, synth, metric="m"):
    rows = [(metric, "real", float(v)) for v in real] + [(metric, "synthetic", float(v)) for v in synth]
    return spark.createDataFrame(rows, "metric string, side string, value double")


def _order(k):
    return float(k) if isinstance(k, (int, float)) else None


def _keyed(spark, real: dict, synth: dict, metric="m"):
    rows = [(metric, "real", None if k is None else str(k), _order(k), float(v)) for k, v in real.items()]
    rows += [(metric, "synthetic", None if k is None else str(k), _order(k), float(v)) for k, v in synth.items()]
    return spark.createDataFrame(rows, "metric string, side string, k string, korder double, value double")


def _raw(df):
    rows = df.collect()
    return None if not rows else rows[0]["raw"]


def _js(p, q):
    sp, sq = sum(p), sum(q)
    n = max(len(p), len(q))
    p = [x / sp for x in p] + [0.0] * (n - len(p))
    q = [x / sq for x in q] + [0.0] * (n - len(q))
    tot = 0.0
    for a, b in zip(p, q):
        m = (a + b) / 2
        if a > 0:
            tot += a * math.log2(a / m)
        if b > 0:
            tot += b * math.log2(b / m)
    return math.sqrt(tot / 2)


def test_topn_values_saved_example(spark):
    # The ten largest per-source packet counts of two traces, with a known score 0.0209.
    real = [937567, 363138, 312707, 238857, 208417, 203944, 201222, 147434, 139066, 121597]
    synth = [1048129, 364132, 306214, 249045, 220210, 212116, 196214, 153241, 134003, 127315]
    raw = _raw(D.topn_values_kernel(_values(spark, real, synth), ["metric"]))
    assert round(raw, 4) == 0.0209


def test_topn_values_pads_shorter_list(spark):
    raw = _raw(D.topn_values_kernel(_values(spark, [3, 2, 1], [3, 1]), ["metric"]))
    assert raw == pytest.approx((0 + 1 / 3 + 1) / 3)


def test_keyed_js_saved_example(spark):
    real = {"TCP": 4935935, "UDP": 313491, "OTHER": 145218, "ICMP": 5269, "IGMP": 1064, "EGP": 265}
    synth = {"TCP": 4941205, "UDP": 321568, "OTHER": 134169, "ICMP": 3694, "IGMP": 573, "EGP": 33}
    raw = _raw(D.js_keyed_kernel(_keyed(spark, real, synth), ["metric"]))
    assert round(raw, 4) == 0.0089


def test_keyed_js_disjoint_and_zero_cases(spark):
    assert _raw(D.js_keyed_kernel(_keyed(spark, {1: 5}, {2: 5}), ["metric"])) == pytest.approx(1.0)
    assert _raw(D.js_keyed_kernel(_keyed(spark, {1: 0}, {2: 0}), ["metric"])) == 0.0
    assert _raw(D.js_keyed_kernel(_keyed(spark, {1: 3}, {2: 0}), ["metric"])) == 1.0


def test_keyed_js_null_key_is_a_key(spark):
    same = _raw(D.js_keyed_kernel(_keyed(spark, {None: 5, 1: 5}, {None: 5, 1: 5}), ["metric"]))
    assert same == pytest.approx(0.0, abs=1e-12)


@pytest.mark.parametrize(
    "real,synth",
    [
        ([3, 2, 1], [3, 1]),
        ([5, 5, 5, 1, 1], [7, 2, 2, 2]),
        ([10, 0, 0, 4], [1]),
        ([1.5, 2.25, 9.0, 9.0, 0.125], [9.0, 1.5, 0.5, 0.5, 0.5, 0.5]),
        ([-3, 4, 4], [4, 2]),
    ],
)
def test_ranked_js_matches_sort_and_pad(spark, real, synth):
    raw = _raw(D.js_ranked_kernel(_values(spark, real, synth), ["metric"]))
    expect = _js(sorted([max(v, 0) for v in real], reverse=True), sorted([max(v, 0) for v in synth], reverse=True))
    assert raw == pytest.approx(expect, abs=1e-12)


def test_ranked_js_in_blocks_of_close_values(spark):
    # All but a few values lie within 1% of each other and still spread over the blocks.
    real = [1000 + x / 200 for x in range(1900)] + [1.0, 5e9]
    synth = [1000 + x / 150 for x in range(1400)] + [2.0] * 40
    df = _values(spark, real, synth)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = in_blocks(df.distinct(), "metric", "side", F.desc("value")).groupBy("_blk").count()
        assert blocks.agg(F.max("count")).first()[0] < 1000
        raw = _raw(D.js_ranked_kernel(df, ["metric"], block=7))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert raw == pytest.approx(_js(sorted(real, reverse=True), sorted(synth, reverse=True)), abs=1e-9)


def test_topn_keys_ties_and_short_lists(spark):
    # Identical traces with three ports still score 0.7: the overlap is divided by 10.
    ports = {1000: 5, 2000: 3, 3000: 1}
    assert _raw(D.topn_keys_kernel(_keyed(spark, ports, ports), ["metric"])) == pytest.approx(0.7)
    # Eleven ports with equal counts: the ten lowest port numbers are chosen.
    real = {p: 1 for p in range(1, 12)}
    synth = {p: 1 for p in range(2, 13)}
    assert _raw(D.topn_keys_kernel(_keyed(spark, real, synth), ["metric"])) == pytest.approx(1 - 9 / 10)


def test_wasserstein_scaled_hand_example(spark):
    rows = [("m", "real", float(b), float(c)) for b, c in enumerate([1, 1, 2, 1, 1])]
    rows += [("m", "synthetic", float(b), float(c)) for b, c in enumerate([1, 0, 1, 0, 2]) if c]
    df = spark.createDataFrame(rows, "metric string, side string, x double, w double")
    assert _raw(D.wasserstein_scaled_kernel(df, ["metric"])) == pytest.approx(1 / 6)


def test_wasserstein_scaled_extremes(spark):
    one = spark.createDataFrame([("m", "real", 5.0, 3.0), ("m", "synthetic", 5.0, 1.0)], "metric string, side string, x double, w double")
    assert _raw(D.wasserstein_scaled_kernel(one, ["metric"])) == 0.0
    apart = spark.createDataFrame([("m", "real", 1.0, 3.0), ("m", "synthetic", 9.0, 1.0)], "metric string, side string, x double, w double")
    assert _raw(D.wasserstein_scaled_kernel(apart, ["metric"])) == pytest.approx(1.0)


def test_wasserstein_samples_shift(spark):
    real = [1.0, 2.0, 2.0, 7.0]
    rows = [("m", "real", v) for v in real] + [("m", "synthetic", v + 3.5) for v in real]
    df = spark.createDataFrame(rows, "metric string, side string, x double")
    assert _raw(D.wasserstein_samples_kernel(df, ["metric"])) == pytest.approx(3.5)


def test_relative_error_rules(spark):
    rows = [("a", "real", 0.0), ("a", "synthetic", 0.0), ("b", "real", 0.0), ("b", "synthetic", 2.0),
            ("c", "real", 4.0), ("c", "synthetic", 5.0), ("d", "real", 4.0), ("d", "synthetic", 40.0),
            ("e", "real", None), ("e", "synthetic", 1.0)]
    df = spark.createDataFrame(rows, "metric string, side string, value double")
    got = {r["metric"]: r["raw"] for r in D.relative_error_kernel(df, ["metric"]).collect()}
    assert got == {"a": 0.0, "b": 1.0, "c": 0.25, "d": 1.0, "e": None}


def test_round4_half_up(spark):
    df = spark.createDataFrame([(0.00015,), (0.12344,), (0.99995,)], "x double")
    assert [r[0] for r in df.select(round4("x")).collect()] == [0.0002, 0.1234, 1.0]


def test_hand_pair_scores(spark):
    pair = make_pair(spark, HAND_REAL, HAND_SYNTHETIC)
    scores = {r["metric"]: r["score"] for r in score_table(pair).collect()}
    assert scores["packet_stateless__count"] == 0.3333
    assert scores["packet_stateless_srcip_distribution"] == 0.3253
    assert scores["packet_stateless_proto_distribution"] == 0.078
    assert scores["packet_stateless_time_distribution"] == 0.1667
    assert scores["flow_srcport_stateless_packet_topnkey"] == 0.9
    assert scores["flow_srcip_stateless_packet_topnvalue"] == 0.4444
    assert scores["flow_srcip_stateful_std_interarrival_topnvalue"] == 0.5
    assert scores["flow_srcip_stateful_std_interarrival_distribution"] == 1.0
    assert scores["flow_fivetuple_stateful_byterate_topnvalue"] == 0.9744
    assert scores["flow_fivetuple_stateful_byterate_distribution"] == 0.0008
    # No source has more than ten packets: the mean-gap checks have empty profiles.
    assert scores["flow_srcip_stateful_avgpacketinterval_topnvalue"] is None
    assert scores["flow_srcip_stateful_avgpacketinterval_distribution"] is None


def test_every_metric_once_and_in_range(spark):
    pair = make_pair(spark, HAND_REAL, HAND_SYNTHETIC)
    rows = score_table(pair).collect()
    assert len(rows) == 135 and len({r["metric"] for r in rows}) == 135
    assert sorted(r["ordinal"] for r in rows) == list(range(1, 136))
    for r in rows:
        assert (r["score"] is None) == (r["status"] == "error")
        assert r["score"] is None or 0.0 <= r["score"] <= 1.0


def test_renaming_addresses_changes_nothing(spark):
    pair = make_pair(spark, HAND_REAL, HAND_SYNTHETIC)
    renamed = pair.withColumn("srcip", F.concat(F.lit("host-"), "srcip")).withColumn("dstip", F.concat(F.lit("x"), "dstip"))
    a = {r["metric"]: r["score"] for r in score_table(pair).collect()}
    b = {r["metric"]: r["score"] for r in score_table(renamed).collect()}
    assert a == b


def test_identical_traces_score_zero_except_short_top_keys(spark):
    pair = make_pair(spark, HAND_REAL, HAND_REAL)
    for r in score_table(pair, checks_of(phases={"packet", "flow_stateless"})).collect():
        if r["kernel"] == "TK":
            assert r["score"] > 0  # fewer than ten keys: overlap is divided by 10
        elif r["score"] is not None:
            assert r["score"] == 0.0, r["metric"]


def test_only_few_values_are_sorted_for_the_largest(spark):
    from pyspark.sql import functions as F

    from tracefidelity.operators import distances

    # One metric with different values, one whose values are nearly all equal, one with three values.
    rows = spark.range(20_000).select(
        F.explode(F.map_from_arrays(
            F.array(*map(F.lit, ("different", "equal", "few"))),
            F.array(F.col("id") * 1.5, F.when(F.col("id") < 4, F.col("id") + 2.0).otherwise(1.0), F.when(F.col("id") < 3, F.col("id") - 1.0)),
        )).alias("metric", "value"), F.lit("real").alias("side"),
    ).where("value is not null")
    assert distances.largest_values(rows, ["metric"], 10).groupBy("metric").count().agg(F.max("count")).first()[0] < 500
    found = {}
    for row in distances.topn_value_pairs(rows, ["metric"]).orderBy("metric", "rank").collect():
        found.setdefault(row.metric, []).append(row.real)
    assert found == {
        "different": [(20_000 - i) * 1.5 for i in range(1, 11)], "equal": [5.0, 4.0, 3.0, 2.0] + [1.0] * 6, "few": [1.0, 0.0, -1.0],
    }
