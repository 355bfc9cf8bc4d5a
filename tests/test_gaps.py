"""The time-sliced gap window equals the plain entity window, hot entities included."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tracefidelity.operators import gaps
from tracefidelity.operators.gaps import busy_entities, gap_statistics, inter_arrival_gaps
from tracefidelity.operators.prefix import in_blocks
from tracefidelity.operators.profiles import timed_flow_table, timing_from_flows, timing_profile
from tracefidelity.plans.catalog import checks_of
from tracefidelity.plans.evaluate import score_table
from tracefidelity.sources.packets import load_trace_pair
from tests.helpers import make_pair, sorted_rows


@pytest.fixture(autouse=True)
def all_slices(spark):
    """Small slices aren't merged, so that small tables have several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _plain_gaps(pair, keys):
    in_time = Window.partitionBy("side", *keys).orderBy(F.col("time").asc_nulls_first())
    return pair.select("side", *keys, "time", (F.col("time") - F.lag("time").over(in_time)).alias("gap"))


def _hot_pair(spark):
    # One busy source with bursts (equal times), a packet without time, and quiet ones.
    real = [(float(t // 3 * 7), 10.0, "G", "S", 1, 2, "TCP") for t in range(300)]
    real += [(None, 10.0, "G", "S", 1, 2, "TCP"), (5.0, 1.0, "Q", "S", 3, 4, "UDP"), (1.0, 1.0, "Q", "S", 3, 4, "UDP")]
    real += [(float(t), 2.0, None, "S", 9, 9, "TCP") for t in range(0, 120, 3)]
    synth = [(float(t * t % 977), 5.0, "H", "T", 1, 2, "TCP") for t in range(250)] + [(3.0, 1.0, "R", "T", 1, 2, "TCP")]
    return make_pair(spark, real, synth)


def test_sliced_equals_plain_on_hot_entities(spark):
    pair = _hot_pair(spark)
    for keys in (["srcip"], ["srcip", "dstip"], ["srcip", "dstip", "srcport", "dstport", "proto"]):
        plain = _plain_gaps(pair, keys)
        sliced = inter_arrival_gaps(pair, keys, hot_rows=17).select("side", *keys, "time", "gap")
        assert sorted_rows(plain.collect()) == sorted_rows(sliced.collect())


def test_sliced_equals_plain_on_dirty_tables(spark, odd_dir):
    pair = load_trace_pair(spark, odd_dir)
    plain = _plain_gaps(pair, ["dstip"])
    sliced = inter_arrival_gaps(pair, ["dstip"], hot_rows=500).select("side", "dstip", "time", "gap")
    assert sliced.count() == pair.count()
    assert plain.exceptAll(sliced).count() == 0 and sliced.exceptAll(plain).count() == 0


def test_timing_profile_rules(spark):
    pair = _hot_pair(spark)
    rows = {(r["side"], r["srcip"]): r for r in timing_profile(pair, "srcip").collect()}
    q = rows[("real", "Q")]
    assert q["packets"] == 2 and q["duration"] == 4.0
    assert q["avg_gap"] is None  # mean gap needs more than 10 packets for sources
    assert q["std_gap"] == 0.0  # one gap: deviation 0, kept
    assert q["byte_rate"] == 2.0 / 4.0
    r = rows[("synthetic", "R")]
    assert r["duration"] == 0.0 and r["byte_rate"] is None and r["std_gap"] is None


def test_timing_phase_scores_equal_with_and_without_slicing(spark, odd_dir):
    pair = load_trace_pair(spark, odd_dir)
    rows = checks_of(phases={"flow_stateful"})
    plain = {r["metric"]: r["score"] for r in score_table(pair, rows).collect()}
    sliced = {r["metric"]: r["score"] for r in score_table(pair, rows, hot_rows=301).collect()}
    assert plain == sliced and len(plain) == 40


def test_a_burst_at_one_time_is_cut_into_slices(spark):
    pair = make_pair(spark, [(5.0, 1.0, "G", "S", 1, 2, "TCP")] * 400 + [(9.0, 1.0, "G", "S", 1, 2, "TCP")], [])
    blocks = in_blocks(pair.withColumn("tie", F.monotonically_increasing_id()), "srcip", "time", "tie")
    assert blocks.groupBy("_blk").count().agg(F.max("count")).first()[0] < 150
    gaps = [row.gap for row in inter_arrival_gaps(pair, ["srcip"], hot_rows=10).collect()]
    assert sorted(gaps, key=lambda gap: -1 if gap is None else gap) == [None] + [0.0] * 399 + [4.0]


def test_durations_and_rates_need_no_order(spark, odd_dir):
    pair = load_trace_pair(spark, odd_dir)
    columns = ["side", "srcip", "packets", "avg_gap", "duration", "byte_rate"]
    unordered = timing_profile(pair, "srcip", deviation=False)
    assert "Window" not in unordered._jdf.queryExecution().optimizedPlan().toString()
    assert sorted_rows(unordered.select(columns).collect()) == sorted_rows(timing_profile(pair, "srcip").select(columns).collect())


def test_nothing_is_written_without_a_busy_entity(spark, monkeypatch):
    def write(*args, **kwargs):
        raise AssertionError("a table was written")

    monkeypatch.setattr(gaps.TableStore, "save", write)
    pair = _hot_pair(spark)
    assert busy_entities(pair, ["side", "srcip"], hot_rows=301) is None
    assert inter_arrival_gaps(pair, ["srcip"], hot_rows=301).count() == pair.count()
    assert gap_statistics(pair, ["srcip"], hot_rows=301).count() == 5


def test_merged_states_equal_one_window(spark, odd_dir):
    for pair, hot_rows in ((_hot_pair(spark), 17), (load_trace_pair(spark, odd_dir), 100)):
        for keys in (["srcip"], ["dstip"]):
            columns = ["side", *keys, "packets", "times", "t0", "t1", "bytes", "std_gap"]
            plain = sorted_rows(gap_statistics(pair, keys).select(columns).collect())
            merged = sorted_rows(gap_statistics(pair, keys, hot_rows=hot_rows).select(columns).collect())
            assert len(plain) == len(merged)
            for one, other in zip(plain, merged, strict=True):
                assert one[:-1] == other[:-1] and one[-1] == (other[-1] if other[-1] is None else pytest.approx(other[-1], rel=1e-9))


def test_a_burst_and_equal_gaps_merge_to_no_deviation(spark):
    steps = [(float(t) * 0.1, 1.0, "G", "S", 1, 2, "TCP") for t in range(400)]
    burst = [(5.0, 1.0, "H", "S", 1, 2, "TCP")] * 400
    found = {r.srcip: r for r in gap_statistics(make_pair(spark, steps + burst, []), ["srcip"], hot_rows=20).collect()}
    assert found["G"].std_gap < 1e-12 and found["H"].std_gap == 0.0 and found["H"].times == 400


def test_flow_table_gives_the_timing_of_sources_pairs_and_flows(spark, odd_dir):
    pair = load_trace_pair(spark, odd_dir)
    flows = timed_flow_table(pair)
    for entity in ("srcip", "ippair", "fivetuple"):
        own = timing_profile(pair, entity)
        rolled = timing_from_flows(flows, entity).select(own.columns)
        assert sorted_rows([[round(x, 6) if isinstance(x, float) else x for x in r] for r in rolled.collect()]) == sorted_rows(
            [[round(x, 6) if isinstance(x, float) else x for x in r] for r in own.collect()]
        )


def test_tasks_hold_few_packets_however_well_these_compress(spark, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    monkeypatch.setattr(gaps, "TASK_ROWS", 50)
    pair = make_pair(spark, [(float(t), 1.0, f"S{t % 400}", "D", 1, 2, "TCP") for t in range(4000)], [])
    for found in (inter_arrival_gaps(pair, ["srcip"]), gap_statistics(pair, ["srcip"]), timed_flow_table(pair)):
        per_task = found.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        assert per_task[0] < per_task[1] / 20
