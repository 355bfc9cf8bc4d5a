from __future__ import annotations

import math

from pyspark.sql import SparkSession

from tracefidelity.sources.packets import pair_traces

TRACE_SCHEMA = "time double, pkt_len double, srcip string, dstip string, srcport int, dstport int, proto string"


def make_pair(spark: SparkSession, real_rows, synthetic_rows):
    real = spark.createDataFrame(real_rows, TRACE_SCHEMA)
    synth = spark.createDataFrame(synthetic_rows, TRACE_SCHEMA)
    return pair_traces(real, synth)


# A hand-sized pair: three real sources (A sends three packets one and three seconds
# apart, B a duplicated packet, C one packet) and two synthetic sources.
HAND_REAL = [
    (0.0, 100.0, "A", "X", 1000, 80, "TCP"),
    (1000000.0, 200.0, "A", "X", 1000, 80, "TCP"),
    (4000000.0, 300.0, "A", "X", 1000, 80, "TCP"),
    (2000000.0, 60.0, "B", "X", 2000, 53, "UDP"),
    (2000000.0, 60.0, "B", "X", 2000, 53, "UDP"),
    (3000000.0, 1500.0, "C", "Y", 3000, 443, "TCP"),
]
HAND_SYNTHETIC = [
    (0.0, 100.0, "P", "Z", 1000, 80, "TCP"),
    (2000000.0, 100.0, "P", "Z", 1000, 80, "TCP"),
    (4000000.0, 300.0, "P", "Z", 1000, 80, "TCP"),
    (4000000.0, 60.0, "Q", "Z", 4000, 53, "UDP"),
]


def norm(v):
    """Floats compared to 10 significant digits: engines sum in different orders."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    return v


def sorted_rows(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
