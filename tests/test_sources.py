"""Reading traces from CSV files and projecting the trace columns by name."""

from __future__ import annotations

import os

import pytest

from tracefidelity.sources.packets import MissingTraceColumns, detect_delimiter, pair_traces, project_trace, read_trace_csv


def test_read_csv_by_header_name(spark, scratch):
    # Made-up capture rows for the test, columns in a different order with an extra column.
    path = os.path.join(scratch, "trace.csv")
    with open(path, "w") as fh:
        fh.write("SrcIP,dstip,TIME,pkt_len,srcport,dstport,proto,ttl\n")
        fh.write("10.0.0.1,10.0.0.2,5,60,80,443,TCP,64\n")
        fh.write("10.0.0.3,10.0.0.2,7.5,1500,53,53,UDP,60\n")
    df = read_trace_csv(spark, path)
    assert df.columns == ["time", "pkt_len", "srcip", "dstip", "srcport", "dstport", "proto"]
    rows = sorted(df.collect())
    assert rows[0]["time"] == 5.0 and rows[1]["time"] == 7.5 and rows[1]["srcport"] == 53


def test_semicolon_files(spark, scratch):
    path = os.path.join(scratch, "semi.csv")
    with open(path, "w") as fh:
        fh.write("time;pkt_len;srcip;dstip;srcport;dstport;proto\n1;2;a;b;3;4;TCP\n")
    assert read_trace_csv(spark, path, delimiter=";").count() == 1


def test_missing_column_is_reported(spark):
    df = spark.createDataFrame([(1.0, "a")], "time double, srcip string")
    with pytest.raises(MissingTraceColumns) as err:
        project_trace(df)
    assert "pkt_len" in str(err.value)


def test_pair_tags_sides(spark):
    real = spark.createDataFrame([(1.0, 2.0, "a", "b", 1, 2, "TCP")], "time double, pkt_len double, srcip string, dstip string, srcport int, dstport int, proto string")
    got = sorted(r["side"] for r in pair_traces(real, real).collect())
    assert got == ["real", "synthetic"]


def test_text_ports_with_a_decimal_point_or_no_number(spark):
    row = ("1", "60", "A", "B", "80.0", "N/A", "TCP")
    columns = ["time", "pkt_len", "srcip", "dstip", "srcport", "dstport", "proto"]
    found = project_trace(spark.createDataFrame([row], columns)).first()
    assert (found.srcport, found.dstport, found.time) == (80, None, 1.0)


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_delimiter_is_found_among_others(spark, scratch, delimiter):
    # Made-up rows whose note holds all delimiters and quotation marks.
    path = os.path.join(scratch, "any.csv")
    header = ["note", "time", "pkt_len", "srcip", "dstip", "srcport", "dstport", "proto"]
    row = ['"a,b;c\td|""e"""', "1", "", '"A"', '""', "3", "4", '"TCP"']
    with open(path, "w") as fh:
        fh.write("\n".join(delimiter.join(x) for x in (header, row, row)) + "\n")
    assert detect_delimiter(spark, path) == delimiter
    found = read_trace_csv(spark, path, extra=["note"]).collect()
    assert len(found) == 2 and found[0].note == 'a,b;c\td|"e"' and found[0].pkt_len is None and found[0].srcport == 3
