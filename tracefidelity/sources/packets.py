"""Packet traces: the seven trace columns, read by name, and the real/synthetic pair.

A trace is an unordered bag of packets with no key; duplicate rows are packets too.
A trace pair is one DataFrame with a ``side`` column ('real' or 'synthetic'), so every
profile is a single grouped aggregate over both traces instead of two plans.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The trace columns and the types every profile works with.  Times are microseconds and
# lengths bytes; both are doubles because synthetic traces carry fractional values.
TRACE_TYPES = {
    "time": "double",
    "pkt_len": "double",
    "srcip": "string",
    "dstip": "string",
    "srcport": "int",
    "dstport": "int",
    "proto": "string",
}
TRACE_COLUMNS = tuple(TRACE_TYPES)
SIDES = ("real", "synthetic")

REAL_TABLE = "real_packets"
SYNTHETIC_TABLE = "synthetic_packets"

# Delimiters that CSV files are looked through for, and how many lines decide.
DELIMITERS = (",", ";", "\t", "|")
SAMPLE_LINES = 100


class MissingTraceColumns(ValueError):
    """A trace lacks one or more of the seven required columns."""

    def __init__(self, missing):
        self.missing = sorted(missing)
        super().__init__("missing trace columns: " + ", ".join(self.missing))


def project_trace(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep the seven trace columns, matched by name ignoring case, cast to their types.

    Extra columns are dropped before anything reads them, so the scan prunes them.
    NaN in a numeric column is treated like a missing value.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in TRACE_COLUMNS if c not in by_lower]
    if missing:
        raise MissingTraceColumns(missing)
    cols = []
    for name, typ in TRACE_TYPES.items():
        c = F.col(f"`{by_lower[name]}`")
        if typ != "string" and df.schema[by_lower[name]].dataType == StringType():
            c = c.try_cast("double")  # "80.0" is a port too, "N/A" is a missing one
        if typ == "double":
            c = c.cast("double")
            c = F.when(~F.isnan(c), c)
        else:
            c = c.cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols, *extra)


def pair_traces(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union both traces, tagged by side, with the seven trace columns."""
    r = project_trace(real).select(F.lit("real").alias("side"), *TRACE_COLUMNS)
    s = project_trace(synthetic).select(F.lit("synthetic").alias("side"), *TRACE_COLUMNS)
    return r.unionByName(s)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_trace_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trace pair from ``real_packets`` and ``synthetic_packets`` in a folder."""
    return pair_traces(
        read_table(spark, data_dir, REAL_TABLE), read_table(spark, data_dir, SYNTHETIC_TABLE)
    )


def find_delimiter(lines: Sequence[str]) -> str:
    """The delimiter of a CSV text, from its first lines.

    Of the usual delimiters it is the one that finds the most trace columns in the header, then
    the one that cuts the most lines into as many fields as the header.  Quoted fields may hold
    any of them.
    """

    def fit(delimiter: str) -> tuple[int, int]:
        header, *rows = list(csv.reader(lines, delimiter=delimiter)) or [[]]
        names = {name.strip().lower() for name in header}
        return len(names.intersection(TRACE_COLUMNS)), sum(len(row) == len(header) for row in rows)

    return max(DELIMITERS, key=fit)


def detect_delimiter(spark: SparkSession, path: str) -> str:
    """The delimiter of the CSV files in ``path``, which share it."""
    return find_delimiter([row.value for row in spark.read.text(path).limit(SAMPLE_LINES).collect()])


def read_trace_csv(spark: SparkSession, path: str, delimiter: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """A trace from CSV files with a header, columns matched by name in any order and case.

    Without a ``delimiter`` it is found from the first lines.
    Fields may stand in double quotes, with double quotes inside them doubled.  ``extra`` names
    further columns to keep, as text.  Values are read as text and cast by name, since a schema
    given to the CSV reader would bind columns by position.
    """
    delimiter = delimiter or detect_delimiter(spark, path)
    options = {"header": "true", "inferSchema": "false", "sep": delimiter, "escape": '"'}
    options |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    table = spark.read.options(**options).csv(path)
    table = table.toDF(*[name.strip() for name in table.columns])
    return project_trace(table, extra)
