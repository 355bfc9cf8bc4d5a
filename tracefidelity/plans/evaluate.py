"""Scoring plans: profiles -> long (metric, side, key, value) rows -> kernels -> score table.

``score_table`` builds only the profiles the requested catalog rows need and reshapes
them into one long table with one row per (measure, side, key), however many metrics use
the measure.  Each distance kernel then runs once over its slice of that table,
grouped by metric, and the raw distances are joined onto the catalog so that every
requested metric yields exactly one row, also when its profile is empty.

With a ``TableStore`` the flow table, the long table and the reused run tables of the
rank-aligned kernel are written once as Parquet and read back: each is computed a
single time however many plans read it, and a lost executor never reruns the work
behind them.  Without a store the same plan runs lazily (fine for small inputs).

``scope`` columns (for example ``job_id``) let one plan score many trace pairs at once:
every profile, kernel and join is keyed by them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracefidelity.functions.scalar import finite_or_null, round4
from tracefidelity.operators import distances as D
from tracefidelity.operators import profiles as P
from tracefidelity.operators.gaps import DEFAULT_HOT_ROWS, busy_entities, split_busy
from tracefidelity.plans.catalog import CATALOG, CatalogRow
from tracefidelity.session import TableStore

# Profiles that roll up from the flow table.
FLOW_SOURCES = {"global", "srcport", "dstport", "srcip", "dstip", "ippair", "fivetuple", "proto"}

# Measures that need the packets of an entity in order.
ORDERED_MEASURES = {"std_gap", "cv_gap"}

# Kernels that compare values by their rank.
RANK_KERNELS = {"JR", "TV"}

# Profile -> its key column when a kernel aligns on keys (TK, JK) or positions (W1).
KEY_COLUMNS = {"srcport": "srcport", "dstport": "dstport", "proto": "proto", "length": "len_bucket", "time": "bucket"}


class ProfileSet:
    """Builds each profile of a trace pair at most once, on demand."""

    def __init__(
        self,
        pair: DataFrame,
        scope: Sequence[str] = (),
        hot_rows: int = DEFAULT_HOT_ROWS,
        store: TableStore | None = None,
        direct: bool = False,
        timed: bool = False,
    ):
        self.pair = pair
        self.scope = list(scope)
        self.hot_rows = hot_rows
        self.store = store
        # Aggregate flow-derived profiles straight from packets (one profile wanted).
        self.direct = direct
        # Let the flow table carry gap deviations (several timing profiles wanted).
        self.timed = timed
        self._busy_sources: DataFrame | None = None
        self._cache: dict[str, DataFrame] = {}

    def keep(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        return self.store.save(df, name, partition_by) if self.store is not None else df

    @property
    def flows(self) -> DataFrame:
        if "_flows" not in self._cache:
            flows = self._timed_flows() if self.timed else P.flow_table(self.pair, self.scope)
            self._cache["_flows"] = self.keep(flows, "flows")
        return self._cache["_flows"]

    def _timed_flows(self) -> DataFrame:
        """The flow table, with gap deviations except for flows of busy sources."""
        by_source = [*self.scope, "side", "srcip"]
        busy = busy_entities(self.pair, by_source, self.hot_rows)
        if busy is None:
            return P.timed_flow_table(self.pair, self.scope).withColumn("in_order", F.lit(True))
        quiet, hot = split_busy(self.pair, busy, by_source)
        self._busy_sources = hot.select(*self.pair.columns)
        flows = P.timed_flow_table(quiet, self.scope).withColumn("in_order", F.lit(True))
        rest = P.flow_table(self._busy_sources, self.scope).withColumn("in_order", F.lit(False))
        return flows.unionByName(rest, allowMissingColumns=True)

    def _timing(self, entity: str, deviation: bool) -> DataFrame:
        if self.timed and entity in P.SOURCE_ENTITIES:
            found = P.timing_from_flows(self.flows.where("in_order"), entity, self.scope)
            if self._busy_sources is None:
                return found
            return found.unionByName(P.timing_profile(self._busy_sources, entity, self.scope, self.hot_rows))
        flows = self._cache.get("_flows")
        if flows is not None and not deviation:
            return P.timing_from_flows(flows, entity, self.scope)
        return P.timing_profile(self.pair, entity, self.scope, self.hot_rows, deviation, flows)

    def get(self, source: str, measures: Collection[str] = ORDERED_MEASURES) -> DataFrame:
        """A profile with at least the given measures."""
        if source.startswith("timing_"):
            return self._timing(source.removeprefix("timing_"), not ORDERED_MEASURES.isdisjoint(measures))
        if source not in self._cache:
            self._cache[source] = self._build(source)
        return self._cache[source]

    def _build(self, source: str) -> DataFrame:
        sc = self.scope
        if self.direct and source == "global":
            return P.direct_global_profile(self.pair, sc)
        if self.direct and (source in P.PROFILE_SPECS or source == "fivetuple"):
            return P.direct_profile(self.pair, source, sc)
        if self.direct and source == "proto":
            return self.pair.groupBy(*sc, "side", "proto").agg(F.count(F.lit(1)).alias("packets"))
        if source == "global":
            return P.global_profile(self.flows, sc)
        if source in P.PROFILE_SPECS or source == "fivetuple":
            return P.entity_profile(self.flows, source, sc)
        if source == "proto":
            return P.proto_counts(self.flows, sc)
        if source == "length":
            return P.length_histogram(self.pair, sc)
        if source == "time":
            return P.time_histogram(self.pair, sc)
        raise KeyError(source)


def measure_table(profiles: ProfileSet, rows: Sequence[CatalogRow]) -> DataFrame:
    """All measures that the given catalog rows compare, each once, as one table.

    Columns: scope, kernels (the codes of those that use the measure), measure (its profile and
    name), side, k (key as text), korder (key as a number, for ordering keys or positions) and
    value.  Null values are dropped except for the relative error, whose null input means an
    undefined score.
    """
    sc = profiles.scope
    by_source: dict[str, dict[str, set[str]]] = defaultdict(lambda: defaultdict(set))
    for r in rows:
        by_source[r.source][r.measure].add(r.kernel)
    parts = []
    for source, measures in by_source.items():
        frame = profiles.get(source, measures)
        key = KEY_COLUMNS.get(source)
        ids = [key] if key else []
        names = {m: f"{source}.{m}" for m in measures}
        wide = frame.select(*sc, "side", *ids, *[F.col(m).cast("double").alias(name) for m, name in names.items()])
        lf = wide.unpivot([*sc, "side", *ids], [F.col(f"`{name}`") for name in names.values()], "measure", "value")
        users = {names[m]: "-".join(sorted(kernels)) for m, kernels in measures.items()}
        kernels = F.create_map(*[F.lit(x) for pair in users.items() for x in pair])[F.col("measure")]
        numeric = key is not None and dict(frame.dtypes)[key] != "string"
        parts.append(
            lf.where(F.col("value").isNotNull() | kernels.contains("RE")).select(
                *sc,
                kernels.alias("kernels"),
                "measure",
                "side",
                (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("k"),
                (F.col(key).cast("double") if numeric else F.lit(None).cast("double")).alias("korder"),
                "value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def metric_inputs(measured: DataFrame, rows: Sequence[CatalogRow], kernel: str) -> DataFrame:
    """The rows of ``measure_table`` that one kernel compares, with the ``metric`` they are for."""
    metrics: dict[str, list[str]] = defaultdict(list)
    for r in rows:
        if r.kernel == kernel:
            metrics[f"{r.source}.{r.measure}"].append(r.metric)
    of = F.create_map(*[x for m, names in metrics.items() for x in (F.lit(m), F.array(*map(F.lit, names)))])
    used = measured.where(F.col("kernels").contains(kernel) & F.col("measure").isin(*metrics))
    if kernel != "RE":
        used = used.where(F.col("value").isNotNull())
    return used.withColumn("metric", F.explode(of[F.col("measure")])).drop("kernels", "measure")


def long_table(profiles: ProfileSet, rows: Sequence[CatalogRow]) -> DataFrame:
    """What the metrics of one kernel compare: scope, metric, side, k, korder and value."""
    (kernel,) = {r.kernel for r in rows}
    return metric_inputs(measure_table(profiles, rows), rows, kernel)


def compared_measures(
    pair: DataFrame, rows: Sequence[CatalogRow], scope: Sequence[str], hot_rows: int, store: TableStore | None
) -> DataFrame:
    """The ``measure_table`` of a trace pair, written once if there is a store."""
    flow_sources = {r.source for r in rows} & FLOW_SOURCES
    ordered = {r.source for r in rows if r.measure in ORDERED_MEASURES} & {f"timing_{e}" for e in P.SOURCE_ENTITIES}
    profiles = ProfileSet(pair, scope, hot_rows, store, direct=len(flow_sources) <= 1, timed=len(ordered) > 1)
    return profiles.keep(measure_table(profiles, rows), "measures", partition_by=["kernels"])


def ranked_measures(measured: DataFrame, rows: Sequence[CatalogRow], scope: Sequence[str], keep=D._identity) -> DataFrame:
    """``measured`` for the kernels that compare values by rank, as ``rank_runs``.

    The values are put in order once for all scores and chart series.  If no kernel needs all
    ranks, the largest values are found without an order, so ``measured`` is returned as it is.
    """
    if all(r.kernel != "JR" for r in rows):
        return measured
    used = measured.where(F.col("value").isNotNull() & (F.col("kernels").contains("JR") | F.col("kernels").contains("TV")))
    return D.rank_runs(used, [*scope, "kernels", "measure"], keep)


def raw_scores(
    measured: DataFrame,
    rows: Sequence[CatalogRow],
    scope: Sequence[str] = (),
    top_n: int = D.TOP_N,
    keep=D._identity,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """(scope, metric, raw) for every requested metric whose profiles are not both empty."""
    sc = list(scope)
    unit = [*sc, "metric"]
    bounded = not sc
    kernels = sorted({r.kernel for r in rows})
    if ranked is None:
        ranked = ranked_measures(measured, rows, sc, keep)
    results = []
    for kernel in kernels:
        df = metric_inputs(ranked if kernel in RANK_KERNELS else measured, rows, kernel)
        if kernel == "RE":
            results.append(D.relative_error_kernel(df, unit))
        elif kernel == "TK":
            results.append(D.topn_keys_kernel(df, unit, top_n))
        elif kernel == "TV":
            results.append(D.topn_values_kernel(df, unit, top_n))
        elif kernel == "JK":
            results.append(D.js_keyed_kernel(df, unit, bounded_units=bounded))
        elif kernel == "JR":
            results.append(D.js_ranked_kernel(df, unit, bounded_units=bounded, keep=keep))
        elif kernel == "W1":
            pos = df.select(*unit, "side", F.col("korder").alias("x"), F.col("value").alias("w"))
            results.append(D.wasserstein_scaled_kernel(pos, unit))
    return reduce(DataFrame.unionByName, [r.select(*unit, "raw") for r in results])


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("phase", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("phase_ordinal", T.IntegerType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("sub_section", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("kernel", T.StringType()),
    ]
)


def catalog_frame(spark: SparkSession, rows: Sequence[CatalogRow] = CATALOG) -> DataFrame:
    data = [tuple(getattr(r, f.name) for f in CATALOG_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, CATALOG_SCHEMA)


def score_table(
    pair: DataFrame,
    rows: Sequence[CatalogRow] = CATALOG,
    scope: Sequence[str] = (),
    hot_rows: int = DEFAULT_HOT_ROWS,
    top_n: int = D.TOP_N,
    store: TableStore | None = None,
    units: DataFrame | None = None,
    measured: DataFrame | None = None,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """One row per (scope, requested metric): catalog fields, ``score`` and ``status``.

    ``units`` lists the scope values to report, by default those that occur in ``pair``.
    ``measured`` has the pair's ``compared_measures`` and ``ranked`` its ``ranked_measures``, if
    they are there already.

    The score is the raw distance rounded to 4 decimals, half up.  A metric whose
    profiles are both empty, or whose distance is undefined, gets a null score and
    status 'error'.
    """
    scope = list(scope)
    spark = pair.sparkSession
    if store is None and any(r.kernel == "JR" for r in rows):
        # The rank-aligned kernel reads its run tables several times: write them once.
        store = TableStore(spark, name="scores")
    if measured is None:
        measured = compared_measures(pair, rows, scope, hot_rows, store)
    raw = raw_scores(measured, rows, scope, top_n, keep=store.save if store else D._identity, ranked=ranked)
    if scope:
        # Each scope value (for example each job) gets the whole requested catalog.
        entries = F.array(*[
            F.struct(*[F.lit(getattr(r, f.name)).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])
            for r in rows
        ])
        units = (pair if units is None else units).select(*scope).distinct().select(*scope, F.inline(entries))
        joined = units.join(raw, on=[*scope, "metric"], how="left")
    else:
        joined = catalog_frame(spark, rows).join(F.broadcast(raw), on="metric", how="left")
    score = round4(finite_or_null(F.col("raw")))
    return joined.select(
        *scope,
        "phase",
        "ordinal",
        "phase_ordinal",
        "query_id",
        "section",
        "sub_section",
        "description",
        "metric",
        "kernel",
        score.alias("score"),
        F.when(score.isNull(), F.lit("error")).otherwise(F.lit("success")).alias("status"),
    )
