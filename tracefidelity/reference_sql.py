"""Reference SQL for the trace comparison jobs, written for DuckDB.

Each constant states in plain SQL what one job returns, over views named like the
tables (``real_packets``, ``synthetic_packets``).  The statements use the simplest
possible form of each distance (full sorts, full outer joins on rank, one window over
all rows), independent of the distributed Spark plans, so the tests can compare the two.
"""

from __future__ import annotations

from tracefidelity.plans.catalog import CATALOG

# The trace pair: both traces by column name, lengths and times as doubles.
PAIR = """pair AS (
  SELECT 'real' AS side, CAST(time AS DOUBLE) AS time, CAST(pkt_len AS DOUBLE) AS pkt_len,
         srcip, dstip, CAST(srcport AS INTEGER) AS srcport, CAST(dstport AS INTEGER) AS dstport, proto
  FROM real_packets
  UNION ALL
  SELECT 'synthetic', CAST(time AS DOUBLE), CAST(pkt_len AS DOUBLE),
         srcip, dstip, CAST(srcport AS INTEGER), CAST(dstport AS INTEGER), proto
  FROM synthetic_packets)"""

ROUND = "FLOOR(({x}) * 10000 + 0.500001) / 10000"

_KEYS = {
    "srcport": ["srcport"],
    "dstport": ["dstport"],
    "srcip": ["srcip"],
    "dstip": ["dstip"],
    "ippair": ["srcip", "dstip"],
    "fivetuple": ["srcip", "dstip", "srcport", "dstport", "proto"],
}

_MEASURES = {
    "packets": "COUNT(*)",
    "bytes": "SUM(pkt_len)",
    "n_srcip": "COUNT(DISTINCT srcip)",
    "n_dstip": "COUNT(DISTINCT dstip)",
    "n_srcport": "COUNT(DISTINCT srcport)",
    "n_dstport": "COUNT(DISTINCT dstport)",
    "n_proto": "COUNT(DISTINCT proto)",
    "n_dstipport": "COUNT(DISTINCT struct_pack(a := dstip, b := dstport))",
    "n_srcipport": "COUNT(DISTINCT struct_pack(a := srcip, b := srcport))",
    "n_flows": "COUNT(DISTINCT struct_pack(a := srcip, b := dstip, c := srcport, d := dstport, e := proto))",
}

_MEAN_GAP_MIN = {"srcip": 10, "dstip": 1, "ippair": 1, "fivetuple": 1}


def gaps_cte(entity: str) -> str:
    keys = ", ".join(_KEYS[entity])
    return f"""gaps AS (
  SELECT side, {keys}, time, pkt_len,
         time - LAG(time) OVER (PARTITION BY side, {keys} ORDER BY time ASC NULLS FIRST) AS gap
  FROM pair)"""


def timing_cte(entity: str) -> str:
    keys = ", ".join(_KEYS[entity])
    n = _MEAN_GAP_MIN[entity]
    return f"""timing AS (
  SELECT side, {keys}, COUNT(*) AS packets,
         CASE WHEN COUNT(*) > {n} THEN AVG(gap) END AS avg_gap,
         MAX(time) - MIN(time) AS duration,
         CASE WHEN COUNT(*) > 1 THEN SUM(pkt_len) / CASE WHEN MAX(time) - MIN(time) = 0 THEN 1
              ELSE MAX(time) - MIN(time) END END AS byte_rate,
         STDDEV_POP(gap) AS std_gap,
         CASE WHEN AVG(gap) > 0 THEN STDDEV_POP(gap) / AVG(gap) END AS cv_gap,
         SUM(pkt_len) / CASE WHEN MAX(time) - MIN(time) = 0 THEN 1 ELSE MAX(time) - MIN(time) END AS byte_rate_all
  FROM gaps GROUP BY side, {keys})"""


def _profile_cte(source: str, measure: str) -> str:
    """prof(side, key, v): one value per entity and side."""
    if source.startswith("timing_"):
        entity = source[len("timing_"):]
        keys = ", ".join(_KEYS[entity])
        return f"{gaps_cte(entity)},\n{timing_cte(entity)},\nprof AS (SELECT side, NULL AS key, CAST({measure} AS DOUBLE) AS v FROM timing)"
    if source == "proto":
        return "prof AS (SELECT side, proto AS key, CAST(COUNT(*) AS DOUBLE) AS v FROM pair GROUP BY side, proto)"
    if source == "length":
        return "prof AS (SELECT side, CAST(FLOOR(pkt_len) AS BIGINT) AS key, CAST(COUNT(*) AS DOUBLE) AS v FROM pair GROUP BY side, FLOOR(pkt_len))"
    keys = _KEYS[source]
    key = keys[0] if len(keys) == 1 else "NULL"
    return (
        f"prof AS (SELECT side, {key} AS key, CAST({_MEASURES[measure]} AS DOUBLE) AS v "
        f"FROM pair GROUP BY side, {', '.join(keys)})"
    )


_JS = """CASE WHEN n = 0 THEN NULL WHEN rt = 0 AND st = 0 THEN 0 WHEN rt = 0 OR st = 0 THEN 1
  ELSE SQRT(GREATEST(0, SUM(
    (CASE WHEN r > 0 THEN (r / rt) * LOG2((r / rt) / ((r / rt + s / st) / 2)) ELSE 0 END
   + CASE WHEN s > 0 THEN (s / st) * LOG2((s / st) / ((r / rt + s / st) / 2)) ELSE 0 END) / 2))) END"""


def _kernel_sql(kernel: str) -> str:
    """SELECT producing one column ``raw`` from prof(side, key, v)."""
    if kernel == "TV":
        return """SELECT AVG(ABS(r - s) / (r + s + 1e-12)) AS raw FROM (
  SELECT rk, COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0) AS r,
             COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0) AS s
  FROM (SELECT side, v, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC) AS rk
        FROM prof WHERE v IS NOT NULL) WHERE rk <= 10 GROUP BY rk)"""
    if kernel == "TK":
        return """SELECT CASE WHEN (SELECT COUNT(*) FROM prof WHERE v IS NOT NULL) = 0 THEN NULL
  ELSE 1 - (SELECT COUNT(*) FROM
      (SELECT key FROM (SELECT side, key, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC, key ASC NULLS LAST) AS rk
                        FROM prof WHERE v IS NOT NULL) WHERE rk <= 10 AND side = 'real') a
      JOIN (SELECT key FROM (SELECT side, key, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC, key ASC NULLS LAST) AS rk
                        FROM prof WHERE v IS NOT NULL) WHERE rk <= 10 AND side = 'synthetic') b
      ON a.key IS NOT DISTINCT FROM b.key) / 10.0 END AS raw"""
    if kernel == "JK":
        return f"""SELECT {_JS} AS raw FROM (
  SELECT key, GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0), 0) AS r,
              GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0), 0) AS s
  FROM prof WHERE v IS NOT NULL GROUP BY key) al,
  (SELECT SUM(r) AS rt, SUM(s) AS st, COUNT(*) AS n FROM (
     SELECT key, GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0), 0) AS r,
                 GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0), 0) AS s
     FROM prof WHERE v IS NOT NULL GROUP BY key)) t
GROUP BY rt, st, n"""
    if kernel == "JR":
        return f"""SELECT {_JS} AS raw FROM (
  SELECT COALESCE(a.v, 0) AS r, COALESCE(b.v, 0) AS s FROM
    (SELECT GREATEST(v, 0) AS v, ROW_NUMBER() OVER (ORDER BY v DESC) AS rk FROM prof WHERE side = 'real' AND v IS NOT NULL) a
    FULL OUTER JOIN
    (SELECT GREATEST(v, 0) AS v, ROW_NUMBER() OVER (ORDER BY v DESC) AS rk FROM prof WHERE side = 'synthetic' AND v IS NOT NULL) b
    ON a.rk = b.rk) al,
  (SELECT COALESCE(SUM(GREATEST(v, 0)) FILTER (WHERE side = 'real'), 0) AS rt,
          COALESCE(SUM(GREATEST(v, 0)) FILTER (WHERE side = 'synthetic'), 0) AS st,
          COUNT(*) AS n FROM prof WHERE v IS NOT NULL) t
GROUP BY rt, st, n"""
    raise KeyError(kernel)


_GLOBAL = {
    "packets": "CAST(COUNT(*) AS DOUBLE)",
    "n_srcip": "CAST(COUNT(DISTINCT srcip) AS DOUBLE)",
    "n_dstip": "CAST(COUNT(DISTINCT dstip) AS DOUBLE)",
    "n_srcport": "CAST(COUNT(DISTINCT srcport) AS DOUBLE)",
    "n_dstport": "CAST(COUNT(DISTINCT dstport) AS DOUBLE)",
    "n_proto": "CAST(COUNT(DISTINCT proto) AS DOUBLE)",
    "bytes": "SUM(pkt_len)",
    "avg_len": "AVG(pkt_len)",
}

_RE = """SELECT CASE WHEN r IS NULL OR s IS NULL THEN NULL WHEN r = 0 THEN CASE WHEN s > 0 THEN 1.0 ELSE 0.0 END
  ELSE LEAST(ABS(r - s) / r, 1.0) END AS raw FROM (
  SELECT (SELECT {m} FROM pair WHERE side = 'real') AS r, (SELECT {m} FROM pair WHERE side = 'synthetic') AS s)"""

_W1 = """SELECT CASE WHEN MAX(rt) = 0 OR MAX(st) = 0 THEN NULL WHEN MAX(bmax) = MAX(bmin) THEN 0
  ELSE SUM(ABS(cr / rt - cs / st) * COALESCE(nb - b, 0)) / (MAX(bmax) - MAX(bmin)) END AS raw FROM (
  SELECT b, SUM(r) OVER (ORDER BY b) AS cr, SUM(s) OVER (ORDER BY b) AS cs, LEAD(b) OVER (ORDER BY b) AS nb FROM (
    SELECT FLOOR(time / 1000000) AS b, CAST(COUNT(*) FILTER (WHERE side = 'real') AS DOUBLE) AS r,
           CAST(COUNT(*) FILTER (WHERE side = 'synthetic') AS DOUBLE) AS s
    FROM pair WHERE time IS NOT NULL GROUP BY FLOOR(time / 1000000))) c,
  (SELECT CAST(COUNT(*) FILTER (WHERE side = 'real') AS DOUBLE) AS rt,
          CAST(COUNT(*) FILTER (WHERE side = 'synthetic') AS DOUBLE) AS st,
          MIN(FLOOR(time / 1000000)) AS bmin, MAX(FLOOR(time / 1000000)) AS bmax
   FROM pair WHERE time IS NOT NULL) t"""


def metric_sql(metric: str) -> str:
    """A statement returning (query_id, metric, score) for one catalog metric."""
    row = next(r for r in CATALOG if r.metric == metric)
    if row.kernel == "RE":
        body = f"WITH {PAIR}\n{_RE.format(m=_GLOBAL[row.measure])}"
    elif row.kernel == "W1":
        body = f"WITH {PAIR}\n{_W1}"
    else:
        body = f"WITH {PAIR},\n{_profile_cte(row.source, row.measure)}\n{_kernel_sql(row.kernel)}"
    score = ROUND.format(x="raw")
    return f"SELECT '{row.query_id}' AS query_id, '{row.metric}' AS metric, {score} AS score FROM (\n{body})"


def check_sql(*metrics: str) -> str:
    return "\nUNION ALL\n".join(metric_sql(m) for m in metrics)


def _check_metrics(query_id: str) -> list[str]:
    return [r.metric for r in CATALOG if r.query_id == query_id]


# ---- statements per job -----------------------------------------------------------

P_COUNT_SQL = check_sql(*_check_metrics("P-COUNT"))
P_LEN_AVG_SQL = check_sql(*_check_metrics("P-LEN-AVG"))
P_SRCPORT_CD_SQL = check_sql(*_check_metrics("P-SRCPORT-CD"))
P_SRCIP_DIST_SQL = check_sql(*_check_metrics("P-SRCIP-DIST"))
P_PROTO_DIST_SQL = check_sql(*_check_metrics("P-PROTO-DIST"))
P_LEN_DIST_SQL = check_sql(*_check_metrics("P-LEN-DIST"))
P_TIME_DIST_SQL = check_sql(*_check_metrics("P-TIME-DIST"))
SP_PKT_SQL = check_sql(*_check_metrics("SP-PKT"))
SP_BYTE_SQL = check_sql(*_check_metrics("SP-BYTE"))
SP_CD_DSTIPPORT_SQL = check_sql(*_check_metrics("SP-CD-DSTIPPORT"))
DP_CD_FLOW_SQL = check_sql(*_check_metrics("DP-CD-FLOW"))
SI_PKT_SQL = check_sql(*_check_metrics("SI-PKT"))
SI_BYTE_SQL = check_sql(*_check_metrics("SI-BYTE"))
DI_CD_SRCIPPORT_SQL = check_sql(*_check_metrics("DI-CD-SRCIPPORT"))
PR_CD_FLOW_SQL = check_sql(*_check_metrics("PR-CD-FLOW"))
FT_PKT_SQL = check_sql(*_check_metrics("FT-PKT"))
SI_AINT_SQL = check_sql(*_check_metrics("SI-AINT"))
SI_DUR_SQL = check_sql(*_check_metrics("SI-DUR"))
SI_SINT_SQL = check_sql(*_check_metrics("SI-SINT"))
DI_AINT_SQL = check_sql(*_check_metrics("DI-AINT"))
PR_BRATE_SQL = check_sql(*_check_metrics("PR-BRATE"))
FT_CINT_SQL = check_sql(*_check_metrics("FT-CINT"))
FT_BRATE_DIST_SQL = check_sql("flow_fivetuple_stateful_byterate_distribution")
FT_BRATE_TOPN_SQL = check_sql("flow_fivetuple_stateful_byterate_topnvalue")


def _suite_sql(phase: str) -> str:
    rows = [r for r in CATALOG if r.phase == phase]
    parts = [
        f"SELECT '{r.phase}' AS phase, {r.phase_ordinal} AS ordinal, query_id, metric, score, "
        f"CASE WHEN score IS NULL THEN 'error' ELSE 'success' END AS status FROM ({metric_sql(r.metric)})"
        for r in rows
    ]
    return "\nUNION ALL\n".join(parts)


SUITE_PACKET_SQL = _suite_sql("packet")
SUITE_FLOW_STATELESS_SQL = _suite_sql("flow_stateless")
SUITE_FLOW_STATEFUL_SQL = _suite_sql("flow_stateful")


def _gaps_sql(entity: str) -> str:
    keys = ", ".join(_KEYS[entity])
    return f"WITH {PAIR},\n{gaps_cte(entity)}\nSELECT side, {keys}, time, gap FROM gaps"


GAPS_SRCIP_SQL = _gaps_sql("srcip")
GAPS_DSTIP_SQL = _gaps_sql("dstip")
GAPS_IPPAIR_SQL = _gaps_sql("ippair")
GAPS_FIVETUPLE_SQL = _gaps_sql("fivetuple")


def _timing_sql(entity: str) -> str:
    keys = ", ".join(_KEYS[entity])
    extra = ", byte_rate_all" if entity == "fivetuple" else ""
    return (
        f"WITH {PAIR},\n{gaps_cte(entity)},\n{timing_cte(entity)}\n"
        f"SELECT side, {keys}, packets, avg_gap, CAST(duration AS DOUBLE) AS duration, byte_rate, std_gap, cv_gap{extra} FROM timing"
    )


TIMING_SRCIP_SQL = _timing_sql("srcip")
TIMING_DSTIP_SQL = _timing_sql("dstip")
TIMING_IPPAIR_SQL = _timing_sql("ippair")
TIMING_FIVETUPLE_SQL = _timing_sql("fivetuple")

_PROFILE_COLUMNS = {
    "srcport": ["n_srcip", "n_dstip", "n_dstport", "n_dstipport", "n_flows"],
    "dstport": ["n_dstip", "n_srcip", "n_srcport", "n_srcipport", "n_flows"],
    "srcip": ["n_srcport", "n_dstip", "n_dstport", "n_dstipport", "n_flows"],
    "dstip": ["n_dstport", "n_srcip", "n_srcport", "n_srcipport", "n_flows"],
    "ippair": ["n_srcport", "n_dstport", "n_flows"],
    "fivetuple": [],
}


def _profile_sql(entity: str) -> str:
    keys = ", ".join(_KEYS[entity])
    cols = ", ".join(f"{_MEASURES[c]} AS {c}" for c in _PROFILE_COLUMNS[entity])
    cols = (", " + cols) if cols else ""
    return f"WITH {PAIR}\nSELECT side, {keys}, COUNT(*) AS packets, SUM(pkt_len) AS bytes{cols} FROM pair GROUP BY side, {keys}"


PROFILE_SRCPORT_SQL = _profile_sql("srcport")
PROFILE_DSTPORT_SQL = _profile_sql("dstport")
PROFILE_SRCIP_SQL = _profile_sql("srcip")
PROFILE_DSTIP_SQL = _profile_sql("dstip")
PROFILE_IPPAIR_SQL = _profile_sql("ippair")
PROFILE_FIVETUPLE_SQL = _profile_sql("fivetuple")

PROFILE_GLOBAL_SQL = f"""WITH {PAIR},
sides AS (SELECT 'real' AS side UNION ALL SELECT 'synthetic')
SELECT s.side, COALESCE(g.packets, 0) AS packets, COALESCE(g.n_srcip, 0) AS n_srcip, COALESCE(g.n_dstip, 0) AS n_dstip,
       COALESCE(g.n_srcport, 0) AS n_srcport, COALESCE(g.n_dstport, 0) AS n_dstport, COALESCE(g.n_proto, 0) AS n_proto,
       g.bytes, g.avg_len
FROM sides s LEFT JOIN (
  SELECT side, COUNT(*) AS packets, COUNT(DISTINCT srcip) AS n_srcip, COUNT(DISTINCT dstip) AS n_dstip,
         COUNT(DISTINCT srcport) AS n_srcport, COUNT(DISTINCT dstport) AS n_dstport, COUNT(DISTINCT proto) AS n_proto,
         SUM(pkt_len) AS bytes, AVG(pkt_len) AS avg_len
  FROM pair GROUP BY side) g ON s.side = g.side"""

FLOW_RECORDS_SQL = f"""WITH {PAIR}
SELECT side, srcip, dstip, srcport, dstport, proto, COUNT(*) AS packets, SUM(pkt_len) AS bytes,
       MIN(time) AS first_time, MAX(time) AS last_time
FROM pair GROUP BY side, srcip, dstip, srcport, dstport, proto"""

WASSERSTEIN_RAW_LENGTHS_SQL = f"""WITH {PAIR},
pos AS (SELECT pkt_len AS x, CAST(COUNT(*) FILTER (WHERE side = 'real') AS DOUBLE) AS r,
               CAST(COUNT(*) FILTER (WHERE side = 'synthetic') AS DOUBLE) AS s
        FROM pair WHERE pkt_len IS NOT NULL GROUP BY pkt_len),
t AS (SELECT COALESCE(SUM(r), 0) AS rt, COALESCE(SUM(s), 0) AS st FROM pos),
c AS (SELECT x, SUM(r) OVER (ORDER BY x) AS cr, SUM(s) OVER (ORDER BY x) AS cs, LEAD(x) OVER (ORDER BY x) AS nx FROM pos)
SELECT 'pktlen_wasserstein_raw' AS metric,
       CASE WHEN MAX(t.st) = 0 THEN 1.0 WHEN MAX(t.rt) = 0 THEN NULL
            ELSE SUM(ABS(cr / t.rt - cs / t.st) * COALESCE(nx - x, 0)) END AS score
FROM t LEFT JOIN c ON TRUE"""

VALIDATE_TRACE_SQL = f"""WITH {PAIR},
sides AS (SELECT 'real' AS side UNION ALL SELECT 'synthetic'),
checks AS (
  SELECT side, 'null' AS "check", 'time' AS "column", COUNT(*) FILTER (WHERE time IS NULL) AS n FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'pkt_len', COUNT(*) FILTER (WHERE pkt_len IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'srcip', COUNT(*) FILTER (WHERE srcip IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'dstip', COUNT(*) FILTER (WHERE dstip IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'srcport', COUNT(*) FILTER (WHERE srcport IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'dstport', COUNT(*) FILTER (WHERE dstport IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'null', 'proto', COUNT(*) FILTER (WHERE proto IS NULL) FROM pair GROUP BY side
  UNION ALL SELECT side, 'port_out_of_range', 'srcport', COUNT(*) FILTER (WHERE srcport < 0 OR srcport > 65535) FROM pair GROUP BY side
  UNION ALL SELECT side, 'port_out_of_range', 'dstport', COUNT(*) FILTER (WHERE dstport < 0 OR dstport > 65535) FROM pair GROUP BY side
  UNION ALL SELECT side, 'length_not_positive', 'pkt_len', COUNT(*) FILTER (WHERE pkt_len <= 0) FROM pair GROUP BY side
  UNION ALL SELECT side, 'duplicate_row', '*', SUM(n - 1) FROM (
      SELECT side, COUNT(*) AS n FROM pair GROUP BY side, time, pkt_len, srcip, dstip, srcport, dstport, proto) GROUP BY side),
kinds AS (SELECT DISTINCT "check", "column" FROM checks)
SELECT s.side, k."check" AS "check", k."column" AS "column", CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM sides s CROSS JOIN kinds k
LEFT JOIN checks c ON c.side = s.side AND c."check" = k."check" AND c."column" = k."column\""""

STREAM_FLOW_RECORDS_SQL = FLOW_RECORDS_SQL
STREAM_GLOBAL_PROFILE_SQL = PROFILE_GLOBAL_SQL


# ---- comparison series ------------------------------------------------------------------

def _union_metrics(pred, build) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM (\n{build(r)})" for r in CATALOG if pred(r))


def _prof_with(r) -> str:
    return f"WITH {PAIR},\n{_profile_cte(r.source, r.measure)}"


SERIES_SCALAR_PAIR_SQL = _union_metrics(
    lambda r: r.kernel == "RE",
    lambda r: f"WITH {PAIR}\nSELECT '{r.query_id}' AS query_id, '{r.metric}' AS metric, "
    f"(SELECT {_GLOBAL[r.measure]} FROM pair WHERE side = 'real') AS real, "
    f"(SELECT {_GLOBAL[r.measure]} FROM pair WHERE side = 'synthetic') AS synthetic",
)


def _unit(qid: str) -> tuple[str, str]:
    if qid.endswith(("-AINT", "-DUR", "-SINT")):
        return "1.0 / 1000000", "'seconds'"
    if qid.endswith("-BRATE"):
        return "1000000.0 / 1048576", "'MB/s'"
    if qid.endswith("-CINT"):
        return "1.0", "'CV'"
    return "1.0", "CAST(NULL AS VARCHAR)"


def _topn_values_sql(r) -> str:
    factor, unit = _unit(r.query_id)
    return f"""{_prof_with(r)}
SELECT '{r.metric}' AS metric, CAST(rk AS INTEGER) AS rank, r * {factor} AS real, s * {factor} AS synthetic, {unit} AS unit FROM (
  SELECT rk, COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0) AS r, COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0) AS s
  FROM (SELECT side, v, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC) AS rk FROM prof WHERE v IS NOT NULL)
  WHERE rk <= 10 GROUP BY rk)"""


SERIES_TOPN_VALUES_SQL = _union_metrics(lambda r: r.kernel == "TV", _topn_values_sql)


def _key_overlap_sql(r) -> str:
    return f"""{_prof_with(r)},
top AS (SELECT side, key FROM (SELECT side, key, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC, key ASC NULLS LAST) AS rk
                               FROM prof WHERE v IS NOT NULL) WHERE rk <= 10),
u AS (SELECT key, BOOL_OR(side = 'real') AS in_real, BOOL_OR(side = 'synthetic') AS in_synthetic FROM top GROUP BY key)
SELECT '{r.metric}' AS metric, CAST(key AS INTEGER) AS port, in_real, in_synthetic,
       CAST(SUM(CASE WHEN in_real AND in_synthetic THEN 1 ELSE 0 END) OVER () AS INTEGER) AS overlap FROM u"""


SERIES_TOPN_KEY_OVERLAP_SQL = _union_metrics(lambda r: r.kernel == "TK", _key_overlap_sql)


def _shares_cte(r) -> str:
    return f"""{_prof_with(r)},
al AS (SELECT key, GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0), 0) AS r,
              GREATEST(COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0), 0) AS s
       FROM prof WHERE v IS NOT NULL GROUP BY key),
sh AS (SELECT key, CASE WHEN SUM(r) OVER () > 0 THEN r / SUM(r) OVER () ELSE 0 END AS real_share,
              CASE WHEN SUM(s) OVER () > 0 THEN s / SUM(s) OVER () ELSE 0 END AS synthetic_share FROM al)"""


def _top_categories_sql(r) -> str:
    return f"""{_shares_cte(r)}
SELECT '{r.metric}' AS metric, CAST(rk AS INTEGER) AS rank, CAST(key AS INTEGER) AS port, real_share, synthetic_share FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY real_share DESC, key ASC NULLS LAST) AS rk FROM sh) WHERE rk <= 10"""


SERIES_TOP_CATEGORIES_SQL = _union_metrics(
    lambda r: r.kernel == "JK" and r.query_id[:3] in ("SP-", "DP-"), _top_categories_sql
)


def _dominant_sql(r) -> str:
    cap = "" if r.source == "proto" else "WHERE rk <= 20"
    return f"""{_shares_cte(r)}
SELECT '{r.metric}' AS metric, CAST(rk AS INTEGER) AS rank, CAST(key AS VARCHAR) AS key, real_share, synthetic_share FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY GREATEST(real_share, synthetic_share) DESC, key ASC NULLS LAST) AS rk FROM sh) {cap}"""


SERIES_DOMINANT_CATEGORIES_SQL = _union_metrics(
    lambda r: r.metric in ("packet_stateless_srcport_distribution", "packet_stateless_dstport_distribution",
                           "packet_stateless_proto_distribution"),
    _dominant_sql,
)


def _rank_shares_sql(r, ranks_cte: str) -> str:
    return f"""{_prof_with(r)},
ranked AS (SELECT side, GREATEST(v, 0) AS v, ROW_NUMBER() OVER (PARTITION BY side ORDER BY v DESC) AS rk
           FROM prof WHERE v IS NOT NULL),
tot AS (SELECT COALESCE(SUM(v) FILTER (WHERE side = 'real'), 0) AS rt, COALESCE(SUM(v) FILTER (WHERE side = 'synthetic'), 0) AS st,
               GREATEST(COUNT(*) FILTER (WHERE side = 'real'), COUNT(*) FILTER (WHERE side = 'synthetic')) AS L FROM ranked),
{ranks_cte}
SELECT '{r.metric}' AS metric, CAST(k.rk AS INTEGER) AS rank,
       CASE WHEN t.rt > 0 THEN COALESCE(a.v, 0) / t.rt ELSE 0 END AS real_share,
       CASE WHEN t.st > 0 THEN COALESCE(b.v, 0) / t.st ELSE 0 END AS synthetic_share
FROM ks k CROSS JOIN tot t
LEFT JOIN ranked a ON a.side = 'real' AND a.rk = k.rk
LEFT JOIN ranked b ON b.side = 'synthetic' AND b.rk = k.rk"""


_HEAD_RANKS = "ks AS (SELECT range AS rk FROM range(1, 501) WHERE range <= (SELECT L FROM tot))"
_LOG_RANKS = """ks AS (SELECT DISTINCT CASE WHEN (SELECT L FROM tot) <= 500 THEN i + 1
                    ELSE CAST(FLOOR(POW(10.0, i * (LOG10((SELECT L FROM tot)) / 499))) AS BIGINT) END AS rk
       FROM (SELECT range AS i FROM range(0, 500))
       WHERE (CASE WHEN (SELECT L FROM tot) <= 500 THEN i + 1 ELSE 1 END) <= (SELECT L FROM tot))"""

SERIES_RANK_SHARE_HEAD_SQL = _union_metrics(
    lambda r: r.kernel == "JR" and r.phase != "packet", lambda r: _rank_shares_sql(r, _HEAD_RANKS)
)
SERIES_RANK_SHARE_LOG_SQL = _union_metrics(
    lambda r: r.kernel == "JR" and r.phase == "packet", lambda r: _rank_shares_sql(r, _LOG_RANKS)
)


def _histogram_sql(bucket: str, where: str, label: str) -> str:
    return f"""WITH {PAIR},
h AS (SELECT {bucket} AS b, COUNT(*) FILTER (WHERE side = 'real') AS r, COUNT(*) FILTER (WHERE side = 'synthetic') AS s
      FROM pair WHERE {where} GROUP BY {bucket}),
t AS (SELECT SUM(r) AS rt, SUM(s) AS st, COUNT(*) AS L, MIN(b) AS b0 FROM h),
ix AS (SELECT h.*, ROW_NUMBER() OVER (ORDER BY b) - 1 AS idx FROM h)
SELECT CAST(FLOOR(idx / CEIL(t.L / 50.0)) AS INTEGER) AS grp, {label},
       SUM(CASE WHEN t.rt > 0 THEN r / t.rt ELSE 0 END) AS real_share,
       SUM(CASE WHEN t.st > 0 THEN s / t.st ELSE 0 END) AS synthetic_share
FROM ix CROSS JOIN t GROUP BY 1"""


SERIES_TIME_HISTOGRAM_SQL = _histogram_sql(
    "FLOOR(time / 1000000)", "time IS NOT NULL", "ROUND(AVG((b - MAX(t.b0)) / 3600.0), 2) AS position"
).replace("ROUND(AVG((b - MAX(t.b0)) / 3600.0), 2)", "ROUND(AVG((b - t.b0) / 3600.0), 2)")
SERIES_LENGTH_HISTOGRAM_SQL = _histogram_sql(
    "FLOOR(pkt_len)", "pkt_len IS NOT NULL", "CAST(TRUNC(AVG(b)) AS BIGINT) AS label"
)


# ---- job status log ----------------------------------------------------------------------

RESUME_INTERRUPTED_JOBS_SQL = """WITH ev AS (SELECT DISTINCT job_id, status, "at", detail FROM job_events),
r AS (SELECT *, CASE status WHEN 'created' THEN 0 WHEN 'uploading' THEN 1 WHEN 'queued' THEN 2 WHEN 'running' THEN 3
                            WHEN 'done' THEN 4 WHEN 'failed' THEN 4 ELSE -1 END AS rk FROM ev),
latest AS (SELECT job_id, status AS last_status, "at" AS since FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY "at" DESC, rk DESC, status DESC) AS n FROM r) WHERE n = 1),
q AS (SELECT job_id, detail AS mode FROM (
        SELECT e.job_id, e.detail, ROW_NUMBER() OVER (PARTITION BY e.job_id ORDER BY e."at" DESC, e.detail DESC NULLS LAST) AS n
        FROM ev e JOIN latest l ON e.job_id = l.job_id WHERE e.status = 'queued' AND e."at" <= l.since) WHERE n = 1)
SELECT l.job_id, l.last_status, l.since, q.mode FROM latest l LEFT JOIN q ON l.job_id = q.job_id
WHERE l.last_status IN ('queued', 'running')"""


# ---- saved evaluations ---------------------------------------------------------------------

# Every metric entry of every saved document, with its position within the document.
_ENTRIES = """clean AS (
  SELECT job_id, saved_at,
         replace(replace(replace(body, '"score": -Infinity', '"score": null'), '"score": Infinity', '"score": null'),
                 '"score": NaN', '"score": null') AS body
  FROM {docs}),
phases AS (SELECT * FROM (VALUES ('packet', 1), ('flow_stateless', 2), ('flow_stateful', 3)) t(phase, pi)),
res AS (
  SELECT job_id, saved_at, phase, pi, ri, json_extract(body, '$.' || phase || '.results[' || ri || ']') AS q
  FROM (SELECT c.job_id, c.saved_at, c.body, p.phase, p.pi,
               unnest(range(CAST(COALESCE(json_array_length(json_extract(c.body, '$.' || p.phase || '.results')), 0) AS BIGINT))) AS ri
        FROM clean c CROSS JOIN phases p)),
met AS (
  SELECT job_id, saved_at, phase, pi, ri, mi, q, json_extract(q, '$.metrics[' || mi || ']') AS m
  FROM (SELECT *, unnest(range(CAST(COALESCE(json_array_length(json_extract(q, '$.metrics')), 0) AS BIGINT))) AS mi FROM res)),
entries AS (
  SELECT job_id, saved_at, phase,
         CAST(ROW_NUMBER() OVER (PARTITION BY job_id, saved_at ORDER BY pi, ri, mi) AS INTEGER) AS position,
         json_extract_string(q, '$.id') AS query_id, json_extract_string(q, '$.section') AS section,
         json_extract_string(m, '$.metric') AS metric, TRY_CAST(json_extract_string(m, '$.score') AS DOUBLE) AS score,
         json_extract_string(m, '$.status') AS status, json_extract_string(m, '$.error') AS error
  FROM met)"""

_CURRENT = """cur AS (SELECT job_id, saved_at, body FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY saved_at DESC, body DESC) AS n FROM saved_results) WHERE n = 1)"""

_SCORED = f"""WITH {_CURRENT},
{_ENTRIES.format(docs="cur")},
scored AS (SELECT * FROM entries WHERE status = 'success' AND score IS NOT NULL AND isfinite(score))"""

SANITIZE_SAVED_RESULTS_SQL = f"""WITH {_ENTRIES.format(docs="saved_results")}
SELECT job_id, saved_at, phase, position, query_id, metric, CASE WHEN isfinite(score) THEN score END AS score, status
FROM entries"""

REPORT_SCORES_SQL = f"""{_SCORED}
SELECT job_id, phase, position, query_id, section, metric, score FROM scored"""

R4 = "FLOOR(({}) * 10000 + 0.500001) / 10000"

REPORT_OVERALL_SQL = f"""{_SCORED}
SELECT job_id, phase, {R4.format("AVG(score)")} AS mean, {R4.format("MEDIAN(score)")} AS median,
       {R4.format("MIN(score)")} AS min, {R4.format("MAX(score)")} AS max, {R4.format("STDDEV_POP(score)")} AS std,
       COUNT(*) AS count
FROM scored GROUP BY job_id, phase"""

REPORT_PERCENTILES_SQL = f"""{_SCORED},
q AS (SELECT job_id, phase, [5, 10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90, 95] AS pcts,
             QUANTILE_CONT(score, [0.05, 0.10, 0.20, 0.25, 0.30, 0.40, 0.50, 0.60, 0.70, 0.75, 0.80, 0.90, 0.95]) AS vals
      FROM scored GROUP BY job_id, phase),
u AS (SELECT job_id, phase, unnest(pcts) AS pct, unnest(vals) AS v FROM q)
SELECT job_id, phase, CAST(pct AS INTEGER) AS pct, {R4.format("v")} AS value FROM u"""

_CATEGORY = """CASE WHEN starts_with(metric, 'packet_') OR starts_with(metric, 'flow_')
  THEN split_part(metric, '_', 1) || '_' || split_part(metric, '_', 2) ELSE 'other' END"""
_MTYPE = """CASE WHEN ends_with(metric, 'distribution') THEN 'distribution' WHEN ends_with(metric, 'topnkey') THEN 'topnkey'
  WHEN ends_with(metric, 'topnvalue') THEN 'topnvalue' ELSE 'other' END"""
_STATS = f"""{R4.format("AVG(score)")} AS mean, {R4.format("MIN(score)")} AS min, {R4.format("MAX(score)")} AS max, COUNT(*) AS count"""

REPORT_BY_CATEGORY_SQL = f"""{_SCORED}
SELECT job_id, phase, {_CATEGORY} AS category, {_STATS} FROM scored GROUP BY job_id, phase, {_CATEGORY}"""

REPORT_BY_METRIC_TYPE_SQL = f"""{_SCORED}
SELECT job_id, phase, {_MTYPE} AS metric_type, {_STATS} FROM scored GROUP BY job_id, phase, {_MTYPE}"""

REPORT_BY_SECTION_SQL = f"""{_SCORED}
SELECT job_id, phase, 'section' AS grouping, section AS name, {_STATS} FROM scored GROUP BY job_id, phase, section
UNION ALL
SELECT job_id, phase, 'metric', metric, {_STATS} FROM scored GROUP BY job_id, phase, metric"""

REPORT_BEST_SQL = f"""{_SCORED}
SELECT job_id, phase, CAST(rk AS INTEGER) AS rank, metric, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id, phase ORDER BY score ASC, position ASC) AS rk FROM scored) WHERE rk <= 5"""

REPORT_WORST_SQL = f"""{_SCORED}
SELECT job_id, phase, CAST(rk AS INTEGER) AS rank, metric, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id, phase ORDER BY score DESC, position ASC) AS rk FROM scored) WHERE rk <= 5"""

_RMS = f"""rms AS (SELECT c.job_id, SQRT(AVG(m.mean * m.mean)) AS rms FROM (SELECT DISTINCT job_id FROM cur) c
  LEFT JOIN (SELECT job_id, phase, {R4.format("AVG(score)")} AS mean FROM scored GROUP BY job_id, phase) m
  ON c.job_id = m.job_id GROUP BY c.job_id)"""

REPORT_OVERALL_RMS_SQL = f"""{_SCORED},
{_RMS}
SELECT job_id, rms FROM rms"""

RANK_JOBS_BY_FIDELITY_SQL = f"""{_SCORED},
{_RMS}
SELECT r.job_id, r.rms, CAST(ROW_NUMBER() OVER (ORDER BY r.rms, r.job_id) AS INTEGER) AS rank,
       json_extract_string(c.body, '$.mode') AS mode
FROM rms r JOIN cur c ON r.job_id = c.job_id WHERE r.rms IS NOT NULL"""

REPORT_QUALITY_BAND_SQL = f"""{_SCORED}
SELECT job_id, position, metric, score,
       CASE WHEN score <= 0.20 THEN 'Excellent' WHEN score <= 0.40 THEN 'Moderate' ELSE 'Poor' END AS band,
       CASE WHEN score <= 0.20 THEN 'Excellent Match' WHEN score <= 0.40 THEN 'Acceptable Deviation'
            ELSE 'Significant Divergence' END AS label
FROM scored"""

REPORT_SIMILARITY_PERCENT_SQL = f"""WITH {_CURRENT},
{_ENTRIES.format(docs="cur")}
SELECT job_id, position, metric,
       CAST(COALESCE(FLOOR(GREATEST(0, (1 - CASE WHEN isfinite(score) THEN score END) * 100) + 0.5), 0) AS INTEGER) AS percent
FROM entries"""

REPORT_FAILURES_SQL = f"""WITH {_CURRENT},
{_ENTRIES.format(docs="cur")}
SELECT job_id, phase, json_extract_string(q, '$.id') AS query_id, CAST(NULL AS INTEGER) AS position,
       CAST(NULL AS VARCHAR) AS metric, json_extract_string(q, '$.error') AS error
FROM res WHERE json_extract_string(q, '$.status') = 'error'
UNION ALL
SELECT job_id, phase, query_id, position, metric, error FROM entries
WHERE status = 'error' OR score IS NULL OR NOT isfinite(score)"""


# ---- whole evaluation ----------------------------------------------------------------------

EVALUATE_TRACE_PAIR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.phase}' AS phase, {r.ordinal} AS ordinal, query_id, metric, score, "
    f"CASE WHEN score IS NULL THEN 'error' ELSE 'success' END AS status FROM ({metric_sql(r.metric)})"
    for r in CATALOG
)

RUN_NAMED_METRIC_SQL = f"""SELECT metric, score, status, CAST(NULL AS VARCHAR) AS error FROM (
{EVALUATE_TRACE_PAIR_SQL})"""


# ---- uploaded CSV files -----------------------------------------------------------------------

_UNQ = "NULLIF(regexp_replace(trim(f[{i}]), '^\"(.*)\"$', '\\1'), '')"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WHOLE = r"'^[+-]?[0-9]+(\.0*)?$'"

_PARSED = f"""l AS (SELECT upload_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM trace_csv_lines),
h AS (SELECT upload_id, CASE WHEN contains(line, ';') AND NOT contains(line, ',') THEN ';' ELSE ',' END AS d, line
      FROM l WHERE line_no = 1),
hn AS (SELECT upload_id, d, list_transform(string_split(line, d), lambda x: lower(regexp_replace(trim(x), '^"(.*)"$', '\\1'))) AS names
       FROM h),
hv AS (SELECT upload_id, d, len(names) AS n_fields,
              list_position(names, 'time') AS i_time, list_position(names, 'pkt_len') AS i_pkt_len,
              list_position(names, 'srcip') AS i_srcip, list_position(names, 'dstip') AS i_dstip,
              list_position(names, 'srcport') AS i_srcport, list_position(names, 'dstport') AS i_dstport,
              list_position(names, 'proto') AS i_proto
       FROM hn),
valid AS (SELECT * FROM hv WHERE i_time IS NOT NULL AND i_pkt_len IS NOT NULL AND i_srcip IS NOT NULL
          AND i_dstip IS NOT NULL AND i_srcport IS NOT NULL AND i_dstport IS NOT NULL AND i_proto IS NOT NULL),
fs AS (SELECT l.upload_id, l.line_no, string_split(l.line, v.d) AS f, v.*
       FROM l JOIN valid v ON l.upload_id = v.upload_id WHERE l.line_no > 1 AND trim(l.line) <> ''),
raw AS (SELECT upload_id, line_no, len(f) = n_fields AS count_ok,
               {_UNQ.format(i="i_time")} AS t, {_UNQ.format(i="i_pkt_len")} AS pl,
               {_UNQ.format(i="i_srcip")} AS srcip, {_UNQ.format(i="i_dstip")} AS dstip,
               {_UNQ.format(i="i_srcport")} AS sp, {_UNQ.format(i="i_dstport")} AS dp,
               {_UNQ.format(i="i_proto")} AS proto
        FROM fs),
typed AS (SELECT *, TRY_CAST(TRY_CAST(sp AS DECIMAL(38, 9)) AS BIGINT) AS spn, TRY_CAST(TRY_CAST(dp AS DECIMAL(38, 9)) AS BIGINT) AS dpn
          FROM raw),
ok AS (SELECT upload_id, line_no, CAST(t AS DOUBLE) AS time, CAST(pl AS DOUBLE) AS pkt_len, srcip, dstip,
              CAST(spn AS INTEGER) AS srcport, CAST(dpn AS INTEGER) AS dstport, proto
       FROM typed
       WHERE count_ok
         AND (t IS NULL OR regexp_full_match(t, {_DEC})) AND (pl IS NULL OR regexp_full_match(pl, {_DEC}))
         AND (sp IS NULL OR (regexp_full_match(sp, {_WHOLE}) AND spn BETWEEN -2147483648 AND 2147483647))
         AND (dp IS NULL OR (regexp_full_match(dp, {_WHOLE}) AND dpn BETWEEN -2147483648 AND 2147483647)))"""

INGEST_TRACE_CSV_SQL = f"""WITH {_PARSED}
SELECT upload_id, line_no, time, pkt_len, srcip, dstip, srcport, dstport, proto FROM ok"""

TRACE_CSV_TO_PARQUET_SQL = f"""WITH {_PARSED}
SELECT v.upload_id, CAST(COUNT(ok.line_no) AS BIGINT) AS rows FROM valid v LEFT JOIN ok ON ok.upload_id = v.upload_id
GROUP BY v.upload_id"""

PAIR_JOB_TRACES_SQL = f"""WITH {_PARSED},
cur AS (SELECT job_id, side, upload_id FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id, side ORDER BY uploaded_at DESC, upload_id DESC) AS n
          FROM trace_uploads) WHERE n = 1),
good AS (SELECT c.job_id FROM cur c LEFT JOIN valid v ON c.upload_id = v.upload_id GROUP BY c.job_id
         HAVING COUNT(*) FILTER (WHERE c.side = 'real' AND v.upload_id IS NOT NULL) = 1
            AND COUNT(*) FILTER (WHERE c.side = 'synthetic' AND v.upload_id IS NOT NULL) = 1)
SELECT c.job_id, c.side, ok.upload_id, ok.line_no, ok.time, ok.pkt_len, ok.srcip, ok.dstip, ok.srcport, ok.dstport, ok.proto
FROM cur c JOIN good g ON c.job_id = g.job_id JOIN ok ON ok.upload_id = c.upload_id"""


# ---- the other catalog checks ---------------------------------------------------------------

P_SRCIP_CD_SQL = check_sql(*_check_metrics("P-SRCIP-CD"))
P_DSTIP_CD_SQL = check_sql(*_check_metrics("P-DSTIP-CD"))
P_DSTIP_DIST_SQL = check_sql(*_check_metrics("P-DSTIP-DIST"))
P_SRCPORT_DIST_SQL = check_sql(*_check_metrics("P-SRCPORT-DIST"))
P_DSTPORT_CD_SQL = check_sql(*_check_metrics("P-DSTPORT-CD"))
P_DSTPORT_DIST_SQL = check_sql(*_check_metrics("P-DSTPORT-DIST"))
P_PROTO_CD_SQL = check_sql(*_check_metrics("P-PROTO-CD"))
P_LEN_SUM_SQL = check_sql(*_check_metrics("P-LEN-SUM"))
SP_CD_SRCIP_SQL = check_sql(*_check_metrics("SP-CD-SRCIP"))
SP_CD_DSTIP_SQL = check_sql(*_check_metrics("SP-CD-DSTIP"))
SP_CD_DSTPORT_SQL = check_sql(*_check_metrics("SP-CD-DSTPORT"))
SP_CD_FLOW_SQL = check_sql(*_check_metrics("SP-CD-FLOW"))
DP_PKT_SQL = check_sql(*_check_metrics("DP-PKT"))
DP_BYTE_SQL = check_sql(*_check_metrics("DP-BYTE"))
DP_CD_DSTIP_SQL = check_sql(*_check_metrics("DP-CD-DSTIP"))
DP_CD_SRCIP_SQL = check_sql(*_check_metrics("DP-CD-SRCIP"))
DP_CD_SRCPORT_SQL = check_sql(*_check_metrics("DP-CD-SRCPORT"))
DP_CD_SRCIPPORT_SQL = check_sql(*_check_metrics("DP-CD-SRCIPPORT"))
SI_CD_SRCPORT_SQL = check_sql(*_check_metrics("SI-CD-SRCPORT"))
SI_CD_DSTIP_SQL = check_sql(*_check_metrics("SI-CD-DSTIP"))
SI_CD_DSTPORT_SQL = check_sql(*_check_metrics("SI-CD-DSTPORT"))
SI_CD_DSTIPPORT_SQL = check_sql(*_check_metrics("SI-CD-DSTIPPORT"))
SI_CD_FLOW_SQL = check_sql(*_check_metrics("SI-CD-FLOW"))
DI_PKT_SQL = check_sql(*_check_metrics("DI-PKT"))
DI_BYTE_SQL = check_sql(*_check_metrics("DI-BYTE"))
DI_CD_DSTPORT_SQL = check_sql(*_check_metrics("DI-CD-DSTPORT"))
DI_CD_SRCIP_SQL = check_sql(*_check_metrics("DI-CD-SRCIP"))
DI_CD_SRCPORT_SQL = check_sql(*_check_metrics("DI-CD-SRCPORT"))
DI_CD_FLOW_SQL = check_sql(*_check_metrics("DI-CD-FLOW"))
PR_PKT_SQL = check_sql(*_check_metrics("PR-PKT"))
PR_BYTE_SQL = check_sql(*_check_metrics("PR-BYTE"))
PR_CD_SRCPORT_SQL = check_sql(*_check_metrics("PR-CD-SRCPORT"))
PR_CD_DSTPORT_SQL = check_sql(*_check_metrics("PR-CD-DSTPORT"))
FT_BYTE_SQL = check_sql(*_check_metrics("FT-BYTE"))
SI_BRATE_SQL = check_sql(*_check_metrics("SI-BRATE"))
SI_CINT_SQL = check_sql(*_check_metrics("SI-CINT"))
DI_DUR_SQL = check_sql(*_check_metrics("DI-DUR"))
DI_BRATE_SQL = check_sql(*_check_metrics("DI-BRATE"))
DI_SINT_SQL = check_sql(*_check_metrics("DI-SINT"))
DI_CINT_SQL = check_sql(*_check_metrics("DI-CINT"))
PR_AINT_SQL = check_sql(*_check_metrics("PR-AINT"))
PR_DUR_SQL = check_sql(*_check_metrics("PR-DUR"))
PR_SINT_SQL = check_sql(*_check_metrics("PR-SINT"))
PR_CINT_SQL = check_sql(*_check_metrics("PR-CINT"))
FT_AINT_SQL = check_sql(*_check_metrics("FT-AINT"))
FT_DUR_SQL = check_sql(*_check_metrics("FT-DUR"))
FT_SINT_SQL = check_sql(*_check_metrics("FT-SINT"))
