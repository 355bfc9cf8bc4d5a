"""The catalog of fidelity checks: 71 checks, 135 metrics, as plain data.

A check compares one measure of one profile between the two traces; each of its metrics
scores that comparison with one distance kernel.  Catalog order is the scoring order and
the tie-break of the reports.  Ids, sections and metric names are the published names
of the checks, so saved evaluations stay comparable; descriptions follow from the measure.
"""

from __future__ import annotations

from dataclasses import dataclass

PHASES = ("packet", "flow_stateless", "flow_stateful")

# Section names of the three phases.
SECTION_PACKET = "Packet Level"
SECTION_STATELESS = "Flow Level Stateless"
SECTION_STATEFUL = "Flow Level Stateful"

# Kernel codes: relative error, top-N keys, top-N values, keyed and ranked
# Jensen-Shannon distance, scaled earth mover's distance.
KERNELS = ("RE", "TK", "TV", "JK", "JR", "W1")


# What a measure says, and what one value of its profile stands for.
MEASURE_TEXT = {
    "packets": "how many packets there are",
    "bytes": "how many bytes the packets hold together",
    "avg_len": "how long a packet is on average",
    "n_srcip": "how many senders occur",
    "n_dstip": "how many receivers occur",
    "n_srcport": "how many sending ports occur",
    "n_dstport": "how many receiving ports occur",
    "n_proto": "how many protocols occur",
    "n_srcipport": "how many sending endpoints (address and port) occur",
    "n_dstipport": "how many receiving endpoints (address and port) occur",
    "n_flows": "how many flows occur",
    "avg_gap": "the mean wait from one packet to the next",
    "duration": "the time from the first packet to the last",
    "byte_rate": "bytes a second from the first packet to the last",
    "byte_rate_all": "bytes a second, or plain bytes where there is one packet",
    "std_gap": "how far waits between packets spread around their mean",
    "cv_gap": "the spread of waits between packets, relative to their mean",
}
SCOPE_TEXT = {
    "global": " in the trace",
    "srcip": ", for each sender",
    "dstip": ", for each receiver",
    "srcport": ", for each sending port",
    "dstport": ", for each receiving port",
    "proto": ", for each protocol",
    "ippair": ", for each sender and receiver",
    "fivetuple": ", for each flow",
    "time": ", for each second",
    "length": ", for each packet length",
}


@dataclass(frozen=True)
class Metric:
    name: str
    kernel: str


@dataclass(frozen=True)
class Check:
    phase: str
    query_id: str
    section: str
    sub_section: str
    source: str  # profile the measure comes from
    measure: str  # column of that profile
    metrics: tuple[Metric, ...]

    @property
    def description(self) -> str:
        """What is measured, and for what: for example "how many flows occur, for each sender"."""
        return f"{MEASURE_TEXT[self.measure]}{SCOPE_TEXT[self.source.removeprefix('timing_')]}"


def _m(*pairs) -> tuple[Metric, ...]:
    return tuple(Metric(name, kernel) for name, kernel in pairs)


_GLOBAL = "Global Packet Statistics"

PACKET_GLOBAL = (
    Check("packet", "P-COUNT", SECTION_PACKET, _GLOBAL, "global", "packets",
          _m(("packet_stateless__count", "RE"))),
    Check("packet", "P-SRCIP-CD", SECTION_PACKET, _GLOBAL, "global", "n_srcip",
          _m(("packet_stateless_srcip_countdistinct", "RE"))),
    Check("packet", "P-SRCIP-DIST", SECTION_PACKET, _GLOBAL, "srcip", "packets",
          _m(("packet_stateless_srcip_distribution", "JR"))),
    Check("packet", "P-DSTIP-CD", SECTION_PACKET, _GLOBAL, "global", "n_dstip",
          _m(("packet_stateless_dstip_countdistinct", "RE"))),
    Check("packet", "P-DSTIP-DIST", SECTION_PACKET, _GLOBAL, "dstip", "packets",
          _m(("packet_stateless_dstip_distribution", "JR"))),
    Check("packet", "P-SRCPORT-CD", SECTION_PACKET, _GLOBAL, "global", "n_srcport",
          _m(("packet_stateless_srcport_countdistinct", "RE"))),
    Check("packet", "P-SRCPORT-DIST", SECTION_PACKET, _GLOBAL, "srcport", "packets",
          _m(("packet_stateless_srcport_distribution", "JK"))),
    Check("packet", "P-DSTPORT-CD", SECTION_PACKET, _GLOBAL, "global", "n_dstport",
          _m(("packet_stateless_dstport_countdistinct", "RE"))),
    Check("packet", "P-DSTPORT-DIST", SECTION_PACKET, _GLOBAL, "dstport", "packets",
          _m(("packet_stateless_dstport_distribution", "JK"))),
    Check("packet", "P-PROTO-CD", SECTION_PACKET, _GLOBAL, "global", "n_proto",
          _m(("packet_stateless_proto_countdistinct", "RE"))),
    Check("packet", "P-PROTO-DIST", SECTION_PACKET, _GLOBAL, "proto", "packets",
          _m(("packet_stateless_proto_distribution", "JK"))),
    Check("packet", "P-TIME-DIST", SECTION_PACKET, _GLOBAL, "time", "packets",
          _m(("packet_stateless_time_distribution", "W1"))),
    Check("packet", "P-LEN-SUM", SECTION_PACKET, _GLOBAL, "global", "bytes",
          _m(("packet_stateless_pktlen_sum", "RE"))),
    Check("packet", "P-LEN-AVG", SECTION_PACKET, _GLOBAL, "global", "avg_len",
          _m(("packet_stateless_pktlen_avg", "RE"))),
    Check("packet", "P-LEN-DIST", SECTION_PACKET, _GLOBAL, "length", "packets",
          _m(("packet_stateless_pktlen_distribution", "JK"))),
)


def _port_checks(prefix: str, entity: str, sub_section: str, rows) -> tuple[Check, ...]:
    out = []
    for qid, measure, word, kinds in rows:
        base = f"flow_{entity}_stateless_{word}"
        out.append(Check("packet", f"{prefix}-{qid}", SECTION_PACKET, sub_section, entity, measure,
                         _m(*[(f"{base}_{kind}", code) for kind, code in kinds])))
    return tuple(out)


_KEYS_VALUES = (("topnkey", "TK"), ("topnvalue", "TV"))
_KEYS_VALUES_DIST = (("topnkey", "TK"), ("topnvalue", "TV"), ("distribution", "JK"))

SOURCE_PORT = _port_checks("SP", "srcport", "Per Source Port Aggregations", (
    ("PKT", "packets", "packet", _KEYS_VALUES),
    ("BYTE", "bytes", "bytes", _KEYS_VALUES_DIST),
    ("CD-SRCIP", "n_srcip", "connection2srcip", _KEYS_VALUES_DIST),
    ("CD-DSTIP", "n_dstip", "connection2dstip", _KEYS_VALUES_DIST),
    ("CD-DSTPORT", "n_dstport", "connection2dstport", _KEYS_VALUES_DIST),
    ("CD-DSTIPPORT", "n_dstipport", "connection2dstipport", _KEYS_VALUES_DIST),
    ("CD-FLOW", "n_flows", "connection2flow", _KEYS_VALUES_DIST),
))

DESTINATION_PORT = _port_checks("DP", "dstport", "Per Destination Port Aggregations", (
    ("PKT", "packets", "packet", _KEYS_VALUES),
    ("BYTE", "bytes", "bytes", _KEYS_VALUES_DIST),
    ("CD-DSTIP", "n_dstip", "connection2dstip", _KEYS_VALUES_DIST),
    ("CD-SRCIP", "n_srcip", "connection2srcip", _KEYS_VALUES_DIST),
    ("CD-SRCPORT", "n_srcport", "connection2srcport", _KEYS_VALUES_DIST),
    ("CD-SRCIPPORT", "n_srcipport", "connection2srcipport", _KEYS_VALUES_DIST),
    ("CD-FLOW", "n_flows", "connection2flow", _KEYS_VALUES_DIST),
))

_VALUES = (("topnvalue", "TV"),)
_VALUES_DIST = (("topnvalue", "TV"), ("distribution", "JR"))


def _flow_checks(phase: str, section: str, prefix: str, entity: str, source: str, sub_section: str, rows) -> tuple[Check, ...]:
    out = []
    kind_word = "stateless" if phase == "flow_stateless" else "stateful"
    for qid, measure, word, kinds in rows:
        base = f"flow_{entity}_{kind_word}_{word}"
        out.append(Check(phase, f"{prefix}-{qid}", section, sub_section, source, measure,
                         _m(*[(f"{base}_{kind}", code) for kind, code in kinds])))
    return tuple(out)


STATELESS = (
    _flow_checks("flow_stateless", SECTION_STATELESS, "SI", "srcip", "srcip", "Per Source IP", (
        ("PKT", "packets", "packet", _VALUES),
        ("BYTE", "bytes", "bytes", _VALUES_DIST),
        ("CD-SRCPORT", "n_srcport", "connection2srcport", _VALUES_DIST),
        ("CD-DSTIP", "n_dstip", "connection2dstip", _VALUES_DIST),
        ("CD-DSTPORT", "n_dstport", "connection2dstport", _VALUES_DIST),
        ("CD-DSTIPPORT", "n_dstipport",
         "connection2dstipport", _VALUES_DIST),
        ("CD-FLOW", "n_flows", "connection2flow", _VALUES_DIST),
    ))
    + _flow_checks("flow_stateless", SECTION_STATELESS, "DI", "dstip", "dstip", "Per Destination IP", (
        ("PKT", "packets", "packet", _VALUES),
        ("BYTE", "bytes", "bytes", _VALUES_DIST),
        ("CD-DSTPORT", "n_dstport", "connection2dstport", _VALUES_DIST),
        ("CD-SRCIP", "n_srcip", "connection2srcip", _VALUES_DIST),
        ("CD-SRCPORT", "n_srcport", "connection2srcport", _VALUES_DIST),
        ("CD-SRCIPPORT", "n_srcipport",
         "connection2srcipport", _VALUES_DIST),
        ("CD-FLOW", "n_flows", "connection2flow", _VALUES_DIST),
    ))
    + _flow_checks("flow_stateless", SECTION_STATELESS, "PR", "ippair", "ippair", "Per IP Pair", (
        ("PKT", "packets", "packet", _VALUES_DIST),
        ("BYTE", "bytes", "bytes", _VALUES_DIST),
        ("CD-SRCPORT", "n_srcport", "connection2srcport", _VALUES_DIST),
        ("CD-DSTPORT", "n_dstport", "connection2dstport",
         _VALUES_DIST),
        ("CD-FLOW", "n_flows", "connection2flow", _VALUES_DIST),
    ))
    + _flow_checks("flow_stateless", SECTION_STATELESS, "FT", "fivetuple", "fivetuple", "Per 5-Tuple Flow", (
        ("PKT", "packets", "packet", _VALUES_DIST),
        ("BYTE", "bytes", "bytes", _VALUES_DIST),
    ))
)

_TIMING_ENTITIES = (
    ("SI", "srcip", "Per Source IP"),
    ("DI", "dstip", "Per Destination IP"),
    ("PR", "ippair", "Per IP Pair"),
    ("FT", "fivetuple", "Per 5-Tuple Flow"),
)


def _stateful() -> tuple[Check, ...]:
    out = []
    for prefix, entity, sub in _TIMING_ENTITIES:
        source = f"timing_{entity}"
        rows = [
            ("AINT", "avg_gap", "avgpacketinterval", _VALUES_DIST),
            ("DUR", "duration", "flowduration", _VALUES_DIST),
            ("BRATE", "byte_rate", "byterate", _VALUES_DIST),
            ("SINT", "std_gap", "std_interarrival", _VALUES_DIST),
            ("CINT", "cv_gap", "cv_interarrival", _VALUES_DIST),
        ]
        for qid, measure, word, kinds in rows:
            base = f"flow_{entity}_stateful_{word}"
            if entity == "fivetuple" and qid == "BRATE":
                # Two entries share this id: the distribution drops one-packet flows,
                # the top-N keeps them with a rate equal to their length.
                out.append(Check("flow_stateful", f"{prefix}-{qid}", SECTION_STATEFUL, sub, source, "byte_rate",
                                 _m((f"{base}_distribution", "JR"))))
                out.append(Check("flow_stateful", f"{prefix}-{qid}", SECTION_STATEFUL, sub, source, "byte_rate_all",
                                 _m((f"{base}_topnvalue", "TV"))))
                continue
            out.append(Check("flow_stateful", f"{prefix}-{qid}", SECTION_STATEFUL, sub, source, measure,
                             _m(*[(f"{base}_{kind}", code) for kind, code in kinds])))
    return tuple(out)


STATEFUL = _stateful()

CHECKS: tuple[Check, ...] = PACKET_GLOBAL + SOURCE_PORT + DESTINATION_PORT + STATELESS + STATEFUL


@dataclass(frozen=True)
class CatalogRow:
    phase: str
    ordinal: int  # 1..135 over the whole catalog
    phase_ordinal: int  # 1.. within the phase
    query_id: str
    section: str
    sub_section: str
    description: str
    metric: str
    kernel: str
    source: str
    measure: str


def catalog_rows(checks=CHECKS) -> list[CatalogRow]:
    rows, per_phase = [], {}
    for chk in checks:
        for met in chk.metrics:
            per_phase[chk.phase] = per_phase.get(chk.phase, 0) + 1
            rows.append(CatalogRow(chk.phase, len(rows) + 1, per_phase[chk.phase], chk.query_id, chk.section,
                                   chk.sub_section, chk.description, met.name, met.kernel, chk.source, chk.measure))
    return rows


CATALOG = catalog_rows()
METRIC_NAMES = tuple(r.metric for r in CATALOG)
BY_METRIC = {r.metric: r for r in CATALOG}


def checks_of(query_ids=None, phases=None, metrics=None) -> list[CatalogRow]:
    """Catalog rows restricted to some check ids, phases or metric names (all when None)."""
    out = []
    for r in CATALOG:
        if query_ids is not None and r.query_id not in query_ids:
            continue
        if phases is not None and r.phase not in phases:
            continue
        if metrics is not None and r.metric not in metrics:
            continue
        out.append(r)
    return out
