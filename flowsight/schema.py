"""Flow record layout, vocabularies and feature lists.

A flow has 43 fields.  Integer fields are read as 64-bit (TCP base sequence
numbers are unsigned 32-bit and overflow a signed 32-bit integer), float
fields as double.  The labelled tables add ``attack_cat`` and ``label``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 flow fields in record order, with their kind.
FLOW_FIELDS: list[tuple[str, str]] = [
    ("id", "integer"), ("dur", "float"), ("proto", "string"), ("service", "string"),
    ("state", "string"), ("spkts", "integer"), ("dpkts", "integer"), ("sbytes", "integer"),
    ("dbytes", "integer"), ("rate", "float"), ("sttl", "integer"), ("dttl", "integer"),
    ("sload", "float"), ("dload", "float"), ("sloss", "integer"), ("dloss", "integer"),
    ("sinpkt", "float"), ("dinpkt", "float"), ("sjit", "float"), ("djit", "float"),
    ("swin", "integer"), ("stcpb", "integer"), ("dtcpb", "integer"), ("dwin", "integer"),
    ("tcprtt", "float"), ("synack", "float"), ("ackdat", "float"), ("smean", "integer"),
    ("dmean", "integer"), ("trans_depth", "integer"), ("response_body_len", "integer"),
    ("ct_srv_src", "integer"), ("ct_state_ttl", "integer"), ("ct_dst_ltm", "integer"),
    ("ct_src_dport_ltm", "integer"), ("ct_dst_sport_ltm", "integer"),
    ("ct_dst_src_ltm", "integer"), ("is_ftp_login", "integer"), ("ct_ftp_cmd", "integer"),
    ("ct_flw_http_mthd", "integer"), ("ct_src_ltm", "integer"), ("ct_srv_dst", "integer"),
    ("is_sm_ips_ports", "integer"),
]

FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]
INTEGER_FIELDS = [name for name, kind in FLOW_FIELDS if kind == "integer"]
FLOAT_FIELDS = [name for name, kind in FLOW_FIELDS if kind == "float"]
STRING_FIELDS = [name for name, kind in FLOW_FIELDS if kind == "string"]
NUMERIC_FIELDS = [name for name, kind in FLOW_FIELDS if kind != "string"]

LABEL_COLUMNS = ["attack_cat", "label"]
LABELLED_COLUMNS = FLOW_COLUMNS + LABEL_COLUMNS

_SPARK_TYPES = {"integer": T.LongType(), "float": T.DoubleType(), "string": T.StringType()}

FLOW_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in FLOW_FIELDS])
LABELLED_SCHEMA = T.StructType(
    FLOW_SCHEMA.fields
    + [T.StructField("attack_cat", T.StringType(), True), T.StructField("label", T.LongType(), True)]
)

# Served vocabularies of the categorical fields; each value becomes a 0/1 indicator
# named <field>_<value>.  Matching is exact and case-sensitive.
VOCABULARIES: dict[str, list[str]] = {
    "proto": ["tcp", "udp"],
    "service": ["dhcp", "dns", "ftp", "ftp-data", "http", "irc", "pop3", "radius",
                "smtp", "snmp", "ssh", "ssl"],
    "state": ["ACC", "CON", "FIN", "INT", "REQ"],
}

INDICATORS: list[tuple[str, str, str]] = [
    (f"{col}_{value}", col, value) for col, values in VOCABULARIES.items() for value in values
]
INDICATOR_COLUMNS = [name for name, _, _ in INDICATORS]

# Candidate features for correlation-based selection: every numeric field but the
# row id, then every served indicator but state_ACC.
CANDIDATE_FEATURES = [c for c in NUMERIC_FIELDS if c != "id"] + [
    c for c in INDICATOR_COLUMNS if c != "state_ACC"
]

# Feature lists of the served models, in model order.
BINARY_FEATURES = ["dpkts", "sbytes", "dbytes", "sttl", "dload", "dinpkt", "dmean",
                   "ct_state_ttl", "ct_src_dport_ltm", "ct_dst_sport_ltm", "ct_dst_src_ltm",
                   "state_INT"]
MULTICLASS_FEATURES = ["sload", "dload", "dloss", "dbytes", "response_body_len", "dmean", "sttl"]
# Features of the binary study run on unbalanced data (nearest-neighbour models).
BINARY_UNBALANCED_FEATURES = ["dpkts", "dbytes", "ct_dst_sport_ltm", "state_CON", "dmean",
                              "state_INT", "dload", "ct_state_ttl", "sttl"]

# Attack classes of the served multiclass models, by class index.
ATTACK_NAMES = ["Analysis", "Backdoor", "DoS", "Exploits", "Fuzzers", "Generic",
                "Reconnaissance", "Worms"]

# Correlation thresholds of the model study.
BINARY_SELECTION_THRESHOLD = 0.45
MULTICLASS_SELECTION_THRESHOLD = 0.75
MULTICLASS_BALANCED_SELECTION_THRESHOLD = 0.22

# Kafka record layout shared by every topic.
KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])
