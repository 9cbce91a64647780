"""The connection record: 41 traffic attributes, the label and the difficulty.

Captures on disk are headerless 43-field comma-separated lines in this fixed
order. Parquet captures carry the same columns plus ``conn_id``, ``ts``,
``src_ip`` and ``dst_ip``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 record fields in file order, with their Spark types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("duration", T.DoubleType()),
    ("protocol_type", T.StringType()),
    ("service", T.StringType()),
    ("flag", T.StringType()),
    ("src_bytes", T.LongType()),
    ("dst_bytes", T.LongType()),
    ("land", T.BooleanType()),
    ("wrong_fragment", T.IntegerType()),
    ("urgent", T.IntegerType()),
    ("hot", T.IntegerType()),
    ("num_failed_logins", T.IntegerType()),
    ("logged_in", T.BooleanType()),
    ("num_compromised", T.IntegerType()),
    ("root_shell", T.BooleanType()),
    ("su_attempted", T.BooleanType()),
    ("num_root", T.IntegerType()),
    ("num_file_creations", T.IntegerType()),
    ("num_shells", T.IntegerType()),
    ("num_access_files", T.IntegerType()),
    ("num_outbound_cmds", T.IntegerType()),
    ("is_hot_login", T.BooleanType()),
    ("is_guest_login", T.BooleanType()),
    ("count", T.IntegerType()),
    ("srv_count", T.IntegerType()),
    ("serror_rate", T.DoubleType()),
    ("srv_serror_rate", T.DoubleType()),
    ("rerror_rate", T.DoubleType()),
    ("srv_rerror_rate", T.DoubleType()),
    ("same_srv_rate", T.DoubleType()),
    ("diff_srv_rate", T.DoubleType()),
    ("srv_diff_host_rate", T.DoubleType()),
    ("dst_host_count", T.IntegerType()),
    ("dst_host_srv_count", T.IntegerType()),
    ("dst_host_same_srv_rate", T.DoubleType()),
    ("dst_host_diff_srv_rate", T.DoubleType()),
    ("dst_host_same_src_port_rate", T.DoubleType()),
    ("dst_host_srv_diff_host_rate", T.DoubleType()),
    ("dst_host_serror_rate", T.DoubleType()),
    ("dst_host_srv_serror_rate", T.DoubleType()),
    ("dst_host_rerror_rate", T.DoubleType()),
    ("dst_host_srv_rerror_rate", T.DoubleType()),
    ("label", T.StringType()),
    ("difficulty_level", T.IntegerType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
N_RECORD_FIELDS = len(RECORD_FIELDS)

# The fifteen traffic-window rates, in file order.
RATE_COLUMNS: list[str] = [
    name for name, dtype in RECORD_FIELDS if name.endswith("_rate") and isinstance(dtype, T.DoubleType)
]

# The traffic attributes that are numbers or flags, in file order.
NUMBER_COLUMNS: list[str] = [
    name for name, dtype in RECORD_FIELDS if not isinstance(dtype, T.StringType) and name != "difficulty_level"
]

# The seven fields on which two records count as the same connection.
IDENTITY_COLUMNS: list[str] = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "label",
]

# Parquet captures: record id, event time and endpoints before the 43 fields.
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("dst_ip", T.StringType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in RECORD_FIELDS]
)

# Raw capture lines as a reader gets them.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)
