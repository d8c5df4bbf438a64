"""Declared schemas of the tables flowstats reads and writes."""

from pyspark.sql import types as T

PACKETS = T.StructType([
    T.StructField("packet_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("data_size", T.LongType()),
])

WIRE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("line", T.StringType()),
])

LABELLED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

STORED_LOGS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("added", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

SNAPSHOT_FIELDS = T.StructType([
    T.StructField("hash_name", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
])

# One row per (snapshot, key) of the report history.
SNAPSHOTS = T.StructType([
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("query_id", T.IntegerType()),
    T.StructField("param", T.DecimalType(18, 6)),
    T.StructField("span_s", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
])

PARAM_TYPE = T.DecimalType(18, 6)

TABLES = {
    "packets": PACKETS,
    "wire_lines": WIRE_LINES,
    "labelled_lines": LABELLED_LINES,
    "stored_logs": STORED_LOGS,
    "watchlist": WATCHLIST,
    "snapshot_fields": SNAPSHOT_FIELDS,
    "lookup_requests": LOOKUP_REQUESTS,
}
