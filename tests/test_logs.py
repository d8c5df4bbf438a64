"""Line parsing, quarantine, replay and write-back."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from flowstats.plans import log_jobs as lj
from flowstats.sources import logs
from tests.compare import assert_same_rows, duck_rows

QUERIES = ["parse_wire_lines", "rejected_lines", "rejected_line_counts", "late_and_future_lines",
           "parse_labelled_lines", "rejected_labelled_lines", "unified_packets", "scan_stored_logs",
           "rejected_stored_lines", "stamp_stored_logs", "write_wire_logs"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, small_dir, name):
    expected = duck_rows(getattr(lj, name.upper() + "_SQL"), small_dir)
    assert_same_rows(getattr(lj, name)(spark, small_dir).collect(), expected)


@pytest.mark.parametrize("name", ["parse_wire_lines", "rejected_lines", "write_wire_logs"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    expected = duck_rows(getattr(lj, name.upper() + "_SQL"), odd_dir)
    assert_same_rows(getattr(lj, name)(spark, odd_dir).collect(), expected)


EDGE_LINES = [
    ("2024-01-01 00:00:05/dns/53/10.0.0.2/127.0.0.1/100", None),
    ("2024-01-01 00:00:05.25/dns/53/10.0.0.2/127.0.0.1/100/extra", None),
    ("2024-01-01 00:00:05.25/dns/x/10.0.0.2/127.0.0.1/100", None),
    ("2024-01-01 00:00:05.25/", "too_few_fields"),
    ("", "too_few_fields"),
    ("noon/dns/53/10.0.0.2/127.0.0.1/100", "bad_timestamp"),
    ("2024-02-30 00:00:05/dns/53/10.0.0.2/127.0.0.1/100", "bad_timestamp"),
    ("2024-01-01 23:59:60/dns/53/10.0.0.2/127.0.0.1/100", "bad_timestamp"),
    ("2024-01-01 00:00:05.1234567/dns/53/10.0.0.2/127.0.0.1/100", "bad_timestamp"),
    ("2024-01-01 00:00:05.25/dns/53/10.0.0.2/127.0.0.1/big", "bad_size"),
    ("2024-01-01 00:00:05.25/dns/53/10.0.0.2/127.0.0.1/1.5e3", "bad_size"),
    ("2024-01-01 00:00:05.25/dns/53/10.0.0.2/127.0.0.1/", "bad_size"),
    ("2024-01-01 00:00:05.25/dns/53/10.0.0.2/127.0.0.1/99999999999999999999", "bad_size"),
    ("2024-01-01 00:00:05.25/ DNS /53/10.0.0.2/127.0.0.1/0", None),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(EDGE_LINES)], "line_id long, line string")
    got = {r.line_id: r.reason for r in logs.parse_lines(df, "wire").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(EDGE_LINES)}
    rows = {r.line_id: r for r in logs.parse_wire_lines(df).collect()}
    assert rows[2].port is None and rows[13].protocol == " DNS " and rows[13].data_size == 0


def test_labelled_strips_up_to_first_colon(spark):
    # Made-up feed lines for the test; the address lost its label, so its first group goes.
    lines = ["timestamp:2024-01-01 00:00:05.250000/dns/53/src_ip:10.0.0.2/dest_ip:127.0.0.1/data_size:100",
             "timestamp:2024-01-01 00:00:05/dns/53/2001:db8::1/dest_ip:127.0.0.1/data_size:7"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = sorted(logs.parse_labelled_lines(df).collect())
    assert rows[0].src_ip == "10.0.0.2" and rows[0].data_size == 100
    assert rows[1].src_ip == "db8::1" and str(rows[1].ts) == "2024-01-01 00:00:05"


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=4_102_444_799_999_999),
       st.text(alphabet="abcXYZ -_.:", min_size=0, max_size=8),
       st.integers(min_value=1, max_value=65535), st.integers(min_value=0, max_value=2**63 - 1))
def test_format_then_parse_is_identity(spark, micros, protocol, port, size):
    df = spark.createDataFrame([(micros, protocol, port, size)], "us long, protocol string, port int, size long")
    typed = df.select(F.timestamp_micros("us").alias("ts"), "protocol", "port",
                      F.lit("10.0.0.1").alias("src_ip"), F.lit("127.0.0.1").alias("dst_ip"),
                      F.col("size").alias("data_size"))
    from flowstats.functions.lines import wire_line
    line = typed.select(F.lit(1).cast("long").alias("line_id"),
                        wire_line(*[F.col(c) for c in logs.PACKET_FIELDS]).alias("line"))
    back = logs.parse_wire_lines(line).first()
    orig = typed.first()
    assert back is not None and tuple(back)[1:] == tuple(orig)


def test_stamped_positions_follow_line_order(spark):
    df = spark.createDataFrame([(n * 7, f"x/{n}") for n in range(50)], "line_no long, line string").repartition(5)
    rows = sorted(logs.stamp_stored_logs(df).collect())
    assert [r.position for r in rows] == list(range(50))
    assert rows[0].line == "2024-05-06 00:00:00/x/0" and rows[1].line == "2024-05-06 00:00:00.500000/x/1"


def test_write_wire_logs_writes_text(spark, small_dir, scratch):
    lines = lj.write_wire_logs(spark, small_dir, out_dir=scratch)
    written = spark.read.text(f"{scratch}/lines").count()
    assert written == lines.count() > 0
    assert spark.read.parquet(f"{scratch}/rejected").count() > 0


def test_text_log_round_trip(spark, small_dir, scratch):
    stored = spark.read.parquet(f"{small_dir}/stored_logs.parquet")
    logs.write_lines_in_order(stored, f"{scratch}/log", "line_no")
    back = logs.read_log_text(spark, f"{scratch}/log", "stored")
    assert back.count() == stored.count()
    assert back.where(F.col("reason").isNull()).count() == logs.scan_stored_logs(stored).count()


def test_socket_feed_is_declared_without_connecting(spark):
    from flowstats.streaming.feed import read_line_stream
    stream = read_line_stream(spark, "socket", host="localhost", port="9999")
    assert stream.isStreaming and stream.columns == ["line_id", "arrived", "sender", "line"]


def test_sql_view_with_typed_parameters(spark, small_dir):
    from flowstats.sources.tables import read_table, register_view
    register_view(read_table(spark, small_dir, "packets"), "services", ["protocol", "data_size"])
    n = spark.sql("SELECT count(*) AS n FROM services WHERE data_size > :size", args={"size": 1000}).first().n
    assert n == spark.read.parquet(f"{small_dir}/packets.parquet").where("data_size > 1000").count()


def test_a_line_is_split_once(spark):
    df = spark.createDataFrame([(1, "2024-01-01 00:00:00/http/80/10.0.0.1/10.0.0.2/5")], "line_id long, line string")
    plan = logs.parse_wire_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1, plan
