"""Frame reports against SQL, a hand-checked golden frame, and invariants."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowstats.frames import Frame
from flowstats.operators import reports
from flowstats.operators.usage import frame_stats, usage, with_m2
from flowstats.plans import frame_reports as fr
from tests.compare import assert_same_rows, duck_rows

QUERIES = [
    ("usage_by_protocol", fr.USAGE_BY_PROTOCOL_SQL), ("usage_by_ip", fr.USAGE_BY_IP_SQL),
    ("frame_stats", fr.FRAME_STATS_SQL), ("heavy_protocols", fr.HEAVY_PROTOCOLS_SQL),
    ("heavy_ips", fr.HEAVY_IPS_SQL), ("top_protocols", fr.TOP_PROTOCOLS_SQL), ("top_ips", fr.TOP_IPS_SQL),
    ("top_ips_by_bytes", fr.TOP_IPS_BY_BYTES_SQL), ("outlier_protocols", fr.OUTLIER_PROTOCOLS_SQL),
    ("outlier_ips", fr.OUTLIER_IPS_SQL), ("peer_outlier_protocols", fr.PEER_OUTLIER_PROTOCOLS_SQL),
    ("peer_outlier_ips", fr.PEER_OUTLIER_IPS_SQL), ("frame_packets", fr.FRAME_PACKETS_SQL),
    ("invalid_packets", fr.INVALID_PACKETS_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(fr, name)(spark, small_dir).collect(), duck_rows(sql, small_dir), rel=1e-6)


@pytest.mark.parametrize("name,sql", QUERIES[:6] + QUERIES[-1:], ids=[q[0] for q in QUERIES[:6] + QUERIES[-1:]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(fr, name)(spark, odd_dir).collect(), duck_rows(sql, odd_dir), rel=1e-6)


# The golden frame: tick 00:00:16 with T = 15 s, so the frame is [00:00:01, 00:00:16).
# The first and last packets fall just outside it.
GOLDEN = [
    ("2024-01-01 00:00:00.999999", "ftp", "10.0.0.9", 9000),
    ("2024-01-01 00:00:01.000000", "http", "10.0.0.1", 3000),
    ("2024-01-01 00:00:03.500000", "http", "10.0.0.1", 3000),
    ("2024-01-01 00:00:05.250000", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:07.000001", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:09.750000", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:11.100000", "smtp", "10.0.0.3", 1000),
    ("2024-01-01 00:00:13.000000", "tcp", "10.0.0.4", 1400),
    ("2024-01-01 00:00:15.999999", "tcp", "10.0.0.5", 1300),
    ("2024-01-01 00:00:16.000000", "udp", "10.0.0.6", 8000),
]
TICK = datetime(2024, 1, 1, 0, 0, 16)


@pytest.fixture()
def golden(spark):
    rows = [(i, ts, p, ip, size) for i, (ts, p, ip, size) in enumerate(GOLDEN)]
    # Packet 3 is redelivered: the copy must count once.
    rows.append((3, *GOLDEN[3]))
    df = spark.createDataFrame(rows, "packet_id long, ts string, protocol string, src_ip string, data_size long")
    return df.withColumn("ts", F.col("ts").cast("timestamp"))


def _at_tick(df, *cols):
    return sorted(tuple(r) for r in df.where(F.col("tick") == F.lit(TICK)).select(*cols).collect())


def test_golden_frame(golden):
    frame = Frame(15, 2)
    proto, ip = usage(golden, "protocol", frame), usage(golden, "src_ip", frame)
    stats = frame_stats(golden, frame).where(F.col("tick") == F.lit(TICK)).first()
    assert (stats.records, stats.bytes, stats.mean) == (8, 10000, 1250.0)
    assert stats.stddev == pytest.approx(1205.94, abs=0.01)
    assert _at_tick(reports.heavy_hitters(proto, "protocol", "0.1"), "protocol", "bytes") == [("http", 6000), ("tcp", 2700)]
    assert _at_tick(reports.top_k(proto, "protocol", 2), "protocol", "records", "rank") == [("dns", 3, 1), ("http", 2, 2)]
    assert _at_tick(reports.outliers(proto, "protocol", 1), "protocol", "bytes") == [("http", 6000), ("tcp", 2700)]
    assert _at_tick(reports.heavy_hitters(ip, "src_ip", "0.1"), "src_ip", "bytes") == [
        ("10.0.0.1", 6000), ("10.0.0.4", 1400), ("10.0.0.5", 1300)]
    assert _at_tick(reports.top_k(ip, "src_ip", 3), "src_ip", "records", "rank") == [
        ("10.0.0.1", 2, 2), ("10.0.0.2", 3, 1), ("10.0.0.3", 1, 3)]
    assert _at_tick(reports.outliers(ip, "src_ip", 1), "src_ip", "bytes") == [("10.0.0.1", 6000)]
    assert _at_tick(reports.top_k(ip, "src_ip", 2, by="bytes"), "src_ip", "bytes", "rank") == [
        ("10.0.0.1", 6000, 1), ("10.0.0.4", 1400, 2)]
    assert _at_tick(reports.peer_outliers(proto, "protocol", 1), "protocol", "bytes") == [("http", 6000)]
    assert _at_tick(reports.peer_outliers(ip, "src_ip", 1), "src_ip", "bytes") == [("10.0.0.1", 6000)]


def test_m2_of_single_packet_is_zero(golden):
    m2 = with_m2(usage(golden, "protocol", Frame(15, 2)))
    assert {r.m2 for r in m2.where(F.col("records") == 1).collect()} == {0.0}


def test_heavy_hitters_with_zero_share_keeps_every_key(golden):
    proto = usage(golden, "protocol", Frame(15, 2))
    assert _at_tick(reports.heavy_hitters(proto, "protocol", 0), "protocol") == [("dns",), ("http",), ("smtp",), ("tcp",)]


def test_raising_thresholds_never_adds_rows(spark, small_dir):
    u = usage(spark.read.parquet(f"{small_dir}/packets.parquet"), "protocol", Frame(15, 2)).cache()
    low = {tuple(r) for r in reports.heavy_hitters(u, "protocol", "0.1").collect()}
    high = {tuple(r) for r in reports.heavy_hitters(u, "protocol", "0.3").collect()}
    assert high <= low
    low = {tuple(r) for r in reports.outliers(u, "protocol", 1).collect()}
    high = {tuple(r) for r in reports.outliers(u, "protocol", 2).collect()}
    assert high <= low


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    packets = spark.read.parquet(f"{small_dir}/packets.parquet")
    one = usage(packets.coalesce(1), "src_ip", Frame(15, 2)).collect()
    many = usage(packets.repartition(13), "src_ip", Frame(15, 2)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_slide_longer_than_span(golden):
    # Span 3 s, slide 4 s: ticks every 4 s see only the last 3 s.
    u = usage(golden, "protocol", Frame(3, 4)).where(F.col("tick") == F.lit(TICK))
    assert sorted((r.protocol, r.records) for r in u.collect()) == [("tcp", 2)]


@pytest.mark.parametrize("span,slide", [(15, 2), (5, 2), (10, 2), (3, 4), (1, 1), (7200, 600)])
def test_pane_usage_equals_window_usage(spark, small_dir, span, slide):
    from flowstats.operators.packets import counted_packets
    from flowstats.operators.usage import frame_usage, pane_usage
    from flowstats.sources.tables import read_table
    packets = read_table(spark, small_dir, "packets")
    frame = Frame(span, slide)
    by_window = frame_usage(counted_packets(packets, ["ts", "data_size", "src_ip"]), "src_ip", frame)
    by_pane = pane_usage(packets, "src_ip", frame, bucket_s=60)
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, by_pane.collect()))


@pytest.mark.parametrize("h", ["0.1", "0.25", "0.5"])
def test_fewer_than_one_over_h_keys_are_heavy(spark, small_dir, h):
    from flowstats.sources.tables import read_table
    u = usage(read_table(spark, small_dir, "packets"), "src_ip", Frame(15, 2))
    per_tick = reports.heavy_hitters(u, "src_ip", h).groupBy("tick").count()
    assert per_tick.where(F.col("count") >= 1 / float(h)).count() == 0
