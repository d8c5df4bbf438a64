"""Structured Streaming jobs: equal to batch, late data, restarts and exactly-once outputs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowstats.frames import Frame
from flowstats.plans import stream_jobs as sj
from flowstats.schema import WIRE_LINES
from flowstats.sources import logs
from flowstats.sources.commits import published
from flowstats.streaming import monitor
from flowstats.streaming.ingest import PacketIngest
from flowstats.streaming.monitor import FrameStream
from tests.compare import assert_same_rows, duck_rows

STREAM_QUERIES = ["monitor_top_k_stream", "monitor_all_reports_stream", "stream_tumbling_usage",
                  "labelled_ip_bytes_stream", "stream_ingest_packets", "dedup_wire_lines",
                  "monitor_outliers_stream", "monitor_heavy_hitters_stream", "stream_sliding_usage",
                  "store_snapshots_stream", "monitor_quarantine", "monitor_report_lookup",
                  "expire_old_reports"]


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_stream_equals_batch_sql(spark, small_dir, name):
    expected = duck_rows(getattr(sj, name.upper() + "_SQL"), small_dir)
    assert_same_rows(getattr(sj, name)(spark, small_dir).collect(), expected)


def test_repairs_equal_a_full_recomputation_and_are_made_once(spark, small_dir, scratch, monkeypatch):
    added, usage = [], sj.usage_by_dim
    monkeypatch.setattr(sj, "usage_by_dim", lambda lines, *args, **kwargs: added.append(lines) or usage(lines, *args, **kwargs))
    got = sj.repair_late_reports(spark, small_dir, run_dir=scratch).collect()
    assert_same_rows(got, duck_rows(sj.REPAIR_LATE_REPORTS_SQL, small_dir))
    # Frames are added up from lines that are parsed already.
    assert [f for lines in added for f in lines.inputFiles() if "wire_lines" in f] == []
    assert got and sj.repair_late_reports(spark, small_dir, run_dir=scratch).count() == 0


def test_a_feed_without_late_lines_needs_no_repair(spark, scratch):
    spark.createDataFrame(_feed_rows(0, [(*g, _arrive(g[0])) for g in GOLDEN]), WIRE_LINES).write.parquet(
        f"{scratch}/data/wire_lines.parquet")
    assert sj.repair_late_reports(spark, f"{scratch}/data", run_dir=scratch).collect() == []


def test_launchers_share_the_frames_of_a_feed_and_continue_it(spark, small_dir, scratch, monkeypatch):
    lines, data, added = spark.read.parquet(f"{small_dir}/wire_lines.parquet"), f"{scratch}/data", []
    cut, usage = lines.agg(F.percentile("line_id", 0.5)).first()[0], monitor.usage_by_dim
    lines.where(F.col("line_id") <= cut).coalesce(1).write.parquet(f"{data}/wire_lines.parquet")
    launchers = monitor.MonitorGroup(sj.SPLIT_LAUNCHERS, 15, f"{scratch}/store", f"{scratch}/checkpoint")
    launchers.start(sj._feed(spark, data)[0], trigger={"availableNow": True}).awaitTermination()
    for i in range(3):  # the others take in what they missed later
        launchers.follow(spark, i, trigger={"availableNow": True}).awaitTermination()
    assert launchers.results(spark).count()
    lines.where(F.col("line_id") > cut).coalesce(1).write.mode("append").parquet(f"{data}/wire_lines.parquet")
    monkeypatch.setattr(monitor, "usage_by_dim", lambda *args, **kwargs: added.append(1) or usage(*args, **kwargs))
    got = sj.monitor_split_launchers_stream(spark, data, run_dir=scratch).collect()
    assert_same_rows(got, duck_rows(sj.MONITOR_SPLIT_LAUNCHERS_STREAM_SQL, small_dir))
    assert len(added) == 2  # once for the frames that new lines close, once for those still open at the end
    assert all(len(published(spark, f"{scratch}/checkpoint-{i}/commits")) for i in range(6))
    assert_same_rows(sj.monitor_split_launchers_stream(spark, data, run_dir=scratch).collect(), got)


def test_launchers_of_an_empty_feed_report_nothing(spark, scratch):
    spark.createDataFrame([], WIRE_LINES).write.parquet(f"{scratch}/data/wire_lines.parquet")
    assert sj.monitor_split_launchers_stream(spark, f"{scratch}/data", run_dir=scratch).collect() == []


def test_a_run_folder_is_continued(spark, small_dir, scratch):
    first = sj.store_snapshots_stream(spark, small_dir, run_dir=scratch).collect()
    assert_same_rows(sj.store_snapshots_stream(spark, small_dir, run_dir=scratch).collect(), first)


def test_sizes_beyond_a_long_leave_a_monitor_running(spark, scratch, capsys):
    from flowstats.streaming.monitor import Monitor
    huge = 2 ** 63 - 1
    _deliver(spark, _feed_rows(0, [("2024-01-01 00:00:05", "ntp", "10.0.0.8", huge, datetime(2024, 1, 1, 0, 0, 6))] * 2
                               + [("2024-01-01 01:00:00", "dns", "10.0.0.9", 1, datetime(2024, 1, 1, 1))]), f"{scratch}/feed")
    monitor = Monitor([(1, "0.1"), (7, "5"), (3, "1")], Frame(15, 2), f"{scratch}/store", f"{scratch}/ck", echo=True)
    monitor.start(spark.readStream.schema(WIRE_LINES).parquet(f"{scratch}/feed"),
                  trigger={"availableNow": True}).awaitTermination()
    assert {(r.key, r.value) for r in monitor.results(spark).collect()} == {("ntp", huge), ("10.0.0.8", huge)}
    assert "10.0.0.8" in capsys.readouterr().out


def test_watch_alerts_miss_no_watched_line(spark, small_dir):
    alerts = {r.line_id for r in sj.watchlist_screen_stream(spark, small_dir).collect()}
    watched = duck_rows(sj._WIRE + """
        SELECT line_id FROM r WHERE reason IS NULL
          AND src_ip IN (SELECT address FROM watchlist WHERE address IS NOT NULL)""", small_dir)
    assert {r[0] for r in watched} <= alerts


def _feed_rows(start_id, records):
    rows = []
    for i, (ts, proto, ip, size, arrived) in enumerate(records):
        rows.append((start_id + i, arrived, "feed-01", f"{ts}/{proto}/80/{ip}/127.0.0.1/{size}"))
    return rows


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, WIRE_LINES).coalesce(1).write.mode("append").parquet(folder)


GOLDEN = [
    ("2024-01-01 00:00:00.999999", "ftp", "10.0.0.9", 9000),
    ("2024-01-01 00:00:01", "http", "10.0.0.1", 3000),
    ("2024-01-01 00:00:03.500000", "http", "10.0.0.1", 3000),
    ("2024-01-01 00:00:05.250000", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:07.000001", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:09.750000", "dns", "10.0.0.2", 100),
    ("2024-01-01 00:00:11.100000", "smtp", "10.0.0.3", 1000),
    ("2024-01-01 00:00:13", "tcp", "10.0.0.4", 1400),
    ("2024-01-01 00:00:15.999999", "tcp", "10.0.0.5", 1300),
    ("2024-01-01 00:00:16", "udp", "10.0.0.6", 8000),
]


def _arrive(ts, delay_s=0.5):
    base = datetime.strptime(ts[:19], "%Y-%m-%d %H:%M:%S")
    return base + timedelta(seconds=delay_s)


def test_late_record_counts_only_in_open_frames(spark, scratch):
    """With zero lateness, a late record reaches only frames still open when it arrives."""
    feed = f"{scratch}/feed"
    _deliver(spark, _feed_rows(0, [(*g, _arrive(g[0])) for g in GOLDEN]), feed)
    job = FrameStream(Frame(15, 2), f"{scratch}/usage", f"{scratch}/checkpoint",
                      lambda u: u.where(F.col("dim") == "protocol").select("tick", "key", "records", "bytes"),
                      dims=("protocol",), time_col="tick", lateness_s=0)

    def run():
        stream = spark.readStream.schema(WIRE_LINES).parquet(feed)
        job.start(stream, trigger={"availableNow": True}).awaitTermination()

    run()
    late = [("2024-01-01 00:00:10", "ntp", "10.0.0.7", 7, datetime(2024, 1, 1, 0, 0, 30)),
            ("2024-01-01 00:01:00", "ntp", "10.0.0.8", 1, datetime(2024, 1, 1, 0, 1, 0, 500000))]
    _deliver(spark, _feed_rows(100, late), feed)
    run()
    job.drain(spark, spark.read.schema(WIRE_LINES).parquet(feed))
    out = job.results(spark)
    totals = {r.tick: r.b for r in out.groupBy("tick").agg(F.sum("bytes").alias("b")).collect()}
    assert totals[datetime(2024, 1, 1, 0, 0, 16)] == 10_000
    assert out.where(F.col("tick") == datetime(2024, 1, 1, 0, 0, 16)).count() == 4
    late_ticks = sorted(r.tick.second for r in out.where(F.col("key") == "ntp").where(F.col("bytes") == 7).collect())
    assert late_ticks == [18, 20, 22, 24]


def test_ingest_restart_neither_loses_nor_duplicates(spark, small_dir, scratch):
    feed = f"{scratch}/feed"
    lines = spark.read.parquet(f"{small_dir}/wire_lines.parquet")
    cut = lines.agg(F.percentile("line_id", 0.5)).first()[0]
    job = PacketIngest(f"{scratch}/packets", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    for part in (lines.where(F.col("line_id") <= cut), lines.where(F.col("line_id") > cut)):
        part.coalesce(1).write.mode("append").parquet(feed)
        job.start(spark.readStream.schema(WIRE_LINES).parquet(feed), trigger={"availableNow": True}).awaitTermination()
    got = job.packets(spark)
    assert got.count() == got.select("line_id").distinct().count() == logs.parse_wire_lines(lines).count()
    assert job.quarantine(spark).count() == logs.rejected_wire_lines(lines).count()


def test_monitor_quarantine_holds_every_uncounted_line(spark, small_dir, scratch):
    from flowstats.streaming.ingest import LineQuarantine
    lines = spark.read.parquet(f"{small_dir}/wire_lines.parquet")
    job = LineQuarantine(f"{scratch}/q", f"{scratch}/ck")
    stream = spark.readStream.schema(WIRE_LINES).option("basePath", small_dir).parquet(f"{small_dir}/wire_lines.parquet*")
    job.start(stream, trigger={"availableNow": True}).awaitTermination()
    got = {r.line_id: r.reason for r in job.lines(spark).collect()}
    rejected = {r.line_id: r.reason for r in logs.rejected_wire_lines(lines).collect()}
    late = {r.line_id: r.reason for r in logs.late_and_future_lines(lines).collect()}
    assert got == {**rejected, **late}


def test_replayed_batch_replaces_its_rows(spark, small_dir, scratch):
    from flowstats.streaming.monitor import Monitor, keyed_usage
    from flowstats.streaming.feed import counted_lines
    lines = spark.read.parquet(f"{small_dir}/wire_lines.parquet")
    closed = keyed_usage(counted_lines(lines), Frame(15, 2))
    monitor = Monitor([(2, "10"), (4, "0.1")], Frame(15, 2), f"{scratch}/log", f"{scratch}/ck")
    monitor._write_batch(closed, 7)
    first = sorted(map(tuple, monitor.results(spark).collect()))
    monitor._write_batch(closed, 7)
    assert sorted(map(tuple, monitor.results(spark).collect())) == first
    monitor._write_batch(closed.where(F.col("dim") == "protocol"), 7)
    assert {r.query_id for r in monitor.results(spark).collect()} == {2}


def test_late_unique_line_is_kept_and_repeats_are_dropped(spark, scratch):
    from flowstats.streaming.dedup import drop_recent_repeats
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    at = datetime(2024, 1, 1, 12)

    def deliver(rows):
        rows = [(i, at + timedelta(seconds=s), "feed-01", line) for i, s, line in rows]
        spark.createDataFrame(rows, WIRE_LINES).coalesce(1).write.mode("append").parquet(feed)
        (drop_recent_repeats(spark.readStream.schema(WIRE_LINES).parquet(feed)).writeStream
         .option("checkpointLocation", f"{scratch}/dedup").trigger(availableNow=True)
         .format("parquet").option("path", out).start().awaitTermination())

    deliver([(1, 0, "a"), (2, 1, ""), (3, 60, "b"), (4, 500, "")])
    deliver([(5, 490, "late"), (6, 1000, ""), (7, 1700, ""), (8, 700, "a")])
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 5, 7, 8]


def test_repeats_are_found_across_deliveries_of_any_delay(spark, scratch):
    from flowstats.streaming.dedup import FreshLines
    at, job = datetime(2024, 1, 1, 12), FreshLines(f"{scratch}/lines", f"{scratch}/ck")

    def deliver(rows):
        rows = [(i, at + timedelta(seconds=s), "feed-01", line) for i, s, line in rows]
        spark.createDataFrame(rows, WIRE_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        job.start(spark.readStream.schema(WIRE_LINES).parquet(f"{scratch}/feed"),
                  trigger={"availableNow": True}).awaitTermination()

    deliver([(1, 0, "a"), (2, 1, ""), (3, 60, "b"), (4, 500, "")])
    deliver([(5, 490, "late"), (6, 1000, ""), (7, 1700, ""), (8, 700, "a"), (9, 660, "b")])
    # Two days behind: new text, a copy of it, and one shortly before a copy that is known.
    deliver([(10, -172800, "a"), (11, -172700, "a"), (12, -100, "a")])
    assert sorted(r.line_id for r in job.kept(spark).collect()) == [1, 2, 3, 5, 7, 8, 10]
    again = spark.createDataFrame([(10, at - timedelta(days=2), "feed-01", "a")], WIRE_LINES)
    job._write_batch(again, 2)
    assert job.kept(spark).where("line_id = 10").count() == 1


def test_feed_continued_after_a_drain_counts_each_frame_once(spark, scratch):
    from flowstats.streaming.monitor import Monitor
    feed = f"{scratch}/feed"
    monitor = Monitor([(2, "10")], Frame(15, 2), f"{scratch}/log", f"{scratch}/ck")

    def run():
        stream = spark.readStream.schema(WIRE_LINES).parquet(feed)
        monitor.start(stream, trigger={"availableNow": True}).awaitTermination()

    _deliver(spark, _feed_rows(0, [(*g, _arrive(g[0])) for g in GOLDEN]), feed)
    run()
    monitor.drain(spark, spark.read.schema(WIRE_LINES).parquet(feed))
    assert monitor.results(spark).count() > 0
    _deliver(spark, _feed_rows(100, [("2024-01-01 02:00:00", "ntp", "10.0.0.8", 1,
                                      datetime(2024, 1, 1, 2, 0, 1))]), feed)
    run()
    rows = monitor.results(spark).select("snapshot_time", "query_id", "key")
    assert rows.count() == rows.distinct().count() > 0


def test_report_without_rows_is_an_empty_table(spark, scratch):
    from flowstats.streaming.monitor import Monitor
    feed = f"{scratch}/feed"
    _deliver(spark, _feed_rows(0, [("2024-01-01 00:00:05", "ntp", "10.0.0.8", 1,
                                    datetime(2024, 1, 1, 0, 0, 5, 500000))]), feed)
    monitor = Monitor([(3, "1")], Frame(15, 2), f"{scratch}/log", f"{scratch}/ck")
    monitor.start(spark.readStream.schema(WIRE_LINES).parquet(feed),
                  trigger={"availableNow": True}).awaitTermination()
    monitor.drain(spark, spark.read.schema(WIRE_LINES).parquet(feed))
    assert monitor.results(spark).count() == 0


def test_extreme_sizes_leave_usage_reports_running(spark):
    from flowstats.operators.usage import usage, with_m2
    rows = [(i, datetime(2024, 1, 1, 0, 0, 5), "udp", n) for i, n in enumerate((7 * 10**18, 1, 2))]
    packets = spark.createDataFrame(rows, "packet_id long, ts timestamp, protocol string, data_size long")
    got = with_m2(usage(packets, "protocol", Frame(15, 2))).first()
    assert (got.records, got.bytes) == (3, 7 * 10**18 + 3) and got.m2 > 3e37


def test_plain_text_lines_feed_monitor_and_ingest(spark, scratch):
    from flowstats.streaming.feed import read_line_stream
    from flowstats.streaming.monitor import Monitor
    now = datetime.utcnow().strftime("%Y-%m-%d %H:%M:%S")
    lines = [(f"{now}/http/80/10.0.0.1/127.0.0.1/{n}",) for n in (10, 20)] + [("not a packet",)]
    spark.createDataFrame(lines, "value string").write.text(f"{scratch}/feed")
    feed = read_line_stream(spark, "text", f"{scratch}/feed")
    ingest = PacketIngest(f"{scratch}/packets", f"{scratch}/quarantine", f"{scratch}/ck-ingest")
    monitor = Monitor([(2, "10")], Frame(15, 2), f"{scratch}/log", f"{scratch}/ck-monitor")
    for job in (ingest, monitor):
        job.start(feed, trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.data_size for r in ingest.packets(spark).collect()) == [10, 20]
    assert [r.line for r in ingest.quarantine(spark).collect()] == ["not a packet"]


def test_panes_add_up_to_frames(spark):
    from flowstats.streaming.monitor import keyed_usage
    at = datetime(2024, 1, 1)
    rows = [(at + timedelta(milliseconds=i * 730), f"p{i % 3}", f"10.0.0.{i % 5}", i) for i in range(90)]
    rows += [(at + timedelta(seconds=15), "p0", "10.0.0.1", 2 ** 63 - 1)] * 2
    lines = spark.createDataFrame(rows, "ts timestamp, protocol string, src_ip string, data_size long")
    for frame in (Frame(15, 2), Frame(10, 4), Frame(4, 4), Frame(1, 3)):
        panes, whole = (sorted(keyed_usage(lines, frame, panes=p).collect()) for p in (True, False))
        assert panes == whole and panes


def test_monitor_keeps_only_lines_of_open_frames(spark, small_dir, scratch):
    from flowstats.sources.commits import last_commit
    from flowstats.streaming.monitor import Monitor
    monitor = Monitor([(2, "10")], Frame(15, 2), f"{scratch}/store", f"{scratch}/ck")
    lines = spark.read.schema(WIRE_LINES).parquet(f"{small_dir}/wire_lines.parquet")
    half = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    parts = lines.where(F.col("line_id") <= half), lines.where(F.col("line_id") > half)
    for i, part in enumerate((*parts, parts[1])):  # the last batch is replayed
        monitor._close_frames(part, min(i, 1))
    held = last_commit(spark, monitor.open_path, None)[1]
    assert all(f["newest"] > held["closed"] - 15_000_000 for f in held["folders"]) and len(held["folders"]) == 1
    stored = monitor.results(spark).select("snapshot_time", "key", "value")
    assert stored.count() == stored.distinct().count()
    monitor.drain(spark, lines)
    whole = Monitor([(2, "10")], Frame(15, 2), f"{scratch}/whole", f"{scratch}/ck-whole")
    whole.drain(spark, lines)
    assert sorted(map(tuple, monitor.results(spark).collect())) == sorted(map(tuple, whole.results(spark).collect()))


def test_monitor_tells_how_long_frames_waited(spark, scratch):
    from flowstats.streaming.monitor import Monitor
    feed = f"{scratch}/feed"
    monitor = Monitor([(2, "10")], Frame(15, 2), f"{scratch}/store", f"{scratch}/ck", times_path=f"{scratch}/times")
    _deliver(spark, _feed_rows(0, [(*g, _arrive(g[0])) for g in GOLDEN]), feed)
    _deliver(spark, _feed_rows(100, [("2024-01-01 02:00:00", "ntp", "10.0.0.8", 1,
                                      datetime(2024, 1, 1, 2, 0, 1))]), feed)
    monitor.start(spark.readStream.schema(WIRE_LINES).parquet(feed), trigger={"availableNow": True}).awaitTermination()
    monitor.drain(spark, spark.read.schema(WIRE_LINES).parquet(feed))
    rows = monitor.latencies(spark).orderBy("tick").collect()
    assert sum(r.report_rows for r in rows) == monitor.results(spark).count()
    assert [r.closed_at for r in rows] == sorted(r.closed_at for r in rows)
    assert len({r.closed_at for r in rows}) == 2 and all(r.latency_ms >= 0 for r in rows)
