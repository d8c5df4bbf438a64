"""Streaming jobs over the line feeds, run on everything readable now.

Each job reads its table as a file stream, runs the Structured Streaming
query with ``availableNow`` into state and outputs under a fresh folder of
the session's checkpoint root, closes the frames still open at the end of
the bounded input, and returns the resulting table. On a live feed the same
queries run with a processing-time trigger and never need the close step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowstats.frames import Frame
from flowstats.operators import catalog
from flowstats.plans.frame_reports import counted_frames_sql, report_select_sql
from flowstats.operators.bloom import bloom_build as build_filter
from flowstats.plans.log_jobs import _LABELLED, _WIRE
from flowstats.plans.snapshot_jobs import _IMPORT_SQL as IMPORT_SQL
from flowstats.plans.snapshot_jobs import _REQUESTS_SQL as REQUESTS_SQL
from flowstats.session import ensure_utc, new_run_dir
from flowstats.operators.usage import usage_by_dim
from flowstats.operators.snapshots import parse_lookup_requests, snapshot_import, valid_requests
from flowstats.sources.logs import accepted, parse_lines, timeliness
from flowstats.sources.report_store import ReportStore
from flowstats.sources.tables import read_stream_table, read_table
from flowstats.streaming.dedup import FreshLines
from flowstats.streaming.ingest import PACKET_COLUMNS as INGEST_COLUMNS
from flowstats.streaming.ingest import LineQuarantine, PacketIngest, WatchlistAlerts
from flowstats.streaming.monitor import (
    DIMS, FrameStream, Monitor, MonitorGroup, reports_from_usage, run_bounded)
from flowstats.streaming.stamp import StampedFeed

HISTORY_COLUMNS = ("snapshot_time", "query_id", "param", "span_s", "key", "value")
MONITOR_FRAME = Frame(span_s=15, slide_s=2)
TOP_K_SPECS = ((2, "10"), (5, "10"))
OUTLIER_SPECS = ((3, "1"), (6, "1"))
HEAVY_SPECS = ((1, "0.1"), (4, "0.1"))
ALL_SPECS = tuple((q, catalog.STANDARD_PARAMS[q]) for q in range(1, 10))
TEXT_SPECS = ALL_SPECS[:6]
# The six single-question launchers: (slide s, [(query id, param), ...]).
SPLIT_LAUNCHERS = (
    (4, ((2, "10"), (5, "10"))),
    (4, ((3, "1"), (6, "1"))),
    (4, ((1, "0.1"), (4, "0.1"))),
    (2, ((3, "1"), (6, "1"))),
    (2, ((2, "15"), (5, "15"))),
    (2, ((1, "0.2"), (4, "0.2"))),
)

# Lines that count in frames, as a packet-like relation for the frame SQL.
_COUNTED_LINES_SQL = "(" + _WIRE + """
SELECT line_id AS packet_id, ts, protocol, src_ip, data_size FROM r
WHERE reason IS NULL AND epoch_us(arrived) - epoch_us(ts) <= 600000000
  AND epoch_us(ts) - epoch_us(arrived) <= 60000000)"""


def _stream_sql(select_by_key) -> str:
    parts = []
    pairs = select_by_key.items() if isinstance(select_by_key, dict) else select_by_key
    for key, select in pairs:
        parts.append("SELECT * FROM (" + counted_frames_sql(key, _COUNTED_LINES_SQL)
                     + select + ")")
    return "\nUNION ALL\n".join(parts)


MONITOR_TOP_K_STREAM_SQL = _stream_sql({
    "protocol": """SELECT tick, 2 AS query_id, protocol AS key, records, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY tick ORDER BY records DESC, protocol) AS rank FROM usage) WHERE rank <= 10""",
    "src_ip": """SELECT tick, 5 AS query_id, src_ip AS key, records, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY tick ORDER BY records DESC, src_ip) AS rank FROM usage) WHERE rank <= 10""",
})

MONITOR_HEAVY_HITTERS_STREAM_SQL = _stream_sql({
    "protocol": """SELECT u.tick, 1 AS query_id, u.protocol AS key, u.bytes FROM usage u JOIN stats s USING (tick)
  WHERE 10 * u.bytes > s.total""",
    "src_ip": """SELECT u.tick, 4 AS query_id, u.src_ip AS key, u.bytes FROM usage u JOIN stats s USING (tick)
  WHERE 10 * u.bytes > s.total""",
})

MONITOR_OUTLIERS_STREAM_SQL = _stream_sql({
    "protocol": """SELECT u.tick, 3 AS query_id, u.protocol AS key, u.bytes FROM usage u JOIN stats s USING (tick)
  WHERE u.bytes > s.mean + s.sd""",
    "src_ip": """SELECT u.tick, 6 AS query_id, u.src_ip AS key, u.bytes FROM usage u JOIN stats s USING (tick)
  WHERE u.bytes > s.mean + s.sd""",
})


def _all_reports_select(query_id: int, key: str) -> str:
    return report_select_sql(query_id, catalog.STANDARD_PARAMS[query_id], key)


MONITOR_ALL_REPORTS_STREAM_SQL = _stream_sql(
    [(catalog.KEY_OF[q], _all_reports_select(q, catalog.KEY_OF[q])) for q in range(1, 10)])

MONITOR_SPLIT_LAUNCHERS_STREAM_SQL = "\nUNION ALL\n".join(
    f"SELECT {slide} AS slide_s, * FROM ("
    + counted_frames_sql(catalog.KEY_OF[q], _COUNTED_LINES_SQL, 15, slide)
    + report_select_sql(q, p, catalog.KEY_OF[q]) + ")"
    for slide, specs in SPLIT_LAUNCHERS for q, p in specs)

STORE_SNAPSHOTS_STREAM_SQL = "WITH" + IMPORT_SQL + ", fresh AS (" + MONITOR_ALL_REPORTS_STREAM_SQL + """)
SELECT snapshot_time, query_id, param, span_s, key, value FROM snaps h
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.tick = h.snapshot_time AND f.query_id = h.query_id
                  AND f.param = h.param AND h.span_s = 15)
UNION ALL
SELECT tick, query_id, param, 15::BIGINT, key, value FROM fresh
"""

MONITOR_REPORT_LOOKUP_SQL = "WITH" + REQUESTS_SQL + ", snaps AS (SELECT DISTINCT tick, query_id, param, key, value FROM (" \
    + MONITOR_SPLIT_LAUNCHERS_STREAM_SQL + """)), times AS (SELECT DISTINCT query_id, param, tick FROM snaps),
chosen AS (
  SELECT v.request_id, v.query_id, v.param, t.tick
  FROM (SELECT * FROM valid WHERE span_s = 15) v ASOF JOIN times t
    ON v.query_id = t.query_id AND v.param = t.param AND v.at >= t.tick
)
SELECT request_id, tick, key, value FROM chosen JOIN snaps USING (query_id, param, tick)
"""

MONITOR_QUARANTINE_SQL = _WIRE + """
SELECT * FROM (
  SELECT line_id, arrived, sender, line, CASE WHEN reason IS NULL THEN ts END AS ts,
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN epoch_us(arrived) - epoch_us(ts) > 600000000 THEN 'too_late'
              WHEN epoch_us(ts) - epoch_us(arrived) > 60000000 THEN 'future' END AS reason FROM r)
WHERE reason IS NOT NULL
"""

REPAIR_LATE_REPORTS_SQL = "WITH old AS (" + MONITOR_ALL_REPORTS_STREAM_SQL + "), new AS (" \
    + MONITOR_ALL_REPORTS_STREAM_SQL.replace("AND epoch_us(arrived) - epoch_us(ts) <= 600000000", "") + """)
SELECT tick, query_id, key, old.value AS old_value, new.value AS new_value, old.rank AS old_rank, new.rank AS new_rank
FROM old FULL JOIN new USING (tick, query_id, key)
WHERE old.value IS DISTINCT FROM new.value OR old.rank IS DISTINCT FROM new.rank
"""

EXPIRE_OLD_REPORTS_SQL = "WITH stored AS (" + MONITOR_ALL_REPORTS_STREAM_SQL + """
), bound AS (SELECT max(tick) - INTERVAL 6 HOUR AS edge FROM stored), hourly AS (
  SELECT query_id, max(tick) AS tick FROM stored, bound WHERE tick <= edge GROUP BY query_id, date_trunc('hour', tick)
)
SELECT stored.* FROM stored, bound WHERE tick > edge
UNION ALL
SELECT stored.* FROM stored JOIN hourly USING (query_id, tick)
"""

STREAM_SLIDING_USAGE_SQL = ("SELECT * FROM (" + counted_frames_sql("protocol", _COUNTED_LINES_SQL)
                            + "SELECT tick, protocol, records, bytes FROM usage)")


def _feed(spark: SparkSession, data_dir: str, table: str = "wire_lines") -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_stream_table(spark, data_dir, table), read_table(spark, data_dir, table)


def run_monitor(spark: SparkSession, data_dir: str, specs, frame: Frame = MONITOR_FRAME,
                label: str = "monitor", run_dir: str | None = None) -> DataFrame:
    """Run a monitor of ``specs`` over the wire feed in ``data_dir``; return its store.

    ``run_dir`` holds the store, the checkpoints and the quarantine. Given
    that of an earlier run, the monitor continues it with the lines that are new.
    """
    run_dir = run_dir or new_run_dir(spark, label)
    monitor = Monitor(specs, frame, f"{run_dir}/store", f"{run_dir}/checkpoint")
    quarantine = LineQuarantine(f"{run_dir}/quarantine", f"{run_dir}/quarantine-checkpoint")
    stream, batch = _feed(spark, data_dir)
    return run_bounded(monitor, spark, stream, batch, quarantine=quarantine)


def monitor_top_k_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Top 10 protocols and addresses by packets over the last 15 s, every 2 s."""
    store = run_monitor(spark, data_dir, TOP_K_SPECS, label="monitor-top-k", run_dir=run_dir)
    return store.select(F.col("snapshot_time").alias("tick"), "query_id", "key",
                        F.col("value").alias("records"), "rank")


def monitor_outliers_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Protocols and addresses above mean + 1 sd of single line sizes, every 2 s."""
    store = run_monitor(spark, data_dir, OUTLIER_SPECS, label="monitor-outliers", run_dir=run_dir)
    return store.select(F.col("snapshot_time").alias("tick"), "query_id", "key", F.col("value").alias("bytes"))


def monitor_heavy_hitters_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Protocols and addresses with more than 10% of the last 15 s of bytes, every 2 s."""
    store = run_monitor(spark, data_dir, HEAVY_SPECS, label="monitor-heavy", run_dir=run_dir)
    return store.select(F.col("snapshot_time").alias("tick"), "query_id", "key", F.col("value").alias("bytes"))


def monitor_all_reports_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All nine frame reports from one feed and one shared aggregation."""
    store = run_monitor(spark, data_dir, ALL_SPECS, label="monitor-all", run_dir=run_dir)
    return store.select(F.col("snapshot_time").alias("tick"), "query_id", "param", "key", "value", "rank")


def expire_old_reports(spark: SparkSession, data_dir: str, keep_s: int = 6 * 3600,
                       run_dir: str | None = None) -> DataFrame:
    """What the monitor of all reports stored: the last hours in full, before them one report an hour."""
    run_dir = run_dir or new_run_dir(spark, "expire-reports")
    monitor_all_reports_stream(spark, data_dir, run_dir)
    store = ReportStore(spark, f"{run_dir}/store")
    store.expire(keep_s)
    return store.read().select(F.col("snapshot_time").alias("tick"), "query_id", "param", "key", "value", "rank")


def run_launchers(spark: SparkSession, data_dir: str, run_dir: str) -> ReportStore:
    """Run the six single-question launchers, each from its own checkpoint, into one store."""
    launchers = MonitorGroup(SPLIT_LAUNCHERS, 15, f"{run_dir}/store", f"{run_dir}/checkpoint")
    quarantine = LineQuarantine(f"{run_dir}/quarantine", f"{run_dir}/quarantine-checkpoint")
    run_bounded(launchers, spark, *_feed(spark, data_dir), quarantine=quarantine)
    return ReportStore(spark, f"{run_dir}/store")


def monitor_split_launchers_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The six single-question launchers on one feed and in one report store.

    The store keeps a report once, also where two launchers give it. The
    result lists each launcher's reports: those of its ids at multiples of its slide.
    """
    reports = run_launchers(spark, data_dir, run_dir or new_run_dir(spark, "monitor-split")).read()
    launchers = spark.createDataFrame(
        [(slide, q, p) for slide, specs in SPLIT_LAUNCHERS for q, p in specs], "slide_s int, query_id int, param string")
    launchers = launchers.withColumn("param", F.col("param").cast("decimal(18,6)"))
    return (reports.join(F.broadcast(launchers), ["query_id", "param"])
            .where(F.unix_seconds("snapshot_time") % F.col("slide_s") == 0)
            .select("slide_s", F.col("snapshot_time").alias("tick"), "query_id", "param", "key", "value", "rank"))


def monitor_report_lookup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lookup requests answered from what the six launchers stored.

    The newest report at or before a request's second answers it, with all
    its keys and none of an older report.
    """
    store = run_launchers(spark, data_dir, run_dir or new_run_dir(spark, "monitor-lookup"))
    requests = valid_requests(parse_lookup_requests(read_table(spark, data_dir, "lookup_requests")))
    return store.as_of(requests).select("request_id", F.col("snapshot_time").alias("tick"), "key", "value")


def store_snapshots_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The monitor of all reports writing into the imported report history.

    Each report replaces the stored snapshot of the same time, id, parameter
    and span, if there is one; all other history stays as it is. A run
    folder that has its history already is continued.
    """
    run_dir = run_dir or new_run_dir(spark, "monitor-history")
    ensure_utc(spark)
    store = ReportStore(spark, f"{run_dir}/store")
    if not store.started():
        history = snapshot_import(read_table(spark, data_dir, "snapshot_fields"))
        store.merge(history.withColumn("rank", F.lit(None).cast("int")))
    return run_monitor(spark, data_dir, ALL_SPECS, run_dir=run_dir).select(*HISTORY_COLUMNS)


def monitor_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The feed lines that the monitor of all reports set aside, each with the reason."""
    run_dir = run_dir or new_run_dir(spark, "monitor-quarantine")
    run_monitor(spark, data_dir, ALL_SPECS, run_dir=run_dir)
    lines = LineQuarantine(f"{run_dir}/quarantine", f"{run_dir}/quarantine-checkpoint").lines(spark)
    timed = F.when(F.col("reason").isin("too_late", "future"), F.col("ts"))
    return lines.select("line_id", "arrived", "sender", "line", timed.alias("ts"), "reason")


def repair_late_reports(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The monitor's stored reports brought up to date with the lines that came too late for it.

    Only frames that hold such a line are computed again, from the lines
    around them. Lists every report row that is new, gone or changed; a
    second run over the same folder finds none. The monitor runs first if
    ``run_dir`` holds no store yet.
    """
    run_dir = run_dir or new_run_dir(spark, "monitor-repair")
    ensure_utc(spark)
    store, frame = ReportStore(spark, f"{run_dir}/store"), MONITOR_FRAME
    if not store.started():
        run_monitor(spark, data_dir, ALL_SPECS, run_dir=run_dir)
    parsed = accepted(parse_lines(read_table(spark, data_dir, "wire_lines")), ("line_id", "arrived"))
    late = F.coalesce(timeliness() == "too_late", F.lit(False))
    counted = parsed.where(late | timeliness().isNull())

    # The feed is parsed once to find the late lines and once for the lines around them, which are read several times.
    again = f"{run_dir}/repairs/{uuid.uuid4().hex}"
    parsed.where(late).select("ts").write.parquet(f"{again}/late")
    touched = spark.read.schema("ts timestamp").parquet(f"{again}/late")
    # A late line changes frames that reach one span back and one span ahead of it at most.
    part = F.floor(F.unix_micros("ts") / F.lit(frame.span_us))
    ticks = touched.select(frame.window("ts").getField("end").alias("tick")).distinct()
    parts = touched.select(F.explode(F.sequence(part - 1, part + 1)).alias("part")).distinct()
    (counted.withColumn("part", part).join(parts, "part", "left_semi").select("ts", "data_size", *DIMS)
     .write.parquet(f"{again}/lines"))
    around = spark.read.parquet(f"{again}/lines")
    usage_rows = usage_by_dim(around, DIMS, frame, id_col=None).join(ticks, "tick", "left_semi")
    reports_from_usage(usage_rows, ALL_SPECS, frame).write.parquet(f"{again}/reports")
    new = spark.read.parquet(f"{again}/reports")

    keys = ["snapshot_time", "query_id", "param", "span_s", "key"]
    old = store.read().join(ticks.withColumnRenamed("tick", "snapshot_time"), "snapshot_time", "left_semi")
    changes = (old.select(*keys, F.col("value").alias("old_value"), F.col("rank").alias("old_rank"))
               .join(new.select(*keys, F.col("value").alias("new_value"), F.col("rank").alias("new_rank")), keys, "full")
               .where(~F.col("old_value").eqNullSafe(F.col("new_value"))
                      | ~F.col("old_rank").eqNullSafe(F.col("new_rank"))))
    changes.write.parquet(f"{again}/changes")
    changes = spark.read.parquet(f"{again}/changes")
    changed = changes.select(*keys[:-1]).distinct()
    store.merge(new.join(changed, keys[:-1], "left_semi"), emptied=changed)
    return changes.select(F.col("snapshot_time").alias("tick"), "query_id", "key",
                          "old_value", "new_value", "old_rank", "new_rank")


def stamp_text_lines(spark: SparkSession, feed: str, run_dir: str | None = None) -> DataFrame:
    """The bare text lines that arrived in the folder ``feed``, each with its lasting id and time."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "stamped")
    stamped = StampedFeed(f"{run_dir}/stamped", f"{run_dir}/stamps")
    stamped.start(spark, feed, trigger={"availableNow": True}).awaitTermination()
    return stamped.read(spark).select("line_id", "arrived", "text", "line")


def monitor_text_lines(spark: SparkSession, feed: str, run_dir: str | None = None,
                       start: str = "2024-05-06 00:00:00", step_s: float = 0.5) -> DataFrame:
    """The six standard reports over a feed of bare text that brings a line every ``step_s``.

    Lines are stamped into a table once; the monitor and its quarantine both read that.
    """
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "monitor-text")
    first = F.unix_micros(F.lit(start).cast("timestamp"))
    stamped = StampedFeed(f"{run_dir}/stamped", f"{run_dir}/stamps",
                          clock=lambda line_id: F.timestamp_micros(first + line_id * int(step_s * 1_000_000)))
    stamped.start(spark, feed, trigger={"availableNow": True}).awaitTermination()
    monitor = Monitor(TEXT_SPECS, MONITOR_FRAME, f"{run_dir}/store", f"{run_dir}/checkpoint")
    quarantine = LineQuarantine(f"{run_dir}/quarantine", f"{run_dir}/quarantine-checkpoint")
    rows = run_bounded(monitor, spark, stamped.stream(spark), stamped.read(spark), quarantine=quarantine)
    return rows.select(F.col("snapshot_time").alias("tick"), "query_id", "param", "key", "value", "rank")


STREAM_TUMBLING_USAGE_SQL = """
WITH c AS """ + _COUNTED_LINES_SQL + """
SELECT make_timestamp(epoch_us(ts) // 1000000 * 1000000) AS window_start, src_ip,
       count(*) AS records, sum(data_size)::BIGINT AS bytes
FROM c GROUP BY 1, 2
"""

LABELLED_IP_BYTES_STREAM_SQL = """
WITH c AS (""" + _LABELLED + """
SELECT ts, src_ip, data_size FROM r
WHERE reason IS NULL AND epoch_us(arrived) - epoch_us(ts) <= 600000000
  AND epoch_us(ts) - epoch_us(arrived) <= 60000000
), w AS (
  SELECT make_timestamp(epoch_us(ts) // 1000000 * 1000000) AS window_start, src_ip,
         sum(data_size)::BIGINT AS bytes
  FROM c GROUP BY 1, 2
)
SELECT window_start, src_ip, bytes, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY bytes DESC, src_ip) AS rank FROM w)
WHERE rank <= 5
"""

STREAM_INGEST_PACKETS_SQL = _WIRE + """
SELECT line_id, arrived, sender, ts, protocol, port, src_ip, dst_ip, data_size FROM r WHERE reason IS NULL
"""

DEDUP_WIRE_LINES_SQL = """
SELECT line_id, arrived, sender, line FROM (
  SELECT *, epoch_us(arrived) - lag(epoch_us(arrived)) OVER (PARTITION BY line ORDER BY arrived, line_id) AS gap
  FROM wire_lines)
WHERE gap IS NULL OR gap > 600000000
"""


def _usage_rows(usage_rows: DataFrame, dim: str) -> DataFrame:
    return usage_rows.where(F.col("dim") == dim).select("tick", F.col("key").alias(dim), "records", "bytes")


def stream_sliding_usage(spark: SparkSession, data_dir: str, frame: Frame = MONITOR_FRAME,
                        run_dir: str | None = None) -> DataFrame:
    """Records and bytes per protocol over the last 15 s, emitted once per closed frame."""
    run_dir = run_dir or new_run_dir(spark, "sliding-usage")
    job = FrameStream(frame, f"{run_dir}/usage", f"{run_dir}/checkpoint",
                      lambda u: _usage_rows(u, "protocol"), dims=("protocol",), time_col="tick")
    stream, batch = _feed(spark, data_dir)
    return run_bounded(job, spark, stream, batch).select("tick", "protocol", "records", "bytes")


def stream_late_records(spark: SparkSession, data_dir: str, lateness_s: int = 30,
                        frame: Frame = MONITOR_FRAME,
                        run_dir: str | None = None) -> DataFrame:
    """Sliding usage per protocol in which a late line counts only in frames still open.

    The watermark trails the newest event time by ``lateness_s``; a frame
    closes when the watermark passes its tick and is published once. A line
    arriving after some of its frames closed counts only in the later,
    open ones; published frames are never revised.
    """
    run_dir = run_dir or new_run_dir(spark, "late-records")
    job = FrameStream(frame, f"{run_dir}/usage", f"{run_dir}/checkpoint",
                      lambda u: _usage_rows(u, "protocol"), dims=("protocol",), time_col="tick",
                      lateness_s=lateness_s)
    stream, batch = _feed(spark, data_dir)
    query = job.start(stream, trigger={"availableNow": True})
    query.awaitTermination()
    job.drain(spark, batch)
    return job.results(spark).select("tick", "protocol", "records", "bytes")


def _window_rows(usage_rows: DataFrame, dim: str, span_s: int = 1) -> DataFrame:
    start = F.timestamp_micros(F.unix_micros("tick") - F.lit(span_s * 1_000_000))
    return usage_rows.where(F.col("dim") == dim).select(
        start.alias("window_start"), F.col("key").alias(dim), "records", "bytes")


def stream_tumbling_usage(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records and bytes per source address in each one-second window."""
    run_dir = run_dir or new_run_dir(spark, "tumbling-usage")
    job = FrameStream(Frame(1, 1), f"{run_dir}/usage", f"{run_dir}/checkpoint",
                      lambda u: _window_rows(u, "src_ip"), dims=("src_ip",), time_col="window_start")
    stream, batch = _feed(spark, data_dir)
    return run_bounded(job, spark, stream, batch).select("window_start", "src_ip", "records", "bytes")


def _top_bytes(usage_rows: DataFrame) -> DataFrame:
    windows = _window_rows(usage_rows, "src_ip")
    order = Window.partitionBy("window_start").orderBy(F.col("bytes").desc(), F.col("src_ip").asc())
    return (windows.select("window_start", "src_ip", "bytes", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= 5))


def labelled_ip_bytes_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """From the labelled feed: bytes per address per second and the top five addresses."""
    run_dir = run_dir or new_run_dir(spark, "labelled-ip-bytes")
    job = FrameStream(Frame(1, 1), f"{run_dir}/top", f"{run_dir}/checkpoint", _top_bytes,
                      dims=("src_ip",), time_col="window_start", layout="labelled")
    quarantine = LineQuarantine(f"{run_dir}/quarantine", f"{run_dir}/quarantine-checkpoint", layout="labelled")
    stream, batch = _feed(spark, data_dir, "labelled_lines")
    return run_bounded(job, spark, stream, batch, quarantine=quarantine).select(
        "window_start", "src_ip", "bytes", "rank")


def stream_ingest_packets(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The wire feed appended to a typed packet table, bad lines quarantined."""
    run_dir = run_dir or new_run_dir(spark, "ingest")
    job = PacketIngest(f"{run_dir}/packets", f"{run_dir}/quarantine", f"{run_dir}/checkpoint")
    stream, _ = _feed(spark, data_dir)
    job.start(stream, trigger={"availableNow": True}).awaitTermination()
    return job.packets(spark).select(*INGEST_COLUMNS)


def dedup_wire_lines(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The feed without lines whose exact text arrived within the previous 10 minutes."""
    run_dir = run_dir or new_run_dir(spark, "dedup")
    job = FreshLines(f"{run_dir}/lines", f"{run_dir}/checkpoint")
    stream, _ = _feed(spark, data_dir)
    job.start(stream, trigger={"availableNow": True}).awaitTermination()
    return job.kept(spark)


def watchlist_screen_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Alerts for feed lines whose source may be watched, screened by the stored filter."""
    ensure_utc(spark)
    run_dir = run_dir or new_run_dir(spark, "watch-alerts")
    build_filter(read_table(spark, data_dir, "watchlist"), "address", 0.01).save(f"{run_dir}/filter")
    job = WatchlistAlerts(spark, f"{run_dir}/filter", f"{run_dir}/alerts", f"{run_dir}/checkpoint")
    stream, _ = _feed(spark, data_dir)
    job.start(stream, trigger={"availableNow": True}).awaitTermination()
    return job.alerts(spark).select("line_id", "arrived", "sender", "src_ip")
