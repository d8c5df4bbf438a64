"""Continuous frame reports from a live line feed.

Each micro-batch stores its counted lines beside the checkpoint, a few columns
of each, and closes the frames that the newest event time, less the lateness,
has passed. Their usage is computed from the stored lines that can fall in
them, all keys of a frame together, and turned into any set of reports from
``flowstats.operators.catalog``. What stays open between batches is lines, not
sums of every frame and key, so a backlog of days needs no more than its lines.
Reports go to a ``ReportStore`` and other outputs to a ``BatchReportLog``; in
both, a replayed batch replaces its own rows instead of adding copies.
Progress lives in the query's checkpoint, one folder per query.

A live feed never ends, so its newest frames close only as newer lines
arrive. For a bounded feed (a backfill, a test, a feed that was shut down)
``drain`` closes the remaining frames from the same lines in batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.frames import Frame, tick_of_window
from flowstats.operators import catalog
from flowstats.operators.reports import PARAM_DECIMAL, as_decimal
from flowstats.operators.usage import SUMSQ_TYPE, bounded_sum, usage_by_dim
from flowstats.sources.commits import commit, last_commit, publish, published
from flowstats.sources.report_store import SCHEMA, ReportStore
from flowstats.sources.snapshot_store import BatchReportLog
from flowstats.streaming.ingest import LineQuarantine
from flowstats.streaming.feed import FUTURE_S, SAFE_LATENESS_S, TOO_LATE_S, counted_lines

DIMS = ("protocol", "src_ip")
#: Folders of open lines that are joined into one.
MANY = 64


def _now() -> Column:
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def keyed_usage(counted: DataFrame, frame: Frame, dims: Iterable[str] = DIMS, panes: bool = False) -> DataFrame:
    """Usage of every dimension at once: ``(tick, dim, key, records, bytes, sumsq)``.

    Each line is fanned out to one row per dimension, so a single
    aggregation (and a single state store) serves every report. With
    ``panes``, lines are first added up by pane, the widest slice of time
    that every frame holds whole or not at all. A stream then drops a line
    whose pane has closed, also where later frames are still open.
    """
    dims = list(dims)
    fan = F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("key")) for d in dims]))
    size = F.col("data_size")
    if panes and frame.pane_us < frame.span_us and not frame.needs_trim():
        pane = F.window("ts", f"{frame.pane_us} microseconds")
        slices = (counted.select("data_size", pane.alias("pane"), fan.alias("dk"))
                  .groupBy("pane", F.col("dk.dim").alias("dim"), F.col("dk.key").alias("key"))
                  .agg(F.count(F.lit(1)).alias("records"), bounded_sum(size).alias("bytes"),
                       F.sum(size.cast(SUMSQ_TYPE) * size.cast(SUMSQ_TYPE)).alias("sumsq")))
        frames = slices.groupBy(frame.window("pane").alias("window"), "dim", "key").agg(
            F.sum("records").alias("records"), bounded_sum("bytes").alias("bytes"), F.sum("sumsq").alias("sumsq"))
        return frames.select(tick_of_window("window").alias("tick"), "dim", "key", "records", "bytes", "sumsq")
    rows = counted.select("ts", "data_size", frame.window(F.col("ts")).alias("window"), fan.alias("dk"))
    if frame.needs_trim():
        rows = rows.where(frame.in_frame(F.col("ts"), tick_of_window("window")))
    # Grouping on the window struct itself lets the watermark close frames.
    agg = rows.groupBy("window", F.col("dk.dim").alias("dim"), F.col("dk.key").alias("key")).agg(
        F.count(F.lit(1)).alias("records"), bounded_sum(size).alias("bytes"),
        F.sum(size.cast(SUMSQ_TYPE) * size.cast(SUMSQ_TYPE)).alias("sumsq"))
    return agg.select(tick_of_window("window").alias("tick"), "dim", "key", "records", "bytes", "sumsq")


def reports_from_usage(usage_rows: DataFrame, specs, frame: Frame) -> DataFrame:
    """Snapshot rows of ``specs`` from keyed usage rows of closed frames."""
    return catalog.snapshot_rows_by_dim(usage_rows, specs, int(frame.span_s))


class FrameStream:
    """A windowed usage stream whose closed frames are turned into output rows.

    ``emit(usage_rows)`` maps the keyed usage of closed frames
    (``tick, dim, key, records, bytes, sumsq``) to the rows to store; its
    result must carry ``time_col`` so that a bounded run knows which frames
    the stream already wrote.
    """

    def __init__(self, frame: Frame, out_path: str, checkpoint: str, emit, dims=DIMS,
                 time_col: str = "snapshot_time", lateness_s: int = SAFE_LATENESS_S,
                 layout: str = "wire", too_late_s: int | None = None, future_s: int | None = None,
                 echo: bool = False):
        self.frame = frame
        self.echo = echo
        self.store_path = out_path
        self.checkpoint = checkpoint
        # Beside the checkpoint, whose own folder is the query's.
        self.open_path = f"{checkpoint.rstrip('/')}-open"
        self.emit = emit
        self.dims = tuple(dims)
        self.time_col = time_col
        self.lateness_s = lateness_s
        self.layout = layout
        self.too_late_s = TOO_LATE_S if too_late_s is None else too_late_s
        self.future_s = FUTURE_S if future_s is None else future_s

    def _counted(self, lines: DataFrame) -> DataFrame:
        return counted_lines(lines, self.layout, too_late_s=self.too_late_s, future_s=self.future_s)

    def _usage(self, lines: DataFrame, after: int | Column | None, until: int | None = None) -> DataFrame:
        """Usage of the frames whose ticks lie in ``(after, until]``, in microseconds."""
        ts, tick = F.unix_micros("ts"), F.unix_micros("tick")
        if after is not None:
            lines = lines.where(ts > after - self.frame.span_us)
        rows = usage_by_dim(lines if until is None else lines.where(ts < until), self.dims, self.frame, id_col=None)
        rows = rows if after is None else rows.where(tick > after)
        return rows if until is None else rows.where(tick <= until)

    def _store_lines(self, lines: DataFrame) -> dict | None:
        """Write ``lines`` to a new folder; its name and newest event time, or None without lines."""
        name = uuid.uuid4().hex
        lines.write.parquet(f"{self.open_path}/lines/{name}")
        newest = self._open_lines(lines.sparkSession, [name]).agg(F.max(F.unix_micros("ts"))).first()[0]
        return None if newest is None else {"name": name, "newest": newest}

    def _open_lines(self, spark: SparkSession, names: Iterable[str]) -> DataFrame:
        schema = ", ".join(["ts timestamp", "data_size long", *[f"{d} string" for d in self.dims]])
        return spark.read.schema(schema).parquet(*[f"{self.open_path}/lines/{name}" for name in names])

    def _close_frames(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of feed lines and report the frames that it closes.

        A replayed batch starts from what the batch before it left open.
        """
        spark = batch.sparkSession
        _, held = last_commit(spark, self.open_path, {"closed": None, "folders": []}, until=batch_id)
        closed, folders = held["closed"], held["folders"]
        new = self._store_lines(self._counted(batch).select("ts", "data_size", *self.dims))
        if new is not None:
            folders = [*folders, new]
            # The newest tick that no line can fall behind any more.
            slide = self.frame.slide_us
            passed = (new["newest"] - int(self.lateness_s * 1_000_000)) // slide * slide
            if closed is None or passed > closed:
                lines = self._open_lines(spark, [f["name"] for f in folders])
                self._write_batch(self._usage(lines, closed, passed), batch_id)
                closed = passed
            folders = [f for f in folders if f["newest"] > closed - self.frame.span_us]
            if len(folders) > MANY:
                lines = self._open_lines(spark, [f["name"] for f in folders])
                folders = [self._store_lines(lines.where(F.unix_micros("ts") > closed - self.frame.span_us).coalesce(1))]
        commit(spark, self.open_path, batch_id + 1, {"closed": closed, "folders": folders})

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The reports come from one pass over the closed frames; only what else reads them needs them kept.
        if self._read_again():
            batch.persist()
        try:
            rows = self.emit(batch)
            self._save(batch.sparkSession, rows, batch_id)
            self._stored(batch, batch_id)
            if self.echo:
                # Console view of what this batch published (closed frames only).
                print(f"-- batch {batch_id}")
                rows.show(50, truncate=False)
        finally:
            batch.unpersist()

    def _read_again(self) -> bool:
        """Whether the frames of a batch are read once more after their reports are stored."""
        return self.echo

    def _save(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        BatchReportLog(spark, self.store_path).write(rows, batch_id)

    def _stored(self, frames: DataFrame, batch_id: int) -> None:
        """Called once the rows of ``frames`` can be read."""

    def _newest(self, spark: SparkSession) -> Column | None:
        """The newest time that the stream itself wrote."""
        last = BatchReportLog(spark, self.store_path).last_tick(self.time_col)
        return None if last is None else F.lit(last).cast("timestamp")

    def start(self, lines: DataFrame, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
        """Start the query; ``trigger`` as for ``DataStreamWriter.trigger`` (default: every slide)."""
        writer = (lines.writeStream.option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._close_frames)
                  .trigger(**(trigger or {"processingTime": f"{self.frame.slide_s} seconds"})))
        return (writer.queryName(name) if name else writer).start()

    def drain(self, spark: SparkSession, lines: DataFrame) -> None:
        """Close, from the bounded ``lines`` in batch, every frame the stream left open.

        Frames after the newest one the stream wrote are computed from the
        lines that can fall in them and written as the drain partition,
        replacing any earlier drain. Frames the stream closed empty are
        recomputed empty.
        """
        last, after = self._newest(spark), None
        if last is not None:
            after = F.unix_micros(self._tick_of_output(last))
            # A counted line arrives at most future_s before its time: others are not even parsed.
            early = F.timestamp_micros(after - F.lit(self.frame.span_us + self.future_s * 1_000_000))
            lines = lines.where(F.col("arrived") >= early)
        self._write_batch(self._usage(self._counted(lines), after), BatchReportLog.DRAIN_BATCH)

    def _tick_of_output(self, value):
        """The tick of an output time value (outputs keyed by window start shift by one span)."""
        if self.time_col == "window_start":
            return F.timestamp_micros(F.unix_micros(value) + F.lit(self.frame.span_us))
        return value

    def results(self, spark: SparkSession) -> DataFrame:
        """All reports written so far.

        Frames that a drain closed early and the resumed stream has closed
        since count once, as the stream wrote them.
        """
        log = BatchReportLog(spark, self.store_path)
        rows = log.read(with_batch=True)
        if rows is None:
            raise RuntimeError(f"nothing written to {self.store_path} yet")
        last = log.last_tick(self.time_col)
        if last is not None:
            rows = rows.where((F.col("batch_id") != BatchReportLog.DRAIN_BATCH)
                              | (F.col(self.time_col) > F.lit(last)))
        return rows.drop("batch_id")


class Monitor(FrameStream):
    """Runs a set of numbered reports continuously into a report store.

    Several monitors, and an older history, can share the store at
    ``store_path``: each snapshot is kept once, as it was written last.

    With ``times_path``, the monitor logs there when each frame closed and
    when its reports could be read; ``latencies`` compares the two.
    """

    def __init__(self, specs, frame: Frame, store_path: str, checkpoint: str,
                 times_path: str | None = None, **kwargs):
        self.specs = list(specs)
        self.times_path = times_path
        super().__init__(frame, store_path, checkpoint,
                         lambda usage_rows: reports_from_usage(usage_rows, self.specs, frame), **kwargs)

    def _usage(self, lines: DataFrame, after: int | Column | None, until: int | None = None) -> DataFrame:
        rows = super()._usage(lines, after, until)
        return rows.withColumn("closed_at", _now()) if self.times_path else rows

    def _read_again(self) -> bool:
        return self.echo or self.times_path is not None

    def _stored(self, frames: DataFrame, batch_id: int) -> None:
        if self.times_path:
            times = frames.select("tick", "closed_at").distinct().withColumn("stored_at", _now())
            BatchReportLog(frames.sparkSession, self.times_path).write(times, batch_id)

    def latencies(self, spark: SparkSession) -> DataFrame:
        """``tick, report_rows, closed_at, stored_at, latency_ms`` of each frame with a report.

        A frame that was closed again, by a replay or behind a drain, counts as it was stored last.
        """
        reports = self.results(spark).groupBy(F.col("snapshot_time").alias("tick")).agg(
            F.count(F.lit(1)).alias("report_rows"))
        times = BatchReportLog(spark, self.times_path).read().groupBy("tick").agg(
            F.max("closed_at").alias("closed_at"), F.max("stored_at").alias("stored_at"))
        waited = F.unix_micros("stored_at") - F.unix_micros("closed_at")
        return reports.join(times, "tick").select(
            "tick", "report_rows", "closed_at", "stored_at",
            F.greatest(F.floor(waited / 1000), F.lit(0)).cast("bigint").alias("latency_ms"))

    def _save(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        ReportStore(spark, self.store_path).merge(rows, self.checkpoint, batch_id)

    def _newest(self, spark: SparkSession) -> Column | None:
        return ReportStore(spark, self.store_path).newest_tick(self.checkpoint)

    def results(self, spark: SparkSession) -> DataFrame:
        """The store's rows: this monitor's reports and all others in it."""
        return ReportStore(spark, self.store_path).read()


class MonitorGroup(FrameStream):
    """Several monitors of one feed, each with its own slide and reports, that share its frames.

    The feed is parsed and added up once, for every tick that one of the
    monitors reports. What a monitor reports is logged in folders of its own;
    its own query follows them from its own checkpoint, ``{checkpoint}-{number}``,
    and brings them into the report store.
    """

    def __init__(self, monitors, span_s: int, store_path: str, checkpoint: str, **kwargs):
        self.monitors = [(slide, list(specs)) for slide, specs in monitors]
        self.reports_path = store_path
        frame = Frame(span_s, gcd(*[slide for slide, _ in self.monitors]))
        specs = list(dict.fromkeys(spec for _, own in self.monitors for spec in own))
        super().__init__(frame, f"{checkpoint.rstrip('/')}-log", checkpoint,
                         lambda usage_rows: self._dealt(reports_from_usage(usage_rows, specs, frame)), **kwargs)

    def _dealt(self, reports: DataFrame) -> DataFrame:
        """Each report row once for every monitor that gives it."""
        takers = []
        for i, (slide, specs) in enumerate(self.monitors):
            own = reduce(Column.__or__, [(F.col("query_id") == q) & (F.col("param") == F.lit(as_decimal(p)).cast(PARAM_DECIMAL))
                                         for q, p in specs])
            takers.append(F.when(own & (F.unix_seconds("snapshot_time") % slide == 0), F.lit(i)))
        return reports.select("*", F.explode(F.array(*takers)).alias("monitor")).where("monitor IS NOT NULL")

    def _save(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        # Files are sorted out by monitor in tasks of their own, not in those that still hold whole frames.
        minutes = F.floor(F.unix_seconds("snapshot_time") / F.lit(300))
        self.written = f"{self.store_path}/written/{uuid.uuid4().hex}"
        rows.repartition("monitor", minutes).write.partitionBy("monitor").parquet(self.written)
        if batch_id != BatchReportLog.DRAIN_BATCH:
            # A replayed batch closes the same frames, so what it logged before stays.
            publish(spark, self.written, f"{self.store_path}/batches/{int(batch_id)}")

    def _newest(self, spark: SparkSession) -> Column | None:
        closed = last_commit(spark, self.open_path, {"closed": None})[1]["closed"]
        return None if closed is None else F.timestamp_micros(F.lit(closed))

    def follow(self, spark: SparkSession, number: int, trigger: dict | None = None) -> StreamingQuery:
        """Start the query that stores what the group logs for one of its monitors."""
        checkpoint = f"{self.checkpoint}-{number}"
        logged = spark.readStream.schema(SCHEMA).parquet(f"{self.store_path}/batches/*/monitor={number}")
        return (logged.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(lambda rows, batch_id: ReportStore(rows.sparkSession, self.reports_path).merge(
                    rows, checkpoint, batch_id))
                .trigger(**(trigger or {"processingTime": f"{self.monitors[number][0]} seconds"})).start())

    def drain(self, spark: SparkSession, lines: DataFrame) -> None:
        """Close the frames still open, and store all that is logged for each monitor."""
        super().drain(spark, lines)
        for number in range(len(self.monitors)):
            self.follow(spark, number, trigger={"availableNow": True}).awaitTermination()
            folder = f"{self.written}/monitor={number}"
            rows = (spark.read.schema(SCHEMA).parquet(folder) if published(spark, folder)
                    else spark.createDataFrame([], SCHEMA))
            ReportStore(spark, self.reports_path).merge(
                rows, f"{self.checkpoint}-{number}", BatchReportLog.DRAIN_BATCH)

    def results(self, spark: SparkSession) -> DataFrame:
        """The store's rows: the reports of all monitors and all others in it."""
        return ReportStore(spark, self.reports_path).read()


def run_bounded(monitor: FrameStream, spark: SparkSession, stream: DataFrame, batch_lines: DataFrame,
                name: str | None = None, quarantine: LineQuarantine | None = None) -> DataFrame:
    """Run ``monitor`` (and its quarantine) over everything readable now.

    Closes the frames still open at the end of the bounded feed and returns
    the monitor's output.
    """
    queries = [monitor.start(stream, trigger={"availableNow": True}, name=name)]
    if quarantine is not None:
        queries.append(quarantine.start(stream, trigger={"availableNow": True}))
    for query in queries:
        query.awaitTermination()
    monitor.drain(spark, batch_lines)
    return monitor.results(spark)

