"""Line feeds into tables: typed packets with a quarantine, and watch-list alerts.

Both jobs are stateless per line, so each micro-batch is handled as a plain
DataFrame in ``foreachBatch`` and written to its own ``batch_id`` partition;
a batch replayed after a restart overwrites its own rows, which together
with the checkpointed source offsets gives each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.operators.bloom import BloomFilter, bloom_test
from flowstats.sources import logs
from flowstats.sources.snapshot_store import BatchReportLog

PACKET_COLUMNS = ("line_id", "arrived", "sender", "ts", "protocol", "port", "src_ip", "dst_ip", "data_size")
QUARANTINE_COLUMNS = ("line_id", "arrived", "sender", "line", "reason")
ALERT_COLUMNS = ("line_id", "arrived", "sender", "src_ip")


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(**(trigger or {"processingTime": "2 seconds"})).start())


class PacketIngest:
    """Appends the accepted lines of a wire feed to a typed table, rejected ones to a quarantine."""

    def __init__(self, table_path: str, quarantine_path: str, checkpoint: str, layout: str = "wire"):
        self.table_path = table_path
        self.quarantine_path = quarantine_path
        self.checkpoint = checkpoint
        self.layout = layout

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = logs.parse_lines(batch, self.layout).persist()
        try:
            spark = batch.sparkSession
            accepted = parsed.where(F.col("reason").isNull()).select(*PACKET_COLUMNS)
            BatchReportLog(spark, self.table_path).write(accepted, batch_id)
            rejected = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
            BatchReportLog(spark, self.quarantine_path).write(rejected, batch_id)
        finally:
            parsed.unpersist()

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return _start(lines, self._write_batch, self.checkpoint, trigger)

    def packets(self, spark: SparkSession) -> DataFrame:
        return BatchReportLog(spark, self.table_path).read()

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return BatchReportLog(spark, self.quarantine_path).read()


class WatchlistAlerts:
    """Screens each accepted feed line against a stored Bloom filter of watched addresses.

    The filter is loaded once from storage when the job starts; every
    micro-batch probes its own distinct addresses against the bitmap.
    """

    def __init__(self, spark: SparkSession, filter_path: str, out_path: str, checkpoint: str):
        self.bloom = BloomFilter.load(spark, filter_path)
        self.out_path = out_path
        self.checkpoint = checkpoint

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        recs = logs.accepted(logs.parse_lines(batch, "wire"), ("line_id", "arrived", "sender"))
        recs = recs.select(*ALERT_COLUMNS).persist()
        try:
            flags = bloom_test(recs, "src_ip", self.bloom, "_maybe")
            alerts = recs.join(flags, "src_ip").where(F.col("_maybe")).select(*ALERT_COLUMNS)
            BatchReportLog(batch.sparkSession, self.out_path).write(alerts, batch_id)
        finally:
            recs.unpersist()

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return _start(lines, self._write_batch, self.checkpoint, trigger)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return BatchReportLog(spark, self.out_path).read()


class LineQuarantine:
    """Side output of the frame monitors: feed lines that no frame counts, with why.

    ``reason`` is the first failing parse check (``too_few_fields``,
    ``bad_timestamp``, ``bad_size``) or, for a parsed line, ``too_late``
    (stamped more than 10 minutes before it arrived) or ``future`` (more
    than 1 minute after). Runs as its own query on the same feed, with its
    own checkpoint, beside the monitor's aggregation.
    """

    def __init__(self, out_path: str, checkpoint: str, layout: str = "wire"):
        self.out_path = out_path
        self.checkpoint = checkpoint
        self.layout = layout

    def quarantined(self, lines: DataFrame) -> DataFrame:
        parsed = logs.parse_lines(lines, self.layout)
        reason = F.coalesce(F.col("reason"), logs.timeliness())
        keep = [c for c in ("line_id", "arrived", "sender", "line") if c in lines.columns]
        return parsed.select(*keep, "ts", reason.alias("reason")).where(F.col("reason").isNotNull())

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        BatchReportLog(batch.sparkSession, self.out_path).write(self.quarantined(batch), batch_id)

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return _start(lines, self._write_batch, self.checkpoint, trigger)

    def lines(self, spark: SparkSession) -> DataFrame:
        return BatchReportLog(spark, self.out_path).read()
