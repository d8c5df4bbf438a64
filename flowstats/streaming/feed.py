"""Line feeds as streaming DataFrames, and the rule for which lines count in frames."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.sources import logs

# A parsed line counts in frames only if arrived - 10 min <= ts <= arrived + 1 min.
TOO_LATE_S = logs.TOO_LATE_S
FUTURE_S = logs.FUTURE_S
# Watermark delay that never drops a counted line of a feed read in arrival order:
# the largest event time seen is at most the newest arrival + FUTURE_S, and a
# counted line is at most TOO_LATE_S older than its own arrival.
SAFE_LATENESS_S = TOO_LATE_S + FUTURE_S


def read_line_stream(spark: SparkSession, fmt: str, path: str | None = None,
                     schema=None, **options: str) -> DataFrame:
    """An unbounded feed of lines.

    ``fmt="socket"`` reads text lines from ``host``/``port`` options (for
    parity with simple line servers; no replay, so not fault tolerant).
    File formats (``parquet``, ``text``, ``json``) read new files from
    ``path`` and replay exactly after a restart.
    """
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    stream = reader.load(path) if path is not None else reader.load()
    if fmt in ("socket", "text") and "line" not in stream.columns:
        # Plain lines are stamped as they arrive; a replayed batch keeps its time.
        stream = stream.select(
            F.xxhash64(F.uuid()).alias("line_id"), F.current_timestamp().alias("arrived"),
            F.lit(options.get("host", path)).alias("sender"), F.col("value").alias("line"))
    return stream


def counted_lines(lines: DataFrame, layout: str = "wire", keep: tuple[str, ...] = ("line_id", "arrived"),
                  too_late_s: int = TOO_LATE_S, future_s: int = FUTURE_S) -> DataFrame:
    """Accepted lines whose event time is close enough to their arrival to count."""
    parsed = logs.parse_lines(lines, layout)
    records = logs.accepted(parsed, keep, layout)
    return records.where(logs.timeliness("ts", "arrived", too_late_s, future_s).isNull())



@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries with ``partitions`` shuffle (and state) partitions.

    A stateful query keeps the partition count it first started with for
    its whole life (it is recorded in the checkpoint), so it is chosen here
    rather than inherited from whatever the session happens to use; the
    default is the cluster's default parallelism. The session's own setting
    is restored once the queries have started.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, previous)
