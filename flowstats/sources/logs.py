"""Packet log lines: parse, quarantine, stamp and write.

Lines arrive as tables (or streams) with a ``line`` column plus receipt
metadata. ``parse_lines`` types them in one projection; ``accepted`` and
``rejected`` split the result, so a feed is parsed once even when both the
records and the quarantine are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowstats.functions import lines as L
from flowstats.frames import MICROS

PACKET_FIELDS = ("ts", "protocol", "port", "src_ip", "dst_ip", "data_size")
STORED_RECORD_FIELDS = ("protocol", "port", "src_ip", "dst_ip", "data_size")
TOO_LATE_S = 600
FUTURE_S = 60


def parse_lines(lines: DataFrame, layout: str = "wire", line_col: str = "line") -> DataFrame:
    """Add the typed fields and ``reason`` of each line (NULL reason = accepted).

    A line is split once, in a step of its own: a filter on the reason would
    otherwise split it again for every field that it looks at.
    """
    split = lines.select("*", F.inline(F.array(F.struct(L.split_fields(F.col(line_col)).alias("_fields")))))
    parsed = L.parsed_columns(F.col("_fields"), layout)
    return split.select(*lines.columns, *[c.alias(name) for name, c in parsed.items()])


def accepted(parsed: DataFrame, keep: tuple[str, ...], layout: str = "wire") -> DataFrame:
    """The accepted lines of ``parse_lines`` output as typed records."""
    fields = STORED_RECORD_FIELDS if layout == "stored" else PACKET_FIELDS
    return parsed.where(F.col("reason").isNull()).select(*keep, *fields)


def rejected(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The rejected lines of ``parse_lines`` output with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_wire_lines(wire_lines: DataFrame) -> DataFrame:
    """Typed packet records of the valid wire lines, keyed by ``line_id``."""
    return accepted(parse_lines(wire_lines, "wire"), ("line_id",))


def rejected_wire_lines(wire_lines: DataFrame) -> DataFrame:
    """Wire lines that cannot become records, with the first failing check."""
    return rejected(parse_lines(wire_lines, "wire"), ("line_id", "arrived", "sender", "line"))


def parse_labelled_lines(labelled: DataFrame) -> DataFrame:
    """Typed packet records of the valid labelled lines (labels stripped)."""
    return accepted(parse_lines(labelled, "labelled"), ("line_id",))


def rejected_labelled_lines(labelled: DataFrame) -> DataFrame:
    """Labelled lines that cannot become records, with the first failing check."""
    return rejected(parse_lines(labelled, "labelled"), ("line_id", "arrived", "line"))


def scan_stored_logs(stored: DataFrame) -> DataFrame:
    """Typed records (no time) of the valid stored log lines, keyed by ``line_no``."""
    return accepted(parse_lines(stored, "stored"), ("line_no",), layout="stored")


def rejected_stored_lines(stored: DataFrame) -> DataFrame:
    """Stored log lines that cannot become records, with the first failing check."""
    return rejected(parse_lines(stored, "stored"), ("line_no", "line"))


def rejected_line_counts(wire_lines: DataFrame) -> DataFrame:
    """Rejected wire lines per UTC hour of arrival, sender and reason."""
    bad = rejected_wire_lines(wire_lines)
    hour = F.timestamp_micros(F.floor(F.unix_micros("arrived") / F.lit(3600 * MICROS)) * F.lit(3600 * MICROS))
    return bad.groupBy(hour.alias("hour"), "sender", "reason").agg(F.count(F.lit(1)).alias("lines"))


def unified_packets(wire_lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """Accepted lines of both feeds as one packet table, tagged by feed."""
    wire = accepted(parse_lines(wire_lines, "wire"), ("line_id", "arrived"))
    lab = accepted(parse_lines(labelled, "labelled"), ("line_id", "arrived"))
    return (wire.select(F.lit("wire").alias("feed"), "*")
            .unionByName(lab.select(F.lit("labelled").alias("feed"), "*")))


def timeliness(ts: str = "ts", arrived: str = "arrived",
               too_late_s: int = TOO_LATE_S, future_s: int = FUTURE_S):
    """``too_late``/``future`` for a parsed line outside the counting window, else NULL.

    A line counts in frames only if ``arrived - too_late_s <= ts <= arrived + future_s``.
    """
    lag = F.unix_micros(F.col(arrived).cast("timestamp")) - F.unix_micros(F.col(ts).cast("timestamp"))
    return (F.when(lag > F.lit(too_late_s * MICROS), F.lit("too_late"))
            .when(lag < F.lit(-future_s * MICROS), F.lit("future")))


def late_and_future_lines(wire_lines: DataFrame) -> DataFrame:
    """Accepted wire lines too late or too far ahead to be counted, with the lag."""
    recs = accepted(parse_lines(wire_lines, "wire"), ("line_id", "arrived"))
    lag_s = (F.unix_micros(F.col("arrived").cast("timestamp"))
             - F.unix_micros("ts")).cast("double") / F.lit(float(MICROS))
    return (recs.select("line_id", "arrived", "ts", lag_s.alias("lag_s"), timeliness().alias("reason"))
            .where(F.col("reason").isNotNull()))


def with_positions(df: DataFrame, order_col: str, position_col: str = "position") -> DataFrame:
    """Add the 0-based rank of unique ``order_col`` values, without a single-task sort.

    Rows are range-partitioned and sorted, then checkpointed so that the
    partition contents are fixed; each partition's offset is the row count of
    the partitions before it (one row per partition, so the broadcast is
    bounded by the partition count, not the data).
    """
    tagged = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_part", "_mono", "_first", "_offset"))


def stamp_stored_logs(stored: DataFrame, start: str = "2024-05-06 00:00:00",
                      step_s: float = 0.5) -> DataFrame:
    """Replay a stored log as wire lines, stamping line ``i`` with ``start + i * step``.

    Every line, valid or not, is stamped; its text is kept unchanged.
    """
    step_us = int(round(step_s * MICROS))
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    positioned = with_positions(stored.select("line_no", "line"), "line_no")
    ts = F.timestamp_micros(start_us + F.col("position") * F.lit(step_us))
    return positioned.select(
        "line_no", ts.alias("ts"),
        F.concat(L.format_utc_timestamp(ts), F.lit("/"), F.col("line")).alias("line"),
        "position",
    )


def write_lines_in_order(lines: DataFrame, path: str, order_col: str, mode: str = "error") -> None:
    """Write ``line`` as text files whose part order follows ``order_col``."""
    (lines.repartitionByRange(order_col).sortWithinPartitions(order_col)
     .select("line").write.mode(mode).text(path))


UNSAFE_TEXT = r"[/\r\n]"


def wire_log_check(packets: DataFrame) -> DataFrame:
    """Distinct packets with the first field that prevents writing them (NULL = writable)."""
    reason = F.lit(None).cast("string")
    text_fields = ("protocol", "src_ip", "dst_ip")
    for name in reversed(text_fields):
        reason = F.when(F.col(name).rlike(UNSAFE_TEXT), F.lit(f"unsafe_{name}")).otherwise(reason)
    for name in reversed(PACKET_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(f"null_{name}")).otherwise(reason)
    return packets.select("packet_id", *PACKET_FIELDS).distinct().withColumn("reason", reason)


def wire_log_lines(packets: DataFrame) -> DataFrame:
    """One wire-layout line per distinct writable packet id."""
    checked = wire_log_check(packets)
    line = L.wire_line(*[F.col(c) for c in PACKET_FIELDS])
    return checked.where(F.col("reason").isNull()).select("packet_id", line.alias("line"))


def unwritable_packets(packets: DataFrame) -> DataFrame:
    """Distinct packets that cannot be written as wire lines, with the field at fault."""
    return wire_log_check(packets).where(F.col("reason").isNotNull()).select("packet_id", "reason")


def read_log_text(spark: SparkSession, path: str, layout: str = "stored") -> DataFrame:
    """Read a text log file or folder into typed records plus ``reason``."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"), layout)
