"""Packet validation: which captured rows a report may count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.frames import Frame

# Columns a report needs, in the order their absence is reported.
REQUIRED_FOR_REPORTS = ("ts", "protocol", "src_ip", "data_size")
NULL_REASONS = {"ts": "null_ts", "protocol": "null_protocol",
                "src_ip": "null_src_ip", "data_size": "null_size"}


def counted_packets(packets: DataFrame, required: Sequence[str],
                    columns: Sequence[str] | None = None,
                    id_col: str | None = "packet_id") -> DataFrame:
    """Rows a report counts: required columns non-NULL, redeliveries once.

    A redelivered packet repeats its row exactly, so a ``distinct`` over the
    id and the projected columns removes copies: it is a hash aggregation
    (no sort), combines copies on the map side, and its shuffle is keyed on
    the packet id, which spreads evenly however skewed the report keys are.
    Only ``columns`` (default: the required ones) travel through it.
    """
    keep = list(dict.fromkeys([*(columns or required)]))
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    if id_col is None:
        return packets.where(cond).select(*keep)
    return packets.where(cond).select(id_col, *keep).distinct().drop(id_col)


def invalid_packets(packets: DataFrame) -> DataFrame:
    """One row per packet id that no report may count, with the first NULL column.

    Only the invalid rows are de-duplicated, so the shuffle is as small as the
    defect rate.
    """
    reason: Column = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FOR_REPORTS):
        reason = F.when(F.col(name).isNull(), F.lit(NULL_REASONS[name])).otherwise(reason)
    bad = F.lit(False)
    for name in REQUIRED_FOR_REPORTS:
        bad = bad | F.col(name).isNull()
    return packets.where(bad).select("packet_id", reason.alias("reason")).distinct()


def frame_packets(packets: DataFrame, tick, frame: Frame) -> DataFrame:
    """All stored rows of one frame ``[tick - span, tick)``; copies stay copies.

    ``tick`` is a timestamp literal or column. The bounds are plain
    comparisons on ``ts`` so they reach the Parquet scan as pushed filters.
    """
    tick_col = F.lit(tick).cast("timestamp") if not isinstance(tick, Column) else tick
    lower = F.timestamp_micros(F.unix_micros(tick_col) - F.lit(frame.span_us))
    return packets.where((F.col("ts") >= lower) & (F.col("ts") < tick_col))
