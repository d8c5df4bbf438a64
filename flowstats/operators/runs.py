"""Runs of rows that follow each other closely in time: packet flows and alert episodes.

A busy key's history is never sorted in one task. Runs are built for each key
and time slice first. Only the first and the last run of a slice can continue
in another one, so only these, two for each key and slice at most, are
brought together to be joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.frames import MICROS

FLOW = ["src_ip", "dst_ip", "protocol", "port"]


def runs(rows: DataFrame, keys: list[str], time: str, gap_s: int, slice_s: int,
         measures: dict[str, tuple[Column, str]]) -> DataFrame:
    """One row per run: ``keys``, ``started``, ``ended`` and ``measures``.

    A row more than ``gap_s`` after the one before it, of the same keys, opens
    a new run. Nulls in keys are equal to each other. A measure is an aggregate of a
    run's rows with the function that merges two runs' results (``sum`` or ``max``).
    """
    gap = gap_s * MICROS
    timed = (rows.withColumn("_at", F.unix_micros(time))
             .withColumn("_slice", F.floor(F.col("_at") / F.lit(slice_s * MICROS)))
             .repartition(*keys, "_slice"))
    own = Window.partitionBy(*keys, "_slice")

    def opens(at: str, before: Column) -> Column:
        return F.when(F.col(at) - before <= gap, 0).otherwise(1)

    numbered = (timed.withColumn("_new", opens("_at", F.lag("_at").over(own.orderBy("_at"))))
                .withColumn("_run", F.sum("_new").over(own.orderBy("_at"))))
    pieces = (numbered.groupBy(*keys, "_slice", "_run")
              .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"),
                   *[first.alias(name) for name, (first, _) in measures.items()])
              .withColumn("_runs", F.max("_run").over(own)))
    inner = (F.col("_run") > 1) & (F.col("_run") < F.col("_runs"))
    across = Window.partitionBy(*keys).orderBy("_slice", "_run")
    joined = (pieces.filter(~inner).withColumn("_new", opens("_first", F.lag("_last").over(across)))
              .withColumn("_chain", F.sum("_new").over(across)).groupBy(*keys, "_chain")
              .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                   *[getattr(F, merge)(name).alias(name) for name, (_, merge) in measures.items()]))
    columns = [*keys, F.timestamp_micros("_first").alias("started"), F.timestamp_micros("_last").alias("ended"),
               *measures]
    return pieces.filter(inner).select(*columns).unionByName(joined.select(*columns))


def packet_flows(packets: DataFrame, gap_s: int = 15, slice_s: int = 300) -> DataFrame:
    """Unbroken exchanges between two addresses over one protocol and port.

    Packets without time, protocol, source or size do not count, and a
    redelivered packet counts once. A packet up to ``gap_s`` after the one
    before it continues the flow. Replies form a flow of their own.
    """
    counted = packets.dropna(subset=["ts", "protocol", "src_ip", "data_size"]).select(
        "packet_id", "ts", *FLOW, "data_size")
    # Copies of a packet share its flow and slice: they meet there without another shuffle.
    at = F.floor(F.unix_micros("ts") / F.lit(slice_s * MICROS))
    counted = counted.withColumn("_slice", at).repartition(*FLOW, "_slice").distinct()
    return runs(counted, FLOW, "ts", gap_s, slice_s, {
        "records": (F.count(F.lit(1)), "sum"), "bytes": (F.sum("data_size"), "sum")})


def alert_episodes(alerts: DataFrame, slide_s: int = 2, slice_s: int = 3600) -> DataFrame:
    """Alerts of successive ticks joined into episodes, with their greatest volume.

    ``alerts`` has query_id, key, tick and bytes, one row for each key, report and tick.
    """
    peak = F.max(F.struct("bytes", (-F.unix_micros("tick")).alias("before")))
    found = runs(alerts, ["query_id", "key"], "tick", slide_s, slice_s, {
        "ticks": (F.count(F.lit(1)), "sum"), "peak": (peak, "max")})
    return found.select(
        "query_id", "key", F.col("started").alias("first_tick"), F.col("ended").alias("last_tick"), "ticks",
        F.col("peak.bytes").alias("peak_bytes"), F.timestamp_micros(-F.col("peak.before")).alias("peak_tick"))
