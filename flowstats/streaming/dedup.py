"""Drop feed lines that repeat the exact text of a line received shortly before.

A line is dropped when an earlier line with byte-identical text (kept or
dropped) arrived at most ``window_s`` before it, in ``(arrived, line_id)``
order. Spark's ``dropDuplicatesWithinWatermark`` forgets a text a fixed time
after its first copy; here every copy extends the memory.

``FreshLines`` writes the feed to a table in time slices, with a mark on the
lines that are kept. A micro-batch is compared with the slices around its own
lines, as whole columns, which suits large deliveries and lines of any delay.
``drop_recent_repeats`` is a streaming DataFrame for small batches: it holds
the latest arrival of each text in state (``applyInPandasWithState``), with a
Python call for each text. Lines may be delivered up to a day behind newer
ones there; a text is forgotten once no copy can follow within the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowstats.frames import MICROS
from flowstats.sources.commits import published

OUTPUT_SCHEMA = "line_id long, arrived timestamp, sender string, line string"
STATE_SCHEMA = "last_arrival_us long"
LINE_COLUMNS = ("line_id", "arrived", "sender", "line")


class FreshLines:
    """Appends a feed to the table at ``path`` and marks the lines that repeat no recent text.

    A line that is delivered late is also dropped if a copy delivered before
    it arrived at most ``window_s`` after it. A replayed batch replaces its rows.
    """

    def __init__(self, path: str, checkpoint: str, window_s: int = 600):
        self.path = path
        self.checkpoint = checkpoint
        self.window_us = window_s * MICROS

    def _read(self, spark: SparkSession, *folders: str) -> DataFrame:
        return (spark.read.schema(f"{OUTPUT_SCHEMA}, kept boolean, slice long, batch long")
                .option("basePath", self.path).parquet(*folders))

    def _earlier(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Lines of earlier batches that arrived near those of ``batch``."""
        stored = set(published(batch.sparkSession, self.path))
        if not stored:
            return None
        near = {r.slice + i for r in batch.select("slice").distinct().collect() for i in (-1, 0, 1)}
        folders = [f"{self.path}/slice={n}" for n in sorted(near) if f"slice={n}" in stored]
        return self._read(batch.sparkSession, *folders).where(F.col("batch") < batch_id) if folders else None

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("arrived")
        lines = batch.select(*LINE_COLUMNS, F.floor(at / F.lit(self.window_us)).alias("slice"), F.lit(True).alias("new"))
        earlier = self._earlier(lines, batch_id)
        if earlier is not None:
            lines = lines.unionByName(earlier.select(*LINE_COLUMNS, "slice", F.lit(False).alias("new")))
        copies = Window.partitionBy("line")
        before = F.lag(at).over(copies.orderBy("arrived", "line_id"))
        repeats = F.coalesce(at - before <= self.window_us, F.lit(False))
        if earlier is not None:
            after = F.last(F.when(~F.col("new"), at), ignorenulls=True).over(
                copies.orderBy(F.col("arrived").desc(), F.col("line_id").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
            repeats = repeats | F.coalesce(after - at <= self.window_us, F.lit(False))
        (lines.withColumn("kept", ~repeats).where("new").drop("new").withColumn("batch", F.lit(batch_id))
         .repartition("slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice", "batch").parquet(self.path))

    def start(self, lines: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (lines.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._write_batch)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

    def kept(self, spark: SparkSession) -> DataFrame:
        """The lines that repeat no text of the time before them."""
        return self._read(spark, self.path).where("kept").select(*LINE_COLUMNS)


def _keep_recent_first(window_us: int):
    window_ms = window_us // 1000

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = list(batches)
        pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if pdf.empty:
            return
        arrived = pdf["arrived"].to_numpy().astype("datetime64[us]").astype(np.int64)
        prior = state.get[0] if state.exists else None
        if len(pdf) == 1:
            keep = prior is None or abs(arrived[0] - prior) > window_us
            last = int(arrived[0])
            out = pdf if keep else pdf.iloc[0:0]
        else:
            order = np.lexsort((pdf["line_id"].to_numpy(), arrived))
            arrived = arrived[order]
            previous = np.empty_like(arrived)
            previous[1:] = arrived[:-1]
            gaps = arrived - previous
            first_kept = prior is None or abs(arrived[0] - prior) > window_us
            keep = gaps > window_us
            keep[0] = first_kept
            last = int(arrived[-1])
            out = pdf.iloc[order[keep]]
        last = last if prior is None else max(last, prior)
        state.update((last,))
        state.setTimeoutTimestamp(last // 1000 + window_ms + 1)
        yield out[["line_id", "arrived", "sender", "line"]]
    return step


def drop_recent_repeats(lines: DataFrame, window_s: int = 600, late_s: int = 86_400) -> DataFrame:
    """Streaming: keep a line unless its exact text arrived within ``window_s`` before.

    A line that is delivered late is compared with the newest copy so far.
    ``late_s`` is how far behind the newest line of earlier deliveries a line
    may arrive; texts are remembered for as long.
    """
    watermarked = lines.withWatermark("arrived", f"{late_s} seconds")
    return watermarked.groupBy("line").applyInPandasWithState(
        _keep_recent_first(window_s * MICROS), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
