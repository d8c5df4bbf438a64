"""Line ids and arrival times for a feed of bare text, given once and for good.

A live feed of plain lines has neither, and two readers that stamp it on
their own disagree. Here one job stamps each micro-batch into a folder that
appears at once. The next batch continues from the last id stored, and a
batch replayed after a failure finds its folder and changes nothing. All
other jobs read the stamped table, as a table or as a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowstats.functions.lines import format_utc_timestamp
from flowstats.sources.commits import publish, published
from flowstats.sources.logs import with_positions

SCHEMA = "line_id bigint, arrived timestamp, sender string, text string, line string"


class StampedFeed:
    """A table of stamped lines at ``path``.

    ``clock`` gives a line's time from its id, for a feed whose rate is
    known; without it, a line's time is when its batch was received. Lines
    follow each other in the order of their files' names and within these.
    """

    def __init__(self, path: str, checkpoint: str, clock: Callable[[Column], Column] | None = None):
        self.path = path.rstrip("/")
        self.checkpoint = checkpoint
        self.clock = clock

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, own = published(spark, f"{self.path}/lines"), f"batch={batch_id:012d}"
        if own in stored or batch.isEmpty():
            return
        last = (spark.read.parquet(f"{self.path}/lines/{stored[-1]}").agg(F.max("line_id"), F.max("arrived")).first()
                if stored else (-1, None))
        order = F.struct("place", F.monotonically_increasing_id().alias("row")).alias("order")
        lines = with_positions(batch.select("sender", "text", order), "order")
        line_id = F.col("position") + F.lit(last[0] + 1)
        received = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        if last[1] is not None:
            received = F.greatest(received, F.lit(last[1]).cast("timestamp"))  # a clock can be set back
        arrived = self.clock(line_id) if self.clock else received
        stamped = lines.select(line_id.alias("line_id"), arrived.alias("arrived"), "sender", "text")
        aside = f"{self.path}/aside/{uuid.uuid4().hex}"
        stamped.withColumn("line", F.concat(format_utc_timestamp(F.col("arrived")), F.lit("/"), "text")).write.parquet(aside)
        publish(spark, aside, f"{self.path}/lines/{own}")

    def start(self, spark: SparkSession, feed: str, trigger: dict | None = None) -> StreamingQuery:
        """Stamp the text files that arrive in the folder ``feed``."""
        place = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("place")
        lines = (spark.readStream.option("lineSep", "\n").text(feed)
                 .select(F.lit(feed).alias("sender"), F.col("value").alias("text"), place))
        return (lines.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._write_batch)
                .trigger(**(trigger or {"processingTime": "2 seconds"})).start())

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(f"{self.path}/lines")

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(SCHEMA).parquet(f"{self.path}/lines")
