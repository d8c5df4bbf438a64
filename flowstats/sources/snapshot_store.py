"""The snapshot store: report history as a Parquet table partitioned by time.

Writes replace whole snapshots: every snapshot written again (same
``snapshot_time, query_id, param, span_s``) supersedes the stored one, and
only the time partitions that the new snapshots touch are rewritten, with
dynamic partition overwrite. A retried write therefore leaves the same
store, which is what makes streaming micro-batches idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from flowstats.frames import MICROS
from flowstats.schema import SNAPSHOTS

IDENTITY = ["snapshot_time", "query_id", "param", "span_s"]
COLUMNS = [f.name for f in SNAPSHOTS.fields] + ["rank"]


class SnapshotStore:
    """A report history at ``path``, partitioned into ``partition_s`` time slices."""

    def __init__(self, spark: SparkSession, path: str, partition_s: int = 3600):
        self.spark = spark
        self.path = path
        self.partition_s = partition_s

    def _part(self) -> F.Column:
        return F.floor(F.unix_micros("snapshot_time") / F.lit(self.partition_s * MICROS)).cast("bigint")

    def read(self) -> DataFrame:
        """All stored snapshot rows (empty when nothing was written yet)."""
        try:
            return self.spark.read.parquet(self.path).select(*COLUMNS)
        except AnalysisException:
            schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOTS.fields]) + ", rank int"
            return self.spark.createDataFrame([], schema)

    def merge(self, fresh: DataFrame) -> None:
        """Replace the snapshots present in ``fresh`` and keep all other history.

        Only the partitions holding fresh snapshots are read (a semi-join on
        the partition column, which Spark turns into partition pruning) and
        rewritten. The merged partitions are checkpointed to the shared
        checkpoint folder first, since the write overwrites the files they
        were read from.
        """
        fresh = fresh.select(*[F.col(c) for c in COLUMNS]).withColumn("part", self._part())
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException:
            # A new store: nothing to replace and nothing read from the target.
            fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("part").parquet(self.path)
            return
        # Several branches read the fresh rows: compute them once.
        fresh = fresh.persist()
        try:
            touched = fresh.select("part").distinct()
            existing = stored.join(touched, "part", "left_semi")
            replaced = fresh.select(*IDENTITY).distinct()
            kept = existing.join(replaced, [existing[c].eqNullSafe(replaced[c]) for c in IDENTITY], "left_anti")
            merged = kept.select(*COLUMNS, "part").unionByName(fresh).checkpoint()
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(self.path))
        finally:
            fresh.unpersist()


class BatchReportLog:
    """Report rows written by a streaming query, one partition per micro-batch.

    A micro-batch overwrites only its own ``batch_id`` partition, so a batch
    replayed after a failure replaces its rows instead of adding copies, and
    no batch reads what another wrote. A streaming query emits each closed
    tick once, so the union of all partitions is the report history.
    ``DRAIN_BATCH`` holds the frames closed at the end of a bounded feed.
    """

    DRAIN_BATCH = -1

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, rows: DataFrame, batch_id: int) -> None:
        # The partition is written as a folder of its own, so that a batch without rows
        # replaces earlier ones too and leaves its schema to readers.
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, with_batch: bool = False) -> DataFrame:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        return df.withColumn("batch_id", F.col("batch_id").cast("bigint")) if with_batch \
            else df.drop("batch_id")

    def last_tick(self, time_col: str = "snapshot_time"):
        """Newest tick written by the stream itself (drain rows excluded), or None."""
        df = self.read(with_batch=True)
        if df is None:
            return None
        return df.where(F.col("batch_id") != self.DRAIN_BATCH).agg(F.max(time_col)).first()[0]
