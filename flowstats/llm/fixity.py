"""Compare replicas of web archives by hash trees and locate damaged records.

Records are hashed; the hashes of each file's offset ranges, in order, make
the leaves of a tree, and each node above covers FANOUT ranges. Replicas with
equal roots need no further look. Where roots differ, only the children of
differing nodes are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.session import new_run_dir

#: Bytes of a leaf's offset range, and ranges that a node covers.
LEAF_BYTES, FANOUT = 1 << 16, 16


def record_hashes(records: DataFrame) -> DataFrame:
    """One hash for each record of a replica (file, offset, record); repeated rows count once."""
    return records.select("file", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256)
                          .alias("hash")).distinct()


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """Join the hashes of every ``span`` places of a file, in order, into one."""
    return (nodes.groupBy("file", F.floor(F.col("at") / span).cast("long").alias("at"))
            .agg(F.sha2(F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("at", "hash"))),
                lambda n: F.concat_ws(":", n["at"], n["hash"])), ","), 256).alias("hash")))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places whose hashes differ or that one side lacks."""
    keys = ["file", "at"]
    return (left.withColumnRenamed("hash", "left_hash")
            .join(right.withColumnRenamed("hash", "right_hash"), keys, "full_outer")
            .filter("NOT left_hash <=> right_hash"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file, offset, state``.

    Replicas have columns ``file, offset, record``. ``state`` is ``changed``,
    or ``missing left`` or ``missing right``. Null records count as empty, and
    rows without a file or offset, which nothing can be compared with, are
    left out. Equal or empty replicas give no rows.
    """
    spark = left.sparkSession
    folder = new_run_dir(spark, "fixity")
    sides, levels = ("left", "right"), [1]
    for side, records in zip(sides, (left, right)):
        (record_hashes(records.filter("file IS NOT NULL AND offset IS NOT NULL"))
         .withColumnRenamed("offset", "at").write.parquet(f"{folder}/{side}-0"))

    def read(side: str, level: int) -> DataFrame:
        return spark.read.parquet(f"{folder}/{side}-{level}")

    last = max((read(side, 0).agg(F.max("at")).first()[0] or 0) for side in sides)
    span, covered = LEAF_BYTES, LEAF_BYTES
    while True:
        for side in sides:
            _parents(read(side, levels[-1] - 1), span).write.parquet(f"{folder}/{side}-{levels[-1]}")
        if covered > last:
            break
        span, covered = FANOUT, covered * FANOUT
        levels.append(levels[-1] + 1)
    damaged = _differing(read("left", levels[-1]), read("right", levels[-1]))
    for level in reversed(range(levels[-1])):
        span = LEAF_BYTES if level == 0 else FANOUT
        above = damaged.select("file", F.col("at").alias("above"))
        below = [read(side, level).withColumn("above", F.floor(F.col("at") / span).cast("long"))
                 .join(above, ["file", "above"], "left_semi").select("file", "at", "hash")
                 for side in sides]
        _differing(*below).write.parquet(f"{folder}/differing-{level}")
        damaged = spark.read.parquet(f"{folder}/differing-{level}")
    return damaged.select(
        "file", F.col("at").alias("offset"),
        F.when(F.col("left_hash").isNull(), "missing left")
        .when(F.col("right_hash").isNull(), "missing right").otherwise("changed").alias("state"))
