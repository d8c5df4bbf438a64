"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.session import new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node``, ``component`` (the least node reachable) for the nodes in ``edges`` (a, b).

    Each round every node takes the least label around it and then that
    label's own label, so chains shorten geometrically. Labels are stored
    between rounds in the shared folder; only a count reaches the driver.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    (both.groupBy(F.col("a").alias("node"))
     .agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component"))
     .write.parquet(f"{folder}/0"))
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{turn}")
        around = (both.join(labels, both.b == labels.node)
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("at"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        turn += 1
        (nearer.join(jump, "at").select("node", F.least("at", "further").alias("component"), "old")
         .write.parquet(f"{folder}/{turn}"))
        after = spark.read.parquet(f"{folder}/{turn}")
        if after.filter("component <> old").isEmpty():
            return after.select("node", "component")
