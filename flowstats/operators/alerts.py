"""What lies behind alerts: the traffic that raised them, and how many other thresholds would raise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.frames import Frame
from flowstats.operators.usage import stats_columns, with_totals

EPISODE = ["query_id", "key", "first_tick"]
#: The column that a heavy-hitter report's keys come from, and the one its alerts are broken down by.
PARTS = {1: ("protocol", "src_ip"), 4: ("src_ip", "protocol")}


def alert_evidence(packets: DataFrame, episodes: DataFrame, frame: Frame) -> DataFrame:
    """Records, bytes and share of every part of each heavy-hitter episode's traffic.

    ``episodes`` has query_id (1 or 4), key, first_tick and last_tick. A heavy
    protocol is broken down by source address, a heavy address by protocol;
    packets without one form a part of their own, which is null. The slide must not exceed the span.

    Frames begin and end between panes, so packets are summed by pane first
    and meet the panes of the episodes by equality: a busy key is spread over its panes.
    """
    pane, hour = frame.pane_us, frame.bucket_us()
    rows = (packets.where("ts IS NOT NULL AND data_size IS NOT NULL")
            .select("packet_id", "ts", "protocol", "src_ip", "data_size")
            .withColumn("pane", F.floor(F.unix_micros("ts") / F.lit(pane)) * F.lit(pane))
            # Copies of a packet share these columns, so they meet without another shuffle.
            .repartition("pane", "protocol", "src_ip").distinct())
    sums = rows.groupBy("pane", "protocol", "src_ip").agg(
        F.count(F.lit(1)).alias("records"), F.sum("data_size").alias("bytes"))
    sides = F.array(*[F.struct(F.lit(q).alias("query_id"), F.col(key).alias("key"), F.col(part).alias("part"))
                      for q, (key, part) in PARTS.items()])
    traffic = sums.select("pane", "records", "bytes", F.inline(sides)).where("key IS NOT NULL")

    begin, end = F.unix_micros("first_tick") - F.lit(frame.span_us), F.unix_micros("last_tick")
    covered = (episodes.select(*EPISODE, begin.alias("begin"), end.alias("end"))
               .withColumn("hour", F.explode(F.sequence(F.floor(F.col("begin") / F.lit(hour)),
                                                        F.floor((F.col("end") - 1) / F.lit(hour)))))
               .withColumn("hour", F.col("hour") * F.lit(hour))
               .select(*EPISODE, F.explode(F.sequence(
                   F.greatest("begin", "hour"), F.least("end", F.col("hour") + F.lit(hour)) - F.lit(pane),
                   F.lit(pane))).alias("pane")))
    parts = (traffic.join(covered, ["query_id", "key", "pane"]).groupBy(*EPISODE, "part")
             .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes")))
    # Both readers of the parts need the records, so that Spark computes the parts once.
    parts = parts.where("records > 0")
    totals = parts.groupBy(*EPISODE).agg(F.sum("bytes").alias("total"))
    return parts.join(totals, EPISODE).select(
        *EPISODE, "part", "records", "bytes", (F.col("bytes") / F.col("total")).alias("share"))


def threshold_levels(usage_df: DataFrame, key: str, heavy_id: int, outlier_id: int, shares: int,
                     deviations: int) -> DataFrame:
    """The highest threshold that each key of each frame exceeds: ``(query_id, tick, key, level)``.

    A heavy hitter's level n is the share ``n / shares``, an outlier's is n
    standard deviations, up to ``deviations``. Rows that exceed no threshold are left out.
    """
    stats = with_totals(usage_df).select("tick", key, "bytes", "total", *stats_columns())
    rows = stats.withColumn("over", F.col("bytes").cast("double") - F.col("mean"))
    # n * total < shares * bytes in whole numbers
    heavy = F.expr(f"({shares} * CAST(bytes AS DECIMAL(20,0)) - 1) DIV nullif(CAST(total AS DECIMAL(20,0)), 0)")
    # Rounding can put the quotient one step off; the report's own comparison decides.
    near = F.least(F.ceil(F.try_divide("over", "stddev").cast("double")), F.lit(deviations))

    def exceeds(n):
        return F.col("bytes").cast("double") > F.col("mean") + n.cast("double") * F.col("stddev")
    outlier = (F.when(F.col("over") <= 0, 0)
               .when(F.col("stddev") == 0, deviations)
               .when(exceeds(near), near).when(exceeds(near - 1), near - 1).otherwise(near - 2))
    levels = F.array(*[F.struct(F.lit(q).alias("query_id"), level.cast("int").alias("level"))
                       for q, level in ((heavy_id, heavy), (outlier_id, outlier))])
    return rows.select("tick", F.col(key).alias("key"), F.inline(levels)).where("level >= 1")


def threshold_sweep(spark: SparkSession, levels: DataFrame, params: list[tuple]) -> DataFrame:
    """Alerts, distinct keys and distinct ticks that each threshold would give.

    ``params`` lists ``(query_id, level, param)``. A key counts at every
    threshold up to its highest level, and so does a tick; the highest levels are
    counted once, and the few counts are added up for each threshold.
    """
    seen = F.array(*[F.struct(F.lit(what).alias("what"), item.cast("string").alias("item")) for what, item in (
        ("alerts", F.col("level")), ("keys", F.col("key")), ("ticks", F.unix_micros("tick")))])
    highest = (levels.select("query_id", "level", F.inline(seen)).groupBy("query_id", "what", "item")
               .agg(F.max("level").alias("level"), F.count(F.lit(1)).alias("rows")))
    counts = highest.groupBy("query_id", "what", F.col("level").alias("highest")).agg(
        F.sum(F.when(F.col("what") == "alerts", F.col("rows")).otherwise(1)).alias("n"))
    asked = spark.createDataFrame(params, "query_id int, level int, param decimal(18,6)")
    reached = (asked.query_id == counts.query_id) & (counts.highest >= asked.level)
    return asked.join(counts, reached, "left").groupBy(asked.query_id, "param").agg(*[
        F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(what)
        for what in ("alerts", "keys", "ticks")])
