"""Watch-list jobs: Bloom filter build, probe, audit and screening, and exact watch reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import watchlist as watch
from flowstats.operators.bloom import BloomFilter, bloom_build as build_filter, bloom_test
from flowstats.operators.growing_bloom import GrowingFilter
from flowstats.plans.frame_reports import HEAVY_IPS_SQL, heavy_ips
from flowstats.session import ensure_utc, new_run_dir
from flowstats.sources.logs import with_positions
from flowstats.sources.tables import read_table

WATCH_P = 0.01
DEMO_P = 0.05
DEMO_MEMBER_LIST = "blocked"
ALERT_LISTS = ("blocked", "monitor")

WATCHLIST_TRAFFIC_REPORT_SQL = """
WITH counted AS (
  SELECT packet_id, any_value(ts) AS ts, any_value(src_ip) AS src_ip, any_value(data_size) AS data_size
  FROM packets WHERE ts IS NOT NULL AND src_ip IS NOT NULL AND data_size IS NOT NULL GROUP BY packet_id
), lists AS (
  SELECT address, list_sort(list(DISTINCT list_name)) AS lists FROM watchlist
  WHERE address IS NOT NULL GROUP BY address
)
SELECT date_trunc('hour', ts) AS hour, src_ip, any_value(l.lists) AS lists, count(*) AS records,
       sum(data_size)::BIGINT AS bytes
FROM counted c JOIN lists l ON l.address = c.src_ip
GROUP BY 1, 2
"""


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def watch_filter(spark: SparkSession, data_dir: str, p: float = WATCH_P) -> BloomFilter:
    """The filter over every watched address (exact text, any list)."""
    return build_filter(_read(spark, data_dir, "watchlist"), "address", p)


def bloom_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size and build the watch-list filter, store it, and report its sizing.

    The bitmap and its sizing go to ``out_dir`` (default: a new folder under
    the session's checkpoint root) for other jobs to probe.
    """
    bloom = watch_filter(spark, data_dir)
    path = out_dir or new_run_dir(spark, "bloom")
    bloom.save(path)
    stored = BloomFilter.load(spark, path)
    return stored.bits.agg(stored.bits_set().alias("bits_set")).select(
        F.lit(stored.n).cast("bigint").alias("n"), F.lit(stored.p).cast("double").alias("p"),
        F.lit(stored.m).cast("bigint").alias("m"), F.lit(stored.k).cast("int").alias("k"),
        F.coalesce("bits_set", F.lit(0)).cast("bigint").alias("bits_set"))


def bloom_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct packet with a source address, flagged when it may be watched."""
    bloom = watch_filter(spark, data_dir)
    packets = watch.distinct_packets(_read(spark, data_dir, "packets")).select("packet_id", "src_ip")
    flags = bloom_test(packets, "src_ip", bloom)
    return packets.join(flags, "src_ip").select("packet_id", "src_ip", "maybe_member")


def _audit(probes: DataFrame, members: DataFrame, bloom: BloomFilter) -> DataFrame:
    flags = bloom_test(probes, "address", bloom)
    truth = members.select("address").where(F.col("address").isNotNull()).distinct().withColumn("member", F.lit(True))
    return flags.join(truth, "address", "left").withColumn("member", F.coalesce("member", F.lit(False)))


def bloom_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter checked against the true member set over all packet source addresses."""
    bloom = watch_filter(spark, data_dir)
    probes = _read(spark, data_dir, "packets").select(F.col("src_ip").alias("address"))
    judged = _audit(probes, _read(spark, data_dir, "watchlist"), bloom)
    counts = judged.agg(
        F.count(F.lit(1)).alias("probes"),
        F.count(F.when(F.col("member"), 1)).alias("members_found"),
        F.count(F.when(~F.col("member") & F.col("maybe_member"), 1)).alias("false_positives"),
        F.count(F.when(~F.col("maybe_member"), 1)).alias("absent"),
    )
    return counts.select(
        "probes", "members_found", "false_positives", "absent",
        F.try_divide(F.col("false_positives").cast("double"),
                     F.when(F.col("probes") - F.col("members_found") > 0,
                            (F.col("probes") - F.col("members_found")).cast("double"))).alias("fp_rate"),
        F.lit(bloom.m).cast("bigint").alias("m"), F.lit(bloom.k).cast("int").alias("k"))


def bloom_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter from the blocked list; a verdict for every other known address."""
    wl = _read(spark, data_dir, "watchlist")
    members = wl.where(F.col("list_name") == DEMO_MEMBER_LIST)
    bloom = build_filter(members, "address", DEMO_P)
    others = wl.where(F.col("list_name") != DEMO_MEMBER_LIST).select("address").unionByName(
        _read(spark, data_dir, "packets").select(F.col("src_ip").alias("address")))
    judged = _audit(others, members, bloom)
    verdict = (F.when(F.col("member"), F.lit("probably present"))
               .when(F.col("maybe_member"), F.lit("false positive"))
               .otherwise(F.lit("definitely not present")))
    return judged.select("address", verdict.alias("verdict"))


def watchlist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets whose source may be watched: an approximate semi-join with no misses."""
    return watch.screen(_read(spark, data_dir, "packets"), watch_filter(spark, data_dir), keep=True)


def watchlist_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets whose source is certainly not watched: an approximate anti-join."""
    return watch.screen(_read(spark, data_dir, "packets"), watch_filter(spark, data_dir), keep=False)


def watchlist_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly packets and bytes of each watched address, with the lists it is on."""
    return watch.traffic_report(_read(spark, data_dir, "packets"), _read(spark, data_dir, "watchlist"))


def heavy_watchlisted_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter addresses per frame that are on the blocked or monitor list."""
    heavy = heavy_ips(spark, data_dir)
    return watch.tag_watched(heavy, _read(spark, data_dir, "watchlist"), ALERT_LISTS).select(
        "tick", "src_ip", "bytes", "lists")


HEAVY_WATCHLISTED_IPS_SQL = """
WITH lists AS (
  SELECT address, list_sort(list(DISTINCT list_name)) AS lists FROM watchlist
  WHERE address IS NOT NULL AND list_name IN ('blocked', 'monitor') GROUP BY address
)
SELECT h.tick, h.src_ip, h.bytes, l.lists
FROM (""" + HEAVY_IPS_SQL + """) h
JOIN lists l ON l.address = h.src_ip
"""


def bloom_grow(spark: SparkSession, data_dir: str, steps: int = 10, path: str | None = None) -> DataFrame:
    """The watch list added to a stored filter in ``steps``, oldest entries first, judged after each.

    Every step adds its own members only. All source addresses of the packets
    are probed after it; one row per step counts members found, false
    positives and true absences.
    """
    folder = new_run_dir(spark, "growing-filter")
    added = (_read(spark, data_dir, "watchlist").where(F.col("address").isNotNull())
             .groupBy("address").agg(F.min("added").alias("added")))
    with_positions(added.select("address", F.struct("added", "address").alias("order")), "order").select(
        "address", "position").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    _read(spark, data_dir, "packets").select(F.col("src_ip").alias("address")).where(
        F.col("address").isNotNull()).distinct().write.parquet(f"{folder}/probes")
    probes = spark.read.parquet(f"{folder}/probes").join(members, "address", "left")

    n, growing, judged = members.count(), GrowingFilter(spark, path or f"{folder}/filter", WATCH_P), []
    for step in range(1, steps + 1):
        before, now = (step - 1) * n // steps, step * n // steps
        growing.add(members.where((F.col("position") >= before) & (F.col("position") < now)), "address")
        member = F.coalesce(F.col("position") < now, F.lit(False))
        judged.append(probes.join(growing.test(probes, "address"), "address").agg(
            F.count_if(member & F.col("maybe_member")).alias("members_found"),
            F.count_if(~member & F.col("maybe_member")).alias("false_positives"),
            F.count_if(~member & ~F.col("maybe_member")).alias("absent"))
            .select(F.lit(step).alias("step"), F.lit(now).cast("bigint").alias("members"), "*"))
    others = F.col("false_positives") + F.col("absent")
    return reduce(DataFrame.union, judged).withColumn(
        "fp_rate", F.try_divide(F.col("false_positives").cast("double"), others.cast("double")))
