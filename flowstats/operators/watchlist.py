"""Watch lists: exact membership reports and Bloom screening of packets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.frames import MICROS
from flowstats.operators.bloom import BloomFilter, bloom_probe
from flowstats.operators.packets import counted_packets

PACKET_COLUMNS = ("packet_id", "ts", "arrived", "protocol", "port", "src_ip", "dst_ip", "data_size")


def address_lists(watchlist: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """``(address, lists)``: each non-NULL address with its distinct list names, sorted."""
    rows = watchlist.where(F.col("address").isNotNull())
    if only is not None:
        rows = rows.where(F.col("list_name").isin(*only))
    return rows.groupBy("address").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))


def distinct_packets(packets: DataFrame) -> DataFrame:
    """One row per packet id with a source address (redeliveries are exact copies)."""
    return packets.where(F.col("src_ip").isNotNull()).distinct()


def screen(packets: DataFrame, bloom: BloomFilter, keep: bool) -> DataFrame:
    """Packets the filter passes (``keep=True``) or rejects, one row per packet id."""
    flagged = bloom_probe(distinct_packets(packets), "src_ip", bloom, "_maybe")
    return flagged.where(F.col("_maybe") == F.lit(keep)).select(*PACKET_COLUMNS)


def traffic_report(packets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Hourly records and bytes of every watched source address, with its lists.

    Packets are reduced to ``(hour, src_ip)`` partials before the join, so
    the join sees one row per address and hour, however hot an address is.
    """
    rows = counted_packets(packets, ["ts", "src_ip", "data_size"])
    hour_us = F.lit(3600 * MICROS)
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / hour_us) * hour_us)
    hourly = rows.groupBy(hour.alias("hour"), "src_ip").agg(
        F.count(F.lit(1)).alias("records"), F.sum("data_size").alias("bytes"))
    lists = address_lists(watchlist).withColumnRenamed("address", "src_ip")
    return hourly.join(lists, "src_ip").select("hour", "src_ip", "lists", "records", "bytes")


def tag_watched(report: DataFrame, watchlist: DataFrame, lists: Sequence[str]) -> DataFrame:
    """Rows of a source-address report whose address is on one of ``lists``, tagged with them."""
    tagged = address_lists(watchlist, lists).withColumnRenamed("address", "src_ip")
    return report.join(tagged, "src_ip")
