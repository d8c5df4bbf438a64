"""Jobs that join what follows closely in time: flows of packets, episodes of alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators import catalog, runs
from flowstats.operators.usage import usage_by_dim
from flowstats.plans.frame_reports import (
    HEAVY_IPS_SQL, HEAVY_PROTOCOLS_SQL, MONITOR_FRAME, OUTLIER_IPS_SQL, OUTLIER_PROTOCOLS_SQL)
from flowstats.session import ensure_utc
from flowstats.sources.tables import read_table

ALERT_REPORTS = ((1, "0.1"), (3, "1"), (4, "0.1"), (6, "1"))

PACKET_FLOWS_SQL = """
WITH p AS (
  SELECT DISTINCT packet_id, ts, src_ip, dst_ip, protocol, port, data_size FROM packets
  WHERE ts IS NOT NULL AND protocol IS NOT NULL AND src_ip IS NOT NULL AND data_size IS NOT NULL
), opened AS (
  SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER w > 15000000, true)::INTEGER AS new
  FROM p WINDOW w AS (PARTITION BY src_ip, dst_ip, protocol, port ORDER BY ts, packet_id)
), flows AS (
  SELECT *, sum(new) OVER (PARTITION BY src_ip, dst_ip, protocol, port ORDER BY ts, packet_id) AS flow FROM opened
)
SELECT src_ip, dst_ip, protocol, port, min(ts) AS started, max(ts) AS ended,
       count(*) AS records, sum(data_size)::BIGINT AS bytes
FROM flows GROUP BY src_ip, dst_ip, protocol, port, flow
"""

ALERT_EPISODES_SQL = "WITH alerts AS (" + "\nUNION ALL\n".join(
    f"SELECT {q}::INTEGER AS query_id, {key} AS key, tick, bytes FROM ({sql})" for q, key, sql in (
        (1, "protocol", HEAVY_PROTOCOLS_SQL), (3, "protocol", OUTLIER_PROTOCOLS_SQL),
        (4, "src_ip", HEAVY_IPS_SQL), (6, "src_ip", OUTLIER_IPS_SQL))) + """
), numbered AS (
  SELECT *, epoch_us(tick) // 2000000 - row_number() OVER (PARTITION BY query_id, key ORDER BY tick) AS episode
  FROM alerts
)
SELECT query_id, key, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS ticks,
       max(bytes) AS peak_bytes, min(tick) FILTER (bytes = peak) AS peak_tick
FROM (SELECT *, max(bytes) OVER (PARTITION BY query_id, key, episode) AS peak FROM numbered)
GROUP BY query_id, key, episode
"""


def packet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken exchanges between two addresses, with their duration and volume."""
    ensure_utc(spark)
    return runs.packet_flows(read_table(spark, data_dir, "packets"))


def alert_episodes(spark: SparkSession, data_dir: str, reports=ALERT_REPORTS) -> DataFrame:
    """Who was heavy or an outlier, from when to when, and how strongly."""
    ensure_utc(spark)
    packets = read_table(spark, data_dir, "packets")
    rows = usage_by_dim(packets, ("protocol", "src_ip"), MONITOR_FRAME)
    alerts = catalog.snapshot_rows_by_dim(rows, reports, int(MONITOR_FRAME.span_s))
    return runs.alert_episodes(alerts.select(
        "query_id", "key", F.col("snapshot_time").alias("tick"), F.col("value").alias("bytes")))
