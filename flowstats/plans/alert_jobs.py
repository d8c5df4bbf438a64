"""Jobs that explain alerts and help to choose their thresholds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from flowstats.operators import alerts
from flowstats.operators.usage import usage
from flowstats.plans.frame_reports import MONITOR_FRAME, counted_frames_sql
from flowstats.plans.run_jobs import ALERT_EPISODES_SQL, alert_episodes
from flowstats.session import ensure_utc
from flowstats.sources.tables import read_table

HEAVY_REPORTS = ((1, "0.1"), (4, "0.1"))

ALERT_EVIDENCE_SQL = "WITH episodes AS (" + ALERT_EPISODES_SQL + """
), p AS (
  SELECT DISTINCT packet_id, ts, protocol, src_ip, data_size FROM packets
  WHERE ts IS NOT NULL AND data_size IS NOT NULL
), sides AS (
  SELECT 1 AS query_id, protocol AS key, src_ip AS part, ts, data_size FROM p
  UNION ALL SELECT 4, src_ip, protocol, ts, data_size FROM p
), parts AS (
  SELECT query_id, key, first_tick, part, count(*) AS records, sum(data_size)::BIGINT AS bytes
  FROM episodes JOIN sides USING (query_id, key)
  WHERE ts >= first_tick - INTERVAL 15 SECOND AND ts < last_tick GROUP BY ALL
)
SELECT *, bytes / sum(bytes) OVER (PARTITION BY query_id, key, first_tick) AS share FROM parts
"""

_LEVELS_SQL = """
SELECT {heavy} AS query_id, tick, {key} AS key, step FROM usage JOIN stats USING (tick)
JOIN range(1, 100) g(step) ON 100 * bytes > step * total
UNION ALL
SELECT {outlier}, tick, {key}, step FROM usage JOIN stats USING (tick)
JOIN range(1, 101) g(step) ON bytes > mean + step * sd
"""

ALERT_THRESHOLD_SWEEP_SQL = "WITH hits AS (" + "\nUNION ALL\n".join(
    f"SELECT * FROM ({counted_frames_sql(key)}{_LEVELS_SQL.format(key=key, heavy=heavy, outlier=outlier)})"
    for key, heavy, outlier in (("protocol", 1, 3), ("src_ip", 4, 6))) + """
), asked AS (
  SELECT q AS query_id, step, (CASE WHEN q IN (1, 4) THEN step / 100 ELSE step END)::DECIMAL(18,6) AS param
  FROM (VALUES (1), (3), (4), (6)) v(q), range(1, 101) g(step) WHERE step < 100 OR q IN (3, 6)
)
SELECT query_id, param, count(tick) AS alerts, count(DISTINCT key) AS keys, count(DISTINCT tick) AS ticks
FROM asked LEFT JOIN hits USING (query_id, step) GROUP BY query_id, param
"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses that made a protocol heavy, and the protocols a heavy address used."""
    episodes = alert_episodes(spark, data_dir, HEAVY_REPORTS)
    return alerts.alert_evidence(read_table(spark, data_dir, "packets"), episodes, MONITOR_FRAME)


def alert_threshold_sweep(spark: SparkSession, data_dir: str, shares: int = 100, deviations: int = 100) -> DataFrame:
    """How many alerts each threshold would have raised, to choose those of the monitors.

    Heavy hitters are judged at every multiple of ``1 / shares`` below 1,
    outliers at 1 to ``deviations`` standard deviations.
    """
    ensure_utc(spark)
    packets = read_table(spark, data_dir, "packets")
    levels = None
    params = []
    for key, heavy, outlier in (("protocol", 1, 3), ("src_ip", 4, 6)):
        found = alerts.threshold_levels(usage(packets, key, MONITOR_FRAME), key, heavy, outlier, shares, deviations)
        levels = found if levels is None else levels.unionByName(found)
        params += [(heavy, n, Decimal(n) / shares) for n in range(1, shares)]
        params += [(outlier, n, Decimal(n)) for n in range(1, deviations + 1)]
    return alerts.threshold_sweep(spark, levels, params)
