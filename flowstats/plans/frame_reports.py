"""Sliding-frame reports over the captured ``packets`` table.

Each job reads ``packets`` from ``data_dir`` and computes one report for
every tick of the day with the standard monitor settings (span 15 s, slide
2 s). The ``*_SQL`` constants state the same results in plain SQL over views
named after the tables; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.frames import Frame
from flowstats.operators import packets as packet_ops
from flowstats.operators import reports
from flowstats.operators.usage import frame_stats as frame_stats_op
from flowstats.operators.usage import usage, with_m2
from flowstats.session import ensure_utc
from flowstats.sources.tables import read_table

MONITOR_FRAME = Frame(span_s=15, slide_s=2)

# Packets counted by a report keyed on {key}: one row per packet id, with
# every tick whose frame [tick - span, tick) holds the packet.
_FRAMES_SQL_TEMPLATE = """
WITH counted AS (
  SELECT packet_id, any_value(ts) AS ts, any_value({key}) AS {key}, any_value(data_size) AS data_size
  FROM {source}
  WHERE ts IS NOT NULL AND {key} IS NOT NULL AND data_size IS NOT NULL
  GROUP BY packet_id
), framed AS (
  SELECT c.*, (epoch_us(ts) // {slide_us} + i) * {slide_us} AS tick_us
  FROM counted c, range(1, {steps}) r(i)
  WHERE epoch_us(ts) >= (epoch_us(ts) // {slide_us} + i) * {slide_us} - {span_us}
), usage AS (
  SELECT make_timestamp(tick_us) AS tick, {key}, count(*) AS records,
         sum(data_size)::BIGINT AS bytes,
         coalesce(var_pop(data_size::DOUBLE) * count(*), 0) AS m2,
         sum(data_size::HUGEINT * data_size) AS sumsq
  FROM framed GROUP BY tick_us, {key}
), stats AS (
  SELECT tick, sum(records) AS n, sum(bytes) AS total,
         sum(bytes) / sum(records) AS mean,
         CASE WHEN sum(records) > 1 THEN
           sqrt(greatest(((sum(records) * sum(sumsq) - sum(bytes)::HUGEINT * sum(bytes))::DOUBLE)
                / (sum(records) * (sum(records) - 1)), 0)) END AS sd
  FROM usage GROUP BY tick
)
"""


def counted_frames_sql(key: str, source: str = "packets", span_s: int = 15, slide_s: int = 2) -> str:
    """SQL prelude defining ``counted``, ``framed``, ``usage`` and ``stats`` for one key."""
    return _FRAMES_SQL_TEMPLATE.format(key=key, source=source, span_us=span_s * 1_000_000,
                                       slide_us=slide_s * 1_000_000, steps=-(-span_s // slide_s) + 2)


def report_select_sql(query_id: int, param: str, key: str) -> str:
    """SQL over ``usage``/``stats`` for one numbered report: (tick, query_id, param, key, value, rank)."""
    kinds = {
        "heavy": "SELECT u.tick, {q} AS query_id, {p}::DECIMAL(18,6) AS param, u.{key} AS key, u.bytes AS value, "
                 "NULL::INTEGER AS rank FROM usage u JOIN stats s USING (tick) WHERE u.bytes > {p} * s.total",
        "top": "SELECT tick, {q} AS query_id, {p}::DECIMAL(18,6) AS param, {key} AS key, {m} AS value, "
               "rank::INTEGER AS rank FROM (SELECT *, row_number() OVER (PARTITION BY tick ORDER BY {m} DESC, {key}) "
               "AS rank FROM usage) WHERE rank <= {p}",
        "outlier": "SELECT u.tick, {q} AS query_id, {p}::DECIMAL(18,6) AS param, u.{key} AS key, u.bytes AS value, "
                   "NULL::INTEGER AS rank FROM usage u JOIN stats s USING (tick) WHERE u.bytes > s.mean + {p} * s.sd",
        "peer": "SELECT u.tick, {q} AS query_id, {p}::DECIMAL(18,6) AS param, u.{key} AS key, u.bytes AS value, "
                "NULL::INTEGER AS rank FROM usage u JOIN (SELECT tick, avg(bytes) AS m, stddev_samp(bytes) AS sd "
                "FROM usage GROUP BY tick) p USING (tick) WHERE u.bytes > p.m + {p} * p.sd",
    }
    from flowstats.operators.catalog import KIND_OF
    kind = KIND_OF[query_id]
    template = kinds["top" if kind == "top_bytes" else kind]
    return template.format(q=query_id, p=param, key=key, m="bytes" if kind == "top_bytes" else "records")


USAGE_BY_PROTOCOL_SQL = counted_frames_sql("protocol") + """
SELECT tick, protocol, records, bytes, m2 FROM usage
"""

USAGE_BY_IP_SQL = counted_frames_sql("src_ip") + """
SELECT tick, src_ip, records, bytes, m2 FROM usage
"""

HEAVY_PROTOCOLS_SQL = counted_frames_sql("protocol") + """
SELECT u.tick, u.protocol, u.bytes FROM usage u JOIN stats s USING (tick)
WHERE 10 * u.bytes > s.total
"""

HEAVY_IPS_SQL = counted_frames_sql("src_ip") + """
SELECT u.tick, u.src_ip, u.bytes FROM usage u JOIN stats s USING (tick)
WHERE 10 * u.bytes > s.total
"""

TOP_PROTOCOLS_SQL = counted_frames_sql("protocol") + """
SELECT tick, protocol, records, rank::INTEGER AS rank FROM (
  SELECT tick, protocol, records,
         row_number() OVER (PARTITION BY tick ORDER BY records DESC, protocol ASC) AS rank
  FROM usage) WHERE rank <= 10
"""

TOP_IPS_SQL = counted_frames_sql("src_ip") + """
SELECT tick, src_ip, records, rank::INTEGER AS rank FROM (
  SELECT tick, src_ip, records,
         row_number() OVER (PARTITION BY tick ORDER BY records DESC, src_ip ASC) AS rank
  FROM usage) WHERE rank <= 10
"""

TOP_IPS_BY_BYTES_SQL = counted_frames_sql("src_ip") + """
SELECT tick, src_ip, bytes, rank::INTEGER AS rank FROM (
  SELECT tick, src_ip, bytes,
         row_number() OVER (PARTITION BY tick ORDER BY bytes DESC, src_ip ASC) AS rank
  FROM usage) WHERE rank <= 5
"""

OUTLIER_PROTOCOLS_SQL = counted_frames_sql("protocol") + """
SELECT u.tick, u.protocol, u.bytes FROM usage u JOIN stats s USING (tick)
WHERE u.bytes > s.mean + 1 * s.sd
"""

OUTLIER_IPS_SQL = counted_frames_sql("src_ip") + """
SELECT u.tick, u.src_ip, u.bytes FROM usage u JOIN stats s USING (tick)
WHERE u.bytes > s.mean + 1 * s.sd
"""

PEER_OUTLIER_PROTOCOLS_SQL = counted_frames_sql("protocol") + """
, peers AS (SELECT tick, avg(bytes) AS m, stddev_samp(bytes) AS sd FROM usage GROUP BY tick)
SELECT u.tick, u.protocol, u.bytes FROM usage u JOIN peers p USING (tick)
WHERE u.bytes > p.m + 1 * p.sd
"""

PEER_OUTLIER_IPS_SQL = counted_frames_sql("src_ip") + """
, peers AS (SELECT tick, avg(bytes) AS m, stddev_samp(bytes) AS sd FROM usage GROUP BY tick)
SELECT u.tick, u.src_ip, u.bytes FROM usage u JOIN peers p USING (tick)
WHERE u.bytes > p.m + 1 * p.sd
"""

FRAME_STATS_SQL = """
WITH counted AS (
  SELECT packet_id, any_value(ts) AS ts, any_value(data_size) AS data_size
  FROM packets WHERE ts IS NOT NULL AND data_size IS NOT NULL GROUP BY packet_id
), framed AS (
  SELECT c.*, (epoch_us(ts) // 2000000 + i) * 2000000 AS tick_us
  FROM counted c, range(1, 9) r(i)
  WHERE epoch_us(ts) >= (epoch_us(ts) // 2000000 + i) * 2000000 - 15000000
)
SELECT make_timestamp(tick_us) AS tick, count(*) AS records, sum(data_size)::BIGINT AS bytes,
       avg(data_size) AS mean, stddev_samp(data_size) AS stddev
FROM framed GROUP BY tick_us
"""

FRAME_PACKETS_SQL = """
SELECT * FROM packets
WHERE ts >= TIMESTAMP '2024-05-06 10:30:01' AND ts < TIMESTAMP '2024-05-06 10:30:16'
"""

INVALID_PACKETS_SQL = """
SELECT packet_id,
       any_value(CASE WHEN ts IS NULL THEN 'null_ts' WHEN protocol IS NULL THEN 'null_protocol'
                      WHEN src_ip IS NULL THEN 'null_src_ip' ELSE 'null_size' END) AS reason
FROM packets
WHERE ts IS NULL OR protocol IS NULL OR src_ip IS NULL OR data_size IS NULL
GROUP BY packet_id
"""


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "packets")


def usage_by_protocol(spark: SparkSession, data_dir: str, frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Records, bytes and size dispersion per protocol in every frame."""
    u = usage(_packets(spark, data_dir), "protocol", frame)
    return with_m2(u).select("tick", "protocol", "records", "bytes", "m2")


def usage_by_ip(spark: SparkSession, data_dir: str, frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Records, bytes and size dispersion per source address in every frame."""
    u = usage(_packets(spark, data_dir), "src_ip", frame)
    return with_m2(u).select("tick", "src_ip", "records", "bytes", "m2")


def frame_stats(spark: SparkSession, data_dir: str, frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Packet count, bytes, mean and sample deviation of sizes per frame."""
    return frame_stats_op(_packets(spark, data_dir), frame)


def heavy_protocols(spark: SparkSession, data_dir: str, h="0.1",
                    frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Protocols taking more than fraction ``h`` of each frame's bytes."""
    u = usage(_packets(spark, data_dir), "protocol", frame)
    return reports.heavy_hitters(u, "protocol", h)


def heavy_ips(spark: SparkSession, data_dir: str, h="0.1",
              frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Source addresses taking more than fraction ``h`` of each frame's bytes."""
    u = usage(_packets(spark, data_dir), "src_ip", frame)
    return reports.heavy_hitters(u, "src_ip", h)


def top_protocols(spark: SparkSession, data_dir: str, k: int = 10,
                  frame: Frame = MONITOR_FRAME) -> DataFrame:
    """The ``k`` protocols with the most packets per frame, ranked."""
    return reports.top_k(usage(_packets(spark, data_dir), "protocol", frame), "protocol", k)


def top_ips(spark: SparkSession, data_dir: str, k: int = 10,
            frame: Frame = MONITOR_FRAME) -> DataFrame:
    """The ``k`` source addresses with the most packets per frame, ranked."""
    return reports.top_k(usage(_packets(spark, data_dir), "src_ip", frame), "src_ip", k)


def top_ips_by_bytes(spark: SparkSession, data_dir: str, k: int = 5,
                     frame: Frame = MONITOR_FRAME) -> DataFrame:
    """The ``k`` source addresses with the most bytes per frame, ranked."""
    return reports.top_k(usage(_packets(spark, data_dir), "src_ip", frame), "src_ip", k, by="bytes")


def outlier_protocols(spark: SparkSession, data_dir: str, x=1,
                      frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Protocols above mean + x sd of single packet sizes in the frame."""
    u = usage(_packets(spark, data_dir), "protocol", frame)
    return reports.outliers(u, "protocol", x)


def outlier_ips(spark: SparkSession, data_dir: str, x=1,
                frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Source addresses above mean + x sd of single packet sizes in the frame."""
    u = usage(_packets(spark, data_dir), "src_ip", frame)
    return reports.outliers(u, "src_ip", x)


def peer_outlier_protocols(spark: SparkSession, data_dir: str, x=1,
                           frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Protocols above mean + x sd of all protocols' frame bytes."""
    return reports.peer_outliers(usage(_packets(spark, data_dir), "protocol", frame), "protocol", x)


def peer_outlier_ips(spark: SparkSession, data_dir: str, x=1,
                     frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Source addresses above mean + x sd of all addresses' frame bytes."""
    return reports.peer_outliers(usage(_packets(spark, data_dir), "src_ip", frame), "src_ip", x)


def frame_packets(spark: SparkSession, data_dir: str,
                  tick: str = "2024-05-06 10:30:16", frame: Frame = MONITOR_FRAME) -> DataFrame:
    """Every stored packet row of the frame ending at ``tick`` (UTC)."""
    return packet_ops.frame_packets(_packets(spark, data_dir), F.lit(tick).cast("timestamp"), frame)


def invalid_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets that no report may count, with the first NULL column as reason."""
    return packet_ops.invalid_packets(_packets(spark, data_dir))
