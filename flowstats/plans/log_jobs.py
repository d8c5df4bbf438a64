"""Jobs over the raw line feeds and the stored log: parse, quarantine, replay, write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowstats.session import ensure_utc, new_run_dir
from flowstats.sources import logs
from flowstats.sources.tables import read_table

# Shared SQL: typed fields of a '/'-split line held in list f (1-based).
_WIRE_PARSE_SQL = """
WITH s AS (SELECT *, string_split(line, '/') AS f FROM {table}),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match({ts}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,6}})?')
         THEN try_cast({ts} AS TIMESTAMP) END AS ts,
    f[2] AS protocol,
    CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS port,
    {src} AS src_ip, {dst} AS dst_ip,
    CASE WHEN regexp_full_match({size}, '[0-9]+') THEN try_cast({size} AS BIGINT) END AS data_size
  FROM s
), r AS (
  SELECT *, CASE WHEN len(f) < 6 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN data_size IS NULL THEN 'bad_size' END AS reason
  FROM p
)
"""

_WIRE = _WIRE_PARSE_SQL.format(table="wire_lines", ts="f[1]", src="f[4]", dst="f[5]", size="f[6]")
_STRIP = "regexp_replace({0}, '^[^:]*:', '')"
_LABELLED = _WIRE_PARSE_SQL.format(
    table="labelled_lines", ts=_STRIP.format("f[1]"), src=_STRIP.format("f[4]"),
    dst=_STRIP.format("f[5]"), size=_STRIP.format("f[6]"))

PARSE_WIRE_LINES_SQL = _WIRE + """
SELECT line_id, ts, protocol, port, src_ip, dst_ip, data_size FROM r WHERE reason IS NULL
"""

REJECTED_LINES_SQL = _WIRE + """
SELECT line_id, arrived, sender, line, reason FROM r WHERE reason IS NOT NULL
"""

REJECTED_LINE_COUNTS_SQL = _WIRE + """
SELECT date_trunc('hour', arrived) AS hour, sender, reason, count(*) AS lines
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

LATE_AND_FUTURE_LINES_SQL = _WIRE + """
SELECT line_id, arrived, ts, (epoch_us(arrived) - epoch_us(ts)) / 1e6 AS lag_s,
       CASE WHEN epoch_us(arrived) - epoch_us(ts) > 600000000 THEN 'too_late' ELSE 'future' END AS reason
FROM r WHERE reason IS NULL
  AND (epoch_us(arrived) - epoch_us(ts) > 600000000 OR epoch_us(arrived) - epoch_us(ts) < -60000000)
"""

PARSE_LABELLED_LINES_SQL = _LABELLED + """
SELECT line_id, ts, protocol, port, src_ip, dst_ip, data_size FROM r WHERE reason IS NULL
"""

REJECTED_LABELLED_LINES_SQL = _LABELLED + """
SELECT line_id, arrived, line, reason FROM r WHERE reason IS NOT NULL
"""

UNIFIED_PACKETS_SQL = """
WITH w AS (""" + _WIRE + """
SELECT 'wire' AS feed, line_id, arrived, ts, protocol, port, src_ip, dst_ip, data_size FROM r WHERE reason IS NULL),
l AS (""" + _LABELLED + """
SELECT 'labelled' AS feed, line_id, arrived, ts, protocol, port, src_ip, dst_ip, data_size FROM r WHERE reason IS NULL)
SELECT * FROM w UNION ALL SELECT * FROM l
"""

_STORED = """
WITH s AS (SELECT *, string_split(line, '/') AS f FROM stored_logs),
r AS (
  SELECT line_no, line, f[1] AS protocol,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS port,
    f[3] AS src_ip, f[4] AS dst_ip,
    CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS data_size,
    len(f) AS nf
  FROM s
)
"""

SCAN_STORED_LOGS_SQL = _STORED + """
SELECT line_no, protocol, port, src_ip, dst_ip, data_size FROM r WHERE nf >= 5 AND data_size IS NOT NULL
"""

REJECTED_STORED_LINES_SQL = _STORED + """
SELECT line_no, line, CASE WHEN nf < 5 THEN 'too_few_fields' ELSE 'bad_size' END AS reason
FROM r WHERE nf < 5 OR data_size IS NULL
"""

STAMP_STORED_LOGS_SQL = """
WITH p AS (SELECT line_no, line, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM stored_logs),
t AS (SELECT line_no, line, TIMESTAMP '2024-05-06 00:00:00' + pos * INTERVAL 500 MILLISECONDS AS ts FROM p)
SELECT line_no, ts,
       CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S.%f') END || '/' || line AS line
FROM t
"""

WRITE_WIRE_LOGS_SQL = """
WITH d AS (
  SELECT packet_id, any_value(ts) AS ts, any_value(protocol) AS protocol, any_value(port) AS port,
         any_value(src_ip) AS src_ip, any_value(dst_ip) AS dst_ip, any_value(data_size) AS data_size
  FROM packets GROUP BY packet_id
)
SELECT packet_id,
       CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S.%f') END
       || '/' || protocol || '/' || port || '/' || src_ip || '/' || dst_ip || '/' || data_size AS line
FROM d
WHERE ts IS NOT NULL AND protocol IS NOT NULL AND port IS NOT NULL AND src_ip IS NOT NULL
  AND dst_ip IS NOT NULL AND data_size IS NOT NULL
  AND NOT regexp_matches(protocol || src_ip || dst_ip, '[/\\r\\n]')
"""


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def parse_wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packet records of every valid wire line, repeats included."""
    return logs.parse_wire_lines(_read(spark, data_dir, "wire_lines"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the wire lines that cannot become records, with the reason."""
    return logs.rejected_wire_lines(_read(spark, data_dir, "wire_lines"))


def rejected_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rejected wire lines per sender and reason (feed health)."""
    return logs.rejected_line_counts(_read(spark, data_dir, "wire_lines"))


def parse_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packet records of every valid labelled line."""
    return logs.parse_labelled_lines(_read(spark, data_dir, "labelled_lines"))


def rejected_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the labelled lines that cannot become records."""
    return logs.rejected_labelled_lines(_read(spark, data_dir, "labelled_lines"))


def unified_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of the wire and labelled feeds as one tagged packet table."""
    return logs.unified_packets(_read(spark, data_dir, "wire_lines"),
                                _read(spark, data_dir, "labelled_lines"))


def scan_stored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the valid stored log lines."""
    return logs.scan_stored_logs(_read(spark, data_dir, "stored_logs"))


def rejected_stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the stored log lines that cannot become records."""
    return logs.rejected_stored_lines(_read(spark, data_dir, "stored_logs"))


def late_and_future_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted wire lines that arrive too late or too far ahead to be counted."""
    return logs.late_and_future_lines(_read(spark, data_dir, "wire_lines"))


def stamp_stored_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored log replayed as wire lines, one every half second from the start.

    The lines are written as text files in position order to ``out_dir``
    (default: a new folder under the session's checkpoint root), ready to be
    served as a feed.
    """
    stamped = logs.stamp_stored_logs(_read(spark, data_dir, "stored_logs"))
    logs.write_lines_in_order(stamped, out_dir or new_run_dir(spark, "stamped-log"), "position")
    return stamped.select("line_no", "ts", "line")


def write_wire_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured packets as wire-layout lines; unwritable packets are reported.

    The lines go to ``out_dir/lines`` as text and the rejected packets, with
    the field at fault, to ``out_dir/rejected`` (default ``out_dir``: a new
    folder under the session's checkpoint root).
    """
    packets = _read(spark, data_dir, "packets")
    lines = logs.wire_log_lines(packets)
    out_dir = out_dir or new_run_dir(spark, "wire-log")
    lines.select("line").write.text(f"{out_dir}/lines")
    logs.unwritable_packets(packets).write.parquet(f"{out_dir}/rejected")
    return lines
