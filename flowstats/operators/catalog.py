"""The numbered report catalog, producing rows for the snapshot history.

Query ids 1-6 are the monitor's standard reports; 7-9 extend them.

==  =========  ===============================================
id  key        report
==  =========  ===============================================
1   protocol   heavy hitters: bytes > H * frame bytes
2   protocol   top k by records
3   protocol   bytes > mean + X sd of single record sizes
4   src_ip     heavy hitters
5   src_ip     top k by records
6   src_ip     outliers against single record sizes
7   src_ip     top k by bytes
8   protocol   bytes > mean + X sd of all protocols' bytes
9   src_ip     bytes > mean + X sd of all addresses' bytes
==  =========  ===============================================
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.operators import reports
from flowstats.operators.reports import PARAM_DECIMAL, as_decimal
from flowstats.operators.usage import whole_frame, with_totals

KEY_OF = {1: "protocol", 2: "protocol", 3: "protocol", 4: "src_ip", 5: "src_ip",
          6: "src_ip", 7: "src_ip", 8: "protocol", 9: "src_ip"}
KIND_OF = {1: "heavy", 2: "top", 3: "outlier", 4: "heavy", 5: "top", 6: "outlier",
           7: "top_bytes", 8: "peer", 9: "peer"}
RANKED = (2, 5, 7)
RANKED_BY = {"top": "records", "top_bytes": "bytes"}
# The standard parameters of each report.
STANDARD_PARAMS = {1: "0.1", 2: "10", 3: "1", 4: "0.1", 5: "10", 6: "1", 7: "5", 8: "1", 9: "1"}

SNAPSHOT_COLUMNS = ("snapshot_time", "query_id", "param", "span_s", "key", "value", "rank")


def report(usage_df: DataFrame, query_id: int, param) -> DataFrame:
    """Report ``query_id`` with ``param`` over a usage table keyed by its key column.

    Returns ``(tick, key, value, rank)`` where value is records for the
    record-count rankings and bytes otherwise; rank is NULL for unranked reports.
    """
    key, kind = KEY_OF[query_id], KIND_OF[query_id]
    null_rank = F.lit(None).cast("int").alias("rank")
    if kind == "heavy":
        out = reports.heavy_hitters(usage_df, key, param).select("tick", key, F.col("bytes").alias("value"), null_rank)
    elif kind in ("top", "top_bytes"):
        p = as_decimal(param)
        by = "records" if kind == "top" else "bytes"
        if p != p.to_integral_value():
            return usage_df.where(F.lit(False)).select(
                "tick", F.col(key).alias("key"), F.col(by).alias("value"), null_rank)
        out = reports.top_k(usage_df, key, int(p), by=by).select("tick", key, F.col(by).alias("value"), "rank")
    elif kind == "outlier":
        out = reports.outliers(usage_df, key, param).select("tick", key, F.col("bytes").alias("value"), null_rank)
    else:
        out = reports.peer_outliers(usage_df, key, param).select("tick", key, F.col("bytes").alias("value"), null_rank)
    return out.withColumnRenamed(key, "key")


def snapshot_rows_by_dim(usage_rows: DataFrame, specs: Iterable[tuple[int, object]], span_s: int) -> DataFrame:
    """Reports as snapshot rows from one usage table of every dimension.

    ``usage_rows`` is ``(tick, dim, key, records, bytes, sumsq)`` with ``dim``
    the key column a report groups by (``protocol`` or ``src_ip``). All reports
    come from one pass: each row gets its frame's thresholds and its ranks
    there, and yields an entry for every report that it belongs to.
    Returns ``(snapshot_time, query_id, param, span_s, key, value, rank)``.
    """
    specs = [(q, as_decimal(p)) for q, p in specs]
    kinds, frame, size = {KIND_OF[q] for q, _ in specs}, whole_frame(usage_rows, "dim"), F.col("bytes").cast("double")
    rows = usage_rows
    # Ranks come first: their order also brings each frame's rows together for its sums.
    for kind, by in RANKED_BY.items():
        if kind in kinds:
            order = frame.orderBy(F.col(by).desc(), F.col("key").asc())
            rows = rows.withColumn(f"{kind}_rank", F.row_number().over(order))
    if kinds & {"heavy", "outlier"}:
        rows = with_totals(rows, "dim")
    if "peer" in kinds:
        rows = rows.select("*", F.avg(size).over(frame).alias("peer_mean"), F.stddev_samp(size).over(frame).alias("peer_sd"))
    entries, belongs = [], F.lit(False)
    for q, p in specs:
        kind, value, rank = KIND_OF[q], F.col("bytes"), F.lit(None).cast("int")
        if kind == "heavy":
            found = reports.exceeds_share("bytes", "total", p)
        elif kind == "outlier":
            found = reports.exceeds_deviations("bytes", p)
        elif kind == "peer":
            found = size > F.col("peer_mean") + F.lit(float(p)) * F.col("peer_sd")
        elif p == p.to_integral_value():
            value, rank = F.col(RANKED_BY[kind]), F.col(f"{kind}_rank")
            found = rank <= F.lit(int(p))
        else:
            continue
        found = (F.col("dim") == F.lit(KEY_OF[q])) & found
        belongs = belongs | found
        entries.append(F.when(found, F.struct(
            F.lit(q).alias("query_id"), F.lit(p).cast(PARAM_DECIMAL).alias("param"),
            value.cast("bigint").alias("value"), rank.alias("rank"))))
    if not entries:
        raise ValueError("no report to compute")
    # Few rows are in a report, so only these are written out once for each report and sorted out again.
    return (rows.where(belongs).select("tick", "key", F.inline(F.array(*entries))).where("query_id IS NOT NULL")
            .select(F.col("tick").alias("snapshot_time"), "query_id", "param",
                    F.lit(span_s).cast("bigint").alias("span_s"), "key", "value", "rank"))
