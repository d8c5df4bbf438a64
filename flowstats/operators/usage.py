"""Per-frame usage: records, bytes and size dispersion per key and tick.

``usage`` is the only stateful step of every report; the reports in
``flowstats.operators.reports`` read it. Moments are kept as sums (records,
bytes, sum of squared sizes), so merging keys into frame statistics is a
plain sum. Records and bytes are exact integers; the sum of squares is a
double, exact while it stays below 2^53 (a 15 s frame of two million
maximal 64 KiB packets) and within 1e-16 relative beyond. The squared
deviation ``m2 = (records * sumsq - bytes^2) / records`` is evaluated in
exact decimal arithmetic whenever the operands fit, so it does not suffer
the cancellation of a floating-point difference.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowstats.frames import Frame, tick_of_window
from flowstats.operators.packets import counted_packets

SUMSQ_TYPE = "double"
#: Packets that one task adds up to frames.
TASK_ROWS = 50_000
#: Parts that a table's packets are dealt to before they go to more tasks than that. Up to
#: so many, Spark writes rows out as they come; for more it holds and sorts them in memory first.
SPREAD = 200


def _sq(size: Column) -> Column:
    """Square of a size, in double so that no size can overflow a 64-bit integer."""
    d = size.cast("double")
    return d * d


def bounded_sum(size: Column | str) -> Column:
    """A sum of sizes that stays at the largest BIGINT instead of failing beyond it."""
    return F.coalesce(F.try_sum(size), F.lit(2 ** 63 - 1))


def _deviation_sum(n: Column, total: Column, sumsq: Column) -> Column:
    """``n * sumsq - total^2``: exact decimal when it fits, else double."""
    nd, bd = n.cast("decimal(20,0)"), total.cast("decimal(20,0)")
    exact = F.try_subtract(F.try_multiply(nd, sumsq.try_cast("decimal(38,0)")),
                           F.try_multiply(bd, bd)).cast("double")
    approx = n.cast("double") * sumsq - total.cast("double") * total.cast("double")
    return F.coalesce(exact, approx)


def frame_usage(rows: DataFrame, key: str | None, frame: Frame,
                ts: str = "ts", size: str = "data_size") -> DataFrame:
    """Aggregate already-counted rows into ``(tick, key, records, bytes, sumsq)``.

    The sliding window is Spark's own: each row is expanded to its
    ``ceil(span / slide)`` candidate frames in memory, partially aggregated
    before the shuffle, and only ``(tick, key)`` partials cross the network.
    That suits few keys (and ``key=None``, one row per tick), where partial
    aggregation collapses the expansion; ``pane_usage`` suits many keys.
    """
    window = frame.window(F.col(ts))
    grouped = rows.select(F.col(ts), F.col(size).alias("_size"),
                          *([F.col(key)] if key else []), window.alias("window"))
    if frame.needs_trim():
        grouped = grouped.where(frame.in_frame(F.col(ts), tick_of_window("window")))
    keys = [tick_of_window("window").alias("tick")] + ([F.col(key)] if key else [])
    return grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_size").alias("bytes"),
        F.sum(_sq(F.col("_size"))).alias("sumsq"),
    )


def _shares(packets: DataFrame, frame: Frame, bucket_s: int) -> tuple[int, int]:
    """Width of the time slices in microseconds, and the partitions to deal them to.

    Slices are ``bucket_s`` and four spans wide at least, and narrower where the
    busiest minute would put more than ``TASK_ROWS`` packets in one, down to a span.
    """
    minute = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(60_000_000))
    found = (packets.where("ts IS NOT NULL").groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.sum("n").alias("all"), F.max("n").alias("busiest")).first())
    rows, span = found["all"] or 0, float(frame.span_s)
    width = frame.bucket_us(min(max(bucket_s, 4 * span), max(span, 60 * TASK_ROWS / (found["busiest"] or 1) - span)))
    # Packets near the end of a slice are in the next one too.
    tasks = -(-int(rows * (1 + frame.span_us / width)) // TASK_ROWS)
    return width, max(packets.sparkSession.sparkContext.defaultParallelism, tasks)


def _ticks_of(us: Column, frame: Frame) -> tuple[Column, Column]:
    """The first and last tick whose frames hold the pane that the time ``us`` lies in."""
    pane, slide, span = frame.pane_us, frame.slide_us, frame.span_us
    start = F.floor(us / F.lit(pane)) * F.lit(pane)
    # A tick is a multiple of the slide in (start, start + span].
    return (F.floor(start / F.lit(slide)) + 1) * F.lit(slide), F.floor((start + F.lit(span)) / F.lit(slide)) * F.lit(slide)


def usage_by_dim(packets: DataFrame, dims: Iterable[str], frame: Frame, id_col: str | None = "packet_id",
                 bucket_s: int = 60, widest: Frame | None = None) -> DataFrame:
    """Usage of every column in ``dims``: ``(slice, tick, dim, key, records, bytes, sumsq)``.

    Packets are shuffled once, by the ``slice`` of ``bucket_s`` or less that their
    ticks lie in; a packet near the end of one goes to the next as well. Copies
    of a packet, panes of ``gcd(span, slide)`` and whole frames meet there, so
    that what is grouped by slice and tick needs no other shuffle. Tasks grow
    in number with the packets, not in size. Large tables are dealt out in
    ``SPREAD`` even parts first, so that no task holds a whole file's packets.

    Where one query needs frames of several spans, ``widest`` is the longest of
    them, with the same slide: packets are then dealt out alike for each span,
    and Spark shuffles them once for all.
    """
    dims, dealt = list(dims), widest or frame
    bucket, tasks = _shares(packets, dealt, bucket_s)
    keyed = reduce(Column.__or__, [F.col(d).isNotNull() for d in dims])
    rows = (packets.where(F.col("ts").isNotNull() & F.col("data_size").isNotNull() & keyed)
            # A TIMESTAMP_NTZ input is read as UTC wall time (sessions run in UTC).
            .select(*([id_col] if id_col else []), F.unix_micros(F.col("ts").cast("timestamp")).alias("_us"),
                    "data_size", *dims))
    if tasks > SPREAD:
        rows = rows.repartition(SPREAD, "_us")
    first, last = _ticks_of(F.col("_us"), dealt)
    rows = (rows.where(first <= last)
            .withColumn("slice", F.explode(F.sequence(F.floor(first / F.lit(bucket)), F.floor(last / F.lit(bucket)))))
            .repartitionByRange(tasks, "slice"))
    if id_col:
        rows = rows.distinct()
    pane, slide = F.lit(frame.pane_us), frame.slide_us
    rows = rows.withColumn("_pane", F.floor(F.col("_us") / pane) * pane)
    sides = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("key")) for d in dims])
    size = F.col("data_size")
    panes = (rows.select("slice", "_pane", "data_size", F.inline(sides)).where(F.col("key").isNotNull())
             .groupBy("slice", "_pane", "dim", "key")
             .agg(F.count(F.lit(1)).alias("records"), bounded_sum(size).alias("bytes"), F.sum(_sq(size)).alias("sumsq")))
    first, last = _ticks_of(F.col("_pane"), frame)
    low = F.greatest(first, F.col("slice") * F.lit(bucket))
    high = F.least(last, (F.col("slice") + 1) * F.lit(bucket) - F.lit(slide))
    # A slice can hold packets for the sake of a wider frame only; those have no tick there.
    ticks = panes.select("slice", "dim", "key", "records", "bytes", "sumsq",
                         F.explode(F.when(low <= high, F.sequence(low, high, F.lit(slide)))).alias("_tick"))
    return (ticks.groupBy("slice", "_tick", "dim", "key")
            .agg(F.sum("records").alias("records"), bounded_sum("bytes").alias("bytes"), F.sum("sumsq").alias("sumsq"))
            .select("slice", F.timestamp_micros("_tick").alias("tick"), "dim", "key", "records", "bytes", "sumsq"))


def pane_usage(packets: DataFrame, key: str, frame: Frame, id_col: str | None = "packet_id",
               bucket_s: int = 60) -> DataFrame:
    """Usage per tick and ``key`` (see ``usage_by_dim``), without the ticks' slices."""
    return usage_by_dim(packets, [key], frame, id_col, bucket_s).select(
        "tick", F.col("key").alias(key), "records", "bytes", "sumsq")


def usage(packets: DataFrame, key: str | None, frame: Frame,
          id_col: str | None = "packet_id") -> DataFrame:
    """Usage per tick and ``key`` over a packet table.

    Counted packets have non-NULL ``ts``, ``data_size`` and key; a repeated
    packet id counts once. Keys are compared exactly as stored. Keyed usage
    also names the ``slice`` of time that each tick lies in.
    """
    if key is not None:
        return usage_by_dim(packets, [key], frame, id_col).select(
            "slice", "tick", F.col("key").alias(key), "records", "bytes", "sumsq")
    rows = counted_packets(packets, ["ts", "data_size"], id_col=id_col)
    return frame_usage(rows, None, frame)


def whole_frame(usage_df: DataFrame, *more: str) -> WindowSpec:
    """The rows of one tick; where usage names its ``slice``, they are in one task already.

    The tick comes first, as rows are sorted fastest by a first column that tells most of them apart.
    """
    return Window.partitionBy(*[c for c in ("tick", "slice") if c in usage_df.columns], *more)


def with_m2(usage_df: DataFrame) -> DataFrame:
    """Add ``m2``, the sum of squared deviations of sizes from the key's mean."""
    numer = _deviation_sum(F.col("records"), F.col("bytes"), F.col("sumsq"))
    return usage_df.withColumn("m2", F.greatest(numer, F.lit(0.0)) / F.col("records").cast("double"))


def with_totals(usage_df: DataFrame, *more: str) -> DataFrame:
    """Add what all keys of the tick (and of the columns ``more``) sum up to: ``n``, ``total``, ``total_sumsq``."""
    frame = whole_frame(usage_df, *more)
    return usage_df.select(
        "*", F.sum("records").over(frame).alias("n"),
        F.coalesce(F.try_sum("bytes").over(frame), F.lit(2 ** 63 - 1)).alias("total"),
        F.sum("sumsq").over(frame).alias("total_sumsq"))


def stats_columns(n: str = "n", total: str = "total", sumsq: str = "total_sumsq") -> list[Column]:
    """Mean and sample standard deviation of single sizes from exact sums.

    The deviation is NULL for a frame of one record (divisor ``n - 1``).
    """
    m2 = _deviation_sum(F.col(n), F.col(total), F.col(sumsq))
    var = F.try_divide(m2, F.col(n).cast("double") * (F.col(n) - 1).cast("double"))
    return [
        (F.col(total).cast("double") / F.col(n).cast("double")).alias("mean"),
        F.when(F.col(n) > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
    ]


def frame_stats(packets: DataFrame, frame: Frame) -> DataFrame:
    """Per tick: packet count, total bytes, mean and sample deviation of sizes.

    Counts every packet with a time and a size, whatever its keys.
    """
    totals = usage(packets, None, frame)
    return totals.select(
        "tick", "records", "bytes",
        *stats_columns("records", "bytes", "sumsq"),
    )
