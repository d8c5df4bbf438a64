"""The frame reports: heavy hitters, top k, and outliers, by any key.

Each report reads a usage table ``(tick, <key>, records, bytes, sumsq)`` from
``flowstats.operators.usage``. Totals and ranks are windows over one frame's
keys. Usage of packets names the slice of time that it was computed in, and
its frames are whole there, so that reports on it shuffle nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.operators.usage import stats_columns, whole_frame, with_totals

PARAM_DECIMAL = "decimal(18,6)"


def as_decimal(value) -> Decimal:
    """A parameter as an exact decimal (0.1 stays 0.1, never 0.1000000000000000055)."""
    return value if isinstance(value, Decimal) else Decimal(str(value))


def exceeds_share(part: str, whole: str, h) -> Column:
    """``part > h * whole``, decided exactly.

    A double comparison settles every row that is clearly above or below the
    boundary; only rows within a relative 1e-9 of it pay for the exact
    decimal product.
    """
    hd = float(as_decimal(h))
    p_d, bound = F.col(part).cast("double"), F.col(whole).cast("double") * F.lit(hd)
    exact = (F.col(part).cast("decimal(20,0)")
             > F.col(whole).cast("decimal(20,0)") * F.lit(as_decimal(h)).cast(PARAM_DECIMAL))
    near = F.abs(p_d - bound) <= F.lit(1e-9) * F.greatest(F.abs(bound), F.lit(1.0))
    return F.when(near, exact).otherwise(p_d > bound)


def exceeds_deviations(part: str, x) -> Column:
    """``part > mean + x * stddev`` of the single sizes that ``with_totals`` sums up.

    Most keys lie below the mean, which settles them before the exact deviation is worked out.
    """
    mean, stddev = stats_columns()
    size, xd = F.col(part).cast("double"), float(as_decimal(x))
    above = size > mean + F.lit(xd) * stddev
    return (size > mean) & above if xd >= 0 else above


def heavy_hitters(usage_df: DataFrame, key: str, h) -> DataFrame:
    """Keys whose bytes exceed fraction ``h`` of the frame's bytes, compared exactly.

    A share equal to ``h`` is left out. ``h = 0`` keeps every key with bytes.
    """
    return with_totals(usage_df).where(exceeds_share("bytes", "total", h)).select("tick", key, "bytes")


def top_k(usage_df: DataFrame, key: str, k: int, by: str = "records") -> DataFrame:
    """The ``k`` keys with the largest ``by`` per tick, ties to the smaller key.

    ``rank`` runs 1, 2, 3 without gaps.
    """
    if k < 1:
        return usage_df.where(F.lit(False)).select(
            "tick", key, by, F.lit(None).cast("int").alias("rank"))
    order = whole_frame(usage_df).orderBy(F.col(by).desc(), F.col(key).asc())
    ranked = usage_df.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(int(k))).select("tick", key, by, "rank")


def outliers(usage_df: DataFrame, key: str, x) -> DataFrame:
    """Keys whose frame bytes exceed mean + x * stddev of single record sizes.

    The mean and sample deviation are over the frame's records.
    One-record frames have no deviation and give no rows.
    """
    return with_totals(usage_df).where(exceeds_deviations("bytes", x)).select("tick", key, "bytes")


def peer_outliers(usage_df: DataFrame, key: str, x) -> DataFrame:
    """Keys whose frame bytes exceed mean + x * stddev of all keys' frame bytes.

    Frames with a single key have no deviation and give no rows.
    """
    frame, size = whole_frame(usage_df), F.col("bytes").cast("double")
    threshold = F.col("peer_mean") + F.lit(float(as_decimal(x))) * F.col("peer_sd")
    return (usage_df.select("tick", key, "bytes", F.avg(size).over(frame).alias("peer_mean"),
                            F.stddev_samp(size).over(frame).alias("peer_sd"))
            .where(size > threshold)
            .select("tick", key, "bytes"))
