"""Distributed Bloom filters over DataFrame columns (Bloom, 1970).

The filter is a table of 64-bit words ``(word, bits)``: bit ``pos`` lives in
word ``pos div 64`` at offset ``pos mod 64``. Item ``x`` sets or tests the
``k`` positions ``pmod(xxhash64(i, x), m)`` for seeds ``i = 0..k-1``.
Building is one aggregation (bitwise OR per word); probing explodes the
distinct probe values into their positions and joins them to the words, so
neither the members nor the bitmap pass through the driver. Small bitmaps
(their size is known from ``m`` before any job runs) are broadcast; large
ones are joined by word with a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_NAME = "xxhash64(seed, item) pmod m"
WORD_BITS = 64
# Bitmaps up to this many bytes are broadcast to the probing tasks.
BROADCAST_BYTES = 8 * 1024 * 1024


def bloom_size(n: int, p: float) -> tuple[int, int]:
    """Bits ``m = floor(-n ln p / (ln 2)^2)`` and hashes ``k = floor(m / n * ln 2)``, each at least 1."""
    if n <= 0:
        raise ValueError("a Bloom filter needs at least one member")
    if not 0 < p < 1:
        raise ValueError("the false-positive rate must lie strictly between 0 and 1")
    m = max(1, math.floor(-n * math.log(p) / (math.log(2) ** 2)))
    k = max(1, math.floor(m / n * math.log(2)))
    return m, k


def positions(item: Column, m: int, k: int) -> Column:
    """The ``k`` bit positions of ``item`` in ``[0, m)`` as an array."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), item), F.lit(m)) for i in range(k)])


@dataclass
class BloomFilter:
    """A built filter: its bitmap table and sizing."""

    bits: DataFrame
    n: int
    p: float
    m: int
    k: int
    hash_name: str = HASH_NAME

    @property
    def byte_size(self) -> int:
        return (self.m + WORD_BITS - 1) // WORD_BITS * 8

    def bits_set(self) -> Column:
        """Aggregate over ``bits``: number of set bits."""
        return F.sum(F.bit_count("bits")).cast("bigint")

    def save(self, path: str) -> None:
        """Store the bitmap and its sizing so that other jobs can probe it."""
        self.bits.write.mode("overwrite").parquet(f"{path}/bits")
        meta = self.bits.sparkSession.createDataFrame(
            [(self.n, float(self.p), self.m, self.k, self.hash_name)],
            "n bigint, p double, m bigint, k int, hash string")
        meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        meta = spark.read.parquet(f"{path}/meta").first()
        if meta["hash"] != HASH_NAME:
            raise ValueError(f"filter at {path} uses hash {meta['hash']!r}, expected {HASH_NAME!r}")
        return cls(spark.read.parquet(f"{path}/bits"), meta["n"], meta["p"], meta["m"], meta["k"], meta["hash"])


def bloom_build(members: DataFrame, col: str, p: float, n: int | None = None) -> BloomFilter:
    """Build a filter over the distinct non-NULL values of ``col`` for rate ``p``.

    ``n`` defaults to the exact distinct count (one scalar job).
    """
    items = members.select(F.col(col).alias("item")).where(F.col("item").isNotNull()).distinct()
    if n is None:
        n = items.count()
    m, k = bloom_size(n, p)
    pos = items.select(F.explode(positions(F.col("item"), m, k)).alias("pos"))
    one = F.lit(1).cast("bigint")
    bits = pos.groupBy(F.floor(F.col("pos") / WORD_BITS).cast("bigint").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", one, F.pmod(F.col("pos"), F.lit(WORD_BITS)).cast("int"))).alias("bits"))
    return BloomFilter(bits, n, p, m, k)


def bloom_test(values: DataFrame, col: str, bloom: BloomFilter, flag: str = "maybe_member") -> DataFrame:
    """``(value, flag)`` for the distinct non-NULL values of ``col``.

    A value passes when all its ``k`` bits are set; a word absent from the
    bitmap is all zeros. Members always pass.
    """
    distinct = values.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    exploded = distinct.select("_v", F.explode(positions(F.col("_v"), bloom.m, bloom.k)).alias("_pos"))
    exploded = exploded.withColumn("word", F.floor(F.col("_pos") / WORD_BITS).cast("bigint"))
    bitmap = F.broadcast(bloom.bits) if bloom.byte_size <= BROADCAST_BYTES else bloom.bits
    joined = exploded.join(bitmap, "word", "left")
    is_set = F.coalesce(F.bit_get(F.col("bits"), F.pmod(F.col("_pos"), F.lit(WORD_BITS)).cast("int")), F.lit(0))
    return joined.groupBy(F.col("_v").alias(col)).agg((F.min(is_set) == 1).alias(flag))


def bloom_probe(df: DataFrame, col: str, bloom: BloomFilter, flag: str = "maybe_member") -> DataFrame:
    """``df`` with ``flag`` set for rows whose ``col`` may be a member (NULL ``col`` gives NULL).

    Flags are computed once per distinct value and joined back on the
    value; adaptive skew handling splits a hot value's rows across tasks.
    """
    flags = bloom_test(df, col, bloom, flag)
    return df.join(flags, col, "left")
