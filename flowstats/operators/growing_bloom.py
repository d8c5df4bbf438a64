"""A Bloom filter that takes new members without being rebuilt (Almeida et al., 2007).

Members fill layers, each with room for twice as many as the one before and
half its false-positive rate, so all layers together stay below the rate
asked for however far the filter grows. Adding members writes their bits only;
a commit names the parts of every layer, so a job that probes the filter
meanwhile sees it before or after an addition.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowstats.operators.bloom import BloomFilter, bloom_build, bloom_size, bloom_test
from flowstats.sources.commits import commit, last_commit


class GrowingFilter:
    """A stored filter at ``path`` for one writer and any number of readers.

    ``first`` is the number of members that the first layer has room for.
    """

    def __init__(self, spark: SparkSession, path: str, p: float = 0.01, first: int = 1024):
        self.spark, self.path, self.p, self.first = spark, path.rstrip("/"), p, first

    def _layers(self) -> tuple[int, list[dict]]:
        return last_commit(self.spark, self.path, [])

    def add(self, members: DataFrame, col: str) -> None:
        """Add the distinct non-null values of ``col``, all to one layer: the last, or a new one if it is full."""
        items = members.select(col).where(F.col(col).isNotNull()).distinct()
        n = items.count()
        if not n:
            return
        version, layers = self._layers()
        if not layers or layers[-1]["members"] + n > layers[-1]["room"]:
            room = max(n, 2 * layers[-1]["room"] if layers else self.first)
            layers.append({"room": room, "p": self.p / 2 ** (len(layers) + 1), "members": 0, "parts": []})
        layer, part = layers[-1], uuid.uuid4().hex
        bloom_build(items, col, layer["p"], n=layer["room"]).bits.write.parquet(f"{self.path}/bits/{part}")
        layer["members"] += n
        layer["parts"].append(part)
        if not commit(self.spark, self.path, version + 1, layers):
            raise RuntimeError(f"another writer has added to the filter at {self.path}")

    def filters(self) -> list[BloomFilter]:
        """The layers as they are now; later additions do not change them."""
        found = []
        for layer in self._layers()[1]:
            bits = (self.spark.read.parquet(*[f"{self.path}/bits/{part}" for part in layer["parts"]])
                    .groupBy("word").agg(F.bit_or("bits").alias("bits")))
            found.append(BloomFilter(bits, layer["members"], layer["p"], *bloom_size(layer["room"], layer["p"])))
        return found

    def test(self, values: DataFrame, col: str, flag: str = "maybe_member") -> DataFrame:
        """``(value, flag)`` for the distinct non-null values of ``col``; members always pass."""
        none = values.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(False))
        layers = [bloom_test(values, col, layer, flag) for layer in self.filters()]
        return reduce(DataFrame.unionByName, layers, none).groupBy(col).agg(F.max(flag).alias(flag))
