"""Regular-expression matches with their places, from Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as (start, end, found), in code points, end exclusive.

    ``pattern`` must not match the empty string. The places follow from the
    lengths of the matches and of the text between them, so no character is
    reserved as a mark. Empty for a null text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.element_at(done, -1)["end"], F.lit(0)) + F.length(pair["gap"])
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + F.length(pair["found"])).alias("end"),
            pair["found"].alias("found"))))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("found")))
    # The last element must exist for element_at; a first one of length 0 is dropped again.
    seed = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("found")))
    walked = F.aggregate(pairs, seed.cast("array<struct<start:int,end:int,found:string>>"), add)
    return F.when(text.rlike(pattern), F.slice(walked, F.lit(2), F.size(found))).otherwise(empty)
