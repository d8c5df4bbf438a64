"""Near-duplicate embeddings: random projections into buckets, then exact cosines.

Each vector of length one is projected on random directions. Steps of
``WIDTH`` along ``PROJECTIONS`` of them give one bucket, and ``TABLES`` sets
of directions give as many chances that two close vectors share one: 96 % at
a cosine of 0.9, more than 99.99 % from 0.95 on. Unlike vectors share a bucket
about once in two million.

A large group of copies must not be compared pair by pair. Vectors within
half the allowed angle of one and the same vector are all linked with each
other, so they form a *ball* and their links are counted, not listed. Only
balls near enough to hold links between them are compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.components import components
from flowstats.session import new_run_dir

PROJECTIONS, TABLES, WIDTH = 20, 160, 2.0
#: Vectors or balls that are compared with as many others in one piece.
BLOCK = 1024
#: Angles are widened by this, far more than rounding can change them.
SLACK = 1e-7


def packed(vectors: DataFrame, column: str, kind: str) -> DataFrame:
    """``vectors`` with ``column`` as bytes of ``kind`` numbers.

    Null where it is null, empty or zero, or holds a null or non-finite component.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            numbers = batch.column(at).flatten().to_numpy(zero_copy_only=False).astype(kind)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(at)), 0))
            parts = np.split(numbers, ends[:-1]) if len(ends) else []
            good = [bool(np.isfinite(part).all() and part.any()) for part in parts]
            yield batch.set_column(at, column, pa.array(
                [part.tobytes() if ok else None for part, ok in zip(parts, good)], pa.binary()))

    schema = ", ".join(f"`{name}` {'binary' if name == column else of}" for name, of in vectors.dtypes)
    return vectors.mapInArrow(pack, schema)


def _units(column: pa.Array | pd.Series, kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length one."""
    rows = np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column), kind)
    rows = rows.reshape(len(column), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with packed vectors of one length, of ``most`` rows at most."""
    lengths = pc.binary_length(batch.column(column))
    for length in pc.unique(lengths):
        part = batch.filter(pc.equal(lengths, length))
        for at in range(0, part.num_rows, most):
            yield part.slice(at, most)


def bucket_keys(classes: DataFrame, kind: str) -> DataFrame:
    """The bucket of each class (node, vector) in every table: key, node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = {}
        for batch in batches:
            for part in _by_length(batch, "vector", 512):
                units = _units(part.column("vector"), kind)
                length = units.shape[1]
                if length not in directions:
                    random = np.random.default_rng(length)
                    directions[length] = (random.standard_normal((length, TABLES * PROJECTIONS)),
                                          random.uniform(0, WIDTH, TABLES * PROJECTIONS))
                towards, shift = directions[length]
                steps = np.floor((units @ towards + shift) / WIDTH).astype(np.int64).astype(np.uint64)
                steps = steps.reshape(len(units), TABLES, PROJECTIONS)
                keys = np.broadcast_to(np.arange(TABLES, dtype=np.uint64) + np.uint64(length << 16), steps.shape[:2])
                for i in range(PROJECTIONS):
                    keys = (keys ^ steps[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                    keys = keys ^ (keys >> np.uint64(29))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view(np.int64)),
                     pa.array(np.repeat(part.column("node").to_numpy(), TABLES))], ["key", "node"])

    return classes.select("node", "vector").mapInArrow(run, "key long, node long")


def _cosines(pairs: DataFrame, kind: str) -> DataFrame:
    """node, pivot and their cosine, from pairs that carry both vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch, "vector", 4096):
                both = _units(part.column("vector"), kind), _units(part.column("other"), kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("pivot"), pa.array(np.einsum("ij,ij->i", *both))],
                    ["node", "pivot", "cosine"])

    return pairs.select("node", "pivot", "vector", "other").mapInArrow(
        run, "node long, pivot long, cosine double")


def _near_balls(members: DataFrame, angle: float, kind: str) -> DataFrame:
    """Pairs (a, b) of balls in one bucket between which links are possible.

    ``members`` has key, ball, radius and the ball's vector. Large buckets are
    cut into blocks, and each two blocks are compared in a task of their own.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = (members.join(blocks, "key").withColumn("home", F.pmod(F.xxhash64("ball"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("ball", "radius", "vector", F.xxhash64(
                "key", F.least("home", "other"), F.greatest("home", "other")).alias("group"))
            .repartition("group").sortWithinPartitions("group"))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group, ball = rows.column("group").to_numpy(), rows.column("ball").to_numpy()
        radius, vector = rows.column("radius").to_numpy(), rows.column("vector").combine_chunks()
        found = [np.empty((2, 0), np.int64)]
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
            units = _units(vector.slice(start, end - start), kind)
            apart = np.arccos(np.clip(units @ units.T, -1, 1))
            reach = radius[start:end, None] + radius[None, start:end] + angle + SLACK
            a, b = np.nonzero(apart <= reach)
            pair = np.stack([ball[start + a], ball[start + b]])
            found.append(pair[:, pair[0] < pair[1]])
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            group = held.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if cut:
                yield compare(held.slice(0, cut))
                held = held.slice(cut)
        if held:
            yield compare(held)

    return rows.mapInArrow(run, "a long, b long").distinct()


def _links_between(near: DataFrame, balls: DataFrame, sizes: DataFrame, least: float, kind: str) -> DataFrame:
    """Per vector and pair of ``near`` balls: how many rows of the other ball it links with."""
    count = F.ceil(F.col("classes") / BLOCK)
    pairs = (near.join(sizes.select(F.col("ball").alias("a"), count.alias("of_a")), "a")
             .join(sizes.select(F.col("ball").alias("b"), count.alias("of_b")), "b")
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("of_a") - 1)))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("of_b") - 1))).select("a", "b", "i", "j"))
    homes = balls.join(sizes.select("ball", count.alias("blocks")), "ball").withColumn(
        "home", F.pmod(F.xxhash64("node"), "blocks"))

    def side(ball: str, block: str) -> DataFrame:
        own = homes.select(F.col("ball").alias(ball), F.col("home").alias(block), "node", "vector", "copies")
        joined = pairs.join(own, [ball, block])
        # Aliases, as both sides come from the same tables.
        return joined.select([F.col(c).alias(c) for c in joined.columns]).groupBy("a", "b", "i", "j")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({name: np.empty(0, np.int64) for name in ("a", "b", "node", "links")})
        linked = _units(left["vector"], kind) @ _units(right["vector"], kind).T >= least
        found = pd.DataFrame({
            "a": left["a"].iloc[0], "b": left["b"].iloc[0], "node": np.append(left["node"], right["node"]),
            "links": np.append(linked @ right["copies"].to_numpy(), left["copies"].to_numpy() @ linked)})
        return found[found["links"] > 0]

    return side("a", "i").cogroup(side("b", "j")).applyInPandas(compare, "a long, b long, node long, links long")


def close_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  least: float = 0.9) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked at a cosine of ``least`` or more. ``component_id``
    is the smallest id that links reach, the vector's own included, and
    ``kept`` is true for the vector of that id. Vectors that are null, empty
    or zero or have a null or non-finite component link with nothing, nor do
    vectors of different lengths with each other. Repeated rows are linked
    rows like any other. A row without id takes part, but is never the smallest.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "close-vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    angle, core = float(np.arccos(least)), sqrt((1 + least) / 2)
    single = dict(vectors.dtypes)[vector_col] == "array<float>"
    kind = "float32" if single else "float64"
    numbers = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    rows = stored(packed(vectors.select(F.col(id_col).alias("id"), numbers.alias("vector")), "vector", kind), "rows")
    # Equal vectors are one class from the start.
    classes = stored(rows.filter("vector IS NOT NULL").groupBy("vector")
                     .agg(F.count("*").alias("copies"), F.min("id").alias("first"))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")

    keys = stored(bucket_keys(classes, kind), "keys")
    shared = (keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .filter("pivot < last").select("key", "pivot"))
    members = stored(keys.join(shared, "key"), "members")
    around = members.filter("node > pivot").select("node", "pivot").distinct()
    vector = classes.select("node", "vector")
    around = around.join(vector, "node").join(
        vector.select(F.col("node").alias("pivot"), F.col("vector").alias("other")), "pivot")
    nearest = (_cosines(around, kind).filter(F.col("cosine") >= core + 1e-9)
               .groupBy("node").agg(F.min_by("cosine", "pivot").alias("cosine"), F.min("pivot").alias("pivot")))
    balls = stored(classes.join(nearest, "node", "left").select(
        "node", "vector", "copies", "first", F.coalesce("pivot", "node").alias("ball"),
        F.coalesce("cosine", F.lit(1.0)).alias("cosine")), "balls")
    sizes = stored(balls.groupBy("ball").agg(
        F.count("*").alias("classes"), F.sum("copies").alias("rows"), F.min("first").alias("first"),
        F.acos(F.least(F.min("cosine"), F.lit(1.0))).alias("radius")), "sizes")

    buckets = members.join(balls.select("node", "ball"), "node").select("key", "ball").distinct()
    several = (buckets.groupBy("key").agg(F.min("ball").alias("low"), F.max("ball").alias("high"))
               .filter("low < high").select("key"))
    near = stored(_near_balls(
        buckets.join(several, "key").join(sizes.select("ball", "radius"), "ball")
        .join(vector.withColumnRenamed("node", "ball"), "ball"), angle, kind), "near")
    between = stored(_links_between(near, balls, sizes, least, kind), "between")

    reached = components(between.select("a", "b").distinct()).withColumnRenamed("node", "ball")
    labelled = sizes.join(reached, "ball", "left").withColumn("component", F.coalesce("component", "ball"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("ball", "rows", "component_id")
    more = between.groupBy("node").agg(F.sum("links").alias("more"))
    found = (balls.join(labelled, "ball").join(more, "node", "left").select(
        "vector", "component_id", (F.col("rows") - 1 + F.coalesce("more", F.lit(0))).alias("n_links")))
    component = F.coalesce("component_id", "id")
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
