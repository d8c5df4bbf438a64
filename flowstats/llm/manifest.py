"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each.

Every row is a leaf. Leaves of one group (such as a source) form a tree of
their own, in the order of their keys; the groups' roots form the tree above
them. A run of ``FANOUT`` nodes is one row of the level above: conditional
aggregates put its nodes into as many columns. All columns together give the
parent's digest, and all but a node's own column are its siblings, which is
what a proof needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import new_run_dir

FANOUT = 16
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
PATH_TYPE = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' texts, each with its length in bytes, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(path: Column | str = "path") -> Column:
    """SHA-256 over all digests of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _positioned(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``pos`` in their ``tree`` and its ``size``.

    Rows are dealt by ranges of (tree, order), so a large tree spans many
    tasks. What is summed up over them is one count per task and tree.
    """
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
     .write.parquet(folder))
    placed = rows.sparkSession.read.parquet(folder)
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
              .select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (placed.join(counts, placed.tree.eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .withColumn("pos", F.col("row") + F.col("shift")).drop("_tree", "_part", "part", "row", "shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (tree, pos, size, node), a run's nodes in columns of their own."""
    slots = [F.max(F.when(F.pmod("pos", F.lit(FANOUT)) == i, F.col("node"))).alias(name)
             for i, name in enumerate(_SLOTS)]
    return (nodes.filter("size > 1")
            .groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size"))
            .agg(*slots).withColumn("node", F.sha2(F.concat_ws("", *_SLOTS), 256)))


def _step(pos: Column) -> Column:
    """A node's siblings: the columns before and after its own."""
    slot = F.pmod(pos, F.lit(FANOUT))
    return F.array(F.struct(
        F.concat_ws("", *[F.when(slot > i, F.col(f"_run.{name}")) for i, name in enumerate(_SLOTS)]).alias("before"),
        F.concat_ws("", *[F.when(slot < i, F.col(f"_run.{name}")) for i, name in enumerate(_SLOTS)]).alias("after")))


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, their siblings up to the root of their tree.

    ``above`` holds the parents with their own ``path``. A root has no siblings.
    """
    runs = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_above"), F.col("path").alias("_up"),
                        F.struct(*_SLOTS).alias("_run"))
    own = F.when(F.col("_above").isNull(), F.array().cast(PATH_TYPE)).otherwise(F.concat(_step(F.col("pos")), "_up"))
    return (nodes.join(runs, nodes.tree.eqNullSafe(F.col("_tree")) & (nodes["size"] > 1)
                       & (F.floor(nodes["pos"] / FANOUT) == F.col("_above")), "left")
            .select(*[nodes[c] for c in nodes.columns], own.alias("path")))


def _proofs(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with their paths, and every tree's root (tree, root)."""
    spark = leaves.sparkSession
    levels = [leaves]
    height = leaves.agg(F.max("size")).first()[0] or 0
    while height > 1:
        _parents(levels[-1]).write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/level-{len(levels)}"))
        height = -(-height // FANOUT)
    roots = reduce(DataFrame.union, [
        level.filter("size = 1").select("tree", F.col("node").alias("root")) for level in levels])
    above = _parents(levels[-1]).withColumn("path", F.array().cast(PATH_TYPE))  # no rows: the top has no parents
    for at in range(len(levels) - 1, 0, -1):
        _with_paths(levels[at], above).write.parquet(f"{folder}/paths-{at}")
        above = spark.read.parquet(f"{folder}/paths-{at}")
    return _with_paths(leaves, above), roots


def manifest(rows: DataFrame, columns: list[str], group: str, key: str, keep: list[str] = ()) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the digest of ``columns``. Leaves ascend by ``key`` in the tree
    of their ``group``, and groups by their bytes; nulls come first, and rows
    that repeat a key follow each other by their digests. ``path`` is the
    proof: folding it over an unchanged leaf gives ``root``. An empty table has
    an empty manifest.
    """
    folder = new_run_dir(rows.sparkSession, "manifest")
    kept = F.struct(*[F.col(c) for c in dict.fromkeys([key, *keep])]).alias("kept")
    leaves = _positioned(rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"),
                                     row_digest(*columns).alias("node"), kept), ["key", "node"], f"{folder}/leaves")
    below, subroots = _proofs(leaves, f"{folder}/groups")
    top = _positioned(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node")),
                      ["key"], f"{folder}/subroots")
    paths, _ = _proofs(top, f"{folder}/top")
    paths = paths.select(F.col("key").alias("_group"), F.col("node").alias("subroot"),
                         folded("node").alias("root"), F.col("path").alias("_up"))
    return (below.join(paths, below.tree.eqNullSafe(F.col("_group")))
            .select("kept.*", F.col("node").alias("leaf"), "subroot", "root", F.concat("path", "_up").alias("path")))
