"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Anchors are scored against all rows, tile by tile. Scores that can matter go
through one shuffle by anchor, sorted by descending score. The reader of that
stream opens a window at each positive and gives it the next negatives, so
it never holds more of an anchor than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.session import new_run_dir

#: Rows of a tile, and anchors that are scored against it at once.
TILE, ANCHORS = 4096, 512
_TILE = "ids array<bigint>, labels binary, vectors binary, length int"


def _tiles(rows: DataFrame, most: int, folder: str) -> tuple[DataFrame, int]:
    """``rows`` (id, label, vector) as stored tiles of vectors of one length, in numbered blocks."""
    blocks = -(-rows.count() // most) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = batch.column("vector")
            lengths = vectors.value_lengths().to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                at = at[np.argsort(ids[at])]
                for start in range(0, len(at), most):
                    here = at[start: start + most]
                    tile = vectors.take(pa.array(here)).flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[here]], pa.list_(pa.int64())), pa.array([labels[here].tobytes()], pa.binary()),
                         pa.array([tile.tobytes()], pa.binary()), pa.array([length], pa.int32())],
                        ["ids", "labels", "vectors", "length"])

    (rows.repartition(blocks).mapInArrow(pack, _TILE).withColumn("block", F.spark_partition_id())
     .write.parquet(folder))
    return rows.sparkSession.read.parquet(folder), blocks


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, held within the range of a long."""
    bound = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if bound < 2 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in side.tolist()] for side in (anchors, rows)]
    top = 2 ** 63 - 1
    return np.array([[max(-top, min(top, sum(x * y for x, y in zip(a, b)))) for b in whole[1]] for a in whole[0]],
                    np.int64)


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array(row["ids"], np.int64)
    return ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)


def _scored(pairs: DataFrame, choose) -> DataFrame:
    """What ``choose`` keeps of each anchor's scores with a tile's rows: anchor, score, id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, labels, vectors = _open(row)
                own, of, anchors = _open(row["anchors"])
                scores, known, found = _scores(anchors, vectors), dict(row["known"] or []), []
                for i, anchor in enumerate(own):
                    kept = choose(known.get(anchor, []), anchor, scores[i], labels == of[i], ids)
                    found.append((np.full(len(kept), anchor), scores[i][kept], ids[kept]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "score", "id"])

    return pairs.select("ids", "labels", "vectors", "anchors", "known").mapInArrow(
        run, "anchor long, score long, id long")


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5,
                   negatives: int = 5, least: int = 80) -> DataFrame:
    """Per anchor and positive: the rows of another label that score highest below the positive.

    ``vectors`` has vec_id, label and embedding; components are rounded down to
    steps of 1 / ``scale``, and a score is the whole inner product of two rows.
    An anchor's positives are the first ``positives`` other rows of its label,
    by descending score, then by id. A negative scores at most what the
    positive does and at least ``least`` % of it; the first ``negatives`` are
    returned, with their ``rank``.

    Rows with a null id, label or vector or with a null or non-finite component
    take no part, and of rows that repeat an id only the first by label and
    vector does. Vectors of different lengths are not compared.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
     .withColumn("anchor", F.coalesce(anchors, F.lit(False)))
     .select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"),
                                                               whole.alias("vector"), "anchor").alias("row"))
     .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    tiles, blocks = _tiles(rows.drop("anchor"), TILE, f"{folder}/tiles")
    asked, _ = _tiles(rows.filter("anchor").drop("anchor"), ANCHORS, f"{folder}/anchors")
    asked = asked.select(F.struct("ids", "labels", "vectors").alias("anchors"), "length",
                         F.col("ids")[0].alias("part"))

    def against_all(part: DataFrame) -> DataFrame:
        # The copies outgrow the table that they are made of, so they are never broadcast; the
        # tiles stand on the right, where a merge join holds those of one block.
        copies = part.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return copies.hint("merge").join(tiles, ["block", "length"])

    def best(known, anchor, scores, same, ids):
        at = np.flatnonzero(same & (ids != anchor))
        return at[np.argsort(-scores[at], kind="stable")[:positives]]

    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    (_scored(against_all(asked.withColumn("known", F.lit(None).cast("map<bigint,array<bigint>>"))), best)
     .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives).drop("place")
     .write.parquet(f"{folder}/positives"))
    found = spark.read.parquet(f"{folder}/positives")

    def below(known, anchor, scores, same, ids):
        at = np.flatnonzero(~same)
        at = at[np.argsort(-scores[at], kind="stable")]
        windows = [at[start: start + negatives] for start in
                   np.searchsorted(-scores[at], [-p for p in known])]
        return np.unique(np.concatenate([at[:0], *windows]))

    # Each anchor tile carries the scores of its own positives.
    member = asked.select("part", F.explode("anchors.ids").alias("anchor"))
    known = (found.groupBy("anchor").agg(F.collect_list("score").alias("scores")).join(member, "anchor")
             .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("anchor", "scores"))).alias("known")))
    near = _scored(against_all(asked.join(known, "part")), below)
    stream = (found.withColumn("negative", F.lit(False)).union(near.withColumn("negative", F.lit(True)))
              .repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []
        for batch in batches:
            out = []
            for anchor, score, row, negative in zip(*[c.to_pylist() for c in batch.columns]):
                if anchor != current:
                    current, opened = anchor, []
                if not negative:
                    opened.append([row, score, 0])
                    continue
                opened = [w for w in opened if w[2] < negatives and least * w[1] <= 100 * score]
                for window in opened:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], row, window[1], score))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_RESULT.names, r)) for r in out], schema=_RESULT)

    return stream.mapInArrow(windows, "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")


_RESULT = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()),
                     ("negative_id", pa.int64()), ("positive_score", pa.int64()), ("negative_score", pa.int64())])
