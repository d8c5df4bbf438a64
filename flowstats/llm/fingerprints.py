"""Document fingerprints that tell how much of two texts is the same.

Randomised edit embedding: a walk reads a text character by character and
rests on each for a random time that depends only on the clock and the
character. All texts share this randomness, so two walks that differ by an
edit soon meet again, and from then on show the same character at the same
time: few edits become few differing moments. A fingerprint samples such
moments, the same ones for texts of similar length; the share of equal
samples is the likeness of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.text_batches import slices
from flowstats.session import new_run_dir

#: Moments sampled from a text, one byte each, and rows of a band.
SAMPLES, BAND = 128, 4
#: Fingerprints of a band that are compared in one group.
BLOCK = 512
_CLOCK, _CLASSES = 4096, 128
_RANDOM = np.random.default_rng(11)
_FLIPS = _RANDOM.random((2 * _CLOCK, _CLASSES)) < 0.5
_REST = np.full((2 * _CLOCK, _CLASSES), 1, np.int64)
for _t in range(2 * _CLOCK - 2, -1, -1):  # until the first success of the clock's coin
    _REST[_t] = np.where(_FLIPS[_t], 1, _REST[_t + 1] + 1)
_REST = _REST[:_CLOCK].reshape(-1)
# For each sample, the moments that are drawn in turn as a text gets longer: the last one before
# its end is uniform over the walk, and seldom changes when the end moves a little.
_MOMENTS = [np.zeros(SAMPLES)]
for _ in range(60):
    _MOMENTS.append(np.minimum(np.ceil((_MOMENTS[-1] + 1) / _RANDOM.random(SAMPLES)), 1e15))
_MOMENTS = np.sort(np.array(_MOMENTS), axis=0)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES bytes for each text; all zero for an empty one."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    size = np.array([len(texts[i]) for i in order], np.int64)
    points = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"),
                           np.uint32)
    start = np.cumsum(size) - size
    kind = ((points * np.uint32(0x9E3779B1)) >> np.uint32(25)).astype(np.int64)
    entered = np.zeros(len(points), np.int64)
    clock, at = np.zeros(len(texts), np.int64), start.copy()
    alive = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    for n in alive.tolist():  # one character of every text that has one left
        now, here = clock[:n], at[:n]
        entered[here] = now
        now += _REST.take((now & (_CLOCK - 1)) * _CLASSES + kind.take(here))
        here += 1
    after = np.append(points[1:], 0).astype(np.uint32)
    shown = ((points * np.uint32(0x85EBCA6B) ^ after * np.uint32(0xC2B2AE35))
             * np.uint32(0x27D4EB2F) >> np.uint32(24)).astype(np.uint8)
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    for i, a, n, end in zip(order, start.tolist(), size.tolist(), clock.tolist()):
        if n:
            moment = _MOMENTS[(_MOMENTS < end).sum(axis=0) - 1, np.arange(SAMPLES)]
            place = np.searchsorted(entered[a: a + n], moment, "right") - 1
            out[i] = np.where(place < n - 1, shown[a + place], kind[a + place])
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (left == right).mean(axis=1)


_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare(texts: list[str], following: list[str]) -> list[pa.Array]:
    edited = [t[: len(t) - len(t) // 4] + f[: len(t) // 4] for t, f in zip(texts, following)]
    prints = fingerprints([*texts, *edited, *following[-1:]])
    own, changed = prints[: len(texts)], prints[len(texts): 2 * len(texts)]
    # Every text but the last is followed by the next in the list.
    ahead = np.concatenate([own[1:], prints[2 * len(texts):]])
    return [pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
            pa.array([p.tobytes().hex() for p in own]), pa.array([p.tobytes().hex() for p in changed]),
            pa.array(likeness(own, changed)), pa.array(likeness(own, ahead))]


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form whose last quarter comes from the next document.

    The next document is that with the next ``doc_id``; after the last comes
    the first. Rows with one ``doc_id`` follow each other in a fixed order,
    null ids come first, null texts count as empty, and a table of one row is
    its own successor. Only the texts at partition limits are handled twice.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in _COLUMNS.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def limit(row: tuple, edge: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0]], ids), *(pa.nulls(1, f.type) for f in empty), pa.array([edge], pa.int32()),
                 pa.array([row[1]], pa.int64()), pa.array([row[2]], pa.string())],
                [*names, "edge", "tie", "text"])

        held, ids = None, None
        empty = [pa.field("", t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(),
                                           pa.float64(), pa.float64())]
        for batch in slices(batches, "text", 8 << 20):
            ids = batch.column("doc_id").type
            rows = list(zip(batch.column("doc_id").to_pylist(), batch.column("tie").to_pylist(),
                            (t or "" for t in batch.column("text").to_numpy(zero_copy_only=False))))
            if held is None:
                yield limit(rows[0], 0)
            else:
                rows.insert(0, held)
            held = rows.pop()
            if rows:
                texts = [r[2] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], ids), *_compare(texts, [*texts[1:], held[2]]),
                     pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64()),
                     pa.nulls(len(rows), pa.string())], [*names, "edge", "tie", "text"])
        if held is not None:
            yield limit(held, 1)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_id"]], batch.column("doc_id").type),
                     *_compare([row["text"]], [row["following"]])], names)

    folder = new_run_dir(spark, "fingerprints")
    (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(run, f"doc_id {kind}, {_COLUMNS}, edge int, tie long, text string")
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    # Two rows for each partition: its first and its last text.
    order = Window.orderBy("doc_id", "tie", "edge")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits = (stored.filter("edge IS NOT NULL")
              .withColumn("following", F.coalesce(F.lead("text").over(order), F.first("text").over(whole)))
              .filter("edge = 1").select("doc_id", "text", "following"))
    return stored.filter("edge IS NULL").select(*names).union(
        limits.mapInArrow(finish, f"doc_id {kind}, {_COLUMNS}"))


def similar(prints: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs (a, b, likeness) of documents that share a band and are alike in ``least`` of their samples.

    ``prints`` has ``doc_id`` and ``fingerprint``. Bands are runs of sampled
    bytes. Documents with one fingerprint are one class, named by its smallest
    ``doc_id`` and paired with it; within a band all classes are compared with each other.
    Large bands are cut into blocks, and each pair of blocks is compared by itself.
    """
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    bands = classes.select("doc_id", "fingerprint", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)),
        lambda i: F.substring("fingerprint", i * BAND * 2 + 1, F.lit(2 * BAND)))).alias("band", "key"))
    sizes = bands.groupBy("band", "key").agg(F.count("*").alias("many")).filter("many > 1")
    placed = (bands.join(sizes, ["band", "key"])
              .withColumn("blocks", F.ceil(F.col("many") / BLOCK))
              .withColumn("home", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("band", "key", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"),
                      "home", "doc_id", "fingerprint"))
    group = ["band", "key", "low", "high"]
    left = placed.select(*group, F.col("home").alias("home_a"), F.col("doc_id").alias("a"), F.col("fingerprint").alias("x"))
    right = placed.select(*group, F.col("home").alias("home_b"), F.col("doc_id").alias("b"), F.col("fingerprint").alias("y"))
    pairs = left.join(right, group).filter("a < b AND (low = high OR home_a <> home_b)")
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substring(
        "x", i * 2 + 1, F.lit(2)) == F.substring("y", i * 2 + 1, F.lit(2))))
    members = (prints.join(classes.withColumnRenamed("doc_id", "a"), "fingerprint").filter("a < doc_id")
               .select("a", F.col("doc_id").alias("b"), F.lit(1.0).alias("likeness")))
    return (pairs.select("a", "b", (same / SAMPLES).alias("likeness"))
            .filter(F.col("likeness") >= least).distinct().union(members))
