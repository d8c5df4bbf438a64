"""Near-duplicate groups of documents: MinHash signatures and a multi-index Hamming join.

Two documents are linked when their shingle sets have a Jaccard similarity of
at least ``threshold``. Signatures of such a pair differ in few positions.
They are cut into chunks so short in number that, by the pigeonhole
principle, a pair within the signature distance has a chunk with at most one
error; indexing every chunk once per masked position therefore meets every
such pair. Links are then confirmed on the full sets.

Documents with equal sets are one class from the start. In each index bucket
all classes are compared with one of them first. Classes that this leaves in
different groups are compared by signature, block by block, and only near
ones on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.components import components
from flowstats.llm.shingles import MinHash, shingle_sets
from flowstats.llm.text_batches import slices
from flowstats.session import new_run_dir

#: Signature positions, in chunks of CHUNK; pairs that differ in at most
#: 2 * POSITIONS / CHUNK - 1 = 41 of them are all met. A pair at similarity 0.8
#: differs in 25 on average and in more than 41 about once in 4,000 pairs.
POSITIONS, CHUNK = 126, 6
#: Pairs whose signatures differ in more positions are not compared on their sets: at a
#: similarity of 0.8 that is one pair in ten million.
FARTHEST = 50
#: Members of a bucket that are compared with each other in one piece.
BLOCK = 512
#: Bytes of sets that such a piece holds at most, or else a single set.
BLOCK_BYTES = 32 << 20
#: A row of the index, and what a task writes of it.
KEY_BYTES, PART_BYTES = 16, 16 << 20


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its set's size, digest and signature (null for an empty set)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHash(POSITIONS)
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([hasher.signature(s).tobytes() if len(s) else None for s in sets],
                         pa.binary())], ["doc_id", "text_key", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, f"doc_id {kind}, text_key long, n_shingles long, digest binary, signature binary")


def index_keys(classes: DataFrame) -> DataFrame:
    """Each class under the keys of its signature: chunk, masked position, other positions."""
    chunks = POSITIONS // CHUNK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = (np.arange(chunks)[:, None] * CHUNK + np.arange(CHUNK)).astype(np.int64) << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                signs = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8)
                signs = signs.reshape(-1, chunks, CHUNK).astype(np.int64)
                keys = np.empty(signs.shape, np.int64)
                for masked in range(CHUNK):
                    key = np.zeros(signs.shape[:2], np.int64)
                    for i in range(CHUNK):
                        if i != masked:
                            key = (key << 8) | signs[:, :, i]
                    keys[:, :, masked] = key
                keys += place
                nodes = np.repeat(part.column("node").to_numpy(), POSITIONS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1)), pa.array(nodes)], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(run, "key long, node long")


def _sets(docs: DataFrame, classes: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the ``needed`` nodes, computed again from one text of each.

    Stored, as texts are the largest thing to read twice.
    """
    chosen = classes.join(needed, "node").select(
        "node", F.col("doc_id").alias("of"), F.col("text_key").alias("of_key"), "digest")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "hashes"])

    folder = new_run_dir(docs.sparkSession, "shingle-sets")
    (texts.select("node", "text").mapInArrow(run, "node long, hashes binary")
     .dropDuplicates(["node"]).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _alike(left: pa.Scalar, right: pa.Scalar, percent: int) -> bool:
    """Whether two sets of sorted hashes share at least ``percent`` % of their union."""
    x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def confirmed(docs: DataFrame, classes: DataFrame, pairs: DataFrame, width: int,
              percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets share at least ``percent`` % of their union."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets(docs, classes, needed, width)
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("right")), "b"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(*both, percent) for both in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Pairs whose sizes alone rule them out are not sent to Python.
    sizes = F.array(F.length("left"), F.length("right"))
    return (both.filter(100 * F.array_min(sizes) >= percent * F.array_max(sizes))
            .select("a", "b", "left", "right").mapInArrow(linked, "a long, b long"))


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members (key, node, component) of buckets that hold more than one component."""
    grouped = members.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    several = (grouped.groupBy("key")
               .agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("key"))
    return grouped.join(several, "key")


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with equal ``group`` (sorted), many at a time."""
    left, step, waiting, n = np.arange(len(group)), 0, [], 0
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left + step] == group[left]]
        waiting.append((left, left + step))
        n += len(left)
        if n > 1 << 16 or not len(left):
            yield tuple(np.concatenate(x) for x in zip(*waiting))
            waiting, n = [], 0


def _near(rows: pa.Table, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``group`` of different components whose signatures are near."""
    place = rows.column("key").to_numpy() >> 40
    home, inner = rows.column("home").to_numpy(), rows.column("inner").to_numpy()
    component = rows.column("component").to_numpy()
    signs = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8)
    signs = signs.reshape(len(rows), -1, CHUNK)
    found = [np.empty((2, 0), np.int64)]
    for a, b in _pairs(group):
        wanted = (component[a] != component[b]) & (inner[a] | (home[a] != home[b]))
        a, b = a[wanted], b[wanted]
        # A pair is compared in the first of the buckets that it shares only.
        for chunk in range(POSITIONS // CHUNK):
            errors = (signs[a, chunk] != signs[b, chunk])
            many = errors.sum(axis=1)
            here = place[a] // CHUNK == chunk
            wanted = np.where(here, np.where(many == 1, errors.argmax(axis=1), 0) == place[a] % CHUNK,
                              (many > 1) | (place[a] // CHUNK < chunk))
            a, b = a[wanted], b[wanted]
        near = (signs[a] != signs[b]).sum(axis=(1, 2)) <= FARTHEST
        found.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(found, axis=1))


def _in_blocks(members: DataFrame, size: Column, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare(rows, a, b)`` to the near pairs of rows ``a``, ``b`` of all buckets.

    ``members`` has key, node, component and signature. A bucket is cut into
    blocks whose ``size`` adds up to about 1; each pair of blocks is a group of its own.
    """
    sizes = members.groupBy("key").agg(F.ceil(F.sum(size)).alias("blocks"))
    # A block is one row from here on: what is copied for its partners and sorted are blocks, not members.
    blocks = (members.join(sizes, "key").withColumn("home", F.pmod(F.xxhash64("node"), "blocks"))
              .groupBy("key", "home", "blocks")
              .agg(F.collect_list(F.struct(*[c for c in members.columns if c != "key"])).alias("members")))
    rows = (blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("group", F.xxhash64("key", F.least("home", "other"), F.greatest("home", "other")))
            .withColumn("inner", F.col("home") == F.col("other")).drop("blocks", "other")
            .repartition("group").sortWithinPartitions("group"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            packed = batch.column("members")
            flat = pa.Table.from_struct_array(packed.flatten())
            rest = batch.select(["key", "home", "group", "inner"]).take(pc.list_parent_indices(packed))
            for name in rest.schema.names:
                flat = flat.append_column(name, rest.column(name))
            yield flat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table in opened(batches):
            held = pa.concat_tables([held, table]).combine_chunks() if held else table
            group = held.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if cut:
                yield compare(held, *_near(held.slice(0, cut), group[:cut]))
                held = held.slice(cut)
        if held:
            yield compare(held, *_near(held, held.column("group").to_numpy()))

    return rows.mapInArrow(run, schema).distinct()


def _due(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The bucket members that have to be compared on their sets."""
    due = rows.select(["key", "node"]).take(np.unique(np.append(a, b))).combine_chunks()
    return pa.RecordBatch.from_arrays([pa.array(c.to_numpy(), pa.int64()) for c in due.columns], ["key", "node"])


def links_across(docs: DataFrame, classes: DataFrame, rest: DataFrame, width: int,
                 percent: int) -> DataFrame:
    """Links (a, b) between the components that share buckets in ``rest``.

    One link of each two components in a group of rows is enough, so however
    many pairs are compared, few rows come out.
    """
    folder = new_run_dir(docs.sparkSession, "due")
    signed = rest.join(classes.select("node", "signature"), "node")
    _in_blocks(signed, F.lit(1 / BLOCK), _due, "key long, node long").write.parquet(folder)
    due = docs.sparkSession.read.parquet(folder)
    sets = _sets(docs, classes, due.select("node").distinct(), width)

    def linked(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        hashes = rows.column("hashes").combine_chunks()
        node, component = rows.column("node").to_numpy(), rows.column("component").to_numpy()
        found = {}
        for i, j in zip(a.tolist(), b.tolist()):
            of = (min(component[i], component[j]), max(component[i], component[j]))
            if of not in found and _alike(hashes[i], hashes[j], percent):
                found[of] = (min(node[i], node[j]), max(node[i], node[j]))
        ends = np.array(list(found.values()), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    size = F.greatest(F.lit(1 / BLOCK), F.length("hashes") / BLOCK_BYTES)
    return _in_blocks(signed.join(due, ["key", "node"]).join(sets, "node"), size, linked, "a long, b long")


def groups_of(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document ``doc_id, text_key, n_shingles, component_id`` and ``first``.

    ``first`` names the one document that stands for the group: its smallest
    ``doc_id`` and, where rows repeat that, their smallest ``text_key``.
    Documents without words have neither.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(signatures(docs, width), "signatures")
    classes = stored(
        signed.filter("digest IS NOT NULL").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_key", "signature")).alias("one"),
             F.min("doc_id").alias("least"),
             F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
             .alias("first"))
        .select("digest", "one.*", "least", "first", F.monotonically_increasing_id().alias("node")),
        "classes")

    # Each class becomes many rows: dealt out by their number, not by the size of the table.
    parts = 1 + classes.count() * POSITIONS * KEY_BYTES // PART_BYTES
    keys = index_keys(classes.repartition(parts))
    shared = (keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .filter("first < last").select("key", "first"))
    members = stored(keys.join(shared, "key"), "members")
    stars = stored(members.filter("node > first").select(
        F.col("first").alias("a"), F.col("node").alias("b")).distinct(), "stars")
    links = stored(confirmed(docs, classes, stars, width, percent), "star-links")
    groups = components(links)

    rest = stored(_open_buckets(members, groups), "rest")
    more = stored(links_across(docs, classes, rest, width, percent), "more-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    labelled = classes.join(groups, "node", "left").select(
        "digest", "least", "first", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(
        F.min("least").alias("component_id"), F.min("first").alias("first"))
    found = labelled.drop("least", "first").join(smallest, "component").drop("component")
    return signed.join(found, "digest", "left").select(
        "doc_id", "text_key", "n_shingles", "component_id", "first")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links reach from the
    document, itself included, and ``kept`` is true for that document. Words
    are separated by ASCII white space and A-Z count as a-z. Documents
    without words link with nothing and are kept; with a null ``doc_id`` a
    document takes part in links but is never the smallest.
    """
    return groups_of(docs, width, percent).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; those without words all stay."""
    rows = groups_of(docs, width, percent)
    one = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                     & (F.col("text_key") == F.col("first.text_key")))
    folder = new_run_dir(docs.sparkSession, "kept-documents")
    (rows.filter(one).groupBy(F.col("doc_id").alias("of"), F.coalesce("text_key", F.lit(0)).alias("of_key"))
     .agg((F.count("first") > 1).alias("repeated")).write.parquet(folder))
    kept = docs.sparkSession.read.parquet(folder)
    key = F.coalesce(F.xxhash64("text"), F.lit(0))
    found = docs.join(kept, docs.doc_id.eqNullSafe(kept["of"]) & (key == kept["of_key"]))
    columns = [docs[c] for c in docs.columns]
    single = found.filter(~kept["repeated"]).select(columns)
    # Only rows that repeat an id and its text have to be brought together.
    repeated = (found.filter(kept["repeated"]).groupBy(kept["of"], kept["of_key"])
                .agg(F.first(F.struct(columns)).alias("row")).select("row.*"))
    return single.union(repeated)
