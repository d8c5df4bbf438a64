"""Pack tokenised documents into few fixed-length training sequences.

Bulk-synchronous best fit. Documents and gaps are sorted by size; in each
step every size looks up its successor among the gaps (the smallest gap that
holds it), several sizes that want the same gaps are served by rank, longest
first, all gaps are updated at once, and the step repeats. Documents of one
length are interchangeable, so a step moves whole runs of them: its state has
at most one row per length, never one per document, however large the corpus.
The documents themselves stay distributed: each learns its rank among equals
from a count per input part, and its rank gives sequence and offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.text_batches import slices
from flowstats.llm.tokens import append_id, encoder
from flowstats.session import new_run_dir


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, append ``end_id`` and cut those longer than ``capacity``.

    All pieces but a text's first hold ``capacity`` tokens. ``part`` and
    ``nth`` number the pieces of one length within an input partition, so the
    result must be stored before it is used twice. ``with_ids`` adds the
    piece's little-endian unsigned 32-bit ids.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {doc_type}, piece int, start long, length int, ids_crc32 long, "
              "part int, nth long" + (", ids binary" if with_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, ends = append_id(*encoder(tokenizer_path).encode(batch.column("text")), end_id)
            total = np.diff(ends)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - (pieces - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            data, at = ids.astype("<u4").tobytes(), (ends[row] + start) * 4
            runs = [data[a: a + 4 * n] for a, n in zip(at.tolist(), length.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(start), pa.array(length, pa.int32()),
                       pa.array(map(zlib.crc32, runs), pa.int64()),
                       pa.array(np.full(len(row), part), pa.int32()), pa.array(_nth(length, seen))]
            yield pa.RecordBatch.from_arrays(
                columns + ([pa.array(runs, pa.binary())] if with_ids else []),
                schema.replace(",", "").split()[::2])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _nth(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each value came before, in this array and the counts ``seen``, which it updates."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    nth = np.empty(len(values), np.int64)
    nth[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered)
    nth += seen[values]
    seen += np.bincount(values, minlength=len(seen))
    return nth


def best_fit(counts: np.ndarray) -> np.ndarray:
    """Place ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    Returns runs (length, first rank, first sequence, offset), ordered by
    length and rank: the r-th piece of a length lies in the last run that
    starts at or before r, as many sequences further as r exceeds its first rank.
    """
    capacity = len(counts) - 1
    left, placed = counts.astype(np.int64), np.zeros(len(counts), np.int64)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of (first sequence, how many)
    runs, sequences, high = [], 0, capacity
    while high:  # longer pieces first: lengths of one band take part in the same steps
        low = high // 2
        while len(wanting := low + 1 + np.flatnonzero(left[low + 1: high + 1])):
            wanting = wanting[::-1]
            sizes = np.array(sorted(gaps), np.int64)
            successor = np.searchsorted(sizes, wanting)
            fits = successor < len(sizes)
            fresh: list[tuple[int, int, int]] = []
            for n, at in zip(wanting[fits].tolist(), successor[fits].tolist()):
                gap = int(sizes[at])
                while left[n] and gaps.get(gap):
                    first, many = gaps[gap].pop()
                    used = int(min(many, left[n]))
                    if used < many:
                        gaps[gap].append((first + used, many - used))
                    runs.append((n, placed[n], first, capacity - gap))
                    placed[n] += used
                    left[n] -= used
                    fresh.append((gap - n, first, used))
            if not fits.all():  # no gap holds these: the longest opens new sequences
                for n in wanting[~fits].tolist():
                    used = -(-int(left[n]) // (capacity // n))
                    runs.append((n, placed[n], sequences, 0))
                    fresh.append((capacity - n, sequences, used))
                    sequences += used
                    placed[n] += used
                    left[n] -= used
                    if 2 * n <= capacity:
                        break  # shorter ones may share the gaps that this one leaves
            for gap, first, used in fresh:
                gaps.setdefault(gap, []).append((first, used))
            gaps = {gap: at for gap, at in gaps.items() if gap and at}
        high = low
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048,
         with_ids: bool = False) -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` in that sequence.

    Sequences are gapless from offset 0. A null or empty text is one piece
    that holds only ``end_id``; repeated rows are packed as often as they
    occur; an empty table gives no rows. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer_path, end_id, capacity, with_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("earlier", F.coalesce(F.sum("many").over(before), F.lit(0)))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("many").alias("many")).collect():
        counts[row.length] = row.many  # one row per length: at most ``capacity``
    runs = best_fit(counts)
    names = [c for c in pieces.columns if c not in ("part", "nth")]
    kinds = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {kinds[c] if c != 'length' else 'long'}" for c in names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
        key = runs[:, 0] * (1 << 44) + runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("nth").to_numpy() + batch.column("earlier").to_numpy()
            at = np.searchsorted(key, length * (1 << 44) + rank, "right") - 1
            assert (at >= first_of[length]).all(), "a piece has no place"
            columns = [pa.array(length) if c == "length" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(runs[at, 2] + rank - runs[at, 1]), pa.array(runs[at, 3])],
                [*names, "sequence_id", "offset"])

    return (pieces.join(offsets.drop("many"), ["length", "part"])
            .mapInArrow(place, schema + ", sequence_id long, offset long"))
