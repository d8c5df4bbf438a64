"""Token ids as seekable zstandard files.

A file is a series of independent zstandard frames, one per document, each
with its ids as little-endian unsigned 32-bit integers. After them stand two
skippable frames: the document index (a zstandard frame with the document ids
and token counts) and, last, the seek table of the public seekable format
with each frame's compressed size, size and checksum. A plain decompressor
reads the file as one stream; a reader that wants a few documents reads the
end of the file and then only their frames.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.text_batches import slices
from flowstats.llm.tokens import append_id, encoder
from flowstats.session import new_run_dir

INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Frames that one reading task handles at once.
FRAMES_PER_ROW = 4096


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of ``path`` (a URI or a plain path) and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


class FrameWriter:
    """Writes one file; documents in the order in which they should be found."""

    def __init__(self, path: str):
        files, name = _open(path)
        files.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(name, compression=None)
        self.frames, self.docs, self.pack = [], [], zstandard.ZstdCompressor(level=1)
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack.compress(ids)
        self.out.write(frame)
        self.frames.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.docs.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        index = self.pack.compress(np.array(self.docs, "<i8").tobytes())
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array(self.frames, "<u4").tobytes()
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC))
        self.out.close()


class FrameReader:
    """Reads documents of one file by their place or id."""

    def __init__(self, path: str):
        files, name = _open(path)
        self.file = files.open_input_file(name)
        self.unpack = zstandard.ZstdDecompressor()
        size = self.file.size()
        many, flags, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError(f"{path} does not end with a seek table")
        table = size - 9 - 12 * many
        self.frames = np.frombuffer(self._read(table, 12 * many), "<u4").reshape(-1, 3)
        self.starts = np.append(0, np.cumsum(self.frames[:, 0], dtype=np.int64))
        index = int(self.starts[-1])
        docs = self.unpack.decompress(self._read(index + 8, table - 8 - index - 8))
        self.docs = np.frombuffer(docs, "<i8").reshape(-1, 3)

    def _read(self, at: int, size: int) -> bytes:
        return self.file.read_at(size, at)

    def doc_id(self, place: int) -> int | None:
        return int(self.docs[place, 0]) if self.docs[place, 1] else None

    def ids(self, place: int) -> bytes:
        """The ids of the document at ``place``; fails if the stored bytes have changed."""
        data = self.unpack.decompress(
            self._read(int(self.starts[place]), int(self.frames[place, 0])),
            max_output_size=int(self.frames[place, 1]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames[place, 2]:
            raise ValueError(f"frame {place} does not match its checksum")
        return data

    def places(self, doc_ids: list[int]) -> np.ndarray:
        return np.flatnonzero(np.isin(self.docs[:, 0], doc_ids) & (self.docs[:, 1] == 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write all ``docs`` in ascending ``doc_id`` order; returns the stored list of files.

    Null texts count as empty (the end id alone), null ids come first, rows
    of one id stand in a fixed order. A task that runs again writes a new
    file, and only the files of finished tasks are listed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer, first = f"{folder}/tokens-{uuid.uuid4().hex}.zst", None, None
        for batch in slices(batches, "text"):
            if writer is None:
                writer, first = FrameWriter(path), batch.column("doc_id")[0].as_py()
                tie = batch.column("tie")[0].as_py()
            ids, ends = append_id(*encoder(tokenizer_path).encode(batch.column("text")), end_id)
            data = ids.astype("<u4").tobytes()
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends.tolist(),
                                    ends[1:].tolist()):
                writer.add(doc_id, data[4 * a: 4 * b])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first_id": first, "tie": tie, "frames": len(writer.frames),
                "tokens": writer.tokens}], pa.schema([
                    ("path", pa.string()), ("first_id", pa.int64()), ("tie", pa.int64()),
                    ("frames", pa.int64()), ("tokens", pa.int64())]))

    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(run, "path string, first_id long, tie long, frames long, tokens long")
     .write.parquet(f"{folder}/files"))
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read every document back: its id, the tokens before it, its count and checksum.

    Tasks take runs of frames, so a large file is read by several of them.
    """
    earlier = Window.orderBy("first_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    runs = (files.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
            .select("path", "before", F.explode(F.sequence(
                F.lit(0), F.col("frames") - 1, F.lit(FRAMES_PER_ROW))).alias("frame")))
    schema = ("doc_id long, start long, n_tokens long, ids_crc32 long"
              + (", ids binary" if with_ids else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            reader = FrameReader(row["path"])
            start = row["before"] + int(reader.docs[: row["frame"], 2].sum())
            out = []
            for place in range(row["frame"], min(row["frame"] + FRAMES_PER_ROW, len(reader.docs))):
                ids = reader.ids(place)
                out.append((reader.doc_id(place), start, len(ids) // 4, zlib.crc32(ids), ids))
                start += len(ids) // 4
            columns = list(zip(*out))[: 5 if with_ids else 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(columns)],
                schema.replace(",", "").split()[::2])

    tasks = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return runs.repartition(tasks, "path", "frame").mapInArrow(run, schema)


def token_file_report(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and describe what they hold."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path, end_id))
