"""A file format for token ids that lets a reader open single documents.

A corpus is a folder of shard files.  A shard holds, one after another:

* one zstandard frame per document with its ids, little-endian unsigned 32-bit integers;
* a skippable frame, the directory: the shard's place in the corpus (task, then number,
  two 64-bit integers) and for each document a 64-bit id and a byte that is 1 if it has none;
* the seek table of the public seekable zstandard format: for each frame its compressed
  size, its content's size and the low half of the content's xxHash64.

Every zstandard tool can decompress a shard; a reader that wants one document reads the
seek table at the end and then that document's frame alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.encoding import encoder
from riskloom.llm.storage import Scratch

SHARD_BYTES = 8 << 20

_SKIPPABLE, _SEEK_TABLE, _MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKED = 0x80
_ENTRY = np.dtype([("size", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
_PLACE = np.dtype([("id", "<i8"), ("unknown", "u1")])

_FRAMES = "doc_id long, n_tokens long, checksum long, frame binary"
_FOUND = "task long, shard long, place long, doc_id long, n_tokens long, ids_crc32 long"


def _frame(kind: int, content: bytes) -> bytes:
    return struct.pack("<II", kind, len(content)) + content


def shard_bytes(task: int, number: int, ids: list[int | None], frames: list[bytes],
                sizes: list[int], checksums: list[int]) -> bytes:
    """The bytes of one shard; ``sizes`` and ``checksums`` describe the decompressed frames."""
    places = np.zeros(len(ids), _PLACE)
    places["id"], places["unknown"] = [x or 0 for x in ids], [x is None for x in ids]
    directory = _frame(_SKIPPABLE, struct.pack("<QQ", task, number) + places.tobytes())
    entries = np.zeros(len(ids) + 1, _ENTRY)
    entries["size"] = [*map(len, frames), len(directory)]
    entries["content"], entries["checksum"] = [*sizes, 0], [*checksums, 0]
    footer = struct.pack("<IBI", len(entries), _CHECKED, _MAGIC)
    return b"".join([*frames, directory, _frame(_SEEK_TABLE, entries.tobytes() + footer)])


class ShardReader:
    """Random access to the documents of a shard, an open binary file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        count, _, magic = struct.unpack("<IBI", self._read(-9, 9))
        if magic != _MAGIC:
            raise ValueError("not a token shard: the seek table is missing")
        table = count * _ENTRY.itemsize
        self._entries = np.frombuffer(self._read(-9 - table, table), _ENTRY)
        self._starts = np.concatenate(([0], np.cumsum(self._entries["size"], dtype=np.int64)))
        directory = self._read(int(self._starts[count - 1]) + 8, int(self._entries["size"][-1]) - 8)
        self.task, self.number = struct.unpack("<QQ", directory[:16])
        places = np.frombuffer(directory[16:], _PLACE)
        self.doc_ids = [None if p["unknown"] else int(p["id"]) for p in places]

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(at, 2 if at < 0 else 0)
        return self._file.read(size)

    def __len__(self) -> int:
        return len(self._entries) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``; decompresses its frame alone and checks it."""
        import xxhash
        import zstandard

        entry = self._entries[range(len(self))[place]]
        frame = self._read(int(self._starts[range(len(self))[place]]), int(entry["size"]))
        data = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(entry["content"]))
        if len(data) != entry["content"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"the frame of document {place} is damaged")
        return np.frombuffer(data, "<u4")


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                  bytes_per_shard: int = SHARD_BYTES) -> None:
    """Encode every text of ``docs`` and write the ids to ``path`` in ascending ``doc_id`` order.

    A null text has the end id alone; a null ``doc_id`` comes first; rows that share a
    ``doc_id`` follow one another, shorter ones first.  An empty table gives no shard.
    A shard closes once it has ``bytes_per_shard`` compressed bytes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids = list(encoder(tokenizer_file, end_id).batches(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([xxhash.xxh64_intdigest(x) & 0xFFFFFFFF for x in ids], pa.int64()),
                 pa.array([pack(x) for x in ids], pa.binary())], ["doc_id", "n_tokens", "checksum", "frame"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def shard() -> pa.RecordBatch:
            ids, counts, checksums, frames = zip(*rows, strict=True)
            data = shard_bytes(task, number, list(ids), list(frames), [4 * n for n in counts], list(checksums))
            return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], ["shard"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                size += len(row[3])
                if size >= bytes_per_shard:
                    yield shard()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield shard()

    # Frames are written before they are dealt out.  Finding the ranges reads them twice, and a task that encoded
    # and assembled would hold two Python workers, both of which would learn the vocabulary in time.
    scratch = Scratch(docs.sparkSession, "token-frames")
    frames = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _FRAMES), "frames")
    shards = (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "checksum")
              .mapInArrow(assemble, "shard binary"))
    # Spark's text writer puts a row's bytes and then a line end.  With one row a file and the
    # format's own last byte as line end, the file is the shard.
    (shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", chr(_MAGIC >> 24)).text(path))
    scratch.drop(frames)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of an archive, read from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and its place: ``task``, ``shard``, ``place``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = ShardReader(pa.BufferReader(content.as_buffer()))
                ids = [shard[i] for i in range(len(shard))]
                yield pa.RecordBatch.from_pydict({
                    "task": [shard.task] * len(ids), "shard": [shard.number] * len(ids), "place": range(len(ids)),
                    "doc_id": pa.array(shard.doc_ids, pa.int64()), "n_tokens": [len(x) for x in ids],
                    "ids_crc32": [zlib.crc32(x) for x in ids]})

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _FOUND)
    found = Scratch(spark, "token-archive").save(found, "found")
    tasks = found.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("task_start"))
    inside = Window.partitionBy("task").orderBy("shard", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(tasks, "task")
            .select("doc_id", (F.col("task_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32",
                    "task", "shard", "place"))
