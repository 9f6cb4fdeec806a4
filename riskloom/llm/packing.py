"""Best-fit packing of documents into training sequences of a fixed length.

A document longer than a sequence is cut into whole sequences and one shorter first piece.
Pieces and gaps meet in bulk-synchronous rounds, longest pieces first.  In a round both
lists are sorted by length; every piece takes the shortest gap that holds it (its successor
in the sorted gaps); where several pieces want one gap their rank decides; the gaps shrink
by what they took and are sorted in again.  Pieces that found no gap open new sequences.

Lengths are whole numbers up to the sequence length, so a sorted list of any number of
pieces is a short list of runs of equal length, and so are the gaps.  A sweep therefore
matches run with run, at most one round per length, and says for each run of ranks where it
goes.  Spark counts the runs, ranks the pieces and applies the sweeps to the pieces where
they lie: no piece is ever sorted, and only run lengths reach the driver.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.encoding import encoder
from riskloom.llm.storage import Scratch

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def match_runs(counts: dict[int, int], sequence_length: int) -> np.ndarray:
    """Sweep runs of equal pieces into gaps.

    ``counts`` has the number of pieces of each length.  Returns rows (length, first rank,
    first sequence, pieces per sequence, offset), sorted by length and first rank: the piece
    of rank r in a run goes to sequence ``first sequence + (r - first rank) // per sequence``.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), sorted
    out, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(gaps, (length,))
            if at == len(gaps):
                each = sequence_length // length
                gap, first, many = sequence_length, opened, -(-left // each)
                opened += many
            else:
                gap, first, many = gaps.pop(at)
                each = gap // length
            full = min(many, left // each)
            last = min(left - full * each, each) if full < many else 0
            out.append((length, rank, first, each, sequence_length - gap))
            if full and gap > each * length:
                bisect.insort(gaps, (gap - each * length, first, full))
            if last:
                if gap > last * length:
                    bisect.insort(gaps, (gap - last * length, first + full, 1))
            if untouched := many - full - bool(last):
                bisect.insort(gaps, (gap, first + full + bool(last), untouched))
            rank, left = rank + full * each + last, left - full * each - last
    return np.array(sorted(out), dtype=np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int, with_ids: bool = False) -> DataFrame:
    """Encode every text and cut it into pieces; each piece gets its rank among equal ones of its task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder(tokenizer_file, end_id).batches(batch.column("text")), strict=True):
                view, total = memoryview(ids), len(ids) // 4
                start, stop = 0, (total - 1) % sequence_length + 1
                for piece in range(-(-total // sequence_length)):
                    part = view[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), task, seen[stop - start],
                                 *([np.frombuffer(part, "<i4")] if with_ids else [])))
                    seen[stop - start] += 1
                    start, stop = stop, stop + sequence_length
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = _PIECES + (", ids array<int>" if with_ids else "")
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``sequence_length`` tokens as best fit finds.

    Returns per piece ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence), and
    with ``with_ids`` the ``ids`` themselves.  A null text has the end id alone; null and
    repeated ``doc_id`` values are kept as they are; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(cut_pieces(docs, tokenizer_file, end_id, sequence_length, with_ids), "pieces")
    runs = scratch.save(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces")), "runs")
    plan = match_runs({r.length: r.pieces for r in runs.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()},
                      sequence_length)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(runs, ["task", "length"]).withColumn("rank", F.col("rank_in_task") + F.col("earlier"))
    width = int(plan[:, 1].max(initial=0)) + 1
    keys = plan[:, 0] * width + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset = plan[np.searchsorted(keys, length * width + np.minimum(rank, width - 1), side="right") - 1].T
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = _PLACED.replace("sequence_id", "ids array<int>, sequence_id") if with_ids else _PLACED
    return ranked.select(*kept, "rank").mapInArrow(place, schema)
