"""Removing long byte strings that stand earlier in the corpus.

Every string of ``LENGTH`` bytes has an anchor: the position in it whose next ``GRAM`` bytes
have the smallest hash, the leftmost of equals.  Equal strings have their anchor at the same
place, so the strings of a text fall into runs that share an anchor, and a run can only repeat
where its anchor's bytes do.  Suffixes of the corpus are therefore compared at anchors alone,
in intervals that get narrower:

1. suffixes with the same bytes at the anchor form an interval; one with a single suffix is done;
2. within it, suffixes with the same whole run form an interval; all but its first are repeats;
3. the firsts of different runs in one interval are compared string by string.

Only what is undecided goes on to the next step.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.text_arrays import WIDE_SLICE_BYTES, Slice, mix, powers, slices

LENGTH = 100
GRAM = 36
BROADCAST_PLACES = 4_000_000

# A place in a document: 25 bits that tell texts with the same doc_id apart, 31 for the byte and 7 for
# how many more strings of the run follow.
_TEXT, _BYTE, _MORE = 38, 7, 127


class _Hashed:
    """Hashes of any byte range of a slice."""

    def __init__(self, part: Slice):
        self.starts, self._sums = part.starts, part.prefix_sums()
        self._inverse = powers(len(part.data) + 1, inverse=True)

    def ranges(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._inverse[begin])

    def all_of_size(self, size: int) -> np.ndarray:
        return mix((self._sums[size:] - self._sums[:-size]) * self._inverse[:len(self._sums) - size])

    def texts(self) -> np.ndarray:
        """The part of a place that stands for the text."""
        return (self.ranges(self.starts[:-1], self.starts[1:]) >> np.uint64(39)).astype(np.int64) << _TEXT


def anchored_runs(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of strings with one anchor: hash at the anchor, hash of the run, text number, place."""
    none = np.zeros(0, np.int64)
    if len(part.data) < LENGTH:
        return none.view(np.uint64), none.view(np.uint64), none, none
    hashed = _Hashed(part)
    low = np.uint64((1 << 30) - 1)
    least = hashed.all_of_size(GRAM)
    least = (least & ~low) | np.arange(len(least), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & low).astype(np.int64)
    sizes = np.diff(part.starts)
    inside = np.zeros(len(part.data) + 1, dtype=np.int8)
    some = sizes >= LENGTH
    np.add.at(inside, part.starts[:-1][some], 1)
    np.add.at(inside, part.starts[1:][some] - LENGTH + 1, -1)
    begin = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8)[:len(anchor)])
    if not len(begin):
        return none.view(np.uint64), none.view(np.uint64), none, none
    at = anchor[begin]
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.append(first[1:], len(begin)) - 1
    lo, hi, at = begin[first], begin[last], at[first]
    owner = np.searchsorted(part.starts, lo, side="right") - 1
    run = mix(hashed.ranges(lo, hi + LENGTH) + ((at - lo) << 8 | (hi - lo)).astype(np.uint64))
    place = hashed.texts()[owner] | (lo - part.starts[owner]) << _BYTE | (hi - lo)
    return hashed.ranges(at, at + GRAM), run, owner, place


def _runs(docs: DataFrame) -> DataFrame:
    """All runs.  One that stands earlier among the same task's texts is known to repeat and is dealt out alone."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), size=WIDE_SLICE_BYTES):
                gram, run, owner, place = anchored_runs(part)
                ids = batch.column("doc_id").slice(part.first, part.rows).take(pa.array(owner))
                order = np.lexsort((place, ids.fill_null(-1 << 63).to_numpy(), run))
                known = np.zeros(len(run), dtype=bool)
                known[order[1:]] = run[order[1:]] == run[order[:-1]]
                alone = mix(run + place.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(known, alone, gram).view(np.int64)), pa.array(run.view(np.int64)), ids, pa.array(place), pa.array(known)],
                    ["gram", "run", "doc_id", "place", "known"])

    return docs.mapInArrow(find, "gram long, run long, doc_id long, place long, known boolean")


def _strings(docs: DataFrame) -> DataFrame:
    """Every string of the runs that begin at ``places``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("places")
            for part in slices(batch.column("text"), size=WIDE_SLICE_BYTES):
                hashed = _Hashed(part)
                own = lists.slice(part.first, part.rows)
                owner = np.repeat(np.arange(part.rows), own.value_lengths().to_numpy())
                place = own.flatten().to_numpy()
                texts = hashed.texts()
                mine = place >> _TEXT << _TEXT == texts[owner]
                owner, place = owner[mine], place[mine]
                count = (place & _MORE) + 1
                row = np.repeat(np.arange(len(place)), count)
                byte = (place - texts[owner] >> _BYTE)[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
                begin = byte + part.starts[owner[row]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed.ranges(begin, begin + LENGTH).view(np.int64)),
                     batch.column("doc_id").slice(part.first, part.rows).take(pa.array(owner[row])),
                     pa.array(texts[owner[row]] | byte << _BYTE)], ["string", "doc_id", "place"])

    return docs.mapInArrow(find, "string long, doc_id long, place long")


def _with_lists(docs: DataFrame, lists: DataFrame, size: int, how: str) -> DataFrame:
    """Join a list per document to the texts; they stay where they are if the lists are small."""
    lists = lists.withColumnRenamed("doc_id", "_id")
    return docs.join(F.broadcast(lists) if size <= BROADCAST_PLACES else lists, F.col("doc_id").eqNullSafe(F.col("_id")), how).drop("_id")


def _merged(places: DataFrame) -> DataFrame:
    """Per document the removed spans as sorted places of their first bytes and their sizes."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = [], []
            for row in batch.column("places"):
                place = np.sort(row.values.to_numpy())
                begin = place >> _BYTE
                end = np.maximum.accumulate(begin + (place & _MORE) + LENGTH)
                first = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                starts.append(begin[first])
                sizes.append(end[np.append(first[1:], len(end)) - 1] - begin[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64()))],
                ["doc_id", "starts", "sizes"])

    return (places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
            .mapInArrow(merge, "doc_id long, starts array<long>, sizes array<long>"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a string of 100 bytes which also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id`` (null is the smallest) or further ahead in the same text.  Strings are
    judged as they stand in the input and never cross texts.  Returns for every row ``doc_id``, ``n_bytes``,
    ``starts`` and ``sizes`` of the removed spans, and ``kept``, the other bytes.  Null texts are empty.  Rows that
    repeat both ``doc_id`` and text count as one document and get the same result.
    """
    scratch = Scratch(docs.sparkSession, "repeated-spans")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    own = F.struct("doc_id", "place")
    by_gram = Window.partitionBy("gram")
    found = (_runs(texts).withColumns({"first": F.min(own).over(Window.partitionBy("gram", "run")),
                                       "low": F.min("run").over(by_gram), "high": F.max("run").over(by_gram)})
             .select("doc_id", "place", (F.col("known") | (F.col("first") < own)).alias("repeats"), (F.col("low") < F.col("high")).alias("mixed"))
             .where("repeats or mixed"))
    found = scratch.save(found, "runs")
    undecided = found.where("not repeats").distinct()
    lists = scratch.save(undecided.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "undecided")
    size = lists.agg(F.sum(F.size("places"))).first()[0] or 0
    strings = _strings(_with_lists(texts, lists, size, "inner"))
    again = (strings.withColumn("first", F.min(own).over(Window.partitionBy("string"))).where(F.col("first") < own).select("doc_id", "place"))
    spans = scratch.save(_merged(found.where("repeats").select("doc_id", "place").unionByName(again)), "spans")
    size = spans.agg(F.sum(F.size("starts"))).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), size=WIDE_SLICE_BYTES):
                marks = _Hashed(part).texts() >> _BYTE
                rows = batch.slice(part.first, part.rows)
                starts, sizes, kept = [], [], []
                for i, (begin, size) in enumerate(zip(rows.column("starts"), rows.column("sizes"), strict=True)):
                    data = part.data[part.starts[i]:part.starts[i + 1]]
                    if begin.is_valid:
                        begin, size = begin.values.to_numpy() - marks[i], size.values.to_numpy()
                        mine = (begin >= 0) & (begin < len(data))
                        begin, size = begin[mine], size[mine]
                        edges = np.zeros(len(data) + 1, dtype=np.int8)
                        edges[begin] += 1
                        edges[begin + size] -= 1
                        data = data[np.cumsum(edges[:-1], dtype=np.int8) == 0]
                    else:
                        begin = size = np.zeros(0, np.int64)
                    starts.append(begin)
                    sizes.append(size)
                    kept.append(data.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(part.starts)), pa.array(starts, pa.list_(pa.int64())),
                     pa.array(sizes, pa.list_(pa.int64())), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "starts", "sizes", "kept"])

    return _with_lists(texts, spans, size, "left").mapInArrow(
        cut, "doc_id long, n_bytes long, starts array<long>, sizes array<long>, kept binary")
