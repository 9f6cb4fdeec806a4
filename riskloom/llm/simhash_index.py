"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of a text's
shingles.  Two fingerprints that differ in few bits differ in very few bits of at least one of
their segments.  So every fingerprint is put into one table for each segment, keyed by the
segment's value, and looks up all values within a small Hamming ball around its own.  Whatever
it finds there is compared on all 64 bits.

Equal fingerprints are one entry.  Fingerprints that meet under one value are compared in blocks of bounded
size, and a block hands on one link for each component it joins, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.storage import Scratch

BITS = 64
SHINGLE = 4
DISTANCE = 4
SEED = 42
#: Most fingerprints compared with each other in one place.
BLOCK = 4096
#: Groups up to this size are compared row by row, all at once.
FEW = 32
#: Shuffling one entry costs about as much as comparing so many.
ENTRY_COST = 50
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE) -> int:
    """The fingerprint of a whole text; A-Z count as small letters, words are parted by ASCII white space.

    A text with fewer words is a single shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(x) + 1 for x in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    starts, ends = starts[:len(parts) - size + 1], ends[size - 1:]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)],
                          dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, for every row; a null text counts as empty."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py() or b"", words) for x in batch.column("text").cast(pa.binary())),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, bits long")


def segments(count: int, distance: int) -> list[tuple[int, int, int]]:
    """First bit, last bit (exclusive) and radius of ``count`` segments that find all pairs up to ``distance``.

    If the first ``distance % count + 1`` segments all differed in more than ``distance // count`` bits and
    each of the others in at least so many, the whole would differ in more than ``distance``.
    """
    edges = [BITS * i // count for i in range(count + 1)]
    wide = distance % count + 1
    radius = [distance // count if i < wide else distance // count - 1 for i in range(count)]
    return [(a, b, r) for a, b, r in zip(edges, edges[1:], radius, strict=False) if r >= 0]


def _flips(first: int, last: int, radius: int) -> list[int]:
    return [sum(1 << i for i in bits) for r in range(1, radius + 1) for bits in combinations(range(first, last), r)]


def best_segments(entries: int, distance: int) -> list[tuple[int, int, int]]:
    """The segments with the least work: short ones have crowded tables, long ones large balls."""
    def cost(parts: list[tuple[int, int, int]]) -> float:
        return sum((1 + len(_flips(*p)) / 2) * (ENTRY_COST + entries / 2 ** (p[1] - p[0])) for p in parts)

    return min((segments(n, distance) for n in range(max(1, distance // 2), distance + 2)), key=cost)


def _entries(distinct: DataFrame, parts: list[tuple[int, int, int]]) -> DataFrame:
    """The ``segment`` values where each fingerprint stands (``own``) and where it looks for others.

    Of two neighbouring values the smaller one looks up the larger, so each pair meets once.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for number, (first, last, radius) in enumerate(parts):
                value = bits & np.uint64((1 << last) - (1 << first))
                for flip in [0, *_flips(first, last, radius)]:
                    near = value ^ np.uint64(flip)
                    looks = near >= value
                    some = int(looks.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(some, number, np.int32)), pa.array(near[looks].view(np.int64)),
                         pa.array(np.full(some, flip == 0)), pa.array(bits[looks].view(np.int64))],
                        ["segment", "value", "own", "bits"])

    return distinct.select("bits").mapInArrow(spread, "segment int, value long, own boolean, bits long")


def _joined(bits: np.ndarray, own: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the members of one large group as far as all its pairs would."""
    component = np.arange(len(bits))
    for i in np.flatnonzero(own):
        near = np.flatnonzero((np.bitwise_count(bits ^ bits[i]) <= distance) & (component != component[i]))
        if len(near):
            old, first = np.unique(component[near], return_index=True)
            yield np.full(len(old), bits[i]), bits[near[first]]
            component[np.isin(component, old)] = component[i]


def _links(entries: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between fingerprints that share a ``place``; at least one of them stands there."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        place, own = table["place"].to_numpy(), table["own"].to_numpy()
        bits = table["bits"].to_numpy().view(np.uint64)
        begins = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        sizes = np.diff(np.concatenate((begins, [len(place)])))
        found = [(bits[:0], bits[:0])]
        left = np.repeat(sizes, sizes) <= FEW
        left, step = np.flatnonzero(left), 0
        while len(left):
            step += 1
            left = left[left + step < len(place)]
            left = left[place[left] == place[left + step]]
            near = left[(own[left] | own[left + step]) & (np.bitwise_count(bits[left] ^ bits[left + step]) <= distance)]
            found.append((bits[near], bits[near + step]))
        for at, size in zip(begins[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
            found.extend(_joined(bits[at:at + size], own[at:at + size], distance))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last group of a batch may go on in the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column("place").to_numpy()
            start = int(np.searchsorted(place, place[-1]))
            if start or (waiting and waiting[-1].column("place")[-1] != batch.column("place")[0]):
                yield compare(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
            waiting.append(batch.slice(start))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    pairs = entries.repartition("place").sortWithinPartitions("place").mapInArrow(find, "a long, b long")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _dealt(entries: DataFrame, crowded: DataFrame) -> DataFrame:
    """Entries with the ``place`` where they are compared; crowded values are dealt into blocks, and every two blocks meet."""
    blocks = F.coalesce(F.ceil(F.col("members") / BLOCK), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    rows = entries.join(crowded, ["segment", "value"], "left").withColumn("blocks", blocks).withColumn("mine", mine)
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("segment", "value", F.least("mine", "other"), F.greatest("mine", "other")).alias("place"), "own", "bits")


def near_duplicates(docs: DataFrame, words: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Documents whose fingerprints are linked by at most ``distance`` differing bits, as components.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that links reach.  Null, empty and blank texts have fingerprint 0 and are linked like any
    other; repeated rows stay rows of their own; a row without ``doc_id`` gets its component's id.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    known = scratch.save(fingerprints(docs, words), "fingerprints")
    distinct = scratch.save(known.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    entries = _entries(distinct, best_segments(distinct.count(), distance))
    crowded = scratch.save(entries.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > BLOCK), "crowded")
    if crowded.isEmpty():
        entries = entries.select(F.xxhash64("segment", "value").alias("place"), "own", "bits")
    else:
        entries = _dealt(entries, crowded)
    links = scratch.save(_links(entries, distance), "links")
    joined = scratch.save(components(links, scratch), "components").withColumnRenamed("node", "bits")
    grouped = distinct.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("bits", "component_id")
    return known.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
