"""Similarity join of documents by the Jaccard similarity of their word shingles.

Every set of shingles becomes a sketch of 64-bit cells.  A shingle's hash is XORed into one cell,
so cells that differ between two sketches cannot outnumber the shingles that only one set has.
Sets of similar size whose similarity reaches the threshold differ in at most k shingles; with
k + 1 + s cells more than s cells are equal.  So documents meet by equal cells, within bands of set
sizes that share k, and no similar pair is missed.  Empty cells say little and are left out, except
for sets with more than s of them: two similar sets that only had empty cells in common would both
be of that kind.  Pairs that met are then verified on their
whole sets.

The result is the components of the links.  Sets that share a cell are first compared with the
middle of their group, which joins most near copies.  Members that are still apart afterwards are
compared with each other, those of a large group in blocks of bounded size inside the tasks.  Before
whole sets are fetched, a short sketch of each set rules out pairs that differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.storage import Scratch
from riskloom.llm.text_arrays import LOWER, WHITE_SPACE, Slice, mix, shingles, slices, word_bytes

SHINGLE = 5
PERCENT = 80
BROADCAST_IDS = 1_000_000
MIDDLE_ROUNDS = 2
COARSE_BITS = 1024
FINE_BITS = 1 << 15
LONG = 2000  # sets with more shingles fill a coarse sketch, so that it tells nothing
FEW = 16
BLOCK = 4096

_WORDS = word_bytes(WHITE_SPACE)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(part: Slice, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a slice sorted by text and hash, the set size and an identity of each text's set."""
    hashes, owner, _ = part.words(_WORDS)
    found, owner = shingles(hashes, owner, words, part.rows)
    order = np.argsort(found)
    order = order[np.argsort(owner[order].astype(np.uint16) if part.rows < 1 << 16 else owner[order], kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, sizes = found[new], np.bincount(owner[new], minlength=part.rows)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found ^ _ODD))))
    ends = np.cumsum(sizes)
    return found, sizes, mix((sums[ends] - sums[ends - sizes]) * _ODD + sizes.astype(np.uint64))


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Where the bands begin: a set and one that is similar to it lie in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest * 2:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
    return np.array([*starts, -(-starts[-1] * 100 // percent)])


def cell_keys(found: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for each sketch cell of each set, in the set's own band and the next, and the text it belongs to."""
    starts = size_bands(int(sizes.max(initial=1)), percent)
    keys, owners = [], []
    begins = np.cumsum(sizes) - sizes
    for up in (0, 1):
        band = np.searchsorted(starts, sizes, side="right") - 1 + up
        cells = np.where(sizes > 0, 2 * (starts[np.maximum(band, 0) + 1] - 1) * (100 - percent) // (100 + percent) + 1, 0)
        cells[cells == 1] = 0  # only equal sets are similar there
        spare = np.where(cells > 0, 3 + cells // 16, 0)
        cells += spare
        offsets = np.cumsum(cells) - cells
        text = np.repeat(np.arange(len(sizes)), sizes)
        # the upper half of a hash picks the cell, so a sorted set is sorted by cell
        cell = ((found >> np.uint64(32)) * cells[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + offsets[text]
        some = cells[text] > 0
        cell, bits = cell[some], mix(found[some] ^ _ODD)
        sketch = np.zeros(int(cells.sum()), dtype=np.uint64)
        full = np.zeros(len(sketch), dtype=bool)
        if len(cell):
            first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            sketch[cell[first]] = np.bitwise_xor.reduceat(bits, first)
            full[cell[first]] = True
        owner = np.repeat(np.arange(len(sizes)), cells)
        place = (np.arange(len(sketch)) - offsets[owner]).astype(np.uint64)
        empty = np.bincount(owner[~full], minlength=len(sizes))
        told = full | (empty > spare)[owner]
        keys.append(mix(mix(sketch + _ODD) + place * _ODD + mix(band[owner].astype(np.uint64) + np.uint64(1)))[told])
        owners.append(owner[told])
    return np.concatenate(keys), np.concatenate(owners)


def coarse_sketches(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parity of the shingles that fall on each of a fixed number of bits, for every set."""
    out, ends = [np.zeros((0, COARSE_BITS // 64), np.int64)], np.cumsum(sizes)
    bit = (found >> np.uint64(7)).astype(np.int64) % COARSE_BITS
    for first in range(0, len(sizes), 1024):
        some = sizes[first:first + 1024]
        own = bit[ends[first] - sizes[first]:ends[first + len(some) - 1]]
        flips = np.bincount(np.repeat(np.arange(len(some)), some) * COARSE_BITS + own, minlength=len(some) * COARSE_BITS)
        out.append(np.packbits((flips & 1).astype(np.uint8).reshape(len(some), -1), axis=1).view(np.int64))
    return np.concatenate(out)


def _close_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs within a group, of different components, whose coarse sketches allow them to be similar.

    ``members`` has ``cell``, ``set_id``, ``component``, ``n_shingles``, ``sketch`` and ``members``, the
    size of the group.  A large group is dealt into blocks, and every two blocks meet in one place.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    dealt = members.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("place"), "set_id", "component", "n_shingles", "sketch")

    def compare(table: pa.Table) -> pa.RecordBatch:
        place, ids, component, sizes = (table[c].to_numpy() for c in ("place", "set_id", "component", "n_shingles"))
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, COARSE_BITS // 64)
        left, right, here, step = [], [], np.arange(len(ids)), 0
        while len(here):
            step += 1
            here = here[here + step < len(ids)]
            here = here[place[here] == place[here + step]]
            for part in np.array_split(here, len(here) // 50_000 + 1):
                part = part[component[part] != component[part + step]]
                apart = np.bitwise_count((sketches[part] ^ sketches[part + step]).view(np.uint64)).sum(axis=1, dtype=np.int64)
                near = part[apart * (100 + percent) <= (sizes[part] + sizes[part + step]) * (100 - percent)]
                left.append(ids[near])
                right.append(ids[near + step])
        none = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(none + left)), pa.array(np.concatenate(none + right))], ["a", "b"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            place = table["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0  # the last group may go on
            if whole:
                yield compare(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None:
            yield compare(rest)

    pairs = dealt.repartition("place").sortWithinPartitions("place").mapInArrow(find, "a long, b long")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _rows(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def _identified(docs: DataFrame, words: int) -> DataFrame:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                found, sizes, ids = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), pa.array(sizes.astype(np.int64)),
                     pa.array(ids.view(np.int64), mask=sizes == 0), _rows(coarse_sketches(found, sizes))],
                    ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, n_shingles long, set_id long, sketch array<long>")


def _cells(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                found, sizes, ids = shingle_sets(part, words)
                new = np.zeros(len(ids), dtype=bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= ~np.isin(ids, seen)
                seen = np.concatenate((seen, ids[new]))
                keys, owner = cell_keys(found[np.repeat(new, sizes)], sizes[new], percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[new][owner].view(np.int64))], ["cell", "set_id"])

    return docs.select("text").mapInArrow(cells, "cell long, set_id long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), LOWER):
                found, sizes, ids = shingle_sets(part, words)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(found.view(np.int64)))],
                                                 ["set_id", "shingles"])

    return docs.select("text").mapInArrow(sets, "set_id long, shingles array<long>")


def _differing_bits(one: str, other: str) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _fine_sketches(sets: DataFrame) -> DataFrame:
    """Like coarse sketches, with more bits, for the sets with at least ``LONG`` shingles."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("shingles")
            flips = np.zeros((len(found), FINE_BITS), np.uint8)
            for row, shingle_hashes in zip(flips, found, strict=True):
                bit = shingle_hashes.values.to_numpy().view(np.uint64) >> np.uint64(7)
                row[:] = np.bincount((bit % np.uint64(FINE_BITS)).astype(np.int64), minlength=FINE_BITS) & 1
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), _rows(np.packbits(flips, axis=1).view(np.int64))], ["set_id", "fine"])

    return sets.where(F.size("shingles") >= LONG).mapInArrow(sketch, "set_id long, fine array<long>")


class _Links:
    """Verified links between sets, and the components they form so far."""

    def __init__(self, docs: DataFrame, known: DataFrame, words: int, percent: int, scratch: Scratch):
        self._docs, self._known, self._words, self._percent, self._scratch = docs, known, words, percent, scratch
        self.sizes = scratch.save(known.where("set_id is not null").select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"]), "sizes")
        self.components: DataFrame | None = None

    def apart(self, met: DataFrame) -> DataFrame:
        """The rows of ``met`` whose cell still has several components, with their ``component`` and the cell's ``members``.

        Members of joined components count as less central, so that the next middle is another one.
        """
        joined = self.components.withColumnRenamed("node", "set_id")
        rows = met.join(joined, "set_id", "left").select(
            "cell", "set_id", F.when(F.col("component").isNull(), F.col("meetings")).otherwise(0).alias("meetings"),
            F.coalesce("component", "set_id").alias("component"))
        split = rows.groupBy("cell").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("members"))
        return self._scratch.save(rows.join(split.where("x < y").select("cell", "members"), "cell"), "apart")

    def near(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (``a``, ``b``) that can be similar by their short sketches, with the bits in which these differ (``apart``)."""
        one, other = (self.sizes.select(F.col("set_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
                      for c in "ab")
        bits = _differing_bits("sketch_a", "sketch_b")
        near = pairs.join(one, "a").join(other, "b").where(self._may_be_similar(bits))
        return self._scratch.save(near.select("a", "b", bits.alias("apart")), "pairs")

    def _may_be_similar(self, bits: Column) -> Column:
        """Whether sets of ``n_a`` and ``n_b`` shingles that differ in at least ``bits`` of them can be similar."""
        return ((bits * (100 + self._percent) <= (F.col("n_a") + F.col("n_b")) * (100 - self._percent))
                & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * self._percent))

    def unsettled(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that still lie in different components, ``x`` and ``y``."""
        for end in "ab":
            joined = self.components.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}"))
            pairs = pairs.join(joined, end, "left").withColumn(f"in_{end}", F.coalesce(f"in_{end}", end))
        ends = F.least("in_a", "in_b").alias("x"), F.greatest("in_a", "in_b").alias("y")
        return self._scratch.save(pairs.where("in_a <> in_b").select("a", "b", "apart", *ends), "unsettled")

    def add(self, pairs: DataFrame) -> None:
        """Verify ``pairs``, a written table, on their whole sets and add those that are similar."""
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        one = self._known.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("_id")).select("_id").distinct()
        one = self._scratch.save(one, "wanted")
        if one.count() <= BROADCAST_IDS:
            one = F.broadcast(one)
        sets = _sets(self._docs.select("doc_id", "text").join(one, F.col("doc_id") == F.col("_id"), "left_semi"), self._words)
        sets = self._scratch.save(sets.dropDuplicates(["set_id"]), "sets")
        # a fine sketch is much smaller than a long set, which would be sent once for each of its pairs
        fine = self._scratch.save(_fine_sketches(sets), "fine")
        pairs = pairs.select("a", "b")
        for end in "ab":
            pairs = pairs.join(fine.join(self.sizes.select("set_id", "n_shingles"), "set_id").select(
                F.col("set_id").alias(end), F.col("fine").alias(f"fine_{end}"), F.col("n_shingles").alias(f"n_{end}")), end, "left")
        possible = F.coalesce(self._may_be_similar(_differing_bits("fine_a", "fine_b")), F.lit(True))
        pairs = self._scratch.save(pairs.where(possible).select("a", "b"), "possible")
        both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))
        shared = F.size(F.array_intersect("x", "y"))
        close = both.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total")).where(
            F.col("shared") * 100 >= self._percent * (F.col("total") - F.col("shared")))
        edges = self._scratch.save(close.select("a", "b"), "links")
        if self.components is not None:
            edges = edges.unionByName(self.components.select(F.col("node").alias("a"), F.col("component").alias("b")))
        self.components = self._scratch.save(components(edges, self._scratch), "components")


def similar_documents(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Documents linked by ``percent`` or more of common shingles of ``words`` words, as components.

    Letters A-Z count as small ones; words are parted by white space; a text with fewer words is one shingle.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach.
    Null and empty texts are linked with nothing.  Rows without ``doc_id`` join a component only if
    their set of shingles also belongs to a document that has one.  Repeated rows are rows of their own.
    """
    scratch = Scratch(docs.sparkSession, "parity-join")
    known = scratch.save(_identified(docs, words), "identified")
    by_cell = Window.partitionBy("cell")
    met = (_cells(docs.where("doc_id is not null"), words, percent)
           .withColumns({"low": F.min("set_id").over(by_cell), "high": F.max("set_id").over(by_cell)})
           .where("low < high").select("cell", "set_id"))
    met = scratch.save(met, "met")
    links = _Links(docs, known, words, percent, scratch)
    if not met.isEmpty():
        # a set that meets others in many cells is the middle of a group; every set is first compared with one of these
        met = scratch.save(met.join(met.groupBy("set_id").agg(F.count(F.lit(1)).alias("meetings")), "set_id"), "met")
        apart = met.withColumn("component", F.col("set_id"))
        for _ in range(MIDDLE_ROUNDS):
            middles = apart.groupBy("cell").agg(F.max(F.struct("meetings", "set_id", "component")).alias("middle"))
            shares = (apart.join(middles, "cell").where("component <> middle.component")
                      .groupBy("set_id", "middle.meetings", F.col("middle.set_id").alias("b")).count())
            best = shares.groupBy(F.col("set_id").alias("a")).agg(F.max(F.struct("count", "meetings", "b")).alias("best"))
            links.add(links.near(best.select("a", "best.b")))
            apart = links.apart(met)
            if apart.isEmpty():
                break
    if links.components is not None and not apart.isEmpty():
        few = apart.where(F.col("members") <= FEW).select("cell", "set_id", "component")
        other = few.select("cell", F.col("set_id").alias("b"), F.col("component").alias("its"))
        pairs = few.join(other, "cell").where("set_id > b and component <> its").select(F.col("set_id").alias("a"), "b")
        large = _close_pairs(apart.where(F.col("members") > FEW).join(links.sizes, "set_id"), percent)
        # whole sets are only fetched for the nearest pair of two components, and for the others if that one is not similar
        pairs = links.unsettled(links.near(pairs.unionByName(large).distinct()))
        nearest = pairs.groupBy("x", "y").agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b")
        links.add(scratch.save(nearest, "nearest"))
        rest = links.unsettled(pairs.select("a", "b", "apart"))
        if not rest.isEmpty():
            links.add(rest.select("a", "b"))
    grouped = known.withColumn("component", F.col("set_id"))
    if links.components is not None:
        grouped = (known.join(links.components.withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("component", F.coalesce("component", "set_id")))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that a component with a smaller ``doc_id`` covers.

    Rows that share the smallest ``doc_id`` of a component all stay, and so do rows without ``doc_id``.
    """
    gone = similar_documents(docs, words, percent).where("doc_id > component_id").select(F.col("doc_id").alias("_covered"))
    return docs.join(gone.distinct(), F.col("doc_id") == F.col("_covered"), "left_anti")
