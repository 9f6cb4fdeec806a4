"""Approximate nearest neighbours by inner product with shifted Hilbert curves.

Vectors are projected to a few dimensions and shifted, and a Hilbert curve through those
dimensions gives each a key; vectors with near keys tend to be near each other.  Several
curves, each with its own projection and shift, cut the space differently.  For every curve
Spark sorts all vectors by range and deals them into blocks of equal size; a query is sent to
the blocks around its own place, and its best answers from all blocks and curves are merged.

One more coordinate makes the nearest point in space also the one with the largest inner
product, so long vectors are found too.  It needs vectors of similar length: bands, in which no vector is
more than twice as long as another, have curves of their own, and a query searches them all.  Equal vectors share one place on a curve, so that their order there
can't hide those with the smallest ids.  How much of each curve a query sees is a share of the
table.  Clustered vectors need little of it; vectors without any structure need much, for then no
order of them says where the neighbours are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

CURVES = 4
SHARE = 0.45
PROJECTED = 10
BITS = 6
LEAST_BLOCKS = 40
BLOCK_ROWS = 5_000
COPY_PARTS = 16
LEAST_ROWS = 1_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of whole-number points below 2**bits on the Hilbert curve through their space."""
    x = points.T.astype(np.int64).copy()
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), high
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, longest: float, queries: bool, curve: int) -> np.ndarray:
    """Keys of vectors on one curve, as candidates or as queries."""
    rng = np.random.default_rng(curve)
    sizes = np.linalg.norm(vectors, axis=1)
    if queries:  # only a query's direction matters
        full = np.column_stack((vectors / sizes[:, None], np.zeros(len(vectors))))
    else:
        full = np.column_stack((vectors / longest, np.sqrt(np.maximum(0, 1 - (sizes / longest) ** 2))))
    axes = np.linalg.qr(rng.normal(size=(full.shape[1], full.shape[1])))[0][:, :PROJECTED]
    # coordinates of unit vectors spread by one over the root of the dimension
    places = full @ axes * np.sqrt(full.shape[1]) / 6 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_keys(np.clip(places * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` largest scores are, largest first, ties by smaller id."""
    if len(ids) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(ids))
    return some[np.lexsort((ids[some], -scores[some]))][:count]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows with a null id or vector, null or non-finite components, or only zeros are left out.  If an id
    repeats, its first vector in sort order counts.  Vectors must be equally long.
    """
    finite = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite).groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest(vectors: DataFrame, every: int, count: int, curves: int = CURVES, share: float = SHARE) -> DataFrame:
    """The ``count`` nearest vectors found for each query, a vector whose id is divisible by ``every``.

    A query sees about ``share`` of the table on each of the ``curves``, and small tables whole.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to the smaller id.
    """
    scratch = Scratch(vectors.sparkSession, "hilbert-search")
    known = scratch.save(usable(vectors), "vectors")
    # each distinct vector is searched once, with as many of its smallest ids as an answer can hold besides the query's own
    copies = known
    for same in (["vector", F.pmod(F.xxhash64("vec_id"), F.lit(COPY_PARTS))], ["vector"]):
        place_of_id = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
        copies = copies.withColumn("n", place_of_id).where(F.col("n") <= count + 1).drop("n")
    distinct = copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = scratch.save(distinct.select(F.col("ids")[0].alias("vec_id"), "vector", "ids"), "distinct")
    queries = known.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    queries = scratch.save(queries.join(distinct.select("vector", F.col("vec_id").alias("asked")), "vector").select("query_id", "asked"), "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = distinct.agg(F.max(length)).first()[0] or 1.0
    banded = (distinct.join(queries.select("asked").distinct(), F.col("vec_id") == F.col("asked"), "left")
              .select("vec_id", "vector", F.col("asked").isNotNull().alias("asks"),
                      F.floor(F.log2(F.lit(longest) / length)).cast("int").alias("band")))
    bands = {r.band: r for r in banded.groupBy("band").agg(F.max(length).alias("longest"), F.count(F.lit(1)).alias("rows")).collect()}
    least = max(LEAST_ROWS, 10 * count)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, band, matrix = batch.column("vec_id").to_numpy(), batch.column("band").to_numpy(), _matrix(batch.column("vector"))
            asking = batch.column("asks").to_numpy(zero_copy_only=False)
            for curve in range(curves):
                asked = curve_keys(matrix[asking], 1.0, True, curve)
                parts = [(ids[band == x], x, curve_keys(matrix[band == x], bands[x].longest, False, curve), False) for x in np.unique(band)]
                for some, own, keys, asks in parts + [(ids[asking], x, asked, True) for x in bands]:
                    if curve and bands[own].rows <= least:  # the first curve shows all of it
                        continue
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some), pa.array(np.full(len(keys), own, np.int32)), pa.array(np.full(len(keys), curve, np.int32)),
                         pa.array(keys), pa.array(np.full(len(keys), asks))], ["vec_id", "band", "curve", "key", "asks"])

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            candidate = ~batch.column("asks").to_numpy(zero_copy_only=False)
            after = seen + np.cumsum(candidate)
            seen += int(candidate.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(after), part, np.int32)), pa.array(after - candidate)],
                                             [*batch.schema.names, "part", "at"])

    placed = scratch.save(banded.mapInArrow(place, "vec_id long, band int, curve int, key long, asks boolean"), "placed")
    order = ["band", "curve", "key", "vec_id"]
    ordered = scratch.save(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "band", "curve", "asks")
                           .mapInArrow(count_up, "vec_id long, band int, curve int, asks boolean, part int, at long"), "ordered")
    # the rank on a curve: candidates of the same curve before this row, from counts of each sorted part
    parts = ordered.groupBy("band", "curve", "part").agg(F.count_if(~F.col("asks")).alias("rows"), F.min("at").alias("first"))
    along = Window.partitionBy("band", "curve")
    parts = parts.select("band", "curve", "part", "first", (F.sum("rows").over(along.orderBy("part")) - F.col("rows")).alias("before"),
                         F.sum("rows").over(along).alias("total"))
    blocks = F.when(F.col("total") <= least, 1).otherwise(F.greatest(F.lit(LEAST_BLOCKS), F.floor(F.col("total") / BLOCK_ROWS))).cast("int")
    reach = F.greatest(F.lit(0), F.bround(share * F.col("blocks") / 2 - 0.5), F.ceil((least * F.col("blocks") / F.col("total") - 1) / 2)).cast("int")
    block = F.least(F.floor((F.col("at") - F.col("first") + F.col("before")) * F.col("blocks") / F.col("total")), F.col("blocks") - 1)
    ranked = (ordered.join(parts.withColumn("blocks", blocks).withColumn("reach", reach), ["band", "curve", "part"])
              .withColumn("block", block.cast("int")))
    first = F.greatest(F.lit(0), F.least(F.col("block") - F.col("reach"), F.col("blocks") - 1 - 2 * F.col("reach")))
    around = F.when(F.col("asks"), F.sequence(first, F.least(first + 2 * F.col("reach"), F.col("blocks") - 1))).otherwise(F.array("block"))
    dealt = ranked.select("vec_id", "band", "curve", "asks", F.explode(around).alias("block")).join(distinct, "vec_id")

    def search(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        matrix = _matrix(table["vector"].combine_chunks())
        others, candidates = ids[~asks], matrix[~asks]
        copies = table["ids"].combine_chunks().filter(pa.array(~asks))
        sizes = copies.value_lengths().to_numpy()
        for query, vector in zip(ids[asks], matrix[asks], strict=True):
            scores = np.einsum("ij,j->i", candidates, vector)
            near = _best(others, scores, count + 1)
            found, scores = copies.take(pa.array(near)).flatten().to_numpy(), np.repeat(scores[near], sizes[near])
            best = _best(found, scores, count + 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query)), pa.array(found[best]), pa.array(scores[best])],
                                             ["asked", "vec_id", "score"])

    found = (dealt.select("band", "curve", "block", "vec_id", "asks", "vector", "ids")
             .repartition("band", "curve", "block").groupBy("band", "curve", "block")
             .applyInArrow(search, "asked long, vec_id long, score double"))
    nearest_first = [F.desc("score"), F.col("vec_id")]
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(*nearest_first))
    answers = found.dropDuplicates(["asked", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= count + 1).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first))
    return (queries.join(answers, "asked").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
