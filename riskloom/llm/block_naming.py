"""Exact deduplication by naming text blocks.

Texts are compared without their white space.  Each normalised text is cut into
blocks of a fixed size.  The distinct blocks are sorted and numbered; equal blocks
get one number.  Neighbouring numbers are then paired, the distinct pairs sorted and
numbered in turn, until one number per text is left.  Two texts have the same final
number and block count exactly if they are equal, because every number stands for one
content and not for a hash of it.  Rows meet by two 64-bit hashes of a block, and a
count after each numbering proves that no two blocks share both; if any did, the
numbering would start again with other hashes.

Everything runs as DataFrame expressions.  Copies are folded before each shuffle, so
a text that fills a third of the table reaches every later step as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

BLOCK_BYTES = 8192


def without_white_space(text: Column) -> Column:
    """The text without spaces, tabs, line breaks, form feeds and vertical tabs; null gives empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(data: Column, block_bytes: int) -> Column:
    """The bytes of ``data`` in blocks; no bytes give one empty block."""
    last = F.greatest(F.octet_length(data) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), (last / block_bytes).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))


def _fingerprint(seed: int, *parts: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), *parts).alias("a"), F.xxhash64(*parts, F.lit(seed + 1)).alias("b"))


def _numbered(scratch: Scratch, contents: DataFrame, order: list[str]) -> DataFrame:
    """Number the distinct rows (fingerprint, content...) in sorted order within each task."""
    named = contents.distinct().sortWithinPartitions(*order)
    return scratch.save(named.select("fingerprint", F.monotonically_increasing_id().alias("name")), "names")


def _collides(names: DataFrame) -> bool:
    return not names.groupBy("fingerprint").count().where("count > 1").isEmpty()


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` with an identity that equal texts share.

    Reads ``doc_id`` and ``text``.  Returns ``row`` (a number for this row), ``doc_id``,
    ``n_bytes`` (size of the original text), ``text_sha256``, ``n_blocks`` and
    ``name``; texts are equal if and only if ``n_blocks`` and ``name`` are.
    A null text counts as empty, a null ``doc_id`` stays null, repeated rows are
    rows of their own, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "block-naming")
    norm = without_white_space(F.col("text")).cast("binary")
    seed = 0
    while True:
        digest = _with(norm, lambda data: F.struct(
            F.sha2(data, 256).alias("text_sha256"),
            F.transform(_blocks(data, block_bytes), lambda b: _fingerprint(seed, b)).alias("blocks")))
        texts = scratch.save(docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id",
            F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), digest.alias("digest")), "texts")
        content = docs.select(F.explode(_with(norm, lambda data: _blocks(data, block_bytes))).alias("block"))
        names = _numbered(scratch, content.select(_fingerprint(seed, F.col("block")).alias("fingerprint"), "block"), ["block"])
        if not _collides(names):
            break
        seed += 2
    texts = texts.select("row", "doc_id", "n_bytes", "digest.*").withColumn("n_blocks", F.size("blocks"))
    parts = scratch.save(
        texts.select("row", "n_blocks", F.posexplode("blocks").alias("at", "fingerprint"))
        .join(names, "fingerprint").select("row", "n_blocks", "at", "name"), "parts")
    most = texts.agg(F.max("n_blocks")).first()[0] or 1
    done = parts.where("n_blocks = 1").select("row", "name")
    open_parts, width = parts.where("n_blocks > 1"), 1
    while width < most:
        width *= 2
        pairs = scratch.save(
            open_parts.groupBy("row", "n_blocks", F.shiftright("at", 1).alias("at"))
            .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")), "pairs")
        distinct_pairs = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
        pair_names = scratch.save(distinct_pairs.withColumn("name", F.monotonically_increasing_id()), "names")
        merged = scratch.save(pairs.join(pair_names, ["left", "right"]).select("row", "n_blocks", "at", "name"), "parts")
        done = done.unionByName(merged.where(F.col("n_blocks") <= width).select("row", "name"))
        open_parts = merged.where(F.col("n_blocks") > width)
    return texts.drop("blocks").join(done, "row")


def duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: its group of equal texts and whether the row stays.

    Of equal texts the row with the most code points in the original text stays (they differ
    only in white space of one byte a character, so it is also the one with the most bytes), then the
    one with the smallest ``doc_id`` (a null one last).  Of rows that repeat the same
    ``doc_id`` and text, exactly one stays.  Returns ``doc_id``, ``keep_id`` (the ``doc_id``
    that stays), ``group_size``, ``kept``, ``text_sha256``.
    """
    named = Scratch(docs.sparkSession, "duplicate-groups").save(name_texts(docs, block_bytes), "named")
    best = F.min(F.struct((-F.col("n_bytes")).alias("size"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    groups = named.groupBy("n_blocks", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows are told apart by ``doc_id``.  Where one ``doc_id`` labels several rows, the ones
    with a text that stays are kept, once per text.
    """
    groups = Scratch(docs.sparkSession, "duplicates").save(duplicate_groups(docs, block_bytes), "groups")
    gone = groups.groupBy(F.col("doc_id").alias("_gone")).agg(F.min("kept").alias("_all"), F.max("kept").alias("_any"))
    out = docs.join(gone.where("not _all and not _any").select("_gone"), F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")
    mixed = gone.where("_any and not _all").select("_gone")
    if mixed.isEmpty():
        return out
    stays = groups.where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    key = F.sha2(without_white_space(F.col("text")), 256)
    clear = out.join(mixed, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")
    unclear = (out.join(mixed, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_semi").withColumn("_key", key)
               .join(stays, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_sha")), "left_semi"))
    longest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), F.length("text")).alias("_row")
    return clear.unionByName(unclear.groupBy("doc_id", "_key").agg(longest).select("_row.*"))
