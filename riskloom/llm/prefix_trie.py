"""The trie of conversations that begin with the same turns.

Serving or training on many conversations repeats the turns they share.  The trie has a node for
every distinct sequence of first turns and tells how many conversations go through it and what
sharing it would save.

Distinct conversations are sorted, so those with a common beginning are neighbours, and the number
of turns two neighbours share is an edge between them.  Within a partition a union-find takes
these edges from the deepest to the shallowest: whatever an edge joins has its turns
in common, so every union makes or extends a branching node, and the turns between two branching nodes are nodes with one child.
Nodes at a partition's borders may go on next door.  Each partition is reduced to its
parts of them, and these are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

#: Characters that stand for one turn in a key: 120 bits of its SHA-256 in base 64.
UNIT = 20
IDS_IN_CHUNK = 10_000
NO_ENDS = sha256().hexdigest()

_NODE = ("part int, node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def turn_lists(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its rows' (``role``, ``text``) in order of ``turn``, for every conversation.

    A null ``turn`` comes first, equal ones go by role and text; a null role or text is empty.  Rows without ``conv_id`` are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    listed = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _unit(turn: Column) -> Column:
    """A turn as UNIT characters; the role's length keeps role and text apart."""
    whole = F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
    return F.base64(F.substring(F.unhex(F.sha2(whole, 256)), 1, UNIT * 3 // 4))


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of equal conversations to comma-parted texts of bounded length."""
    for batch in batches:
        name, ids = batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()
        edges = [i for i in range(len(name)) if not i or name[i] != name[i - 1] or i % IDS_IN_CHUNK == 0] + [len(name)]
        runs = [(name[a], ids[a], b - a, ",".join(map(str, ids[a:b]))) for a, b in zip(edges, edges[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*runs, strict=True)], ["name", "first", "n", "ids"]) if runs else _no_runs()


def _no_runs() -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([], pa.schema([("name", pa.string()), ("first", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]))


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each name, with a hash over all its runs in order; holds one run at a time."""
    name, first, n, digest = None, 0, 0, sha256()
    done: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[0] != name:
                if name is not None:
                    done.append((first, n, digest.hexdigest()))
                name, first, n, digest = row[0], row[1], 0, sha256()
            else:
                digest.update(b",")
            digest.update(row[3].encode())
            n += row[2]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["first", "n", "ends"])
            done = []
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([n]), pa.array([digest.hexdigest()])], ["first", "n", "ends"])


def _distinct(sequences: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each distinct ``key``, with its smallest conversation, their number and a hash of their ids."""
    names = sequences.select(F.sha2("key", 256).alias("name"), "conv_id")
    runs = names.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(
        _id_runs, "name string, first long, n long, ids string")
    ends = runs.repartition("name").sortWithinPartitions("name", "first").mapInArrow(_hashed_runs, "first long, n long, ends string")
    return scratch.save(sequences.join(ends, F.col("conv_id") == F.col("first")).select("key", "sizes", "first", "n", "ends"), "distinct")


def _common(one: str | None, other: str | None) -> int:
    """How many turns two keys share at their start; -1 if there is no other key."""
    if one is None or other is None:
        return -1
    low, high = 0, min(len(one), len(other)) // UNIT
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle * UNIT] == other[:middle * UNIT]:
            low = middle
        else:
            high = middle - 1
    return low


def _prefix_names(key: str, depth: int) -> list[str]:
    """A name for each of the first ``depth`` prefixes of a key, the empty one included."""
    digest, names = sha256(), []
    for at in range(depth + 1):
        if at:
            digest.update(key[(at - 1) * UNIT:at * UNIT].encode())
        names.append(digest.hexdigest())
    return names


class _Node:
    """A trie node while its part of the conversations is being joined."""

    __slots__ = ("low", "high", "depth", "first", "n", "children", "leaf", "leaves", "saved", "ends", "below")

    def __init__(self, low: int, high: int, depth: int, first: int, n: int, ends: str | None):
        self.low, self.high, self.depth, self.first, self.n, self.ends = low, high, depth, first, n, ends
        self.children = self.leaves = self.saved = 0
        self.leaf = True
        self.below: list[int] = []  # rows of its children, which still lack their parent's conversation


def forest(part: int, keys: list[str], sizes: list[list[int]], firsts: list[int], counts: list[int], ends: list[str],
           before: str | None, after: str | None) -> list[list]:
    """The nodes of one partition's sorted keys; ``before`` and ``after`` are the neighbouring partitions' nearest keys.

    A node that a neighbouring partition shares has a ``node`` name, and its figures are this
    partition's part of it.  A child of such a node has it as ``parent``.
    """
    last = len(keys) - 1
    left, right = _common(keys[0], before), _common(keys[-1], after)
    left_names, right_names = _prefix_names(keys[0], left) if left >= 0 else [], _prefix_names(keys[-1], right) if right >= 0 else []
    rows: list[list] = []

    def name(low: int, high: int, depth: int) -> str | None:
        if low == 0 and depth <= left:
            return left_names[depth]
        return right_names[depth] if high == last and depth <= right else None

    def lift(node: _Node, depth: int) -> _Node:
        """Finish a node and those above it that have no other child, down to ``depth``."""
        while node.depth > depth:
            d = node.depth
            starts_here = not (node.low == 0 and d <= left)
            if node.leaf and not (node.high == last and d <= right):
                node.leaves = 1
            size = sizes[node.low][d - 1] if d else 0
            saved = node.saved + (node.n - starts_here) * size
            shared = name(node.low, node.high, d)
            for row in node.below:
                rows[row][2 if shared else 5] = shared or node.first
            rows.append([part, shared, None, node.first, d, None, node.n, node.children, node.leaves, saved, node.ends])
            up = _Node(node.low, node.high, d - 1, node.first, node.n, None)
            up.children, up.leaf, up.leaves, up.saved, up.below = int(starts_here), False, node.leaves, saved, [len(rows) - 1]
            node = up
        return node

    nodes = [_Node(i, i, len(s), f, n, e) for i, (s, f, n, e) in enumerate(zip(sizes, firsts, counts, ends, strict=True))]
    root = list(range(len(keys)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    shares = np.array([_common(a, b) for a, b in zip(keys, keys[1:], strict=False)], dtype=np.int64)
    for i in np.argsort(-shares, kind="stable").tolist():
        a, b = find(i), find(i + 1)
        one, other = lift(nodes[a], int(shares[i])), lift(nodes[b], int(shares[i]))
        if len(one.below) < len(other.below):
            one.below, other.below = other.below, one.below
        one.below.extend(other.below)
        one.low, one.high = min(one.low, other.low), max(one.high, other.high)
        one.first, one.n, one.ends = min(one.first, other.first), one.n + other.n, one.ends or other.ends
        one.children, one.leaves, one.saved = one.children + other.children, one.leaves + other.leaves, one.saved + other.saved
        one.leaf = one.leaf and other.leaf
        root[b], nodes[a], nodes[b] = a, one, None
    lift(nodes[find(0)], -1)
    return rows


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (``conv_id``, ``turns``, see ``turn_lists``).

    Returns ``conv_id``, the node's smallest conversation; ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, conversations that begin with its turns; ``n_children``; ``n_leaves``, nodes without
    children in its subtree; ``saved_tokens``, the UTF-8 bytes that its subtree shares; and
    ``ends_sha256``, a hash of the ascending, comma-parted ids of the conversations that end there.

    A conversation without turns ends at the root.  Repeated ``conv_id`` values aren't allowed; no conversation gives no node.
    A task holds the turns of one conversation at a time, and only their hashes and sizes when conversations are compared.
    """
    scratch = Scratch(conversations.sparkSession, "prefix-trie")
    sequences = scratch.save(conversations.select(
        "conv_id", F.array_join(F.transform("turns", _unit), "").alias("key"),
        F.transform("turns", lambda t: F.octet_length(t.text)).alias("sizes")), "sequences")
    ranged = _distinct(sequences, scratch).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    ranged = scratch.save(ranged, "ranged")
    # one row for each partition
    order = Window.orderBy("part")
    borders = ranged.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def build(rows: pa.Table, border: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        columns = [rows[c].to_pylist() for c in ("key", "sizes", "first", "n", "ends")]
        found = forest(rows["part"][0].as_py(), *columns, border["before"][0].as_py(), border["after"][0].as_py())
        types = [pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 7, pa.string()]
        names = [x.split()[0] for x in _NODE.split(", ")]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found, strict=True), types, strict=True)], names)

    nodes = scratch.save(ranged.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(build, _NODE), "nodes")
    parts = nodes.where("node IS NOT NULL")
    shared = scratch.save(parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")), "shared")
    ids = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    # a shared node with very many children is looked up once for each partition
    in_part = parts.select("part", F.col("node").alias("parent")).join(ids, "parent")
    own = nodes.where("node IS NULL").join(in_part, ["part", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
    above = shared.join(ids, "parent", "left").withColumn("parent_conv_id", F.col("shared_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return own.select(*columns).unionByName(above.select(*columns))
