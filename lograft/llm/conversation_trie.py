"""Prefix trie of conversations: what they share, turn by turn.

Conversations that start with the same turns share a path from the root, so a
server that keeps the state of a prefix computes each shared turn once.  The
trie tells how much that saves, where conversations branch and where they end.

Conversations are sorted by their turns and dealt to tasks in ranges, so even a
very common first turn is spread.  Each task builds a z-fast trie (Belazzougui,
Boldi and Vigna, SPIRE 2010) of its range: a compacted trie whose nodes are
found in a hash table at their two-fattest depth, by a binary search over
depths.  Its edges are then expanded into one node per turn.  Only the nodes on
the path between two ranges lie in several tasks; their figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.common import partitions, saved
from lograft.operators.joins import broadcast_if_small
from lograft.session import materialize, ship_package

TURN_BYTES = 16
NO_ENDS = hashlib.sha256().hexdigest()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A compacted node: the first ``depth`` turns of ``path``; ``chars`` holds the length of each turn."""

    __slots__ = ("parent", "path", "chars", "depth", "children", "members", "least", "ends")

    def __init__(self, parent: Node | None, path: bytes, chars: list[int], depth: int):
        self.parent, self.path, self.chars, self.depth = parent, path, chars, depth
        self.children: dict[bytes, Node] = {}
        self.members, self.least, self.ends = 0, None, None


class ZFastTrie:
    def __init__(self):
        self.root = Node(None, b"", [], 0)
        self.handles: dict[bytes, Node] = {}

    @staticmethod
    def _handle(path: bytes, depth: int) -> bytes:
        return xxhash.xxh3_128_digest(path[:depth * TURN_BYTES])

    def _handle_of(self, node: Node) -> bytes:
        return self._handle(node.path, two_fattest(node.parent.depth, node.depth))

    def locate(self, path: bytes, start: Node | None = None) -> Node:
        """The deepest node whose turns all begin ``path``; ``start`` is one of them."""
        found = start or self.root
        low, high = found.depth, len(path) // TURN_BYTES
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(self._handle(path, depth))
            if node and path.startswith(node.path[:node.depth * TURN_BYTES]):
                found, low = node, node.depth
            else:
                high = depth - 1
        return found

    def _attach(self, node: Node, parent: Node) -> None:
        node.parent = parent
        parent.children[node.path[parent.depth * TURN_BYTES:(parent.depth + 1) * TURN_BYTES]] = node
        self.handles[self._handle_of(node)] = node

    def insert(self, batch: list[tuple[bytes, list[int]]]) -> list[Node]:
        """Add paths; returns the node at which each one ends."""
        exits = [self.locate(path) for path, _ in batch]
        ends = []
        for (path, chars), above in zip(batch, exits):
            above = self.locate(path, above)  # earlier paths of the batch may have added nodes below
            length = len(path) // TURN_BYTES
            below = above.children.get(path[above.depth * TURN_BYTES:(above.depth + 1) * TURN_BYTES])
            if below:  # the path leaves the edge to this node
                del self.handles[self._handle_of(below)]
                fork = Node(None, below.path, below.chars, shared_turns(below.path, path))
                self._attach(fork, above)
                self._attach(below, fork)
                above = fork
            if above.depth < length:
                leaf = Node(None, path, chars, length)
                self._attach(leaf, above)
                above = leaf
            ends.append(above)
        return ends

    def top_down(self) -> list[Node]:
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        return order


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


OUT = {"node": "binary", "parent": "binary", "depth": "long", "conv_id": "long", "parent_conv_id": "long", "n_convs": "long",
       "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "piece": "string"}
_ARROW = pa.schema([(k, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[v]) for k, v in OUT.items()])


def _expand(trie: ZFastTrie, before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """One row per turn of each edge.

    ``before`` and ``after`` are the paths next to this range.  A node that one
    of them has too is named by its ``node`` digest, so that its parts can be
    added up.  It is counted where it first occurs, and a path that ``after``
    repeats or continues is no leaf yet.
    """
    def with_neighbour(path: bytes, neighbour: bytes | None) -> int:
        return -1 if neighbour is None else shared_turns(path, neighbour)

    order = trie.top_down()
    leaves, saved_below, first_turns, expanded = {}, {}, {}, []
    for node in reversed(order):
        known, open_until = with_neighbour(node.path, before), with_neighbour(node.path, after)
        for child in node.children.values():
            node.members += child.members
            node.least = _least(node.least, child.least)
        n_leaves = leaves.pop(node, 0) if node.children else int(open_until < node.depth)
        saved_tokens, n_children = saved_below.pop(node, 0), first_turns.pop(node, 0)
        top = node.parent.depth if node.parent else -1
        for depth in range(node.depth, top, -1):
            new = int(depth > known)
            saved_tokens += (node.members - new) * node.chars[depth - 1] if depth else 0
            is_shared, parent_shared = depth <= max(known, open_until), depth - 1 <= max(known, open_until)
            above = node if depth - 1 > top else node.parent
            expanded.append((node, depth, above, is_shared, parent_shared, n_children, n_leaves, saved_tokens))
            n_children = new
        if node.parent:
            leaves[node.parent] = leaves.get(node.parent, 0) + n_leaves
            saved_below[node.parent] = saved_below.get(node.parent, 0) + saved_tokens
            first_turns[node.parent] = first_turns.get(node.parent, 0) + n_children
    for node, depth, above, is_shared, parent_shared, n_children, n_leaves, saved_tokens in expanded:
        ends = node.ends if depth == node.depth else None
        yield (trie._handle(node.path, depth) if is_shared else None,
               trie._handle(node.path, depth - 1) if parent_shared and depth else None, depth, node.least,
               above.least if depth and not parent_shared else None, node.members, n_children, n_leaves, saved_tokens,
               ends or (None if is_shared else NO_ENDS), None)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of conversations sorted by path and id, and pieces of id lists that cross its borders."""
    trie, node, before, after = ZFastTrie(), None, None, None
    digest = hashlib.sha256()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

    for batch in batches:
        if not batch.num_rows:
            continue
        before, after = batch.column("before")[0].as_py(), batch.column("after")[0].as_py()
        rows = zip(batch.column("path").to_pylist(), batch.column("chars").to_pylist(), batch.column("conv_id").to_pylist())
        runs = [(path, [(chars, i) for _, chars, i in run]) for path, run in groupby(rows, lambda r: r[0])]
        pieces = []
        for (path, run), end in zip(runs, trie.insert([(path, run[0][0]) for path, run in runs])):
            ids = [i for _, i in run if i is not None]
            end.members += len(run)
            end.least = _least(end.least, min(ids, default=None))
            text = ",".join(map(str, ids))
            if path in (before, after):
                pieces.append((trie._handle(path, end.depth), *[None] * 2, min(ids, default=None), *[None] * 6, text))
                continue
            if end is not node:
                node, digest = end, hashlib.sha256()
                started = False
            digest.update(("," if started and text else "").encode() + text.encode())
            started = started or bool(text)
            end.ends = digest.hexdigest()
        if pieces:
            yield table(pieces)
    if trie.root.members or trie.root.children:
        rows = []
        for row in _expand(trie, before, after):
            rows.append(row)
            if len(rows) == 10_000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each node; rows are sorted by node and first id."""
    node, digest, started = None, None, False
    names = ["of", "pieces_sha256"]
    for batch in batches:
        done = []
        for name, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest, started = name, hashlib.sha256(), False
            if piece:
                digest.update((f",{piece}" if started else piece).encode())
                started = True
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                         names)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations, one row per node of their trie.

    ``conversations`` has one row per conversation: conv_id (long) and turns
    (array of structs with role and text).  A NULL or empty list is a
    conversation without turns, which ends at the root; a NULL role or text
    counts as empty.  Rows that repeat an id are separate members.  A NULL
    conv_id is a member too, but is left out of ``ends_sha256`` and is the
    smallest only where there is no other.  An empty table has no nodes.

    Returns conv_id (smallest member), depth (turns from the root),
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (characters of repeated turns in the subtree
    that need no second computation) and ends_sha256 (hash of the ascending
    ids that end at the node, joined by commas).
    """
    spark = conversations.sparkSession
    ship_package(spark)

    def turn_digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    turns = F.coalesce("turns", F.array())
    paths = conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0))).alias("chars"))
    ranged = materialize(paths.repartitionByRange(partitions(spark), "path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .withColumn("range", F.spark_partition_id()))
    in_order = Window.orderBy("of")  # one row per partition
    borders = (ranged.groupBy(F.col("range").alias("of")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select("of", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    parts = saved(ranged.join(F.broadcast(borders), F.col("range") == F.col("of"))
                  .select("conv_id", "path", "chars", "before", "after")
                  .mapInArrow(_build, ", ".join(f"{k} {v}" for k, v in OUT.items())), "trie-parts")

    hashed = (parts.where("piece IS NOT NULL").select("node", "conv_id", "piece").repartition(partitions(spark), "node")
              .sortWithinPartitions("node", "conv_id").mapInArrow(_hash_pieces, "of binary, pieces_sha256 string"))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    between = (parts.where("piece IS NULL AND node IS NOT NULL").groupBy("node", "parent", "depth")
               .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures], F.max("ends_sha256").alias("ends")))
    between = materialize(between.join(hashed, F.col("node") == F.col("of"), "left")
                          .withColumn("ends_sha256", F.coalesce("pieces_sha256", "ends", F.lit(NO_ENDS))))
    columns = ["conv_id", "depth", "parent", "parent_conv_id", *figures, "ends_sha256"]
    nodes = (parts.where("piece IS NULL AND node IS NULL").select(columns)
             .union(between.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)))
    parents = broadcast_if_small(between.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id")))
    return (nodes.join(parents, F.col("parent") == F.col("above"), "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), *figures, "ends_sha256"))
