"""A trie of conversations: which of them share their first turns.

Training on many conversations that start alike can compute the shared turns once.
A turn's id is a digest of its role and text, of fixed width, so a conversation is a
string of bytes in which every 16 bytes are a turn. Equal conversations are counted
once, the others are sorted and dealt to tasks by range. Each task puts its part into
an adaptive radix tree. A conversation of which only few others share more than the
first turns costs few tree nodes then, however long it is. Tree nodes may start
amid an id; only depths that complete a turn become nodes of the result.

A prefix may lie in several parts. What a part reports of it is made so that parts
add up: each part knows the keys just before and after its own, and counts a child,
a leaf or a text only where no earlier part has already counted it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.shared import stored

#: Bytes of a turn id.
WIDTH = 16
#: Turns of distinct conversations that one task's tree holds, about.
PART_TURNS = 200_000
#: Conversation ids hashed by one aggregated row, to list members of large groups in bounded pieces.
MEMBER_BLOCK = 4096


class RadixNode:
    """A node of an adaptive radix tree. `path` holds all bytes from the parent's
    path to the next branch. Up to 16 children are found by searching their first
    bytes, up to 48 through a table of 256 places, more stand in such a table themselves."""

    __slots__ = ("path", "keys", "index", "children", "entry")

    def __init__(self, path: bytes, entry: object = None):
        self.path, self.entry = path, entry
        self.keys: bytearray | None = bytearray()
        self.index: bytearray | None = None
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is not None:
            at = self.keys.find(byte)
            return self.children[at] if at >= 0 else None
        if self.index is not None:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        return self.children[byte]

    def put(self, node: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte = node.path[0]
        if self.keys is not None:
            at = self.keys.find(byte)
            if at >= 0:
                self.children[at] = node
                return
            self.keys.append(byte)
            self.children.append(node)
            if len(self.keys) > 16:
                self.index = bytearray(256)
                for place, key in enumerate(self.keys):
                    self.index[key] = place + 1
                self.keys = None
        elif self.index is not None:
            if self.index[byte]:
                self.children[self.index[byte] - 1] = node
                return
            self.children.append(node)
            self.index[byte] = len(self.children)
            if len(self.children) > 48:
                self.children = [self.children[place - 1] if place else None for place in self.index]
                self.index = None
        else:
            self.children[byte] = node

    def __iter__(self) -> Iterator[RadixNode]:
        return (c for c in self.children if c is not None)


def insert(root: RadixNode, key: bytes, entry: object) -> None:
    """Put an entry under a key that the tree does not hold yet."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(RadixNode(key[at:], entry))
            return
        path, rest = child.path, key[at:at + len(child.path)]
        if path != rest:
            same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
            fork = RadixNode(path[:same])
            child.path = path[same:]
            fork.put(child)
            node.put(fork)
            child = fork
        node, at = child, at + len(child.path)
    node.entry = entry


def _step(digest: bytes, turn: bytes) -> bytes:
    """Names a prefix by the name of the one before it and its last turn."""
    return hashlib.md5(digest + turn, usedforsecurity=False).digest()


ROOT = bytes(WIDTH)
_NODE = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, "
         "repeated long, once long")


def part_nodes(rows: list[tuple[bytes, list[int], int, int]], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """What one part knows of each prefix of its conversations.

    `rows` are (key, sizes of the turns, number of conversations, smallest id) of
    distinct keys, `before` and `after` the nearest keys of other parts. `repeated`
    sums sizes over a prefix's subtree once for each conversation, `once` only once."""
    tree = RadixNode(b"")
    for key, sizes, convs, first in rows:
        insert(tree, key, (sizes, convs, first))

    # From the top: name each prefix, and note who else holds it.
    names, parents, depths, sizes_of, old, open_end = [ROOT], [-1], [0], [0], [before is not None], [after is not None]
    convs, firsts = [0], [None]
    todo = [(tree, 0, b"")]
    while todo:
        node, at, start = todo.pop()
        path = start + node.path
        for end in range(WIDTH, len(path) + 1, WIDTH):
            turn, depth = path[end - WIDTH:end], depths[at] + 1
            where = slice(WIDTH * (depth - 1), WIDTH * depth)
            names.append(_step(names[at], turn))
            parents.append(at)
            depths.append(depth)
            sizes_of.append(None)
            old.append(old[at] and before[where] == turn)
            open_end.append(open_end[at] and after[where] == turn)
            convs.append(0)
            firsts.append(None)
            at = len(names) - 1
        if node.entry is not None:
            sizes, convs[at], firsts[at] = node.entry
            up = at
            while up > 0 and sizes_of[up] is None:
                sizes_of[up] = sizes[depths[up] - 1]
                up = parents[up]
        rest = path[len(path) - len(path) % WIDTH:]
        todo.extend((child, at, rest) for child in node)

    # From the leaves: a prefix comes after its parent, so children are complete before it.
    n = len(names)
    children, leaves, repeated, once = [0] * n, [0] * n, [0] * n, [0] * n
    below = [False] * n
    for at in range(n - 1, -1, -1):
        if not below[at] and not open_end[at] and not old[at]:
            leaves[at] += 1
        repeated[at] += convs[at] * sizes_of[at]
        if not old[at]:
            once[at] += sizes_of[at]
        up = parents[at]
        if up >= 0:
            below[up] = True
            children[up] += not old[at]
            convs[up] += convs[at]
            firsts[up] = firsts[at] if firsts[up] is None else min(firsts[up], firsts[at])
            leaves[up] += leaves[at]
            repeated[up] += repeated[at]
            once[up] += once[at]
    return {"node": names, "parent": [None if p < 0 else names[p] for p in parents], "depth": depths, "conv_id": firsts,
            "n_convs": convs, "n_children": children, "n_leaves": leaves, "repeated": repeated, "once": once}


def _member_hashes(ended: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the prefixes at which conversations end.

    Ids are joined in blocks first, so a group that holds a third of all
    conversations is hashed from few rows, one after the other."""
    blocks = (ended.groupBy("node", F.floor(F.col("conv_id") / MEMBER_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            names, out = [], []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if now == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node is not None:
                    names.append(node)
                    out.append(sha.hexdigest())
                node, sha = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.binary()), "ends_sha256": pa.array(out, pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([sha.hexdigest()])})

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def turn_trie(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `conversations` has conv_id (unique, not null) and turns, an array of (role,
    text) in order; a null array, role or text counts as empty. Turns are equal if
    role and text are. The columns: conv_id, the smallest id of the conversations that
    start so; depth, the number of turns; parent_conv_id, the conv_id of the sequence
    without its last turn (null for the empty one); n_convs; n_children, the sequences
    that go on by one turn; n_leaves, those below or equal with none after them;
    saved_tokens, the characters that need not be read again if every sequence
    below or equal is read once: for each, its last text for all conversations but one;
    ends_sha256, a SHA-256 of the ids, ascending with commas, of conversations that end here.

    All turns of one conversation meet in one row, with some 20 bytes each. No
    conversations give no rows."""
    text = lambda t, c: F.coalesce(t[c].cast("string"), F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    # The role's length keeps ("ab", "c") apart from ("a", "bc").
    ids = F.transform(turns, lambda t: F.md5(F.concat(F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")).cast("binary")))
    keyed = stored(conversations.select(F.col("conv_id").cast("long"), F.unhex(F.array_join(ids, "")).alias("key"),
                                        F.transform(turns, lambda t: F.length(text(t, "text"))).alias("sizes")), "turn-keys")
    distinct = keyed.groupBy("key", "sizes").agg(F.count("*").alias("convs"), F.min("conv_id").alias("conv_id"))
    total = keyed.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    parts = total // part_turns + 1
    ranged = stored(distinct.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id()), "turn-ranges")

    # One row per part: the last key before it and the first one after it.
    in_order = Window.orderBy("part")
    edges = (ranged.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
             .select("part", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")))
    none = [F.lit(None).cast(ranged.schema[c].dataType).alias(c) for c in ("key", "sizes", "convs", "conv_id")]
    members = ranged.select("part", "key", "sizes", "convs", "conv_id", *(F.lit(None).cast("binary").alias(c) for c in ("before", "after")))

    def grow(part: pa.Table) -> pa.Table:
        rows = part.drop_columns(["part"]).to_pylist()
        edge = next(r for r in rows if r["key"] is None)
        found = part_nodes([(r["key"], r["sizes"], r["convs"], r["conv_id"]) for r in rows if r["key"] is not None],
                           edge["before"], edge["after"])
        return pa.Table.from_pydict(found, schema=pa.schema([(c.split()[0], {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]])
                                                             for c in _NODE.split(", ")]))

    nodes = (members.unionByName(edges.select("part", *none, "before", "after")).groupBy("part").applyInArrow(grow, _NODE)
             .groupBy("node", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "repeated", "once"))))
    nodes = stored(nodes, "turn-nodes")

    name = F.aggregate(F.sequence(F.lit(0), F.size("sizes")), F.lit(ROOT), lambda before, i: F.when(i == 0, before).otherwise(
        F.unhex(F.md5(F.concat(before, F.substring(F.col("key"), (i - 1) * WIDTH + 1, F.lit(WIDTH)))))))
    ends = _member_hashes(keyed.select("conv_id", name.alias("node")))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("repeated") - F.col("once")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
