"""A trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node, with the conversations that
start with it.  A trainer or server that keeps a node's state needs its tokens
once and not once for each conversation.

Steps:

1. Each conversation becomes a path of turn digests, so texts travel no further.
2. A small sample of paths, in order, splits all paths into ranges.  The trie of
   these splitters is the skeleton: it holds every node whose conversations lie in
   more than one range.  It is sent to all tasks.
3. Each task walks its ranges in order, with one open node for each depth, and
   finishes all nodes outside the skeleton.  For skeleton nodes it gives what its
   own range adds.
4. These parts are summed for each skeleton node and carried from the deepest
   nodes up to the root.

Conversations that are copies of each other are split between ranges by their ids,
so a group of copies, however large, is shared by many tasks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digisales.session import written

# A range holds about this many turns.
RANGE_TURNS = 200_000
# Sampled paths for each range, of which one splits.
SAMPLED = 4
# Ids of one node's conversations travel in pieces of about this many bytes.
PIECE_BYTES = 1 << 16

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_tokens long, ends binary"
)
FINISHED, PART, ENDS = 0, 1, 2
GROWN = f"kind int, skeleton long, n_words long, {NODE}"
NO_ENDS = hashlib.sha256().digest()


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, words)``: the digest and word count of each conversation's turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    said = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), word_count(text).alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = said.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.col("said.digest").alias("path"), F.col("said.words").alias("words"))


def splitters(paths: DataFrame) -> list[tuple[list[bytes], int]]:
    """Ascending ``(path, conv_id)`` that split the paths into ranges of about ``RANGE_TURNS`` turns."""
    turns = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    ranges = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns // RANGE_TURNS)
    sample = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLED * ranges)
    found = sorted(([bytes(x) for x in r.path], r.conv_id) for r in sample.collect())
    return found[SAMPLED - 1 :: SAMPLED]


def skeleton_of(splits: list[tuple[list[bytes], int]]) -> dict[tuple[int, bytes], int]:
    """``(parent, digest) -> node`` for every node above a splitter; 0 is the root, and parents have smaller numbers."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in splits:
        at = 0
        for digest in path:
            at = nodes.setdefault((at, digest), len(nodes) + 1)
    return nodes


def _ranged(batches: Iterator[pa.RecordBatch], splits: list[tuple[list[bytes], int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        place = pa.array([bisect_right(splits, key) for key in keys], pa.int32())
        yield pa.RecordBatch.from_arrays([place, *batch.columns], ["place", *batch.schema.names])


class _Open:
    """A node whose conversations are being read."""

    __slots__ = ("skeleton", "words", "first", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, words: int) -> None:
        self.skeleton, self.words = skeleton, words
        self.first, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = None
        self.waiting: list[list] = []

    def add(self, first: int, n: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n += n


def _common(a: list[bytes], b: list[bytes]) -> int:
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class _Walk:
    """One pass over sorted paths; ``rows`` gathers what is finished."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]) -> None:
        self.skeleton = skeleton
        self.open: list[_Open] = []
        self.path: list[bytes] = []
        self.rows: list[list] = []

    def close_to(self, depth: int) -> None:
        """Finish the open nodes deeper than ``depth``; -1 finishes the root too."""
        while len(self.open) - 1 > depth:
            node = self.open.pop()
            at = len(self.open)
            if node.skeleton is not None:
                self._send_ends(node)
                self.rows.append([PART, node.skeleton, node.words, node.first, at, None, node.n, node.children, node.leaves, node.saved, None])
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
            ends = node.ends.digest() if node.ends else NO_ENDS
            row = [FINISHED, None, None, node.first, at, None, node.n, node.children, leaves, saved, ends]
            for child in node.waiting:
                child[5] = node.first
            self.rows += node.waiting
            parent = self.open[-1]
            parent.add(node.first, node.n)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved
            if parent.skeleton is None:
                parent.waiting.append(row)
            else:
                row[1] = parent.skeleton
                self.rows.append(row)

    def _send_ends(self, node: _Open) -> None:
        if node.ends:
            ids = ",".join(map(str, node.ends)).encode()
            self.rows.append([ENDS, node.skeleton, None, node.ends[0], *[None] * 6, ids])
        node.ends = None

    def read(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        if not self.open:
            self.open, self.path = [_Open(0, 0)], []
        shared = _common(self.path, path)
        self.close_to(shared)
        for digest, n in zip(path[shared:], words[shared:], strict=True):
            above = self.open[-1].skeleton
            self.open.append(_Open(None if above is None else self.skeleton.get((above, digest)), n))
        last = self.open[-1]
        last.add(conv_id, 1)
        if last.skeleton is None:
            if last.ends is None:
                last.ends = hashlib.sha256(str(conv_id).encode())
            else:
                last.ends.update(f",{conv_id}".encode())
        else:
            last.ends = last.ends or []
            last.ends.append(conv_id)
            if len(last.ends) * 8 >= PIECE_BYTES:
                self._send_ends(last)
        self.path = path


def _grown(batches: Iterator[pa.RecordBatch], skeleton: dict[tuple[int, bytes], int]) -> Iterator[pa.RecordBatch]:
    """Finished nodes, and each range's part of the skeleton nodes, from paths in order of range, path and id."""
    walk, current = _Walk(skeleton), None
    for batch in batches:
        for place, conv_id, path, words in zip(*[batch.column(c).to_pylist() for c in ("place", "conv_id", "path", "words")], strict=True):
            if place != current:
                walk.close_to(-1)
                current = place
            walk.read(conv_id, path, words)
        yield _as_batch(walk)
    walk.close_to(-1)
    yield _as_batch(walk)


FIELDS = pa.schema(
    [("kind", pa.int32()), *[(name.split()[0], pa.int64()) for name in GROWN.split(",")[1:-1]], ("ends", pa.binary())]
)


def _as_batch(walk: _Walk) -> pa.RecordBatch:
    columns = list(zip(*walk.rows, strict=True)) or [()] * len(FIELDS)
    walk.rows = []
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS, strict=True)], schema=FIELDS)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(skeleton, ends)``: one checksum over all pieces of a node, which come in order."""
    node, sums = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if at != node:
                if node is not None:
                    done.append((node, sums.digest()))
                node, sums = at, hashlib.sha256(ids)
            else:
                sums.update(b"," + ids)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in ((0, pa.int64()), (1, pa.binary()))], ["skeleton", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([sums.digest()], pa.binary())], ["skeleton", "ends"])


def skeleton_nodes(grown: DataFrame, skeleton: dict[tuple[int, bytes], int]) -> list[tuple]:
    """``(skeleton, *NODE without ends)`` of each skeleton node: its ranges' parts, summed from the deepest node up."""
    parts = grown.filter(F.col("kind") == PART).groupBy("skeleton").agg(
        F.min("conv_id").alias("first"), F.max("depth").alias("depth"), F.max("n_words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    nodes = {r.skeleton: r.asDict() for r in parts.collect()}
    above = {node: parent for (parent, _), node in skeleton.items()}
    for at in sorted(nodes, reverse=True):
        node = nodes[at]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if at:
            parent = nodes[above[at]]
            parent["first"] = node["first"] if parent["first"] is None else min(parent["first"], node["first"])
            parent["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]
    return [
        (at, n["first"], n["depth"], nodes[above[at]]["first"] if at else None, n["n_convs"], n["n_children"], n["n_leaves"], n["saved_tokens"])
        for at, n in nodes.items()
    ]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` needs ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other
    columns are ignored.  ``conversations`` may name further ``conv_id``, which have no
    turns.  Returns ``conv_id`` (the smallest conversation that starts with the node),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it, or itself), ``saved_tokens`` (words that
    need not be read again, over the node and all below) and ``ends_sha256`` (checksum of the
    ascending ids of the conversations that end here, joined by commas).

    Turns go by number, null first, and equal numbers by a digest of role and text.  A null
    role or text is an empty one.  Turns without a ``conv_id`` are left out; repeated rows are
    turns of their own.  No conversations give no rows.  A conversation travels as 16 bytes
    for each turn, so that much must fit in a task's memory.
    """
    spark = turns.sparkSession
    paths = written(turn_paths(turns, conversations), "turn-paths")
    splits = splitters(paths)
    skeleton = skeleton_of(splits)
    ranged = paths.mapInArrow(partial(_ranged, splits=splits), "place int, conv_id long, path array<binary>, words array<long>")
    ranged = ranged.repartition("place").sortWithinPartitions("place", "path", "conv_id")
    grown = written(ranged.mapInArrow(partial(_grown, skeleton=skeleton), GROWN), "trie-nodes")
    columns = [name.split()[0] for name in NODE.split(",")[:-1]]
    top = spark.createDataFrame(skeleton_nodes(grown, skeleton), "skeleton long, " + NODE.rpartition(",")[0])
    pieces = grown.filter(F.col("kind") == ENDS).select("skeleton", "ends", "conv_id")
    pieces = pieces.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").select("skeleton", "ends")
    ends = pieces.mapInArrow(_hashed, "skeleton long, ends binary")
    whole = top.join(ends, "skeleton", "left").select(*columns, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"))
    # The skeleton is as large as the splitters, which every task holds.
    parents = F.broadcast(top.select("skeleton", F.col("conv_id").alias("top_conv_id")))
    below = grown.filter(F.col("kind") == FINISHED).join(parents, "skeleton", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(*columns, "ends")
    return whole.unionByName(below).select(*columns, F.lower(F.hex("ends")).alias("ends_sha256"))
