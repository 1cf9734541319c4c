"""The tree of all conversation openings, to see which turns many conversations share.

A node is a distinct sequence of first turns.  Subtree totals are computed by
time-forward processing: nodes are sorted by reverse level order and every node
sends its total ahead to its parent through a priority queue, which moves sorted
runs to disk when it is full.

1. Openings of more than ``SHARED_BY`` conversations are few.  Cutting the tree
   below them leaves subtrees of bounded width, which are dealt to shards.
2. Each shard passes totals up to the tops of its subtrees.
3. These are added up by parent, and the same pass over the shared openings
   carries them to the root.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.llm.common import store

# Openings of more conversations than this lie above the cut.
SHARED_BY = 1000
# Messages that a task's queue keeps in memory.
QUEUE_ROOM = 200_000
_KEY = ["depth", "h1", "h2"]
_PARENT = ["p1", "p2"]


def turn_openings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, h1, h2, p1, p2, words, last`` for every row of ``turns``.

    ``h1, h2`` hash the first ``depth`` turns and ``p1, p2`` all but the last of
    them; ``words`` counts the words of that last turn, and ``last`` tells if the
    conversation ends there.  Turns are ordered by turn number (null first), then
    role and text.  A null role or text reads as empty.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = ["depth", "role", "text"]
    return (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .withColumns({"depth": F.row_number().over(ordered).cast("long"), "last": F.lead(F.lit(1)).over(ordered).isNull()})
        .withColumns({"t1": F.xxhash64(F.lit(1), *tagged), "t2": F.xxhash64(F.lit(2), *tagged)})
        .withColumns({"h1": F.bit_xor("t1").over(so_far), "h2": F.bit_xor("t2").over(so_far)})
        .select("conv_id", *_KEY, F.expr("h1 ^ t1").alias("p1"), F.expr("h2 ^ t2").alias("p2"),
                F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), "last")
    )


class SpillingQueue:
    """Messages taken in order of their receiver; beyond ``room`` they wait in sorted runs on disk.

    A message is a tuple of integers that starts with the three of its receiver.
    """

    def __init__(self, room: int):
        self.room = room
        self.held: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, message: tuple) -> None:
        if len(self.held) >= self.room:
            # The file has no name and goes with the task.
            file = tempfile.TemporaryFile()
            np.array(sorted(self.held), dtype=np.int64).tofile(file)
            file.seek(0)
            self._advance(len(self.runs), self._read(file, len(message)))
            self.held = []
        heapq.heappush(self.held, message)

    @staticmethod
    def _read(file, width: int) -> Iterator[tuple]:
        while len(block := np.fromfile(file, dtype=np.int64, count=width * 4096)):
            yield from map(tuple, block.reshape(-1, width).tolist())

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        if (message := next(run, None)) is not None:
            heapq.heappush(self.runs, (message, number, id(run), run))

    def take(self, receiver: tuple) -> Iterator[tuple]:
        """Remove and return the messages to ``receiver``, the least that any message has."""
        while self.held and self.held[0][:3] == receiver:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][:3] == receiver:
            message, number, _, run = heapq.heappop(self.runs)
            self._advance(number, run)
            yield message


_TOTALS = "n_children long, n_leaves long, saved_tokens long"
_NODE = f"conv_id long, depth long, h1 long, h2 long, p1 long, p2 long, n_convs long, top boolean, {_TOTALS}"


def _pass_up(room: int):
    """Add to every node what its children send; nodes come deepest first, the tops of subtrees send nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(room)
        for batch in batches:
            totals = []
            for depth, h1, h2, p1, p2, top, children, leaves, saved in zip(*(batch.column(c).to_pylist() for c in (
                    *_KEY, *_PARENT, "top", "n_children", "n_leaves", "saved_tokens")), strict=True):
                for message in queue.take((-depth, h1, h2)):
                    children, leaves, saved = children + message[3], leaves + message[4], saved + message[5]
                leaves = leaves or 1
                totals.append((children, leaves, saved))
                if not top:
                    queue.push((1 - depth, p1, p2, 1, leaves, saved))
            if totals:
                columns = [pa.array(c, pa.int64()) for c in zip(*totals, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], names=batch.schema.names)
    return run


def _deepest_first(nodes: DataFrame, room: int) -> DataFrame:
    names = [field.split()[0] for field in _NODE.split(", ")]
    return nodes.select(names).sortWithinPartitions(F.desc("depth"), "h1", "h2").mapInArrow(_pass_up(room), _NODE)


def subtree_totals(openings: DataFrame, nodes: DataFrame, shared_by: int = SHARED_BY, room: int = QUEUE_ROOM) -> DataFrame:
    """``nodes`` with ``n_children, n_leaves, saved_tokens`` summed over each subtree."""
    shared = store(nodes.where((F.col("n_convs") > shared_by) | (F.col("depth") == 0)), "shared-openings")
    parents = shared.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"))
    # Every conversation leaves the shared openings at one node, the top of its subtree.
    tops = (
        openings.join(parents, ["depth", *_PARENT]).join(shared.select(_KEY), _KEY, "left_anti")
        .select("conv_id", F.struct(_KEY).alias("subtree"))
    )
    below = nodes.join(shared.select(_KEY), _KEY, "left_anti").join(tops, "conv_id")
    below = below.withColumn("top", F.struct(_KEY) == F.col("subtree")).repartition("subtree")
    lower = store(_deepest_first(below, room), "subtrees")
    sent = lower.where("top").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(
        F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    above = shared.join(sent, _KEY, "left").withColumns({
        "top": F.col("depth") == 0, "n_children": F.coalesce("c", F.lit(0)).cast("long"), "n_leaves": F.coalesce("l", F.lit(0)).cast("long"),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("s", F.lit(0))})
    return lower.unionByName(_deepest_first(above.repartition(1), room))


def ends_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ascending, comma-joined ``conv_id`` of each node's rows in ``ends``.

    Ids are joined in blocks of 65,536 values, and blocks are hashed one after
    another, so that a node where very many conversations end needs little memory.
    """
    blocks = ends.groupBy(*_KEY, F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (*key, h.hexdigest()), strict=True)) for key, h in done], schema)

        names = [*_KEY, "ends_sha256"]
        schema = pa.schema([*((c, pa.int64()) for c in _KEY), ("ends_sha256", pa.string())])
        current = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids")), strict=True):
                if current and current[0] == key:
                    current[1].update(b"," + ids.encode())
                else:
                    done += [current] if current else []
                    current = (key, hashlib.sha256(ids.encode()))
            yield rows(done)
        if current:
            yield rows([current])

    return blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "block").select(*_KEY, "ids").mapInArrow(
        digest, "depth long, h1 long, h2 long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shared_by: int = SHARED_BY, room: int = QUEUE_ROOM) -> DataFrame:
    """One row per node of the tree of openings, the textless root included.

    ``turns`` holds ``conv_id, turn, role, text``; every row is a turn, repeated
    ones too, and rows without a ``conv_id`` are left out.  ``conversations``
    (``conv_id``) may add conversations without turns.  Columns: ``conv_id``, the
    node's smallest member; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs`` members, ``n_children``, ``n_leaves`` in the subtree;
    ``saved_tokens``, the words that its turns repeat, counted once for every
    member but one; ``ends_sha256``, a digest of the members that end there.  No
    conversations give no rows.
    """
    openings = store(turn_openings(turns), "openings")
    everyone = openings.where("last").select("conv_id", *_KEY)
    if conversations is not None:
        zero = [F.lit(0).cast("long").alias(c) for c in _KEY]
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.unionByName(silent.select("conv_id", *zero))
    everyone = store(everyone, "conversation-ends")
    least = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    none = F.lit(0).cast("long")
    root = everyone.agg(*least).where("n_convs > 0").withColumns(dict.fromkeys([*_KEY, *_PARENT, "words"], none))
    nodes = openings.groupBy(_KEY).agg(*least, *(F.first(c).alias(c) for c in (*_PARENT, "words"))).unionByName(root)
    nodes = store(nodes.withColumns({
        "top": F.lit(False), "n_children": none, "n_leaves": none, "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}).drop("words"), "nodes")
    totals = subtree_totals(openings, nodes, shared_by, room)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return totals.join(parents, ["depth", *_PARENT], "left").join(ends_digests(everyone), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
