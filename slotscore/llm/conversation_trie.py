"""The tree of shared conversation beginnings.

Conversations that start with the same turns share a path from the root; a
node stands for one distinct sequence of first turns.  It shows which
beginnings many conversations have in common and how many words a model need
not read again when shared beginnings are processed once.

1. Each turn gets its depth and a key of all turns up to it.
2. Conversations are dealt out by their first turns, so that those which share
   a beginning lie side by side, in shards of a limited number of turns.  Each
   shard numbers its distinct turns, packs a double-array trie over them and
   walks it for the shard's nodes.
3. Only nodes near the root can lie in several shards.  The counts of equal
   nodes are added up globally, so it doesn't matter where a shard was cut,
   however many conversations share a beginning.
4. Sums over subtrees need no walk upwards: a node belongs to its smallest
   conversation, whose nodes form the lower end of its path.  Each conversation
   adds what it owns to the nodes above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscore.llm.double_array import DoubleArrayTrie, Sequences
from slotscore.llm.storage import stored
from slotscore.llm.text_columns import word_count

# A longer conversation continues as a path below its own prefix.
SEGMENT_TURNS = 1024
# Turns that one trie holds at most, besides those of one last segment.
SHARD_TURNS = 1 << 20
# Leading turns by which conversations are dealt out.
LEADING_TURNS = 4

PARTIAL_NODES = (
    "key_a long, key_b long, parent_a long, parent_b long, depth int, n_words long, conv_id long, n_convs long"
)


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes`` has one row per node, ``ends`` one per conversation with the
    node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and the key of its conversation up to there.

    A key combines the hashes of all (depth, turn) pairs, 128 bits in all.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("turn_key"),
        F.xxhash64(text, role, F.lit(1)).alias("_other_key"),
        word_count(text).alias("n_words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_key", "_other_key")
    rows = rows.withColumn("depth", F.row_number().over(order))
    up_to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own_a, own_b = F.xxhash64("turn_key", "depth"), F.xxhash64("_other_key", "depth")
    return rows.select(
        "conv_id",
        "depth",
        "turn_key",
        "n_words",
        F.bit_xor(own_a).over(up_to_here).alias("key_a"),
        F.bit_xor(own_b).over(up_to_here).alias("key_b"),
        own_a.alias("own_a"),
        own_b.alias("own_b"),
    )


def _segments(prefixes: DataFrame, turnless: DataFrame, segment_turns: int) -> DataFrame:
    """Conversations as arrays of turns, the key before the first turn beside
    them; one without turns has empty arrays."""
    turn = F.struct("depth", "turn_key", "key_a", "key_b", "n_words")
    above = F.min(F.struct("depth", F.expr("key_a ^ own_a").alias("a"), F.expr("key_b ^ own_b").alias("b")))
    number = F.expr(f"cast((depth - 1) div {segment_turns} as int)").alias("segment")
    grouped = prefixes.groupBy("conv_id", number).agg(F.sort_array(F.collect_list(turn)).alias("turns"), above.alias("above"))
    filled = grouped.select(
        "conv_id",
        (F.col("segment") * segment_turns).alias("above_depth"),
        F.col("above.a").alias("above_a"),
        F.col("above.b").alias("above_b"),
        *[F.col(f"turns.{c}").alias(c) for c in ("turn_key", "key_a", "key_b", "n_words")],
    )
    nothing = F.array().cast("array<long>")
    empty = turnless.select(
        "conv_id",
        F.lit(0).alias("above_depth"),
        *[F.lit(0).cast("long").alias(c) for c in ("above_a", "above_b")],
        *[nothing.alias(c) for c in ("turn_key", "key_a", "key_b", "n_words")],
    )
    return filled.unionByName(empty)


def _dense(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Numbers 0, 1, ... for the distinct keys, in order of their first place."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    lowest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(lowest, inverse, places)
    rank = np.empty(len(lowest), np.int64)
    rank[np.argsort(lowest, kind="stable")] = np.arange(len(lowest))
    return rank[inverse]


def _shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """The nodes of some conversations, with this shard's share of their counts."""
    shard = shard.combine_chunks()
    rows = shard.num_rows
    lengths = np.diff(shard.column("turn_key").combine_chunks().offsets.to_numpy())

    def flat(column: str) -> np.ndarray:
        return shard.column(column).combine_chunks().flatten().to_numpy()

    def whole(column: str) -> np.ndarray:
        return shard.column(column).to_numpy()

    # Each sequence starts with the node below which the segment hangs.
    first = np.concatenate(([0], np.cumsum(lengths + 1)))
    heads = first[:-1]
    is_turn = np.ones(first[-1], bool)
    is_turn[heads] = False

    def joined(head: np.ndarray, turns: np.ndarray) -> np.ndarray:
        out = np.empty(first[-1], np.int64)
        out[heads], out[is_turn] = head, turns
        return out

    key_a, key_b = joined(whole("above_a"), flat("key_a")), joined(whole("above_b"), flat("key_b"))
    step = np.arange(first[-1]) - np.repeat(heads, lengths + 1)
    ids = np.empty(first[-1], np.int64)
    # Siblings stand side by side when all sequences are read depth by depth.
    ids[is_turn] = _dense(flat("turn_key"), (step * rows + np.repeat(np.arange(rows), lengths + 1))[is_turn])
    ids[heads] = _dense(whole("above_a"), np.arange(rows))
    trie = DoubleArrayTrie(Sequences(ids, first))

    conv_ids, above_depth = whole("conv_id"), whole("above_depth").astype(np.int64)
    count = np.zeros(len(trie.check), np.int64)
    least = np.full(len(trie.check), np.iinfo(np.int64).max)
    place = np.full(len(trie.check), -1, np.int64)
    depth = np.zeros(len(trie.check), np.int64)
    for level, (held, places, slots) in enumerate(trie.walk()):
        if not level:
            held, places, slots = (x[above_depth[held] == 0] for x in (held, places, slots))
        np.add.at(count, slots, 1)
        np.minimum.at(least, slots, conv_ids[held])
        place[slots], depth[slots] = places, above_depth[held] + level
    found = np.flatnonzero(count)
    at = place[found]
    below = np.maximum(at - 1, 0)
    words = joined(np.zeros(rows, np.int64), flat("n_words"))
    is_root = depth[found] == 0
    return pa.RecordBatch.from_pydict(
        {
            "key_a": key_a[at],
            "key_b": key_b[at],
            "parent_a": pa.array(key_a[below], mask=is_root),
            "parent_b": pa.array(key_b[below], mask=is_root),
            "depth": depth[found].astype(np.int32),
            "n_words": words[at],
            "conv_id": least[found],
            "n_convs": count[found],
        }
    )


def _shards(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            offsets = batch.column("turn_key").offsets.to_numpy()
            start = 0
            while start < batch.num_rows:
                room = offsets[start] + max(shard_turns - turns, 1)
                end = min(max(int(np.searchsorted(offsets, room)), start + 1), batch.num_rows)
                held.append(batch.slice(start, end - start))
                turns += int(offsets[end] - offsets[start])
                start = end
                if turns >= shard_turns:
                    yield _shard_nodes(pa.Table.from_batches(held))
                    held, turns = [], 0
        if sum(b.num_rows for b in held):
            yield _shard_nodes(pa.Table.from_batches(held))

    return run


def _same(left: str, right: str) -> Column:
    return (F.col(f"{left}_a") == F.col(f"{right}_a")) & (F.col(f"{left}_b") == F.col(f"{right}_b"))


def _add_subtree_sums(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_words`` over each node's subtree.

    A node's owner is its smallest conversation.  What an owner holds from a
    node downwards is a running sum along one path; all other owners that pass
    the node hold everything of theirs below it.
    """
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leaf = (F.col("n_children") == 0).cast("long")
    saved = (F.col("n_convs") - 1) * F.col("n_words")
    own = stored(
        nodes.withColumns({"_leaves": F.sum(leaf).over(upwards), "_saved": F.sum(saved).over(upwards)}), "owned-nodes"
    )
    tops = own.groupBy("conv_id").agg(F.min(F.struct("depth", "_leaves", "_saved")).alias("_top")).where("_top.depth > 0")
    above = prefixes.select("conv_id", "depth", "key_a", "key_b").join(tops, "conv_id").where("depth < _top.depth")
    roots = tops.select("_top", F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"))
    others = above.select("_top", "key_a", "key_b").union(roots).groupBy("key_a", "key_b")
    others = others.agg(F.sum("_top._leaves").alias("_more_leaves"), F.sum("_top._saved").alias("_more_saved"))
    return own.join(others, ["key_a", "key_b"], "left").withColumns(
        {
            "n_leaves": F.col("_leaves") + F.coalesce("_more_leaves", F.lit(0)),
            "saved_words": F.col("_saved") + F.coalesce("_more_saved", F.lit(0)),
        }
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> ConversationTrie:
    """The tree of conversation beginnings of ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first; turns that
    repeat a number stand in a fixed order.  Null roles and texts count as
    empty.  Rows without ``conv_id`` are left out.  ``conversations`` may list
    further conv_ids, which have no turns and end at the root.  Without any
    conversation there are no nodes.

    Nodes: ``node`` and ``parent`` (keys; the root has no parent), ``conv_id``
    (its smallest conversation, whose first ``depth`` turns spell the node),
    ``parent_conv_id``, ``n_words`` of the last turn, ``n_convs``,
    ``n_children``, and over the subtree with the node itself ``n_leaves`` and
    ``saved_words``, the words that need no second reading.  Ends: ``node``,
    ``conv_id``.
    """
    prefixes = stored(_turn_prefixes(turns), "turn-prefixes")
    listed = (turns.limit(0) if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id"))
    turnless = listed.where("conv_id is not null").distinct().join(prefixes.select("conv_id"), "conv_id", "left_anti")
    segments = _segments(prefixes, turnless, segment_turns)
    dealt = segments.repartitionByRange(
        "above_a", F.slice("turn_key", 1, LEADING_TURNS), F.try_element_at("key_a", F.lit(-1)), "conv_id"
    ).sortWithinPartitions("above_a", "turn_key", "conv_id")
    partial = dealt.mapInArrow(_shards(shard_turns), PARTIAL_NODES)
    nodes = stored(
        partial.groupBy("key_a", "key_b").agg(
            *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "depth", "n_words")],
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
        ),
        "trie-nodes",
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), ["key_a", "key_b"], "left")
    nodes = _add_subtree_sums(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), prefixes)
    parents = nodes.select(
        F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id")
    )
    node, parent = F.struct("key_a", "key_b").alias("node"), F.struct("parent_a", "parent_b").alias("parent")
    named = nodes.join(parents, _same("parent", "above"), "left").select(
        node,
        F.when(F.col("depth") > 0, parent).alias("parent"),
        "conv_id",
        "depth",
        "parent_conv_id",
        *("n_words", "n_convs", "n_children", "n_leaves", "saved_words"),
    )
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key_a", "key_b")).alias("last"))
    ends = last.select(F.struct("last.key_a", "last.key_b").alias("node"), "conv_id")
    root = F.struct(F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"))
    return ConversationTrie(named, ends.union(turnless.select(root, "conv_id")))
