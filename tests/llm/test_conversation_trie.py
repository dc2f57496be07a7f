"""The tree of conversation beginnings against one built from plain dicts.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from slotscore.llm.conversation_trie import build_trie
from slotscore.llm.double_array import DoubleArrayTrie, Sequences

SCHEMA = "conv_id long, turn long, role string, text string, node string"
FACTS = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """(conv_id, depth) of every node with its facts and the ids that end there."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            sorted(i for i in ids if len(conversations[i]) == len(node)),
        )
    return out


def check(spark, conversations, **limits):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), listed, **limits)
    ends: dict = {}
    for r in trie.ends.collect():
        ends.setdefault(r["node"], []).append(r["conv_id"])
    nodes = trie.nodes.collect()
    got = {(r["conv_id"], r["depth"]): (*(r[c] for c in FACTS), sorted(ends.get(r["node"], []))) for r in nodes}
    assert len(got) == len(nodes)
    assert got == by_hand(conversations)


@pytest.mark.parametrize("limits", [{}, {"segment_turns": 2, "shard_turns": 7}, {"segment_turns": 3, "shard_turns": 1}])
def test_shared_beginnings(spark, limits):
    pick = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "yes"), ("user", ""), ("", "one two  three"), ("user", "yes")]
    conversations = {i: [pick.choice(turns) for _ in range(pick.randrange(9))] for i in range(120)}
    conversations |= {200 + i: [turns[0], turns[1]] for i in range(30)}
    conversations[-7] = [turns[0]] * 12
    check(spark, conversations, **limits)


def test_one_turnless_or_no_conversation(spark):
    check(spark, {4: []})
    check(spark, {4: [("user", "a b")]})
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_nulls_and_repeated_turns(spark):
    rows = [(1, None, "user", "a", ""), (1, 0, None, None, ""), (1, 0, None, None, ""), (2, 5, "user", "a", ""), (None, 1, "user", "b", "")]
    nodes = build_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes} == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (1, 3, 1)}


def test_sample_conversations(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/conversations.parquet")
    conversations: dict = {}
    for r in table.orderBy("conv_id", "turn").collect():
        conversations.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    check(spark, conversations)


def test_double_array_holds_exactly_the_given_prefixes():
    pick = np.random.default_rng(2)
    lists = [pick.integers(0, 60, pick.integers(0, 6)).tolist() for _ in range(500)]
    trie = DoubleArrayTrie(Sequences(np.array(sum(lists, []), np.int64), np.cumsum([0, *map(len, lists)])))
    slots = {}
    for depth, (rows, _, found) in enumerate(trie.walk(), 1):
        for row, slot in zip(rows.tolist(), found.tolist(), strict=True):
            assert slots.setdefault(tuple(lists[row][:depth]), slot) == slot
    assert len(set(slots.values())) == len(slots) == (trie.check[1:] >= 0).sum()
