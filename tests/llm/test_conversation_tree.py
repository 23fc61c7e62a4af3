"""Prefix tree of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm import conversation_tree
from tessera.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, x string"


def tree_in_memory(chats):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, out = {}, {}, set()
    for start in sorted(members, key=len, reverse=True):
        own = (len(members[start]) - 1) * len(start[-1][1].split()) if start else 0
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        saved[start] = own + sum(saved[c] for c in children[start])
        ends = ",".join(str(c) for c in members[start] if len(chats[c]) == len(start))
        out.add((members[start][0], len(start), members[start[:-1]][0] if start else None, len(members[start]),
                 len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def turns_of(spark, chats):
    rows = [(conv, turn, role, text, 9, "extra") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_turns, hot_parents", [(1, 1), (2, 4), (6, 1000)])
def test_equals_a_tree_in_memory(spark, tmp_path, monkeypatch, block_turns, hot_parents):
    monkeypatch.setattr(conversation_tree, "HOT_PARENTS", hot_parents)
    rng = random.Random(block_turns)
    # Chats made up for the test: few different turns, so that many starts are shared.
    chats = {rng.randrange(-50, 10**6): [(rng.choice("ua"), rng.choice(["", "hi", "how are you", "a  b"])) for _ in range(rng.choice([1, 2, 3, 5, 13]))]
             for _ in range(120)}
    chats |= {10**7 + i: [("u", "same"), ("a", "for all")] * 3 for i in range(40)}
    silent = {5: [], 10**8: []}
    every = spark.createDataFrame([(c,) for c in [*chats, *silent]], "conv_id long")
    found = prefix_tree(turns_of(spark, chats), str(tmp_path), every, block_turns)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == tree_in_memory(chats | silent)


def test_nulls_and_repeated_rows(spark, tmp_path):
    rows = [(1, None, None, "first"), (1, 3, "u", None), (1, 3, "u", None), (2, 1, "", "first"), (2, 2, "u", ""), (None, 1, "u", "lost")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), str(tmp_path))
    assert {tuple(r) for r in found.collect()} == tree_in_memory({1: [("", "first"), ("u", ""), ("u", "")], 2: [("", "first"), ("u", "")]})


def test_empty_table(spark, tmp_path):
    assert prefix_tree(spark.createDataFrame([], SCHEMA), str(tmp_path)).collect() == []
