"""The trie over conversations has the nodes and totals of a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from souk.llm.conversation_trie import gather_turns, half_depth_names, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def brute(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(inside), len(p), min(members[p[:-1]]) if p else None, len(inside), children[p], leaves[p],
                   saved[p], hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, inside in members.items())


@pytest.mark.parametrize("longest", [1, 4, 21])
def test_nodes_and_totals(spark, longest):
    pick = random.Random(longest)
    # Made-up turns; a third of all conversations say the same, and one has no turns.
    conversations = {i: [(pick.choice(["user", None]), pick.choice(["a", "é", "", None]))
                         for _ in range(pick.randint(0, longest))] for i in range(60)}
    conversations |= {i: [("user", "hello")] * longest for i in range(60, 90)} | {90: [], 91: None}
    found = prefix_trie(spark.createDataFrame(list(conversations.items()), SCHEMA).repartition(4))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(brute(conversations), key=str)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 1, None, "y"), (None, 1, "a", "z"), (2, 0, "a", "b")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("a", ""), ("", "y"), ("b", "x")], 2: [("a", "b")]}


def test_equal_prefixes_have_equal_names():
    names = half_depth_names([b"1", b"2", b"3", b"4", b"5"])
    assert half_depth_names([b"1", b"2", b"3", b"x"])[:3] == names[:3]
    assert len({*names, *half_depth_names([b"2", b"3", b"4", b"5"])}) == 9
