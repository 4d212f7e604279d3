"""Shared conversation prefixes against a trie built in plain Python."""

import collections
import hashlib

import numpy as np
import pytest

from tableshift.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, length int"


def plain_trie(conversations):
    """Rows of the expected result for conversations given as {conv_id: [(role, text), ...]}."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    return collections.Counter(
        (ids[0], len(p), members[p[:-1]][0] if p else None, len(ids), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, ids in members.items())


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    others = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return collections.Counter(map(tuple, prefix_trie.describe_prefixes(turns, others).collect()))


@pytest.mark.parametrize("longest", [5, 45])
def test_trie_matches_brute_force(spark, longest):
    # Made-up chats over very few texts, so that many share their first turns and long ones span many blocks.
    rng = np.random.default_rng(longest)
    conversations = {}
    for c in range(60):
        start = conversations[int(rng.integers(c))] if c and rng.random() < 0.8 else []
        kept = start[:int(rng.integers(len(start) + 1))]
        conversations[c] = kept + [("user", "aé"[:int(rng.integers(3))]) for _ in range(int(rng.integers(longest - len(kept) + 1)))]
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    assert found(spark, rows, conversations) == plain_trie(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 0, "user", None), (1, None, None, "first"), (2, 7, "user", ""), (2, None, "", "first"), (2, 7, "user", ""), (None, 1, "user", "x"), (10, 1, "a", "\nb"), (9, 1, "a\n", "b")]
    first, empty = ("", "first"), ("user", "")
    assert found(spark, rows, [3, 3, None]) == plain_trie({1: [first, empty], 2: [first, empty, empty], 3: [], 10: [("a", "\nb")], 9: [("a\n", "b")]})


def test_without_conversations_there_are_no_nodes(spark):
    assert not found(spark, []) and not found(spark, [], [])


def test_very_common_first_turn(spark, monkeypatch):
    monkeypatch.setattr("tableshift.operators.joins.HOT_SHARE", 3)
    conversations = {c: [("user", "hi" if c % 3 else f"{c}"), ("assistant", f"{c % 50}")] for c in range(300)}
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    assert found(spark, rows) == plain_trie(conversations)
