"""The trie of made-up conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import prefix_trie as trie


def plain_trie(conversations):
    """Rows of the trie of {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted((own[0], len(n), members[n[:-1]][0] if n else -1, len(own), children[n], leaves[n], saved[n], digest(n)) for n, own in members.items())


def rows_of(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


@pytest.mark.parametrize("segment", [trie.SEGMENT_TURNS, 3])
def test_equals_plain_trie(spark, monkeypatch, segment):
    monkeypatch.setattr(trie, "PIECE_IDS", 7)
    rng = random.Random(1)
    texts = ["yes", "no", "", "né", "a longer answer"]
    conversations = {k: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for k in range(120)}
    conversations |= {200 + k: conversations[3][:] for k in range(90)}  # copies
    conversations[999] = [("user", str(k % 3)) for k in range(500)]  # one that holds much of the table
    turns = [(c, t, role or None, text or None) for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    conversations |= {-4: [], 5000: []}
    turns.append((None, 1, "user", "no conversation"))
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("depth", trie.F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows_of(trie.prefix_trie(frame, ids, segment_turns=segment)) == plain_trie(conversations)


def test_null_turns_first_and_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    frame = spark.createDataFrame([(7, 1, "user", "b"), (7, None, "system", "a"), (8, None, "system", "a")], schema)
    assert rows_of(trie.prefix_trie(frame)) == plain_trie({7: [("system", "a"), ("user", "b")], 8: [("system", "a")]})
    empty = spark.createDataFrame([], schema)
    assert trie.prefix_trie(empty).count() == 0
    assert rows_of(trie.prefix_trie(empty, frame)) == plain_trie({7: [], 8: []})


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 2**63, (2, 5000), np.int64).view(np.uint64)
    first[:100] = 5  # equal in one half
    table = trie.SlotTable(first, second)
    assert sorted(table.slots(first, second)) == list(range(5000))
    assert set(table.slots(first, second + np.uint64(1))) == {-1}
    assert len(trie.SlotTable(first[:0], second[:0]).slots(first, second)) == 5000
