"""The prefix tree against a plain one built from dictionaries."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from logloom.llm import prefix_tree as module
from logloom.llm.prefix_tree import DoubleArray, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, key string, sequence int"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in held if len(conversations[c]) == len(node))
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [500_000, 40, 3])
def test_nodes_match_a_plain_tree_however_it_is_cut(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    rng = random.Random(5)
    # Made-up chat turns.
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "é", "", "thanks a lot"]))
                         for _ in range(rng.choice([1, 2, 3, 3, 6]))] for i in rng.sample(range(10**6), 120)}
    conversations |= {2_000_000 + i: [("user", "hi"), ("user", "same")] for i in range(40)} | {5: [], 9: []}
    rows = [(c, t, *turn, "x", 0) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=repr) == expected_nodes(conversations)


def test_odd_rows_and_empty_tables(spark):
    # Made-up chat turns: nulls in every column, repeated rows, a very long conversation.
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "", ""), (None, 0, "user", "lost"),
            *((3, i, "user", "long" * 300) for i in range(3000))]
    got = sorted(tuple(r) for r in prefix_tree(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect() if r.depth < 4)
    assert [r[:7] for r in got if r[0] == 1] == [(1, 0, None, 3, 2, 2, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
    assert [r[:6] for r in got if r[0] == 3] == [(3, 1, 1, 1, 1, 1), (3, 2, 3, 1, 1, 1), (3, 3, 3, 1, 1, 1)]
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_keeps_every_child_apart():
    rng, trie, known, level = random.Random(6), DoubleArray(50), {}, [0]
    for _ in range(6):
        pairs = sorted((node, turn) for node in level for turn in rng.sample(range(50), rng.choice([0, 1, 1, 3, 9])))[:400]
        if pairs:
            level = trie.add_children(*np.array(pairs).T).tolist()
            known |= dict(zip(pairs, level))
    assert len(set(known.values())) == len(known) > 400
    nodes = [0, *known.values()]
    for turn in range(-1, 51):
        assert trie.child(np.array(nodes), np.full(len(nodes), turn)).tolist() == [known.get((n, turn), -1) for n in nodes]
