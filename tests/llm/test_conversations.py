"""The prefix tree of conversations against a brute-force version that lists every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import conversations as trie


def expected(turns: list[tuple], ids: set[int]) -> set[tuple]:
    paths = {i: [] for i in ids}
    for conv, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(paths[c]) == len(node)).encode()).hexdigest()
    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node] if node in children else 0, leaves[node], saved[node], digest(node))
        for node, convs in members.items()
    }


def made_up() -> list[tuple]:
    """Made-up chats that branch early, with copies, missing values and a few very long ones."""
    pick, rows = random.Random(2), []
    for conv in range(-20, 300):
        seed = pick.randint(0, 40)
        again = random.Random(seed)
        for turn in range(again.choice((0, 1, 3, 4, 9)) if seed else 150):
            text = again.choice(("yes", "no", "Où?", "", None, "tell me more")) if pick.random() > 0.02 or not seed else "other"
            rows.append((conv * 7919, turn or None, again.choice(("user", "assistant", None)), text))
    return rows + [(None, 0, "user", "no conversation")]


@pytest.mark.parametrize("segment, shard", [(64, 50_000), (3, 60)])
def test_made_up_conversations(spark, monkeypatch, segment, shard):
    monkeypatch.setattr(trie, "SEGMENT", segment)
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    rows = made_up()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, hi string")
    ids = {r[0] for r in rows if r[0] is not None} | {5, 6}
    found = [tuple(r) for r in trie.prefix_tree(turns, spark.createDataFrame([(i,) for i in [*ids, None, 5]], "conv_id long")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, ids)


def test_conversations_of_the_tables(spark, small_tables_dir):
    turns = spark.read.parquet(f"{small_tables_dir}/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in trie.prefix_tree(turns).collect()} == expected(rows, set())


def test_no_conversation_and_only_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_tree(turns).collect() == []
    ids = spark.createDataFrame([(3,), (4,)], "conv_id long")
    assert {tuple(r) for r in trie.prefix_tree(turns, ids).collect()} == expected([], {3, 4})


def test_a_double_array_gives_back_its_children():
    held, want = trie.DoubleArray(), {}
    parents = np.zeros(1, np.int64)
    pick = np.random.default_rng(1)
    for _ in range(6):
        pairs = [(int(p), int(c)) for p in parents for c in np.unique(pick.integers(0, 500, pick.integers(1, 8)))]
        held.add(*(np.array(x) for x in zip(*pairs)))
        parents = held.step(*(np.array(x) for x in zip(*pairs)))
        want |= dict(zip(pairs, parents.tolist()))
        parents = np.sort(parents)[:200]
    assert len(set(want.values())) == len(want) and min(want.values()) > 0
    states = np.repeat(sorted({p for p, _ in want}), 500)
    codes = np.tile(np.arange(500), len(states) // 500)
    assert held.step(states, codes).tolist() == [want.get(k, -1) for k in zip(states.tolist(), codes.tolist())]
