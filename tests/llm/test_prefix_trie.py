"""Common beginnings of conversations against a trie built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from bronzeline.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_trie(conversations: list[tuple[int, list]]) -> tuple[set, dict]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)

    def below(prefix):
        leaves, saved = int(not children[prefix]), (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        for c in children[prefix]:
            leaves, saved = leaves + below(c)[0], saved + below(c)[1]
        return leaves, saved

    nodes = {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p)) for p, m in members.items()}
    return nodes, {(min(members[p]), len(p)): sorted(e) for p, e in ends.items()}


def check(spark, conversations):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([(*c, "extra") for c in conversations], SCHEMA))
    nodes, parts = [tuple(r) for r in nodes.collect()], defaultdict(list)
    for r in ends.orderBy("part").collect():
        parts[r["conv_id"], r["depth"]] += r["ends"]
    want_nodes, want_ends = plain_trie([(trie.NO_ID if c is None else c, t) for c, t in conversations])
    assert len(nodes) == len(set(nodes)) and set(nodes) == want_nodes
    assert parts == want_ends


@pytest.mark.parametrize("rows_per_shard", [3, 20, 1000])
def test_matches_a_plain_trie(spark, monkeypatch, rows_per_shard):
    monkeypatch.setattr(trie, "ROWS_PER_SHARD", rows_per_shard)
    rng = random.Random(rows_per_shard)
    # Made-up chat turns; a third of the conversations are the same.
    turns = [("user", "Hello"), ("assistant", "Good day"), ("user", "Good day"), ("assistant", None)]
    talk = [[rng.choice(turns) for _ in range(rng.randrange(6))] for _ in range(60)] + [turns] * 30
    check(spark, list(zip(rng.sample(range(1000), len(talk)), talk)))


def test_odd_conversations(spark):
    # Made-up chat turns.
    long = [("user", "again")] * 3000
    check(spark, [(None, [(None, "x")]), (5, None), (6, []), (7, [("", "x")]), (7, [("", "x")]), (8, [("x", "")])])
    check(spark, [(1, [])])
    nodes, ends = trie.prefix_trie(spark.createDataFrame([(1, long, ""), (2, long + [("user", "y" * 1_000_000)], "")], SCHEMA))
    assert (nodes.count(), ends.count()) == (3002, 2)
    nodes, ends = trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert (nodes.count(), ends.count()) == (0, 0)
