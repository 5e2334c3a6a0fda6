"""The prefix tree against one built turn by turn.  All turns are made up."""

import collections
import hashlib
import random

import numpy as np
import pytest

from incident_analytics.llm import prefix_tree


def plain_tree(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        below, ids = children[node], members[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(ids) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in ids if conversations[i] == node)
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(below), leaves[node],
                  saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_slots_are_a_minimal_perfect_hash():
    high, low = np.random.default_rng(1).integers(0, 2**64, (2, 5_000), np.uint64)
    table = prefix_tree.SlotTable(high, low)
    assert sorted(table.find(high, low)) == list(range(5_000))
    assert (table.find(low, high) == -1).all()
    assert len(prefix_tree.SlotTable(high[:0], low[:0]).find(high, low)) == 5_000


@pytest.mark.parametrize("largest_shard", [2_000, 4])
def test_tree_equals_one_built_turn_by_turn(spark, monkeypatch, largest_shard):
    monkeypatch.setattr(prefix_tree, "SHARD_CONVERSATIONS", largest_shard)
    monkeypatch.setattr(prefix_tree, "NODES_AT_ONCE", 5)
    draw = random.Random(6)
    turns = {i: tuple((draw.choice(["user", "bot"][at % 2:]), "hé" * draw.randrange(3)) for at in range(draw.randrange(6)))
             for i in range(120)}
    turns[500] = turns[501] = (("user", "same"),) * 60
    rows = [(i, at if at or i % 2 else None, role or None, text or None, 1, "clash")
            for i, said in turns.items() for at, (role, text) in enumerate(said)]
    kinds = "conv_id long, turn int, role string, text string, depth int, node_a string"
    frame = spark.createDataFrame([*rows, (None, 1, "user", "ignored", 1, "")], kinds)
    ids = spark.createDataFrame([(i,) for i in turns], "conv_id long")
    found = prefix_tree.prefix_tree(frame, ids).collect()
    assert {tuple(row) for row in found} == plain_tree(turns) and len(found) == len(set(map(tuple, found)))
    assert prefix_tree.prefix_tree(frame.limit(0)).count() == 0
