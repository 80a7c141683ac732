"""The tree of conversation openings against a plain dictionary of openings, on made-up turns."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trafficmesh.llm.prefix_trie import build_trie, number_turns, rank_list, running_totals, summarize_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def made_up_turns(conversations, seed):
    """Few texts and roles, so that many conversations open alike; some turns lack a number, a role or a text."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(draw.choice([1, 2, 3, 3, 4, 30])):
            text = draw.choice(["a", "a", "a", "ü", None, ""])
            rows.append((conv_id, None if turn == 0 and draw.random() < 0.3 else turn, draw.choice(["user", "user", None]), text, "k"))
    return rows + rows[:3]


def plain_trie(rows, silent=()):
    """Every node, from dictionaries of openings."""
    turns = {conv_id: [] for conv_id in silent}
    for conv_id, turn, role, text, _ in rows:
        turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv_id: tuple(turn[2:] for turn in sorted(found)) for conv_id, found in turns.items()}
    members, children = {}, {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, nodes = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.append((min(members[path]), len(path), parent, len(members[path]), len(below), leaves[path], saved[path], digest))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_nodes_equal_plain_dictionaries(spark, block):
    rows = made_up_turns(40, seed=block)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    silent = spark.createDataFrame([(i,) for i in range(30, 50)], "conv_id long")
    got = summarize_trie(turns, silent, block=block).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows, silent=range(30, 50))


def test_turns_without_conversation_are_one_conversation(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a", ""), (None, 1, "user", "b", ""), (5, 0, "user", "a", "")], SCHEMA)
    nodes, ends = build_trie(turns)
    assert sorted((row.depth, row.conv_id or 0, row.n_convs) for row in nodes.collect()) == [(0, 5, 2), (1, 5, 2), (2, 0, 1)]
    assert ends.count() == 2


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert summarize_trie(none).count() == 0
    root = summarize_trie(none, spark.createDataFrame([(1,), (2,)], "conv_id long")).collect()
    assert [tuple(row) for row in root] == [(1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())]


def test_totals_cross_blocks(spark):
    rows = spark.range(50).select(F.col("id").alias("place"), F.floor(F.sqrt("id")).alias("owner"), F.col("id").alias("x"))
    totals = running_totals(rows, {"total": F.col("x")}, ["owner"], block=3).collect()
    assert len(totals) == 50
    assert all(row.total == sum(x for x in range(row.owner**2, row.x + 1)) for row in totals)


def test_list_ranking(spark):
    order = random.Random(4).sample(range(37), 37)
    links = spark.createDataFrame(list(zip(order, order[1:] + order[-1:])), "arc long, next long")
    assert {row.arc: row.place for row in rank_list(links, 37).collect()} == {arc: i for i, arc in enumerate(order)}


def test_turns_are_numbered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "b", "x", ""), (1, 2, "a", "y", ""), (1, None, None, None, ""), (2, 9, "a", "z", "")], SCHEMA)
    got = sorted((row.conv_id, row.position, row.role, row.text) for row in number_turns(turns).collect())
    assert got == [(1, 0, "", ""), (1, 1, "a", "y"), (1, 2, "b", "x"), (2, 0, "a", "z")]
