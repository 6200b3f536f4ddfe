"""The prefix trie against a trie built in plain Python, on conversations made up for the test."""

import random
from collections import defaultdict

import pytest

from costlens.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def _expected(paths):
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    found = []
    for node, ids in members.items():
        subtree = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        found.append((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids),
                      sum(len(other) == len(node) + 1 for other in subtree), sum(other not in parents for other in subtree),
                      sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in subtree if other)))
    return sorted(found)


@pytest.mark.parametrize("height", [1, 3, 32])
def test_totals_equal_a_plain_trie(spark, height):
    pick = random.Random(height)
    paths = {i: tuple(pick.choices([("user", "a"), ("user", "é"), ("assistant", "")], k=pick.randrange(8))) for i in range(40)}
    # A long conversation, copies of it, and one that leaves it late.
    paths |= {i: (("user", "a"),) * 70 for i in (50, 51, 52)} | {53: (("user", "a"),) * 65 + (("user", "b"),)}
    # Null and empty are the same, and a null turn comes first.
    turns = [(i, n or None, role, text or None, "x", 0) for i, path in paths.items() for n, (role, text) in enumerate(path)]
    pick.shuffle(turns)
    rows = spark.createDataFrame(turns, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*paths, 50, None]], "conv_id bigint")
    nodes, ends = prefix_trie.build(rows, ids, height)
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == _expected(paths)
    assert sorted(row.conv_id for row in ends.collect()) == sorted(paths)


def test_no_conversations(spark):
    rows = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie.build(rows, rows.select("conv_id"))
    assert nodes.collect() == [] and ends.collect() == []
