"""The conversation trie against one built from Python tuples."""

import hashlib
import random

import pytest

from spamsift.llm import prefix_trie


def brute(chats):
    """One tuple per node of {conv_id: [(role, text), ...]}."""
    nodes, below = {}, {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in nodes:
        if node:
            below.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[n] for n in below.get(node, [])) or 1
        saved[node] = own + sum(saved[n] for n in below.get(node, []))
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(chats[c]) == len(node))
        yield (min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(below.get(node, [])),
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_trie_equals_plain_python(spark, batch):
    # Made-up turns; many conversations begin alike, are equal or stop early.
    draw = random.Random(3)
    chats = {k * 7: [(draw.choice(["user", ""]), draw.choice(["hi", "a  b", "", "c d e"])) for _ in range(draw.choice([0, 1, 2, 3, 9]))] for k in range(150)}
    chats[5] = [("user", "same")] * 300
    rows = [(conv, turn, role, text, "x") for conv, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows += [(conv, None, None, None, "x") for conv in chats]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = prefix_trie.build_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == sorted(brute(chats), key=str)


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, 0, None, None), (2, 0, "", ""), (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves) for r in prefix_trie.build_trie(turns).collect()) == [(0, 1, 2, 1), (1, 1, 2, 1)]
    assert prefix_trie.build_trie(turns.limit(0)).collect() == []
