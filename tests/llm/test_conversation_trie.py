"""The prefix trie against a plain Python version, on invented conversations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from termweave.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def nodes_by_brute_force(paths):
    """``paths``: conversation id to its list of (role, text)."""
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [a for a in below if not any(len(b) == len(a) + 1 and b[:-1] == a for b in below)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(b) == len(node) + 1 for b in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def found_nodes(trie):
    digests = conversation_trie.end_digests(trie.ends)
    nothing = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.lit(nothing)),
    ).collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("shard_turns", [7, 200_000])
def test_nodes_match_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_BYTES", shard_turns * conversation_trie.TURN_BYTES)
    monkeypatch.setattr(conversation_trie, "ID_SPAN", 10)
    source = random.Random(11)
    paths = {i: [("user", f"text {source.randint(0, 3)}é") for _ in range(source.randint(0, 6))] for i in range(150)}
    paths |= {i: paths[3] + [("user", "same")] for i in range(150, 250)}
    paths[300] = [("user" if n % 2 else "assistant", str(n)) for n in range(60)]
    rows = [(conv_id, n, role, text) for conv_id, path in paths.items() for n, (role, text) in enumerate(path)]
    source.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(6)
    everyone = spark.createDataFrame([(conv_id,) for conv_id in paths], "conv_id long")
    assert found_nodes(conversation_trie.prefix_trie(turns, everyone)) == nodes_by_brute_force(paths)


def test_odd_rows_and_no_rows(spark):
    rows = [
        (1, 2, "a", None), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "", "first"),
        (None, 1, "a", "lost"), (3, 0, "ab", "c"), (4, 0, "a", "bc"), (-5, 9, None, None),
    ]
    turns = spark.createDataFrame([row + ("extra",) for row in rows], TURNS + ", node_id string")
    want = nodes_by_brute_force({
        1: [("", "first"), ("a", ""), ("a", "")], 2: [("", "first")], 3: [("ab", "c")], 4: [("a", "bc")], -5: [("", "")],
    })
    assert found_nodes(conversation_trie.prefix_trie(turns)) == want
    assert found_nodes(conversation_trie.prefix_trie(turns.where("1 = 0"))) == set()


def test_siblings_form_balanced_trees():
    tree = conversation_trie.TernaryTree()
    for number in conversation_trie.medians_first(1000):
        tree.insert([number, 5])
    depth = {0: 0}
    for node in range(1, len(tree.turn)):
        for side in (tree.smaller, tree.larger):
            if side[node]:
                depth[side[node]] = depth.get(node, 0) + 1
    assert max(depth.values()) <= 10
