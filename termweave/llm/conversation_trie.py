"""Prefix trie of conversations: which openings they share, and what storing these once would save.

Every different sequence of first turns is a node, from the empty root on. A conversation becomes
a path: for each turn a digest of role and text, and the length of the text. Texts themselves are
never shuffled, and conversations with equal paths count as one from then on.

Paths are sorted into ranges, and every task cuts its range into shards of bounded size. In a
shard the turns are numbered and the paths inserted into a ternary search tree, medians first so
that siblings form balanced trees. A walk from the last node to the first adds up members, leaves
and savings. Only nodes on the first and last path of a shard can also occur in the next one: these
few are merged by one pass over the shards' edges, in order.

A null role or text counts as empty. Turns are ordered by ``turn``, nulls first, equal numbers by
their digests; repeated rows are turns of their own. Rows without a ``conv_id`` are left out.
A conversation is held in one row of 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import stored
from termweave.runtime import broadcast_if_small

DIGEST_BYTES = 16
TURN_BYTES = DIGEST_BYTES + 4  # the digest of a turn and the number of bytes of its text
SHARD_BYTES = 200_000 * TURN_BYTES
OUTPUT_ROWS = 10_000
# Ids whose text is joined at once before hashing.
ID_SPAN = 4096

NODE_SCHEMA = (
    "node_id binary, parent_id binary, depth long, text_bytes long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long"
)
NODE_FIELDS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
SHARD_SCHEMA = f"{NODE_SCHEMA}, range int, shard int, edge int"


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node at which each conversation ends, ``conv_id, node_id``.

    In ``nodes``, ``conv_id`` is the smallest member of a node (a conversation that starts with
    it), ``n_convs`` the number of members, ``n_leaves`` the number of childless nodes in its
    subtree, itself included, and ``saved_bytes`` the text that the subtree holds beyond one copy
    of each node's last turn.
    """

    nodes: DataFrame
    ends: DataFrame


def turn_key(role: Column, text: Column) -> Column:
    """Digest of role and text and the size of the text, in hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path``: the keys of each conversation's turns in order."""
    steps = turns.select("conv_id", F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    keys = F.transform(F.array_sort(F.collect_list("step")), lambda step: step["key"])
    return steps.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.unhex(F.array_join(keys, "")).alias("path")
    )


def medians_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle first, then the middles of both halves, and so on."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


class TernaryTree:
    """Sequences of numbers. Node 0 is the root; a node has a larger number than its parent."""

    def __init__(self):
        self.turn, self.parent, self.smaller, self.larger, self.child = [-1], [-1], [0], [0], [0]

    def added(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.parent, parent), (self.smaller, 0), (self.larger, 0), (self.child, 0)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, path: list[int]) -> list[int]:
        """The nodes of the path, from the root to its end."""
        nodes = [0]
        for turn in path:
            branch, at = self.child, nodes[-1]
            while branch[at] and self.turn[branch[at]] != turn:
                at = branch[at]
                branch = self.smaller if turn < self.turn[at] else self.larger
            if not branch[at]:
                branch[at] = self.added(turn, nodes[-1])
            nodes.append(branch[at])
        return nodes


def shard_nodes(paths: list[bytes], members: list[int], smallest: list[int]) -> dict[str, list]:
    """The nodes of a sorted list of different paths, as columns.

    Nodes on the first and last path have an ``edge`` number in the order of a walk, others 0.
    What they pass to their parents besides members is left to the merging of edges.
    """
    turns, numbered = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)
    keys = turns.tobytes()
    keys = [keys[at : at + TURN_BYTES] for at in range(0, len(keys), TURN_BYTES)]
    starts = [0, *accumulate(len(path) // TURN_BYTES for path in paths)]
    tree, ends = TernaryTree(), {}
    for number in medians_first(len(paths)):
        ends[number] = tree.insert(numbered[starts[number] : starts[number + 1]].tolist())
        if 0 < number < len(paths) - 1:
            ends[number] = ends[number][-1:]
    count = len(tree.turn)
    edge = [0] * count
    for order, node in enumerate(dict.fromkeys(ends[0] + ends[len(paths) - 1]), 1):
        edge[node] = order
    convs, n_convs = [None] * count, [0] * count
    for number, (*_, end) in ends.items():
        convs[end], n_convs[end] = smallest[number], members[number]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    sizes = [0] + [int.from_bytes(keys[turn][DIGEST_BYTES:]) for turn in tree.turn[1:]]
    for node in range(count - 1, 0, -1):
        parent = tree.parent[node]
        n_convs[parent] += n_convs[node]
        convs[parent] = convs[node] if convs[parent] is None else min(convs[node], convs[parent])
        if not edge[node]:
            leaves[node] = leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * sizes[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    digests, depths = [hashlib.md5()], [0]
    for node in range(1, count):
        digest = digests[tree.parent[node]].copy()
        digest.update(keys[tree.turn[node]])
        digests.append(digest)
        depths.append(depths[tree.parent[node]] + 1)
    ids = [digest.digest() for digest in digests]
    return {
        "node_id": ids,
        "parent_id": [None] + [ids[parent] for parent in tree.parent[1:]],
        "depth": depths,
        "text_bytes": sizes,
        "conv_id": convs,
        # The smallest member of a node on an edge is not known yet.
        "parent_conv_id": [None] + [None if edge[parent] else convs[parent] for parent in tree.parent[1:]],
        "n_convs": n_convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_bytes": saved,
        "edge": edge,
    }


def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps sorted ``path, n_convs, conv_id, range`` to the nodes of its shards."""
    held, size, shard = [], 0, 0

    def built() -> pa.RecordBatch:
        columns = shard_nodes(*(list(column) for column in zip(*held)))
        rows = len(columns["edge"])
        placed = {"range": pa.array([task] * rows, pa.int32()), "shard": pa.array([shard] * rows, pa.int32())}
        columns = columns | placed | {"edge": pa.array(columns["edge"], pa.int32())}
        types = {name: pa.binary() for name in ("node_id", "parent_id")}
        names = [*NODE_FIELDS, "range", "shard", "edge"]
        return pa.RecordBatch.from_arrays(
            [columns[n] if isinstance(columns[n], pa.Array) else pa.array(columns[n], types.get(n, pa.int64())) for n in names],
            names,
        )

    for batch in batches:
        for path, members, smallest, task in zip(*(batch.column(name).to_pylist() for name in ("path", "n_convs", "conv_id", "range"))):
            if held and size + len(path) > SHARD_BYTES:
                yield built()
                held, size, shard = [], 0, shard + 1
            held.append((path, members, smallest))
            size += len(path)
    if held:
        yield built()


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the edges of shards, in the order of a walk, to one row per node.

    Only the nodes from the root to the current one are held. A node is complete when the walk
    leaves it, and then passes its totals to its parent.
    """
    line, done = [], []
    added = ("n_convs", "n_children", "n_leaves", "saved_bytes")

    def leave(depth: int) -> None:
        while len(line) > depth:
            node = line.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_bytes"] += (node["n_convs"] - 1) * node["text_bytes"]
            if line:
                line[-1]["n_children"] += 1
                line[-1]["n_leaves"] += node["n_leaves"]
                line[-1]["saved_bytes"] += node["saved_bytes"]
            done.append(node)

    for batch in batches:
        schema = batch.select(NODE_FIELDS).schema
        for node in batch.select(NODE_FIELDS).to_pylist():
            depth = node["depth"]
            if len(line) > depth and line[depth]["node_id"] == node["node_id"]:
                known = line[depth]
                known["conv_id"] = min(known["conv_id"], node["conv_id"])
                for name in added:
                    known[name] += node[name]
            else:
                leave(depth)
                line.append(node)
        if len(done) > OUTPUT_ROWS:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    leave(0)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name more (``conv_id``): those without any turn are members of the root.
    No conversations give no nodes.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation_paths")
    different = stored(paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "paths")
    shards = stored(
        different.repartitionByRange("path")
        .sortWithinPartitions("path")
        .withColumn("range", F.spark_partition_id())
        .mapInArrow(build_shards, SHARD_SCHEMA),
        "trie_shards",
    )
    edges = shards.where("edge > 0").repartition(1).sortWithinPartitions("range", "shard", "edge")
    merged = stored(edges.mapInArrow(merge_edges, NODE_SCHEMA), "trie_edges")
    nodes = shards.where("edge = 0").select(*NODE_FIELDS).union(merged)
    parents = merged.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("merged_conv_id"))
    nodes = nodes.join(broadcast_if_small(parents), "parent_id", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id")
    )
    return PrefixTrie(nodes.select(*NODE_FIELDS), paths.select("conv_id", F.unhex(F.md5("path")).alias("node_id")))


def hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps ``node_id, ids``, parts of a node one after another, to ``node_id, ends_sha256``."""
    current, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                nodes.append(current)
                hashes.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node_id", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node_id", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-separated ids of the conversations that end at each node.

    Ids are joined in parts before they meet, so a node at which a large share of all
    conversations end sends few rows to its task, which hashes them one by one.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda conv_id: conv_id.cast("string"))
    return (
        ends.groupBy("node_id", F.floor(F.col("conv_id") / ID_SPAN).alias("part"))
        .agg(F.array_join(ids, ",").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "part")
        .select("node_id", "ids")
        .mapInArrow(hash_id_lists, "node_id binary, ends_sha256 string")
    )
