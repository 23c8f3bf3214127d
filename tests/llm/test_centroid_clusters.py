"""Clustering against a plain Python version, on small invented vectors."""

from __future__ import annotations

import hashlib
import math
import random

from termweave.llm import centroid_clusters


def clusters_by_brute_force(rows, clusters, rounds, scale, seed=3):
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    vectors.sort(key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in vectors[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), number) for number, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for number, group in groups.items():
            centroids[number] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in vectors}, centroids


def test_clusters_match_brute_force_and_unusable_vectors_are_left_out(spark):
    random.seed(5)
    rows = [(i, [random.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(200)]
    rows += [(200 + i, rows[7][1]) for i in range(100)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0] * 5), (904, [1.0, None, 1.0, 1.0])]
    odd += [(905 + i, [1.0, x, 1.0, 1.0]) for i, x in enumerate([math.nan, math.inf, -math.inf, 1e30])]
    table = spark.createDataFrame(
        [(i, v, "extra") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string"
    ).repartition(5)
    assigned, centroids = centroid_clusters.cluster_vectors(
        centroid_clusters.whole_numbers(table, dimensions=4, scale=100), clusters=6, rounds=4
    )
    want, want_centroids = clusters_by_brute_force(rows, 6, 4, 100)
    assert {row.vec_id: (row.cluster, row.distance) for row in assigned.collect()} == want
    assert centroids.tolist() == want_centroids


def test_few_vectors_and_none(spark):
    schema = "vec_id long, components array<int>"
    two = spark.createDataFrame([(None, [5, -5]), (1, [0, 0]), (1, [0, 0])], schema)
    assigned, centroids = centroid_clusters.cluster_vectors(two, clusters=8, rounds=2)
    # Equal vectors go to the smaller number; the other centroid keeps its place.
    assert centroids.tolist() == [[0, 0], [0, 0], [5, -5]]
    assert sorted((r.cluster, r.distance) for r in assigned.collect()) == [(0, 0), (0, 0), (2, 0)]
    assigned, centroids = centroid_clusters.cluster_vectors(two.where("1 = 0"))
    assert assigned.count() == 0 and not len(centroids)


def test_stored_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    usable = [(i, v) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    want, centroids = clusters_by_brute_force(usable, 8, 10, 1024)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    spread = [sum(d for cluster, d in want.values() if cluster == number) for number in range(8)]
    got = {tuple(row) for row in centroid_clusters.embedding_clusters(spark, sf001).collect()}
    assert got == {(i, c, d, spread[c], sum(spread), digests[c]) for i, (c, d) in want.items()}
