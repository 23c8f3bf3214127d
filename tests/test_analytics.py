"""Approximate, iterative and similarity operators against brute-force answers on invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from termweave import schemas
from termweave.operators import graph_algorithms, sketches


def random_edges(seed: int, n_drugs: int = 40, n_journals: int = 25, n_edges: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n_edges):
        d = f"d{int(rng.paretovariate(1.2)) % n_drugs:02d}"
        j = None if rng.random() < 0.05 else f"J{rng.randrange(n_journals):02d}"
        rows.append((d, j, "01/01/2020", "pubmed", "t"))
    rows.append(("lonely", None, "01/01/2020", "pubmed", "t"))
    return rows


@pytest.fixture()
def edge_rows():
    return random_edges(7)


@pytest.fixture()
def edges(spark, edge_rows):
    return spark.createDataFrame(edge_rows, schemas.EDGES)


def test_components_match_union_find(edges, edge_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, j, *_ in edge_rows:
        find(("d", d))
        if j is not None:
            a, b = find(("d", d)), find(("j", j))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for d in {r[0] for r in edge_rows}:
        groups[find(("d", d))].append(d)
    expected = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.drug: (r.component, r.size) for r in graph_algorithms.drug_journal_components(edges).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(edges, edge_rows):
    links = {(d, j) for d, j, *_ in edge_rows if j is not None}
    nodes = sorted({("drug", d) for d, _ in links} | {("journal", j) for _, j in links})
    index = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for d, j in links:
        a[index[("drug", d)], index[("journal", j)]] = a[index[("journal", j)], index[("drug", d)]] = 1
    walk = a / a.sum(axis=0)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        score = 0.15 / len(nodes) + 0.85 * walk @ score
    got = {(r.kind, r.node): r.score for r in graph_algorithms.drug_journal_pagerank(edges).collect()}
    assert set(got) == set(nodes)
    for n, i in index.items():
        assert got[n] == pytest.approx(score[i], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_distinct_sketch_is_close(spark, edges, edge_rows):
    exact = defaultdict(set)
    for d, j, *_ in edge_rows:
        exact[j].add(d)
    got = {r.journal: r.n_drugs_est for r in sketches.approx_distinct_per_group(edges, "journal", "drug", "n").withColumnRenamed("n", "n_drugs_est").collect()}
    assert set(got) == set(exact)
    for j, ds in exact.items():
        assert abs(got[j] - len(ds)) <= 0.02 * len(ds) + 0.5


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    values = [f"v{int(rng.paretovariate(0.8))}" for _ in range(20000)]
    # few tracked values force evictions, so the bounds are exercised
    df = spark.createDataFrame([(v,) for v in values], "item string").repartition(4)
    tracked, error = 512, 3.5 / 512
    got = {r.item: r.n_est for r in sketches.heavy_hitters(df, "item", support=0.02, tracked=tracked).collect()}
    truth = Counter(values)
    n = len(values)
    for v, f in truth.items():
        if f >= 0.02 * n:
            assert v in got
        if f < (0.02 - error) * n:
            assert v not in got
    for v, est in got.items():
        assert truth[v] <= est <= truth[v] + error * n
