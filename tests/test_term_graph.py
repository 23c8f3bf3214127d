"""Communities, distances and cores of the term graph, against plain Python on invented graphs and stored tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from termweave.operators import communities, graph_algorithms
from termweave.plans import analytics_jobs, graph_jobs

PAIRS = "drug_a string, drug_b string, n_publications long"


def check_communities(pairs, rows):
    """No move or merger gains, every community is connected, names and sizes are right."""
    weight, links = 0, defaultdict(dict)
    for a, b, w in pairs:
        links[a][b] = links[b][a] = w
        weight += w
    member = {row.drug: row.community for row in rows}
    assert set(member) == set(links) and len(rows) == len(links)
    groups = defaultdict(set)
    for drug, community in member.items():
        groups[community].add(drug)
    degree = {x: sum(near.values()) for x, near in links.items()}
    size = {c: sum(degree[x] for x in group) for c, group in groups.items()}
    between = defaultdict(float)
    for x in links:
        towards = defaultdict(float)
        for y, w in links[x].items():
            towards[member[y]] += w
            between[member[x], member[y]] += w
        own = member[x]
        for target in [*towards, None]:
            if target != own:
                gain = (towards.get(target, 0) - towards[own]) / weight
                gain -= degree[x] * (size.get(target, 0) - size[own] + degree[x]) / (2 * weight**2)
                assert gain <= 1e-6, (x, target)
    for (a, b), w in between.items():
        assert a == b or w / weight - size[a] * size[b] / (2 * weight**2) <= 1e-6
    for community, group in groups.items():
        assert community == min(group)
        seen, queue = {community}, [community]
        while queue:
            queue += (new := (set(links[queue.pop()]) & group) - seen)
            seen |= new
        assert seen == group
    assert all(row.n_terms == len(groups[row.community]) for row in rows)
    return groups


def test_planted_communities_are_found(spark):
    source, pairs = random.Random(2), {}
    for _ in range(900):
        a, b = sorted(source.sample(range(60), 2))
        if a % 4 == b % 4 or source.random() < 0.05:
            pairs[f"t{a:02}", f"t{b:02}"] = source.randint(1, 5)
    pairs["zz", "zy"] = 1
    pairs = [(*pair, w) for pair, w in pairs.items()]
    table = spark.createDataFrame(pairs, PAIRS)
    groups = check_communities(pairs, communities.communities(table).collect())
    assert len(groups) == 5 and {"zy", "zz"} in groups.values()
    assert communities.communities(table.where("1 = 0")).count() == 0


def test_communities_cores_and_distances_of_stored_tables(spark, sf001):
    pairs = [tuple(row) for row in graph_jobs.drug_pairs_same_title(spark, sf001).collect()]
    check_communities(pairs, analytics_jobs.drug_communities(spark, sf001).collect())
    partners = defaultdict(set)
    for a, b, _ in pairs:
        partners[a].add(b)
        partners[b].add(a)
    want, left, k = {}, {x: set(near) for x, near in partners.items()}, 0
    while left:
        weak = [x for x, near in left.items() if len(near) <= k]
        for x in weak:
            want[x] = (len(partners[x]), k)
            for y in left.pop(x):
                left.get(y, set()).discard(x)
        k += not weak
    assert {r.drug: (r.n_partners, r.core) for r in analytics_jobs.core_terms(spark, sf001).collect()} == want


@pytest.mark.parametrize("anchor", ["A", "lonely", "unknown"])
def test_distances_over_shared_journals(spark, anchor):
    edges = [("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("c", "3"), ("e", "4"), ("f", "4"), ("lonely", None), ("a", None)]
    table = spark.createDataFrame(edges, "drug string, journal string")
    want = {"A": {"a": 0, "b": 1, "c": 2, "d": 3}, "lonely": {"lonely": 0}, "unknown": {}}[anchor]
    got = {r.drug: r.steps for r in graph_algorithms.term_distances(table, anchor).collect()}
    assert got == {drug: want.get(drug) for drug, _ in edges}
