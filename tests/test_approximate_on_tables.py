"""Approximate and iterative jobs on the stored tables, against exact answers computed beside them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from termweave.operators import sales
from termweave.plans import analytics_jobs as A
from termweave.plans import graph_jobs as G
from termweave.plans import inputs


def relative_errors(estimates: dict, exact: dict) -> list[tuple[float, int]]:
    assert set(estimates) == set(exact)
    return [(abs(estimates[k] - v) / v, v) for k, v in exact.items() if v > 0]


def check_distinct_estimates(estimates: dict, exact: dict) -> None:
    errors = relative_errors(estimates, exact)
    assert sum(e for e, _ in errors) / len(errors) <= 0.05
    assert max(e for e, _ in errors) <= 0.15
    assert all(e <= 0.02 for e, v in errors if v <= 100)


def test_distinct_drugs_per_journal(spark, sf001):
    exact = {r.journal: r.n for r in G.stored_edges(spark, sf001).groupBy("journal").agg(F.count_distinct("drug").alias("n")).collect()}
    est = {r.journal: r.n_drugs_est for r in A.approx_distinct_drugs_per_journal(spark, sf001).collect()}
    check_distinct_estimates(est, exact)


def test_distinct_clients_per_day(spark, sf001):
    dated = inputs.purchases(spark, sf001).where(F.col("date").isNotNull())
    exact = {r.date: r.n for r in dated.groupBy("date").agg(F.count_distinct("client_id").alias("n")).collect()}
    est = {r.date: r.n_clients_est for r in A.approx_distinct_clients_per_day(spark, sf001).collect()}
    check_distinct_estimates(est, {k: v for k, v in exact.items()})


def test_heavy_hitter_drugs(spark, sf001):
    truth = Counter(r.drug for r in G.stored_edges(spark, sf001).select("drug").collect())
    n = sum(truth.values())
    got = {r.drug: r.n_est for r in A.approx_heavy_hitter_drugs(spark, sf001).collect()}
    for drug, f in truth.items():
        if f >= 0.01 * n:
            assert drug in got
        if f < 0.005 * n:
            assert drug not in got
    for drug, est in got.items():
        assert truth[drug] <= est <= truth[drug] + 0.001 * n


def test_client_revenue_quantiles(spark, sf001):
    lines = sales.joined_lines(inputs.purchases(spark, sf001), inputs.products(spark, sf001))
    per_client = (
        sales.grouped_revenue(lines.where(F.col("client_id").isNotNull()), "client_id")
        .where(F.col("revenue").isNotNull())
    )
    values = sorted(r.revenue for r in per_client.collect())
    n = len(values)
    for row in A.approx_client_revenue_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, f"{row.value} is not a client revenue"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_components_on_tables(spark, sf001):
    edges = [tuple(r) for r in G.stored_edges(spark, sf001).select("drug", "journal").collect()]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, j in edges:
        find(("d", d))
        if j is not None:
            a, b = find(("d", d)), find(("j", j))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for d in {d for d, _ in edges}:
        groups[find(("d", d))].append(d)
    expected = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.drug: (r.component, r.size) for r in A.drug_journal_components(spark, sf001).collect()}
    assert got == expected


def test_pagerank_on_tables(spark, sf001):
    links = {tuple(r) for r in G.stored_edges(spark, sf001).where("journal IS NOT NULL").select("drug", "journal").collect()}
    nodes = sorted({("drug", d) for d, _ in links} | {("journal", j) for _, j in links})
    index = {v: i for i, v in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for d, j in links:
        a[index[("drug", d)], index[("journal", j)]] = a[index[("journal", j)], index[("drug", d)]] = 1
    walk = a / a.sum(axis=0)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        score = 0.15 / len(nodes) + 0.85 * walk @ score
    got = {(r.kind, r.node): r.score for r in A.drug_journal_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[v] - score[i]) / score[i] for v, i in index.items())
    assert worst <= 1e-4
