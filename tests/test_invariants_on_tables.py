"""Invariants on the stored tables: nothing lost between cleaned and set-aside rows, counts add up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from termweave.plans import cleaning_jobs as C
from termweave.plans import graph_jobs as G
from termweave.plans import inputs


def test_quarantined_plus_cleaned_rows_are_the_input(spark, sf001):
    raw = inputs.articles_csv(spark, sf001).count() + inputs.articles_json(spark, sf001).count()
    kept = G.clean_articles_job(spark, sf001).count()
    bad = C.quarantine_invalid_articles(spark, sf001)
    assert kept + bad.count() == raw
    assert bad.where(F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("journal").isNotNull()).count() == 0


def test_date_classes_add_up(spark, sf001):
    for r in C.date_quality_report(spark, sf001).collect():
        assert r.n_null + r.n_blank + r.n_parsed + r.n_failed == r.n_rows, r.source


def test_graph_flattens_back_to_the_stored_edges(spark, sf001):
    edges = Counter(tuple(r) for r in G.stored_edges(spark, sf001).collect())
    flat = Counter(tuple(r) for r in G.flatten_mentions(spark, sf001).collect())
    assert edges == flat
