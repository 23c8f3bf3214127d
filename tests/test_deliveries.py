"""Corrected and audited deliveries, against a plain reading of the rules on rows made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.plans import delivery_jobs, inputs
from termweave.runtime import scratch_path

RECORDS = "delivery_id long, source string, id string, title string, date string, journal string, retracted boolean"
ROWS = [
    (1, "pubmed", "1", "Aspirin at night", "2020-01-02", "J", None),
    (1, "pubmed", "2", "Codeine", None, "J", False),
    (1, "clinical", "1", "aspirin trial", "3 March 2020", None, None),
    (1, "pubmed", None, "aspirin without an id", "x", "J", None),
    (1, "clinical", None, "codeine without an id", "1 May 2020", "K", None),
    (1, "clinical", None, "codeine, withdrawn", "1 May 2020", "K", True),
    (1, "pubmed", "3", "codeine syrup", "x", "J", None),
    (2, "pubmed", "1", "Codeine at night", "2020-01-02", "J", None),
    (2, "pubmed", "1", "Codeine at night", "2020-01-02", "J", None),
    (2, "pubmed", "2", None, None, None, True),
    (3, "pubmed", "3", "codeine syrup", "x", None, None),
    (3, "clinical", "", "ibuprofen", None, "K", None),
    (4, "pubmed", "9", "nothing to find", "x", "J", None),
    (5, "pubmed", "2", "Codeine again", None, "J", False),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "deliveries")
    spark.createDataFrame(ROWS, RECORDS).write.parquet(f"{path}/publication_deliveries.parquet")
    terms = [("A", "ASPIRIN"), ("B", "codeine"), ("C", "ibuprofen")]
    spark.createDataFrame(terms, "atccode string, drug string").write.parquet(f"{path}/drugs.parquet")
    return path


def titles(graph):
    return {row.drug: sorted(m.title for m in row.mentions) for row in graph.collect()}


@pytest.mark.parametrize("per_run", [1, 2, 100])
def test_replaced_and_withdrawn_records_lose_their_mentions(spark, folder, per_run):
    # The latest record of article 3 lacks a journal, so cleaning drops it and the older one stays replaced.
    # Articles need an id, trials do not.
    expected = {
        "aspirin": ["aspirin trial"],
        "codeine": ["Codeine again", "Codeine at night", "Codeine at night", "codeine without an id"],
        "ibuprofen": ["ibuprofen"],
    }
    store = scratch_path(spark, "graph")
    assert titles(delivery_jobs.corrected_mention_graph(spark, folder, store, per_run)) == expected
    # Applying the same deliveries again changes nothing.
    assert titles(delivery_jobs.corrected_mention_graph(spark, folder, store, per_run)) == expected


@pytest.mark.parametrize("per_run", [1, 100])
def test_each_delivery_is_counted_once(spark, folder, per_run):
    store = scratch_path(spark, "audit")
    expected = {(1, 6, 6, 2, 2), (2, 2, 2, 1, 0), (3, 1, 1, 1, 1), (4, 1, 0, 0, 0), (5, 1, 1, 1, 0)}
    for _ in range(2):
        audit = delivery_jobs.mention_edges_by_batch_audit(spark, folder, store, per_run)
        assert Counter(map(tuple, audit.collect())) == Counter(expected)


def test_deliveries_that_come_later_are_added_to_stored_tables(spark, folder):
    def first(number):
        path = scratch_path(spark, "some_deliveries")
        inputs.publication_deliveries(spark, folder).where(f"delivery_id <= {number}").write.parquet(f"{path}/publication_deliveries.parquet")
        inputs.drugs(spark, folder).write.parquet(f"{path}/drugs.parquet")
        return path

    graph_store, audit_store = scratch_path(spark, "graph"), scratch_path(spark, "audit")
    for some in (first(3), folder):
        graph = titles(delivery_jobs.corrected_mention_graph(spark, some, graph_store, per_run=2))
        assert graph == titles(delivery_jobs.corrected_mention_graph(spark, some))
        audit = delivery_jobs.mention_edges_by_batch_audit(spark, some, audit_store, per_run=2)
        assert sorted(audit.collect()) == sorted(delivery_jobs.mention_edges_by_batch_audit(spark, some).collect())


def test_difference_to_one_run_is_reported(spark, folder):
    edges = delivery_jobs.D.delivered_edges(inputs.publication_deliveries(spark, folder), inputs.drugs(spark, folder))
    audit = delivery_jobs.mention_edges_by_batch_audit(spark, folder)
    assert not delivery_jobs.report_difference(audit, edges)
    assert delivery_jobs.report_difference(audit.where("delivery_id > 1"), edges)


def test_stored_tables_end_alike_however_deliveries_are_grouped(spark, data_root):
    tables = os.path.join(data_root, "odd")
    together, few = (titles(delivery_jobs.corrected_mention_graph(spark, tables, per_run=n)) for n in (1000, 15))
    assert together and together == few


def test_edges_keep_the_deliveries_between_which_they_were_valid(spark, folder):
    history = delivery_jobs.mention_edge_history(spark, folder)
    periods = Counter((row.title, row.drug, row.valid_from, row.valid_to) for row in history.collect())
    assert periods == Counter(
        [
            ("Aspirin at night", "aspirin", 1, 2),
            ("Codeine", "codeine", 1, 2),
            ("aspirin trial", "aspirin", 1, None),
            ("codeine without an id", "codeine", 1, None),
            ("codeine syrup", "codeine", 1, 3),
            ("Codeine at night", "codeine", 2, None),
            ("ibuprofen", "ibuprofen", 3, None),
            ("Codeine again", "codeine", 5, None),
        ]
    )


def test_periods_of_several_publications_are_joined(spark):
    edge = ("d", None, None, "pubmed", "t")
    edges = [(n, "pubmed", id_, *edge) for n, id_ in [(1, "1"), (2, "2"), (5, "1"), (5, "1"), (7, "2"), (8, "3")]]
    versions = [("pubmed", id_, n, gone) for id_, n, gone in [
        ("1", 1, False), ("1", 3, True), ("1", 5, False), ("1", 7, True), ("2", 2, False), ("2", 4, True), ("2", 7, False), ("3", 8, True),
    ]]
    history = delivery_jobs.D.edge_history(
        spark.createDataFrame(edges, delivery_jobs.DELIVERED_EDGES),
        spark.createDataFrame(versions * 2, "source string, id string, delivery_id long, withdrawn boolean"),
    )
    assert sorted(history.select("valid_from", F.coalesce("valid_to", F.lit(0))).collect()) == [(1, 4), (5, 0)]


def test_history_agrees_with_the_graph_after_each_delivery(spark, data_root):
    tables = os.path.join(data_root, "odd")
    deliveries, drugs = inputs.publication_deliveries(spark, tables), inputs.drugs(spark, tables)
    numbers = sorted(row[0] for row in deliveries.select("delivery_id").distinct().collect())
    store, some = scratch_path(spark, "history"), scratch_path(spark, "first_deliveries")
    drugs.write.parquet(f"{some}/drugs.parquet")
    deliveries.where(F.col("delivery_id") <= numbers[len(numbers) // 2]).write.parquet(f"{some}/publication_deliveries.parquet")
    delivery_jobs.mention_edge_history(spark, some, store)
    grown = [delivery_jobs.mention_edge_history(spark, tables, store) for _ in range(2)]
    history = Counter(map(tuple, delivery_jobs.mention_edge_history(spark, tables).collect()))
    assert history and all(Counter(map(tuple, table.collect())) == history for table in grown)
    for number in (numbers[0], numbers[len(numbers) // 3], numbers[-1]):
        current = delivery_jobs.D.current_records(deliveries.where(F.col("delivery_id") <= number))
        edges = delivery_jobs.D.delivered_edges(current, drugs).select(*delivery_jobs.D.EDGE)
        valid = {row[:5] for row in history if row[5] <= number and (row[6] is None or number < row[6])}
        assert valid == set(map(tuple, edges.collect()))
