"""The stored edge table follows its inputs; reruns, default terms and odd values, on invented tables."""

from __future__ import annotations

from collections import Counter

import pytest

from termweave import schemas
from termweave.functions import dates
from termweave.operators import cleaning, graph_algorithms
from termweave.plans import graph_jobs
from termweave.sources.tables import table_path

ARTICLE = "id string, title string, date string, journal string"


def write(spark, folder, terms, titles):
    tables = {
        "drugs": (schemas.DRUGS, [(str(i), term) for i, term in enumerate(terms)]),
        "articles_csv": (ARTICLE, [(str(i), title, "2020-01-02", f"J{i}") for i, title in enumerate(titles)]),
        "articles_json": (ARTICLE, []),
        "trials": ("id string, scientific_title string, date string, journal string, phase string", [("N1", titles[0], None, "T", None)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


def terms_of(df):
    return sorted(r[0] for r in df.collect())


def test_questions_follow_a_changed_dictionary(spark, tmp_path):
    folder = write(spark, str(tmp_path / "a"), ["aspirin"], ["aspirin and codeine"])
    assert terms_of(graph_jobs.distinct_drugs(spark, folder)) == ["aspirin"]
    first = graph_jobs.stored_edges(spark, folder).inputFiles()
    assert graph_jobs.stored_edges(spark, folder).inputFiles() == first
    write(spark, folder, ["codeine"], ["aspirin and codeine"])
    assert terms_of(graph_jobs.distinct_drugs(spark, folder)) == ["codeine"]


def test_a_replaced_edge_table_answers_for_its_new_owner_only(spark, tmp_path):
    a = write(spark, str(tmp_path / "a"), ["aspirin"], ["aspirin"])
    b = write(spark, str(tmp_path / "b"), ["codeine"], ["codeine"])
    out = str(tmp_path / "edges")
    graph_jobs.mention_edges_job(spark, a, out)
    graph_jobs.mention_edges_job(spark, b, out, replace=True)
    assert terms_of(graph_jobs.distinct_drugs(spark, a)) == ["aspirin"]
    assert terms_of(graph_jobs.distinct_drugs(spark, b)) == ["codeine"]


def test_without_a_default_term_nothing_is_co_mentioned(spark, tmp_path):
    # An empty term matches every title, so it must not stand for a missing default.
    folder = write(spark, str(tmp_path / "a"), ["aspirin", ""], ["aspirin"])
    for question in (graph_jobs.co_mentioned_drugs, graph_jobs.strict_co_mentioned_drugs, graph_jobs.journal_self_join):
        assert question(spark, folder).count() == 0
    assert graph_jobs.filter_mentions(spark, folder).count() == 2


def test_reruns_replace_only_on_request(spark, tmp_path):
    folder = write(spark, str(tmp_path / "a"), ["aspirin"], ["aspirin"])
    for job in (graph_jobs.files_to_graph, graph_jobs.journal_ranking_job, graph_jobs.partitioned_edge_table):
        out = str(tmp_path / job.__name__)
        rows = job(spark, folder, out=out).count()
        assert job(spark, folder, out=out, replace=True).count() == rows > 0
        with pytest.raises(Exception, match="exist"):
            job(spark, folder, out=out)


def test_partitioned_edges_are_found_by_a_null_date(spark, tmp_path):
    folder = write(spark, str(tmp_path / "a"), ["aspirin"], ["aspirin"])
    out = str(tmp_path / "by_date")
    stored = graph_jobs.partitioned_edge_table(spark, folder, out)
    for wanted in ([None], ["01/02/2020"], [None, "01/02/2020"], []):
        found = graph_jobs.read_partitioned_edges(spark, out, wanted)
        assert found.count() == sum(r.date in wanted for r in stored.collect())


def test_a_trailing_line_break_is_not_an_iso_date(spark):
    df = spark.createDataFrame([("2020-01-02\n",), ("2020-01-02",)], "d string")
    assert [r[0] for r in df.select(dates.rewrite_iso_date("d")).collect()] == ["2020-01-02\n", "01/02/2020"]


def test_extra_columns_with_dots_are_kept(spark):
    df = spark.createDataFrame([("N1", 5)], "id string, `dose.mg` int")
    assert cleaning.conform_schema(df, schemas.TRIALS).first()["dose.mg"] == 5
    assert cleaning.cast_columns(df, ["dose.mg"]).first()["dose.mg"] == "5"


def test_a_long_chain_of_terms_is_one_component(spark):
    rows = [(f"d{i + k:03}", f"j{i:03}") for i in range(299) for k in (0, 1)]
    edges = spark.createDataFrame(rows, "drug string, journal string")
    found = graph_algorithms.drug_journal_components(edges).collect()
    assert len(found) == 300 and {(r.component, r["size"]) for r in found} == {("d000", 300)}


def test_journal_export_counts_every_edge(spark, sf001, tmp_path):
    edges = Counter((r.journal, r.drug) for r in graph_jobs.stored_edges(spark, sf001).select("journal", "drug").collect())
    expected = {}
    for (journal, drug), mentions in sorted(edges.items(), key=lambda item: item[0][1]):
        expected.setdefault(journal, []).append((drug, mentions))
    out = str(tmp_path / "export")
    exported = graph_jobs.journal_drug_matrix_export(spark, sf001, out)
    assert {r.journal: [tuple(d) for d in r.drugs] for r in exported.collect()} == expected
    assert spark.read.text(out).where("value NOT LIKE '%\"journal\":%'").count() == 0
