"""The whole graph job on small invented tables, including empty ones."""

from __future__ import annotations

from termweave import schemas
from termweave.plans import graph_jobs, inputs


def test_empty_inputs_give_an_empty_graph(spark, tmp_path):
    def empty(schema):
        return spark.createDataFrame([], schema)

    result = graph_jobs.run_graph_job(
        spark,
        empty(schemas.DRUGS),
        empty(schemas.ARTICLES),
        empty(schemas.ARTICLES),
        empty(inputs.TRIALS_RAW),
        str(tmp_path / "out"),
    )
    assert result.graph.count() == 0 and result.graph.columns == ["drug", "mentions"]
    assert result.top_journal.count() == 0
    assert result.co_mentioned_drugs.count() == 0


def test_small_graph_job(spark, tmp_path):
    drugs = spark.createDataFrame([("A", "Aspirin"), ("B", "BETA"), ("C", None)], schemas.DRUGS)
    csv_feed = spark.createDataFrame(
        [("1", "aspirin and beta", "2020-01-02", "J1"), ("2", "Aspirin", None, "J1"), (None, "beta", "x", "J2")],
        schemas.ARTICLES,
    )
    json_feed = spark.createDataFrame([("3", "more aspirin", "03/04/2020", "J2")], schemas.ARTICLES)
    trials = spark.createDataFrame([("NCT1", "beta trial", "9 March 2021", "J2", "Phase 1")], inputs.TRIALS_RAW)
    out = str(tmp_path / "out")
    result = graph_jobs.run_graph_job(spark, drugs, csv_feed, json_feed, trials, out, anchor="Aspirin")
    graph = {r.drug: [(m.journal, m.date, m.type) for m in r.mentions] for r in result.graph.collect()}
    assert graph == {
        "aspirin": [("J1", "01/01/1900", "pubmed"), ("J1", "01/02/2020", "pubmed"), ("J2", "03/04/2020", "pubmed")],
        "beta": [("J1", "01/02/2020", "pubmed"), ("J2", "03/09/2021", "clinical")],
    }
    assert [r[0] for r in result.top_journal.collect()] == ["J1"]
    assert sorted(r[0] for r in result.co_mentioned_drugs.collect()) == ["beta"]
    # a rerun into the same folder replaces it when asked to
    again = graph_jobs.run_graph_job(spark, drugs, csv_feed, json_feed, trials, out, anchor="aspirin", replace=True)
    assert again.graph.count() == 2
