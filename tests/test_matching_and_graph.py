"""Term matching, the nested graph and questions on edges, on small invented rows."""

from __future__ import annotations

import gzip
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave import schemas
from termweave.operators import journals, matching
from termweave.sources import graph_json

PUBS = [
    ("Methanol and ETHANOL poisoning", "J1", "01/02/2020", "pubmed"),
    ("ethanol ethanol again", "J1", None, "pubmed"),
    ("Use of a (1+2) mix.", None, "01/02/2020", "pubmed"),
    ("Épée thérapie", "J2", "x", "clinical"),
    ("   ", "J2", "x", "clinical"),
    (None, "J3", "x", "pubmed"),
    ("abc", "J3", "x", "clinical"),
]
DRUGS = [
    ("A1", "Ethanol"),
    ("A2", "ethanol"),
    ("A3", "(1+2)"),
    ("A4", "THÉRAPIE"),
    ("A5", None),
    ("A6", "zzz"),
    ("A7", "ab"),
    ("A8", ""),
]


def brute_force(pubs, drugs):
    out = Counter()
    for title, journal, date, type_ in pubs:
        if title is None:
            continue
        for _, term in drugs:
            if term is not None and term.lower() in title.lower():
                out[(term.lower(), journal, date, type_, title)] += 1
    return out


@pytest.fixture()
def pubs(spark):
    return spark.createDataFrame(PUBS, schemas.PUBLICATIONS)


@pytest.fixture()
def drugs(spark):
    return spark.createDataFrame(DRUGS, schemas.DRUGS)


@pytest.mark.parametrize("strategy", matching.STRATEGIES)
def test_matching_equals_brute_force(pubs, drugs, strategy):
    edges = matching.mention_edges(pubs, drugs, strategy=strategy)
    assert Counter(tuple(r) for r in edges.collect()) == brute_force(PUBS, DRUGS)


def test_matching_rules(pubs, drugs):
    edges = Counter(tuple(r)[:1] + (r.title,) for r in matching.mention_edges(pubs, drugs).collect())
    # inside a longer word, case-insensitive, one edge per dictionary row however often it occurs
    assert edges[("ethanol", "Methanol and ETHANOL poisoning")] == 2
    assert edges[("ethanol", "ethanol ethanol again")] == 2
    # pattern characters are literal
    assert edges[("(1+2)", "Use of a (1+2) mix.")] == 1
    # the empty term matches every non-null title, blank ones included
    assert sum(v for (d, _), v in edges.items() if d == "") == 6
    assert ("zzz",) not in {k[:1] for k in edges}


@pytest.mark.parametrize("q", [2, 3, 4, 6])
def test_qgram_length_does_not_change_edges(pubs, drugs, q):
    got = Counter(tuple(r) for r in matching.mention_edges(pubs, drugs, q=q).collect())
    assert got == brute_force(PUBS, DRUGS)


@pytest.mark.parametrize("few", [0, 20])
def test_terms_at_every_place_of_a_title(spark, monkeypatch, few):
    monkeypatch.setattr(matching, "FEW_TERMS", few)
    terms = [("T", "abcabcabca"), ("T", "bcabcab"), ("T", "cabca"), ("T", "abc"), ("T", "ca"), ("T", "é"), ("T", "\U0001f48aabcabc"), ("T", "")]
    titles = [("é\U0001f48a"[: n % 3] + "-" * n + "abc" * m + "\U0001f48aABCABC"[: n], "J", None, "pubmed") for n in range(9) for m in range(5)]
    pubs, drugs = spark.createDataFrame(titles, schemas.PUBLICATIONS), spark.createDataFrame(terms, schemas.DRUGS)
    assert Counter(tuple(r) for r in matching.mention_edges(pubs, drugs).collect()) == brute_force(titles, terms)


def test_a_title_is_looked_up_once_for_every_block(spark):
    """One lookup for each four characters, not for each character."""
    title = "".join(chr(0x4E00 + i) for i in range(400))
    pubs = spark.createDataFrame([(title, "J", None, "pubmed")], schemas.PUBLICATIONS)
    blocks = pubs.select(F.size(matching.title_blocks(F.col("title"), matching.DEFAULT_Q))).first()[0]
    assert blocks == 100


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_edges_do_not_depend_on_partitioning(pubs, drugs, partitions):
    got = matching.mention_edges(pubs.repartition(partitions), drugs.repartition(partitions))
    assert Counter(tuple(r) for r in got.collect()) == brute_force(PUBS, DRUGS)


def test_thousands_of_short_terms_match_in_one_join(spark):
    letters = "abcdefghijklmno"
    short = [("S", a + b + c) for a in letters for b in letters for c in letters] + [("S", "a"), ("S", "no")]
    titles = [("Bad cabin of a king", "J", None, "pubmed"), ("no", "J", None, "pubmed"), ("xyz", "J", None, "pubmed")]
    edges = matching.mention_edges(
        spark.createDataFrame(titles, schemas.PUBLICATIONS), spark.createDataFrame(short, schemas.DRUGS)
    )
    assert Counter(tuple(r) for r in edges.collect()) == brute_force(titles, short)
    assert "NestedLoop" not in edges._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_dictionary_too_large_to_broadcast(pubs, drugs, monkeypatch, max_keys):
    monkeypatch.setattr(matching.runtime, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(matching.runtime, "BROADCAST_MAX_KEYS", max_keys)
    edges = matching.mention_edges(pubs, drugs)
    assert Counter(tuple(r) for r in edges.collect()) == brute_force(PUBS, DRUGS)
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan  # pieces that start no term go before the join


def test_plan_has_no_python_or_cartesian(pubs, drugs):
    plan = matching.mention_edges(pubs, drugs)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


EDGES = [
    ("a", "J1", "d1", "pubmed", "t1"),
    ("a", "J1", "d1", "pubmed", "t1"),
    ("b", "J1", None, "pubmed", "t2"),
    ("c", "J2", "d", "pubmed", "t3"),
    ("a", "J2", "d", "clinical", "t4"),
    ("d", None, "d", "pubmed", "t5"),
    ("e", None, "d", "pubmed", "t6"),
    ("f", "j'x", "d", "pubmed", "t7"),
    ("c", "J3", "d", "clinical", "t8"),
]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, schemas.EDGES)


def test_graph_from_empty_input_keeps_both_columns(spark):
    empty = spark.createDataFrame([], "json string")
    assert graph_json.graph_from_json(empty).columns == ["drug", "mentions"]


def test_top_journal_ties_and_null_group(spark, edges):
    # J1 has a, b; J2 has c, a; null has d, e: a three-way tie at 2, smallest name wins.
    assert journals.top_journal(edges).first()[0] == "J1"
    only_null = edges.where(F.col("journal").isNull())
    assert journals.top_journal(only_null).first()[0] is None
    assert journals.top_journal(edges.limit(0)).count() == 0


def test_journal_ranking_shares_ranks(edges):
    ranks = {r.journal: (r.n_drugs, r.rank) for r in journals.journal_ranking(edges).collect()}
    assert ranks == {"J1": (2, 1), "J2": (2, 1), None: (2, 1), "j'x": (1, 4), "J3": (1, 4)}


def test_co_mentions_use_article_edges_only(edges):
    got = {r[0] for r in journals.co_mentioned_drugs(edges, "A").collect()}
    assert got == {"b"}  # J2 is shared with c only through a trial edge of a
    assert journals.co_mentioned_drugs(edges, "nobody").count() == 0
    # a quote in the anchor is a plain character
    assert journals.co_mentioned_drugs(edges, "f' OR '1'='1").count() == 0
    # null journals never join
    assert journals.co_mentioned_drugs(edges, "d").count() == 0


def test_strict_co_mentions_drop_drugs_with_trials(spark):
    rows = [("x", "J", "d", "pubmed", "t"), ("y", "J", "d", "pubmed", "t"), ("z", "J", "d", "pubmed", "t"),
            ("z", "K", "d", "clinical", "t")]
    e = spark.createDataFrame(rows, schemas.EDGES)
    assert {r[0] for r in journals.strict_co_mentioned_drugs(e, "x").collect()} == {"y"}


def test_journal_self_join_keeps_each_left_edge_once(spark):
    rows = [("a", "J", "1", "pubmed", "t"), ("a", "J", "2", "pubmed", "t"), ("b", "J", "1", "pubmed", "t"),
            ("b", "J", "1", "pubmed", "t")]
    e = spark.createDataFrame(rows, schemas.EDGES)
    assert journals.journal_self_join(e, "a").count() == 4


def test_pair_shared_journals_matches_brute_force(spark):
    rows = [(d, j, "x", "pubmed", "t") for d, j in
            [("a", "J1"), ("b", "J1"), ("c", "J1"), ("a", "J2"), ("b", "J2"), ("c", "J3"), ("d", None)]]
    e = spark.createDataFrame(rows, schemas.EDGES)
    got = {(r.drug_a, r.drug_b): (r.n_shared, round(r.jaccard, 6))
           for r in journals.drug_pair_shared_journals(e, chunk=1).collect()}
    assert got == {("a", "b"): (2, 1.0), ("a", "c"): (1, round(1 / 3, 6)), ("b", "c"): (1, round(1 / 3, 6))}


def test_first_mention_and_years(spark):
    rows = [("a", "J2", "03/01/2020", "pubmed", "t"), ("a", "J1", "03/01/2020", "pubmed", "t"),
            ("a", None, "01/01/1900", "pubmed", "t"), ("a", "J0", "2020-01-01", "pubmed", "t"),
            ("a", "J3", "02/30/2020", "pubmed", "t"), ("a", "J4", "05/05/2022", "clinical", "t")]
    e = spark.createDataFrame(rows, schemas.EDGES)
    first = journals.first_mention_per_drug(e).first()
    assert (str(first.first_date), first.journal, first.n_on_first_date) == ("2020-03-01", "J1", 2)
    years = {(r.year, r.n_mentions, r.prev_year) for r in journals.drug_mentions_per_year(e).collect()}
    assert years == {(2020, 2, 0), (2022, 1, 0)}


def test_unmatched_terms_keep_repeats(spark, edges):
    d = spark.createDataFrame([("1", "A"), ("2", "a "), ("3", "zz"), ("4", "zz"), ("5", None)], schemas.DRUGS)
    assert sorted(r.atccode for r in journals.unmatched_terms(d, edges).collect()) == ["2", "3", "4"]
