"""Buying spells, waits and longest matches, against plain Python on rows made up for the test and stored tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from termweave import schemas
from termweave.operators import clients, longest_matches
from termweave.plans import graph_jobs, inputs, sales_jobs
from termweave.runtime import scratch_path
from termweave.streaming import sales

FIELDS = "client_id long, date string, prod_price string, prod_qty int"


def purchases(spark, rows):
    table = spark.createDataFrame(rows, FIELDS)
    return table.selectExpr("client_id", "CAST(date AS DATE) AS date", "CAST(prod_price AS DECIMAL(18,2)) AS prod_price", "prod_qty")


def test_estimate_of_the_time_to_the_next_purchase(spark):
    # Waits that ended after 2, 2 and 5 days, and one still open after 3.
    rows = [(1, "2020-01-01"), (1, "2020-01-03"), (1, "2020-01-09"), (2, "2020-01-04"), (2, "2020-01-04"), (2, "2020-01-06"),
            (3, "2020-01-02"), (3, "2020-01-07"), (4, "2020-01-06"), (None, "2020-02-01"), (5, None)]
    table = clients.time_to_next_purchase(purchases(spark, [(*row, "1.00", 1) for row in rows]))
    assert sorted(map(tuple, table.collect())) == [(2, 4, 2, 0.5), (5, 1, 1, 0.0)]


def spells_by_brute_force(rows, pause=30):
    days = defaultdict(list)
    for row in rows:
        if row.client_id is not None and row.date is not None:
            known = row.prod_price is not None and row.prod_qty is not None
            days[row.client_id].append((row.date, row.prod_price * row.prod_qty if known else Decimal(0)))
    found = Counter()
    for client, lines in days.items():
        spell = []
        for line in [*sorted(lines), (dt.date.max, 0)]:
            if spell and (line[0] - spell[-1][0]).days > pause:
                found[client, spell[0][0], spell[-1][0], len(spell), sum(amount for _, amount in spell)] += 1
                spell = []
            spell.append(line)
    return found


def test_buying_spells_of_stored_and_arriving_lines(spark, sf001):
    lines = inputs.purchases(spark, sf001)
    columns = ("client_id", "first_date", "last_date", "n_lines", "revenue")
    want = spells_by_brute_force(lines.select("client_id", "date", "prod_price", "prod_qty").collect())
    assert Counter(map(tuple, sales_jobs.client_buying_spells(spark, sf001).select(*columns).collect())) == want
    root = scratch_path(spark, "spells")
    for part in ("ingested_at < '2019-06-01'", "ingested_at >= '2019-06-01'"):
        lines.select(*schemas.PURCHASES.fieldNames()).where(part).write.mode("append").parquet(f"{root}/in")
        sales.start_buying_lines_sink(sales.purchase_stream(spark, f"{root}/in", 1), f"{root}/lines", f"{root}/checkpoint").awaitTermination()
    arrived = clients.buying_spells(spark.read.parquet(f"{root}/lines")).select(*columns)
    assert Counter(map(tuple, arrived.collect())) == want


def longest_by_brute_force(title, terms):
    text, kept = title.lower(), []
    places = [(-len(t), i + 1, t) for t in terms for i in range(len(text)) if text.startswith(t, i)]
    for shorter, start, term in sorted(places):
        if all(start >= k + len(t) or k >= start - shorter for k, t in kept):
            kept.append((start, term))
    return kept


@pytest.fixture
def invented(spark):
    source = random.Random(3)
    titles = ["".join(source.choices("abc é", k=source.randint(0, 40))) for _ in range(200)] + [None, "", "ABCabc😀abcab", "aaaaaaa"]
    names = ["a", "AB", "abc", " bca ", "cabca", "é a", "aaaa", "aaa", "", "  ", None, "abcab"]
    return titles, names


def test_longest_matches_of_invented_titles(spark, invented):
    titles, names = invented
    publications = spark.createDataFrame([(t, "j", None, "pubmed") for t in titles], "title string, journal string, date string, type string")
    half = [spark.createDataFrame([(None, n) for n in part], "atccode string, drug string") for part in (names[::2], names[1::2] + ["A"])]
    terms = {n.strip().lower() for n in names if n and n.strip()}
    want = Counter((t, *k) for t in titles if t for k in longest_by_brute_force(t, terms))
    got = longest_matches.longest_term_mentions(publications, *half).collect()
    assert Counter((r.title, r.start, r.drug) for r in got) == want


def test_every_place_of_a_term_is_found_once_by_the_common_lookup(spark, monkeypatch):
    looked_up = []
    lookup = longest_matches.matching.possible_places
    monkeypatch.setattr(longest_matches.matching, "possible_places", lambda *args: looked_up.append(1) or lookup(*args))
    titles = spark.createDataFrame([("xabababababab ab",)], "title_lc string")
    terms = spark.createDataFrame([("abababab",), ("ab",), ("b a",)], "term string")
    found = sorted((r.term, r.start) for r in longest_matches.occurrences(titles, terms).collect())
    assert found == [*(("ab", n) for n in (2, 4, 6, 8, 10, 12, 15)), *(("abababab", n) for n in (2, 4, 6)), ("b a", 13)]
    assert looked_up


def test_longest_matches_of_stored_titles(spark, sf001):
    terms = {r.term for r in longest_matches.trimmed_terms(inputs.drugs(spark, sf001), inputs.drug_derivatives(spark, sf001)).collect()}
    rows = graph_jobs.longest_term_mentions(spark, sf001).collect()
    found = defaultdict(set)
    for row in rows:
        found[row.title].add((row.start, row.drug))
    titles = [r.title for r in graph_jobs.cleaned_publications(spark, sf001).where("title IS NOT NULL").select("title").distinct().collect()]
    for title in random.Random(1).sample(titles, 400):
        assert found.get(title, set()) == set(longest_by_brute_force(title, terms))
