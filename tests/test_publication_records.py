"""Master records and reworded titles, against plain Python on rows made up for the test and on stored tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.functions.dates import normalize_date
from termweave.operators import master_records
from termweave.plans import analytics_jobs, cleaning_jobs, inputs

RECORDS = "id string, title string, date string, journal string"
TITLE = "title string"


def same_text(title):
    return " ".join((title or "").lower().split())


def grouped_by_hand(rows):
    """Publications of ``(id, title, date, journal, readable date)`` rows, found by joining groups record by record."""
    group_of, groups = {}, {}
    for number, (id_, title, _, _, day) in enumerate(rows):
        keys = {("id", id_.lstrip("0"))} if (id_ or "").strip() and id_.lstrip("0") else set()
        keys |= {("title", same_text(title), day)} if same_text(title) and day else set()
        members = [number]
        for old in {group_of[key] for key in keys if key in group_of}:
            old_members, old_keys = groups.pop(old)
            members, keys = members + old_members, keys | old_keys
        groups[number] = (members, keys)
        group_of.update(dict.fromkeys(keys, number))

    def usual(values):
        counts = Counter(v for v in values if v is not None and v.strip())
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    return Counter(
        (*(usual(rows[i][column] for i in members) for column in range(4)), len(members)) for members, _ in groups.values()
    )


def test_records_are_joined_over_ids_and_dated_titles(spark):
    rows = [
        ("007", "A  Study", "2020-01-02", "J"),
        ("7", "Another title", None, None),
        (None, " a study\t", "01/02/2020", "K"),  # same title and day as the first
        (None, "A STUDY", "2020-01-03", "K"),  # another day
        ("0", None, None, " "),
        ("000", None, None, "L"),
        (" ", "untitled", "some day", "L"),
        (" ", "untitled", "some day", "L"),
    ]
    expected = {
        ("007", " a study\t", "01/02/2020", "J", 3): 1,
        (None, "A STUDY", "2020-01-03", "K", 1): 1,
        ("0", None, None, None, 1): 1,
        ("000", None, None, "L", 1): 1,
        (None, "untitled", "some day", "L", 1): 2,
    }
    assert Counter(map(tuple, master_records.master_records(spark.createDataFrame(rows, RECORDS)).collect())) == expected
    assert master_records.master_records(spark.createDataFrame([], RECORDS)).isEmpty()


def test_long_titles_do_not_make_long_keys(spark):
    title = "A very long title " * 50
    rows = [(None, title, "2020-01-02", None), (None, title.upper(), "01/02/2020", "J"), (None, title, "2020-01-03", None)]
    keyed = master_records.keyed_records(spark.createDataFrame(rows, "id string, title string, date string, journal string"))
    first, same, other = (row.title_key for row in keyed.collect())
    assert first == same != other and len(first) < 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_master_records_equal_grouping_by_hand(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    trials = inputs.trials(spark, tables).select("id", F.col("scientific_title").alias("title"), "date", "journal")
    articles = inputs.articles_csv(spark, tables).unionByName(inputs.articles_json(spark, tables))
    rows = articles.unionByName(trials).select("id", "title", "date", "journal", normalize_date("date")).collect()
    got = Counter(map(tuple, cleaning_jobs.publication_master_job(spark, tables).collect()))
    assert got == grouped_by_hand([tuple(row) for row in rows])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def closest(left, right, max_share=0.2):
    found = set()
    for title in {t for t in left if same_text(t)}:
        a = same_text(title).split()
        near = {}
        for other in {t for t in right if same_text(t)}:
            b = same_text(other).split()
            allowed = max_share * max(len(a), len(b)) + 1e-9
            # Every word that the other title lacks takes an edit of its own.
            if max(len(set(a) - set(b)), len(set(b) - set(a)), abs(len(a) - len(b))) <= allowed and (n := edits(a, b)) <= allowed:
                near[other] = n
        found |= {(title, other, n) for other, n in near.items() if n == min(near.values())}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preprints_find_their_articles(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    preprints = inputs.preprints(spark, tables).select("id", "title").collect()
    articles = inputs.cleaned_articles(inputs.articles_csv(spark, tables), inputs.articles_json(spark, tables)).select("id", "title").collect()
    expected = {
        (preprint.id, title, article.id, other, n)
        for title, other, n in closest([p.title for p in preprints], [a.title for a in articles])
        for preprint in preprints
        if preprint.title == title
        for article in articles
        if article.title == other
    }
    got = [tuple(row) for row in analytics_jobs.preprint_article_links(spark, tables).collect()]
    assert expected and len(got) == len(set(got)) and set(got) == expected
