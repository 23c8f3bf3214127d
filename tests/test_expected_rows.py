"""Jobs against rows worked out by hand, over small tables made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from termweave.plans import cleaning_jobs, graph_jobs, sales_jobs
from termweave.runtime import scratch_path

ARTICLES = "id string, title string, date string, journal string"
TABLES = {
    "drugs": (
        "atccode string, drug string",
        [("N05CM", "ASPIRIN"), ("N05", "codeine"), ("bad", "codeine"), (None, "Zolpidem"), ("N05CM", None)],
    ),
    "articles_csv": (
        ARTICLES,
        [
            ("1", "Aspirin with codeine", "2020-01-02", "J"),
            ("1", "Aspirin with codeine", "2020-01-02", "J"),
            ("2", "Codeine alone", None, "j "),
            (None, "Aspirin without an id", "x", "J"),
        ],
    ),
    "articles_json": (ARTICLES, [("3", "Nothing here", "03/04/2020", " J")]),
    "trials": (
        "id string, scientific_title string, date string, journal string, phase string",
        [
            ("NCT1", "Aspirin trial", "3 March 2020", "K", None),
            (None, "Aspirin trial", "2020-03-03", None, None),
            ("NCT2", "Zolpidem and ASPIRIN", "junk", "K", None),
        ],
    ),
    "product_nomenclature": (
        "product_id long, product_type string, product_name string",
        [(1, "MEUBLE", None), (1, "DECO", None), (2, "DECO", None), (3, "TEXTILE", None)],
    ),
    "purchases": (
        "date date, order_id long, client_id long, prod_id long, prod_price decimal(18,2), prod_qty int, ingested_at timestamp",
        [
            (day and dt.date.fromisoformat(day), order, client, product, price and Decimal(price), quantity, dt.datetime(2020, 1, 1))
            for day, order, client, product, price, quantity in [
                ("2019-01-05", 1, 10, 1, "2.00", 3),
                ("2019-01-05", 2, 10, 2, "5.00", 1),
                ("2019-01-05", 2, 10, 2, "5.00", 1),
                ("2019-01-05", 3, 11, 9, "7.00", 1),
                ("2019-02-10", 4, 10, 3, None, 1),
                ("2019-02-11", 7, 13, 2, None, 1),
                ("2019-03-01", 5, 12, 2, "1.50", -2),
                (None, 6, 10, 2, "1.00", 1),
            ]
        ],
    ),
}

PAIR = ("J", "01/02/2020", "pubmed", "Aspirin with codeine")
ALONE = ("codeine", "j ", "01/01/1900", "pubmed", "Codeine alone")
EXPECTED = {
    graph_jobs.mention_coverage_by_source: [("pubmed", 4, 3, 8), ("clinical", 3, 3, 4)],
    graph_jobs.drug_pairs_same_title: [("aspirin", "codeine", 2), ("aspirin", "zolpidem", 1)],
    graph_jobs.atc_class_mentions: [
        ("N", 1, 2, 2, 6), ("N05", 2, 2, 2, 6), ("N05C", 3, 1, 1, 5), ("N05CM", 4, 1, 1, 5), (None, 0, 2, 2, 4),
    ],
    graph_jobs.sql_over_mentions: [("aspirin", *PAIR)] * 2 + [("codeine", *PAIR)] * 4 + [ALONE] * 2,
    cleaning_jobs.union_by_position: [
        ("1", "Aspirin with codeine", "01/02/2020", "J"),
        ("1", "Aspirin with codeine", "01/02/2020", "J"),
        ("2", "Codeine alone", "01/01/1900", "j "),
        ("3", "Nothing here", "03/04/2020", " J"),
    ],
    cleaning_jobs.journal_variant_groups: [("j", (" J", "J", "j "), 5)],
    cleaning_jobs.duplicate_trial_records: [("Aspirin trial", "03/03/2020", 2, 1, 1, 1)],
    sales_jobs.client_cohort_retention: [
        (dt.date(2019, 1, 1), 0, 2, 2, 1.0), (dt.date(2019, 1, 1), 1, 1, 2, 0.5),
        (dt.date(2019, 2, 1), 0, 1, 1, 1.0), (dt.date(2019, 3, 1), 0, 1, 1, 1.0),
    ],
    # Day, sales, repeated, with an unknown product, multiplied by the catalogue, reported.
    sales_jobs.revenue_reconciliation: [
        (dt.date(2019, 1, 5), 18, 5, 7, 6, 22), (dt.date(2019, 2, 10), 0, 0, 0, 0, 0),
        (dt.date(2019, 2, 11), 0, 0, 0, 0, 0), (dt.date(2019, 3, 1), -3, 0, 0, 0, -3), (None, 1, 0, 0, 0, 1),
    ],
    sales_jobs.category_revenue_pivot: [(10, 6, 16, 0, 0, 0, 0), (12, 0, -3, 0, 0, 0, 0), (13, 0, None, 0, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def tables(spark):
    folder = scratch_path(spark, "small_tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_are_as_worked_out(spark, tables, job):
    rows = (tuple(tuple(value) if isinstance(value, list) else value for value in row) for row in job(spark, tables).collect())
    assert Counter(rows) == Counter(EXPECTED[job])


def test_values_in_sql_are_never_read_as_sql(spark, tables):
    assert graph_jobs.sql_over_mentions(spark, tables, "x' OR '1' = '1").isEmpty()
