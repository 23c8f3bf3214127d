"""Sales reports against sums computed line by line, compared as exact decimals."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from termweave.operators import sales
from termweave.plans import sales_jobs


@pytest.fixture(scope="module")
def lines(sf001):
    """Lines of 2019 with a catalogue type: (day, client, type, revenue), once per catalogue row."""
    types = defaultdict(list)
    for row in pq.read_table(f"{sf001}/product_nomenclature.parquet").to_pylist():
        types[row["product_id"]].append(row["product_type"])
    found = []
    for row in pq.read_table(f"{sf001}/purchases.parquet").to_pylist():
        if row["date"] and row["date"].year == 2019:
            known = row["prod_price"] is not None and row["prod_qty"] is not None
            revenue = row["prod_price"] * row["prod_qty"] if known else None
            found += [(row["date"], row["client_id"], kind, revenue) for kind in types[row["prod_id"]]]
    return found


@pytest.fixture(scope="module")
def daily(lines):
    days = defaultdict(list)
    for day, _, _, revenue in lines:
        days[day].append(revenue)
    return {day: sum(known) if (known := [r for r in revenues if r is not None]) else None for day, revenues in sorted(days.items())}


def test_daily_revenue(spark, sf001, daily):
    assert [tuple(r) for r in sales_jobs.daily_revenue(spark, sf001).collect()] == list(daily.items())


def test_running_total_and_moving_average(spark, sf001, daily):
    total, expected = Decimal(0), {}
    for day, revenue in daily.items():
        total += revenue or 0
        expected[day] = (revenue, total)
    got = {r.date: (r.ventes, r.running_total) for r in sales_jobs.daily_revenue_running_total(spark, sf001).collect()}
    assert got == expected
    averages = sales_jobs.daily_revenue_moving_average(spark, sf001).collect()
    first, last = min(daily), max(daily)
    assert sorted(r.date for r in averages) == [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    for row in averages:
        week = [row.date - dt.timedelta(n) for n in range(7) if row.date - dt.timedelta(n) >= first]
        assert row.avg_7d == pytest.approx(float(sum(daily.get(day) or 0 for day in week)) / len(week))


def test_client_revenue_by_category(spark, sf001, lines):
    clients = defaultdict(lambda: {"MEUBLE": Decimal(0), "DECO": Decimal(0)})
    for _, client, kind, revenue in lines:
        sums = clients[client]
        if kind in sums and revenue is not None:
            sums[kind] += revenue
    got = [(r.client_id, r.ventes_meuble, r.ventes_deco) for r in sales_jobs.client_revenue_by_category(spark, sf001).collect()]
    order = sorted(clients, key=lambda c: (c is not None, c))
    assert [client for client, *_ in got] == order
    for client, furniture, decoration in got:
        # A category whose only lines lack a price or quantity may be null or zero.
        assert (furniture or 0, decoration or 0) == (clients[client]["MEUBLE"], clients[client]["DECO"])


def test_revenue_of_two_categories_by_day(spark):
    # Lines made up for the test: day, product, price, quantity.
    lines = [("2020-01-01", 1, "2.50", 2), ("2020-01-01", 2, "1.00", 3), ("2020-01-01", 3, "9.00", 1), ("2020-01-02", 3, "4.00", 1),
             ("2020-01-02", 7, "8.00", 1), (None, 1, "1.00", 1), ("2020-01-03", 1, None, 1)]
    purchases = spark.createDataFrame(lines, "date string, prod_id long, price string, prod_qty int").selectExpr(
        "CAST(date AS DATE) AS date", "prod_id", "CAST(price AS DECIMAL(18,2)) AS prod_price", "prod_qty"
    )
    products = spark.createDataFrame([(1, "MEUBLE"), (2, "DECO"), (2, "DECO"), (3, "meuble")], "product_id long, product_type string")
    report = sales.conditional_revenue(sales.sales_product_join(purchases, products), "date").collect()
    assert {(str(r.date), r.ventes_meuble, r.ventes_deco) for r in report} == {
        ("2020-01-01", Decimal(5), Decimal(6)), ("2020-01-02", 0, 0), ("None", Decimal(1), 0), ("2020-01-03", None, 0)
    }
