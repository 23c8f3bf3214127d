"""Sales reports on small invented lines and catalogue rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from termweave import schemas
from termweave.operators import sales

D = dt.date
TS = dt.datetime(2020, 1, 1)

# date, order, client, product, price, qty, arrival
LINES = [
    (D(2018, 12, 31), 1, 1, 10, Decimal("5.00"), 1, TS),  # day before the range
    (D(2019, 1, 1), 2, 1, 10, Decimal("2.50"), 2, TS),  # first day
    (D(2019, 1, 1), 2, 2, 20, Decimal("1.00"), 3, TS),  # DECO listed twice
    (D(2019, 12, 31), 3, None, 30, Decimal("4.00"), -1, TS),  # last day, a return, no client
    (D(2020, 1, 1), 4, 1, 10, Decimal("9.00"), 1, TS),  # day after the range
    (D(2019, 6, 1), 5, 3, 10, None, 1, TS),  # null price
    (D(2019, 6, 1), 6, 3, 99, Decimal("1.00"), 1, TS),  # unknown product
    (None, 7, 3, 10, Decimal("1.00"), 1, TS),  # no date
    (D(2019, 6, 2), 8, 4, 40, Decimal("3.00"), 1, TS),  # lower-case category
]
PRODUCTS = [(10, "MEUBLE", "a"), (20, "DECO", "b"), (20, "DECO", "b2"), (30, "JARDIN", "c"), (40, "meuble", "d")]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, schemas.PURCHASES)


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)


def test_daily_revenue_range_join_and_order(lines, products):
    got = [(r.date, r.ventes) for r in sales.daily_revenue(lines, products).collect()]
    assert got == [
        (D(2019, 1, 1), Decimal("11.00")),  # 5.00 + 2 x 3.00 for the duplicated product
        (D(2019, 6, 1), None),  # only a null amount
        (D(2019, 6, 2), Decimal("3.00")),
        (D(2019, 12, 31), Decimal("-4.00")),
    ]


def test_daily_revenue_type(lines, products):
    assert dict(sales.daily_revenue(lines, products).dtypes)["ventes"] == "decimal(38,2)"


def test_client_revenue_by_category(lines, products):
    got = [tuple(r) for r in sales.client_revenue_by_category(lines, products).collect()]
    assert got == [
        (None, Decimal("0.00"), Decimal("0.00")),
        (1, Decimal("5.00"), Decimal("0.00")),
        (2, Decimal("0.00"), Decimal("6.00")),
        (3, None, Decimal("0.00")),
        (4, Decimal("0.00"), Decimal("0.00")),
    ]


def test_unknown_and_duplicate_products(spark, lines, products):
    assert [r.order_id for r in sales.unknown_product_lines(lines, products).collect()] == [6]
    from termweave.operators.quality import duplicate_product_ids

    assert [tuple(r) for r in duplicate_product_ids(products).collect()] == [(20, 2, ["DECO"])]


def test_rollup_levels(lines, products):
    rows = {(r.month, r.product_type, r.level): (r.revenue, r.n_lines)
            for r in sales.monthly_category_revenue_rollup(lines, products).collect()}
    assert rows[(None, None, "total")][1] == 8  # dated joined lines, duplicates counted
    assert rows[(D(2019, 1, 1), None, "month")] == (Decimal("11.00"), 3)
    assert rows[(D(2019, 1, 1), "DECO", "category")] == (Decimal("6.00"), 2)


def test_running_total_and_moving_average(spark):
    daily = spark.createDataFrame(
        [(D(2019, 1, 1), Decimal("1.00")), (D(2019, 1, 3), None), (D(2019, 1, 9), Decimal("7.00"))],
        "date date, ventes decimal(38,2)",
    )
    rt = [r.running_total for r in sales.running_total(daily).orderBy("date").collect()]
    assert rt == [Decimal("1.00"), Decimal("1.00"), Decimal("8.00")]
    ma = sales.moving_average(daily).orderBy("date").collect()
    assert len(ma) == 9
    assert ma[0].avg_7d == 1.0 and ma[1].avg_7d == 0.5
    assert ma[8].avg_7d == pytest.approx(7.0 / 7)  # days 3..9: only the 9th has revenue


def test_top_clients_ties(spark):
    rows = [(D(2019, 1, 1), i, c, 10, Decimal("1.00"), 1, TS) for i, c in enumerate([5, 3, None, 7, 7])]
    lines = spark.createDataFrame(rows, schemas.PURCHASES)
    products = spark.createDataFrame([(10, "MEUBLE", "a")], schemas.PRODUCTS)
    got = [(r.rank, r.client_id) for r in sales.top_clients_per_category(lines, products, k=3).collect()]
    assert sorted(got) == [(1, 7), (2, 3), (3, 5)]


def test_forecast_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    days = [D(2018, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    values = [Decimal(str(round(100 + 0.5 * i + 10 * (d.weekday() == 4) + rng.normal(), 2))) for i, d in enumerate(days)]
    daily = spark.createDataFrame(list(zip(days, values)), "date date, ventes decimal(38,2)")
    coef = sales.fit_trend_weekday(daily)
    x = np.array([[1.0, i] + [1.0 if d.weekday() == w else 0.0 for w in range(1, 7)] for i, d in enumerate(days)])
    expected, *_ = np.linalg.lstsq(x, np.array([float(v) for v in values]), rcond=None)
    assert np.allclose(coef, expected, rtol=1e-6, atol=1e-6)


def test_streams_do_not_broadcast_a_large_catalogue_with_every_batch(spark, monkeypatch):
    lines = spark.createDataFrame([(1, "2.00")], "prod_id long, prod_price string")
    products = spark.createDataFrame([(1, "DECO"), (2, "DECO")], "product_id long, product_type string")
    for most, broadcast in ((2, True), (1, False)):
        monkeypatch.setattr(sales, "REPEATED_BROADCAST_MAX_ROWS", most)
        joined = sales.sales_product_join(lines, products, repeated=True)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast
        assert [r.product_type for r in joined.collect()] == ["DECO"]
