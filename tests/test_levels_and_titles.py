"""Revenue levels, final days and related titles, against brute force on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal
from functools import cache

import numpy as np
import pytest

from termweave import schemas
from termweave.operators import level_breaks
from termweave.runtime import scratch_path
from termweave.streaming import sales

MONDAY = dt.date(2020, 1, 6)


def cheapest(series, min_weeks):
    """The cheapest division, trying every one."""
    n, steps = len(series), np.diff(series)
    price = 3 * (steps**2).mean() / 2 * math.log(n)

    @cache
    def best(start):
        whole = (series[start:].var() * (n - start), 0, ())
        rest = [
            (series[start:cut].var() * (cut - start) + price + cost, parts + 1, (cut, *cuts))
            for cut in range(start + min_weeks, n - min_weeks + 1)
            for cost, parts, cuts in [best(cut)]
        ]
        return min([whole, *rest])

    return list(best(0)[2])


def test_division_is_the_cheapest():
    random.seed(5)
    for _ in range(60):
        levels = [random.choice([0, 5, 20]) for _ in range(4)]
        series = np.array([levels[i // 9] + random.random() * 6 for i in range(random.randint(9, 36))])
        assert level_breaks.divide(series, 4) == (cheapest(series, 4) if len(series) >= 8 else [])


def test_planted_break_is_found_and_flat_revenue_has_none(spark):
    rows = [(MONDAY - dt.timedelta(1), 1, 999)]
    for week in range(30):
        day = MONDAY + dt.timedelta(7 * week + 6 * (week % 2))
        rows += [(day, 1, 10 + week % 2 + 50 * (week >= 12)), (day, 2, 7), (day, 4, 1 if week < 20 else None)]
    rows += [(MONDAY + dt.timedelta(7 * 30), 1, 5000), (None, 1, 1), (MONDAY, 3, 1)]
    lines = spark.createDataFrame([(d, p, Decimal(v) if v else None, 1) for d, p, v in rows], "date date, prod_id long, prod_price decimal(18,2), prod_qty int")
    products = spark.createDataFrame([(1, "DECO"), (2, "JARDIN"), (4, None)], "product_id long, product_type string")
    found = {tuple(r) for r in level_breaks.revenue_level_breaks(lines, products).collect()}
    assert found == {
        ("DECO", MONDAY + dt.timedelta(84), 10.5, 60.5),
        (None, MONDAY + dt.timedelta(140), 1.0, 0.0),
    }
    assert level_breaks.revenue_level_breaks(lines.limit(0), products).count() == 0


def related_by_brute_force(trials, articles, k):
    words = {t: set(re.findall(r"[^\W_]+", t.lower())) for t in {*trials, *articles} - {None}}
    articles, trials = {*articles} - {None}, {*trials} - {None}
    counts = {w: sum(w in words[a] for a in articles) for w in set().union(*words.values())}
    weight = {w: math.log(len(articles) / n) ** 2 for w, n in counts.items() if n}
    own = {t: sum(weight.get(w, 0) for w in sorted(words[t])) for t in words}
    for t in trials:
        scores = [
            (-round(sum(weight.get(w, 0) for w in sorted(words[t] & words[a])) / math.sqrt(own[t] * own[a]), 6), a)
            for a in articles if own[t] and own[a]
        ]
        for rank, (score, a) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield t, rank, a, -score


def test_days_become_final_once_and_leave_the_state(spark):
    root = scratch_path(spark, "final")
    products = spark.createDataFrame([(1, "DECO")], "product_id long, product_type string")

    def arrive(*rows):
        """Lines as (day of sale, time of arrival, product, price)."""
        lines = spark.createDataFrame([(d, 1, 1, p, v, 1, at) for d, at, p, v in rows], "date string, order_id long, client_id long, prod_id long, prod_price string, prod_qty int, ingested_at string")
        lines.select(*(lines[f.name].cast(f.dataType) for f in schemas.PURCHASES)).coalesce(1).write.mode("append").parquet(f"{root}/in")
        query = sales.start_final_daily_revenue(sales.purchase_stream(spark, f"{root}/in"), products, f"{root}/days", f"{root}/checkpoint", open_days=2)
        query.awaitTermination()
        days = spark.read.schema(sales.DAILY).parquet(f"{root}/days").collect()
        return sorted((str(r.date), int(r.ventes)) for r in days), query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert arrive(("2020-01-01", "2020-01-01 00:00:00", 1, "1"), ("2020-01-02", "2020-01-03 09:00:00", 1, "10")) == ([], 2)
    # A late line that still counts, the last moment before closing included.
    assert arrive(("2020-01-01", "2020-01-03 23:59:59", 1, "2")) == ([], 2)
    # A line of no known product and no day closes the first day; one that comes too late changes nothing.
    closed = [("2020-01-01", 3)]
    assert arrive((None, "2020-01-04 00:00:00", 9, "5"), ("2020-01-01", "2020-01-04 00:00:00", 1, "100")) == (closed, 1)
    assert arrive(("2020-01-01", "2020-01-04 10:00:00", 1, "100"), ("2020-01-02", "2020-01-04 10:00:00", 1, "20")) == (closed, 1)
    assert arrive(("2020-01-01", "2020-01-05 00:00:00", 1, "100")) == ([*closed, ("2020-01-02", 30)], 0)
