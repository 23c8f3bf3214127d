"""Weeks in which the revenue of a product category moves lastingly to another level.

Lines are added up by category and week in Spark; what remains of a category is one number per
week, a series that the calendar bounds, and each category is divided in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators import sales

MIN_WEEKS = 8


def divide(series: np.ndarray, min_weeks: int = MIN_WEEKS) -> list[int]:
    """Where the parts after the first begin, in the cheapest division of ``series``.

    Cost: squared differences between each value and the mean of its part, plus ``3 v ln(n)`` per part
    after the first, ``v`` being half the mean squared difference between neighbours. Ties go to fewer parts.
    """
    n = len(series)
    steps = np.diff(series)
    if n < 2 * min_weeks or not steps.any():
        return []
    # Around the mean, so that sums of squares keep their digits.
    values = series - series.mean()
    sums, squares = np.append(0, values.cumsum()), np.append(0, (values**2).cumsum())
    price = 3 * (steps**2).mean() / 2 * np.log(n)
    cost, parts, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(min_weeks, n + 1):
        starts = np.arange(end - min_weeks + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + within + price
        equal = starts[total <= total.min() + 1e-9 * squares[-1]]
        start = equal[parts[equal].argmin()]
        cost[end], parts[end], begins[end] = total[start], parts[start] + 1, start
    found, end = [], n
    while begins[end]:
        end = begins[end]
        found.append(int(end))
    return found[::-1]


def _breaks(min_weeks: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def of_category(key: tuple, weeks: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(int(weeks["n_weeks"].iloc[0]))
        series[weeks["place"]] = weeks["revenue"]
        starts = divide(series, min_weeks)
        means = [part.mean() for part in np.split(series, starts)]
        rows = [(key[0], start, *levels) for start, levels in zip(starts, zip(means, means[1:]))]
        return pd.DataFrame(rows, columns=["product_type", "place", "level_before", "level_after"])

    return of_category


def revenue_level_breaks(purchases: DataFrame, products: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """``product_type, week, level_before, level_after``: mean weekly revenue on both sides of each break.

    Weeks start on Monday; those not wholly within the dates of all lines are left out, and a
    week without lines counts 0. A level holds for at least ``min_weeks``.
    """
    amount = F.coalesce(sales.amount(), F.lit(0))
    days = (
        sales.sales_product_join(purchases.where(F.col("date").isNotNull()), products)
        .groupBy("product_type", "date")
        .agg(F.sum(amount).alias("revenue"))
    )
    # The Monday on or after the first day, and the one that follows the last whole week.
    first = F.next_day(F.date_sub(F.min("date"), 1), "Mon")
    end = F.date_sub(F.next_day(F.date_add(F.max("date"), 1), "Mon"), 7)
    span = days.agg(first.alias("first"), end.alias("end")).select("first", F.expr("date_diff(end, first) DIV 7").alias("n_weeks"))
    weeks = (
        days.join(F.broadcast(span), F.col("date") >= F.col("first"))
        .withColumn("place", F.expr("CAST(date_diff(date, first) DIV 7 AS INT)"))
        .where("place < n_weeks")
        .groupBy("product_type", "place", "n_weeks")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    schema = "product_type string, place int, level_before double, level_after double"
    breaks = weeks.groupBy("product_type").applyInPandas(_breaks(min_weeks), schema)
    week = F.expr("date_add(first, place * 7)")
    return breaks.join(F.broadcast(span)).select("product_type", week.alias("week"), "level_before", "level_after")
