"""Sales reports over purchase lines and the product catalogue.

Revenue of a line is ``prod_price * prod_qty`` as an exact decimal; a null price or quantity
gives a null amount, which sums skip. Lines join the catalogue on ``prod_id = product_id``:
a line whose product is absent drops out and a product listed n times counts the line n
times. The catalogue side is broadcast only after its size is checked, so the fact table is
never shuffled for the join; aggregations combine partially before their shuffle, which also
absorbs a client holding a large share of all lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave import runtime

DEFAULT_START = "2019-01-01"
DEFAULT_END = "2019-12-31"

# The two categories of the per-client report, as output column -> exact catalogue text.
MEUBLE_DECO = {"ventes_meuble": "MEUBLE", "ventes_deco": "DECO"}

# The six catalogue categories, as output column -> exact catalogue text.
ALL_CATEGORIES = {
    "meuble": "MEUBLE",
    "deco": "DECO",
    "luminaire": "LUMINAIRE",
    "textile": "TEXTILE",
    "jardin": "JARDIN",
    "cuisine": "CUISINE",
}


# Catalogue rows that a stream may broadcast with every batch.
REPEATED_BROADCAST_MAX_ROWS = 50_000


def amount() -> Column:
    return F.col("prod_price") * F.col("prod_qty")


def as_date(value: str | dt.date) -> Column:
    return F.lit(value).cast("date")


def filter_date_range(purchases: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Lines dated within ``[start, end]``, both whole days included; null dates excluded.

    The column is compared as a DATE, so a timestamp column keeps every line of the end day;
    on a DATE column the comparison is pushed into the Parquet scan.
    """
    day = F.col("date").cast("date")
    return purchases.where(day.between(as_date(start), as_date(end)))


def catalogue(products: DataFrame) -> DataFrame:
    """``product_id, product_type`` of the catalogue, broadcast when its row count is bounded."""
    return runtime.broadcast_if_small(products.select("product_id", "product_type"))


def repeated_catalogue(products: DataFrame) -> DataFrame:
    """:func:`catalogue` for a join that runs again with every batch of a stream.

    A broadcast passes through the driver each time, so only a small catalogue is sent that way;
    a larger one is joined by shuffling, whatever its size in bytes.
    """
    listed = products.select("product_id", "product_type")
    small = runtime.row_count_at_most(listed, REPEATED_BROADCAST_MAX_ROWS)
    return F.broadcast(listed) if small else listed.hint("merge")


def sales_product_join(purchases: DataFrame, products: DataFrame, repeated: bool = False) -> DataFrame:
    """Purchase columns plus ``product_type``; one row per matching catalogue row.

    ``repeated`` is for streams, which join the same catalogue with every batch.
    """
    listed = repeated_catalogue(products) if repeated else catalogue(products)
    return purchases.join(listed, F.col("prod_id") == F.col("product_id"), "inner").drop("product_id")


def grouped_revenue(lines: DataFrame, key: str | list[str], name: str = "revenue") -> DataFrame:
    """Sum of line amounts per ``key``; null when every amount of the group is null."""
    keys = [key] if isinstance(key, str) else key
    return lines.groupBy(*keys).agg(F.sum(amount()).alias(name))


def category_amount(category: str) -> Column:
    """The line amount when the type is exactly ``category``, else 0."""
    return F.when(F.col("product_type") == F.lit(category), amount()).otherwise(F.lit(0))


def conditional_revenue(lines: DataFrame, key: str, categories: Mapping[str, str] = MEUBLE_DECO) -> DataFrame:
    """One revenue column per category in one pass: its lines' amounts, 0 for other lines.

    A column is null only when every line of the group is in that category with a null amount.
    """
    return lines.groupBy(key).agg(
        *[F.sum(category_amount(cat)).alias(col) for col, cat in categories.items()]
    )


def joined_lines(purchases: DataFrame, products: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END, repeated: bool = False) -> DataFrame:
    """Lines of the range joined to the catalogue; no range when ``start`` is None."""
    lines = purchases if start is None else filter_date_range(purchases, start, end)
    return sales_product_join(lines, products, repeated)


def daily_revenue(purchases: DataFrame, products: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """``date, ventes`` per day with lines in the range, sorted by day."""
    lines = joined_lines(purchases, products, start, end)
    return grouped_revenue(lines, "date", "ventes").orderBy("date")


def client_revenue_by_category(purchases: DataFrame, products: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """``client_id, ventes_meuble, ventes_deco`` over the range, sorted by client, null first."""
    lines = joined_lines(purchases, products, start, end)
    return conditional_revenue(lines, "client_id").orderBy(F.col("client_id").asc_nulls_first())


def category_revenue_pivot(purchases: DataFrame, products: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per client, one revenue column per catalogue category (conditional sums, not ``pivot``,
    so a client with only other categories gets zeros rather than nulls)."""
    lines = joined_lines(purchases, products, start, end)
    return conditional_revenue(lines, "client_id", ALL_CATEGORIES)


def sort_report(report: DataFrame, key: str) -> DataFrame:
    """The report globally sorted by ``key`` (a range shuffle, then a sort per partition)."""
    return report.orderBy(key)


def unknown_product_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is missing from the catalogue, repeats kept."""
    known = runtime.broadcast_if_small(products.select("product_id").distinct())
    return purchases.join(known, F.col("prod_id") == F.col("product_id"), "left_anti")


def monthly_category_revenue_rollup(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and line count per (month, type), per month, and overall, in one ROLLUP."""
    lines = sales_product_join(purchases.where(F.col("date").isNotNull()), products)
    rolled = lines.rollup(F.trunc("date", "month").alias("month"), "product_type").agg(
        F.sum(amount()).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("category"))
        .when(F.col("_level") == 1, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select("month", "product_type", level.alias("level"), "revenue", "n_lines")


def running_total(daily: DataFrame) -> DataFrame:
    """``date, ventes, running_total``; a null ``ventes`` adds 0.

    One row per day of a bounded date range, so the single ordered window holds at most a
    few thousand rows whatever the number of lines.
    """
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "ventes",
        F.sum(F.coalesce("ventes", F.lit(0).cast("decimal(38,2)"))).over(upto).cast("decimal(38,2)").alias("running_total"),
    )


def calendar_days(daily: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last date of ``daily``."""
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """``date, ventes, avg_7d`` over every calendar day; absent or null days count as 0.

    The window is this day and the ``days - 1`` calendar days before it that are not
    before the first date, so the first rows average fewer days.
    """
    filled = calendar_days(daily).join(daily, "date", "left").select(
        "date", F.coalesce("ventes", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("ventes")
    )
    trailing = Window.orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select("date", "ventes", F.avg(F.col("ventes").cast("double")).over(trailing).alias("avg_7d"))


def top_clients_per_category(purchases: DataFrame, products: DataFrame, k: int = 10, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The ``k`` clients with most revenue per exact product type.

    ``row_number() <= k`` lets Spark keep only the top ``k`` of each type per partition
    before the shuffle, so a type with millions of clients never sorts them in one task.
    """
    lines = joined_lines(purchases, products, start, end)
    revenue = grouped_revenue(lines, ["product_type", "client_id"]).where(F.col("revenue").isNotNull())
    order = Window.partitionBy("product_type").orderBy(
        F.col("revenue").desc(), F.col("client_id").asc_nulls_last()
    )
    ranked = revenue.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_type", F.col("rank").cast("int"), "client_id", "revenue")


# ---------------------------------------------------------------- forecast

FIT_ORIGIN = "2018-01-01"


def _design(day: Column, origin: str) -> list[Column]:
    """Columns of the linear model: intercept, days since ``origin``, six weekday indicators."""
    t = F.datediff(day, as_date(origin)).cast("double")
    weekday = F.weekday(day)  # 0 = Monday, the base level
    return [F.lit(1.0), t] + [F.when(weekday == w, 1.0).otherwise(0.0) for w in range(1, 7)]


def fit_trend_weekday(daily: DataFrame, origin: str = FIT_ORIGIN) -> np.ndarray:
    """Least-squares coefficients of ``ventes = a + b t + c(weekday)``.

    Only the normal equations leave the cluster: the 8 x 8 matrix ``X'X`` and the vector
    ``X'y`` are sums computed by one aggregation, then solved on the driver.
    """
    rows = daily.where(F.col("ventes").isNotNull())
    x = _design(F.col("date"), origin)
    y = F.col("ventes").cast("double")
    sums = [F.sum(xi * xj) for i, xi in enumerate(x) for xj in x[i:]] + [F.sum(xi * y) for xi in x]
    values = rows.agg(*sums).first()
    n = len(x)
    xtx = np.zeros((n, n))
    pos = 0
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = values[pos] or 0.0
            pos += 1
    xty = np.array([values[pos + i] or 0.0 for i in range(n)])
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def trend_weekday_forecast(coef: np.ndarray, day: Column | str = "date", origin: str = FIT_ORIGIN) -> Column:
    """DOUBLE value of the fitted ``a + b t + c(weekday)`` for the day in ``day``."""
    x = _design(F.col(day) if isinstance(day, str) else day, origin)
    total = F.lit(0.0)
    for c, xi in zip(coef, x):
        total = total + F.lit(float(c)) * xi
    return total


def calendar(spark, start: str, end: str) -> DataFrame:
    """One row per calendar day of ``[start, end]``."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def client_cohort_retention(purchases: DataFrame) -> DataFrame:
    """``cohort, months_since, n_clients, cohort_size, retention``: clients buying again after their first month.

    A client's cohort is the month of their earliest dated line; lines without date or client
    take no part. Each client's distinct months are gathered in one shuffle that combines
    partially, so a client holding a large share of the lines sends a few dozen values.
    """
    months = F.sort_array(F.collect_set(F.trunc("date", "month")))
    clients = (
        purchases.where(F.col("date").isNotNull() & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(months.alias("months"))
        .select(F.element_at("months", 1).alias("cohort"), F.explode("months").alias("month"))
    )
    counts = clients.groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("n_clients"))
    # Every client of a cohort buys in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_clients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_clients") / F.col("cohort_size"))


def revenue_reconciliation(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``date, sales, repeated, unknown, multiplied, reported``: why joined revenue differs from sales.

    ``sales`` counts each distinct line once, ``repeated`` is what repeated deliveries add,
    ``unknown`` what lines of products missing from the catalogue hold, and ``multiplied`` what
    products listed more than once add. ``reported`` is the sum that the joined reports show. A
    line without price or quantity counts 0; lines without date form a row of their own.
    """
    lines = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("_copies"))
    listed = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_listed"))
    known = lines.join(runtime.broadcast_if_small(listed), F.col("prod_id") == F.col("product_id"), "left")
    once = F.coalesce(amount(), F.lit(0)).cast("decimal(38,2)")
    parts = {
        "sales": F.col("_once"),
        "repeated": F.col("_all") - F.col("_once"),
        "unknown": F.when(F.col("_listed").isNull(), F.col("_all")).otherwise(0),
        "multiplied": F.when(F.col("_listed") > 1, F.col("_all") * (F.col("_listed") - 1)).otherwise(0),
    }
    sums = (
        known.withColumn("_once", once)
        .withColumn("_all", (F.col("_once") * F.col("_copies")).cast("decimal(38,2)"))
        .groupBy("date")
        .agg(*[F.sum(part.cast("decimal(38,2)")).alias(name) for name, part in parts.items()])
    )
    reported = F.col("sales") + F.col("repeated") - F.col("unknown") + F.col("multiplied")
    return sums.withColumn("reported", reported.cast("decimal(38,2)"))


def unexplained_days(reconciliation: DataFrame, daily: DataFrame) -> DataFrame:
    """``date, reported, ventes`` of the days whose reconciled and reported revenue differ; absent counts as 0."""
    days = reconciliation.where(F.col("date").isNotNull()).select("date", "reported")
    zero = F.lit(0)
    differs = F.coalesce("reported", zero) != F.coalesce("ventes", zero)
    return days.join(daily.where(F.col("date").isNotNull()), "date", "full").where(differs)


def arrival_day() -> Column:
    """The UTC day of ``ingested_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))


def delivery_check(purchases: DataFrame, files: DataFrame) -> DataFrame:
    """Per arrival day the announced and the received lines and units, and ``status``.

    A day is ``complete``, ``incomplete`` or in ``surplus`` by its number of lines, or
    ``unannounced`` when no file was announced for it. Repeated announcements count once.
    """
    announced = files.distinct().groupBy("arrival_day").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.sum("n_lines").alias("announced_lines"),
        F.sum("n_units").alias("announced_units"),
    )
    received = purchases.groupBy(arrival_day().alias("arrival_day")).agg(
        F.count("*").alias("received_lines"), F.sum(F.coalesce("prod_qty", F.lit(0))).alias("received_units")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    compared = announced.join(received, "arrival_day", "full").select(
        "arrival_day", zero("n_files"), "announced_lines", "announced_units", zero("received_lines"), zero("received_units")
    )
    status = (
        F.when(F.col("n_files") == 0, "unannounced")
        .when(F.col("received_lines") < F.col("announced_lines"), "incomplete")
        .when(F.col("received_lines") > F.col("announced_lines"), "surplus")
        .otherwise("complete")
    )
    return compared.withColumn("status", status)
