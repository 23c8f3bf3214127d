"""Sales jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from termweave import runtime
from termweave.operators import baskets, cleaning, client_returns, clients, level_breaks, prices, sales
from termweave.plans import inputs

logger = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.purchases(spark, tables_dir), inputs.products(spark, tables_dir)


def daily_revenue(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.daily_revenue(*_tables(spark, tables_dir), start, end)


def client_revenue_by_category(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.client_revenue_by_category(*_tables(spark, tables_dir), start, end)


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.filter_date_range(inputs.purchases(spark, tables_dir), start, end)


def sales_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_product_join(*_tables(spark, tables_dir))


def grouped_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.grouped_revenue(inputs.purchases(spark, tables_dir), "prod_id")


def conditional_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.conditional_revenue(sales.sales_product_join(*_tables(spark, tables_dir)), "date")


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sort_report(grouped_revenue(spark, tables_dir), "prod_id")


def unknown_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.unknown_product_lines(*_tables(spark, tables_dir))


def basket_association_rules(
    spark: SparkSession, tables_dir: str, min_support: Fraction = baskets.MIN_SUPPORT
) -> DataFrame:
    """Which products are bought together, over all orders."""
    return baskets.association_rules(inputs.purchases(spark, tables_dir), min_support)


def revenue_level_breaks(spark: SparkSession, tables_dir: str, min_weeks: int = level_breaks.MIN_WEEKS) -> DataFrame:
    """Weeks in which a category's revenue moves lastingly to another level."""
    return level_breaks.revenue_level_breaks(*_tables(spark, tables_dir), min_weeks)


def product_price_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each purchase line beside the price in force and the one before; the history is stored under ``out``."""
    purchases = inputs.purchases(spark, tables_dir)
    day_prices = runtime.stored(prices.day_prices(purchases), "day_prices")
    out = out or runtime.scratch_path(spark, "price_history")
    prices.price_periods(day_prices).write.parquet(out)
    return prices.with_valid_prices(purchases, day_prices, spark.read.parquet(out))


def client_return_forecast(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2020, 10, 1), horizon: int = 90, out: str | None = None
) -> DataFrame:
    """How likely each client was to buy within ``horizon`` days of ``cutoff``, beside what came of it.

    The trained model is stored under ``out``.
    """
    days = runtime.stored(client_returns.buying_days(inputs.purchases(spark, tables_dir)), "buying_days")
    model = client_returns.train(days, cutoff, horizon)
    if model is not None:
        model.save(out or runtime.scratch_path(spark, "return_model"))
    forecast = runtime.stored(client_returns.predict(model, client_returns.client_histories(days, cutoff, horizon)), "return_forecast")
    logger.info("mean probability less share of returns: %.3f, area under the curve: %.3f", *client_returns.forecast_errors(forecast))
    return forecast


def client_buying_spells(spark: SparkSession, tables_dir: str, pause_days: int = clients.PAUSE_DAYS) -> DataFrame:
    """Each client's purchases in spells that a pause ends. For lines still arriving see ``streaming.sales``."""
    return clients.buying_spells(clients.buying_lines(inputs.purchases(spark, tables_dir)), pause_days)


def time_to_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of new clients not back n days after their first purchase."""
    return clients.time_to_next_purchase(inputs.purchases(spark, tables_dir))


def purchase_delivery_check(
    spark: SparkSession, tables_dir: str, complete: str | None = None, held_back: str | None = None
) -> DataFrame:
    """Received against announced lines of each arrival day.

    Lines of complete days are written to ``complete``, all others to ``held_back``, until the
    missing ones have come. The days are few, so they are broadcast after a count.
    """
    purchases = inputs.purchases(spark, tables_dir)
    report = runtime.stored(sales.delivery_check(purchases, inputs.purchase_files(spark, tables_dir)), "delivery_check")
    ready = runtime.broadcast_if_small(report.where("status = 'complete'").select("arrival_day"))
    lines = purchases.withColumn("arrival_day", sales.arrival_day())
    lines.join(ready, "arrival_day", "left_semi").drop("arrival_day").write.parquet(complete or runtime.scratch_path(spark, "complete_days"))
    lines.join(ready, "arrival_day", "left_anti").drop("arrival_day").write.parquet(held_back or runtime.scratch_path(spark, "held_back_days"))
    return report


def dedup_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_rows(inputs.purchases(spark, tables_dir))


def monthly_category_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_category_revenue_rollup(*_tables(spark, tables_dir))


def daily_revenue_running_total(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.running_total(daily_revenue(spark, tables_dir, start, end))


def daily_revenue_moving_average(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.moving_average(daily_revenue(spark, tables_dir, start, end))


def top_clients_per_category(spark: SparkSession, tables_dir: str, k: int = 10, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.top_clients_per_category(*_tables(spark, tables_dir), k, start, end)


def category_revenue_pivot(spark: SparkSession, tables_dir: str, start: str = sales.DEFAULT_START, end: str = sales.DEFAULT_END) -> DataFrame:
    return sales.category_revenue_pivot(*_tables(spark, tables_dir), start, end)


def daily_revenue_forecast(
    spark: SparkSession,
    tables_dir: str,
    fit_start: str = "2018-01-01",
    fit_end: str = "2019-12-31",
    start: str = "2020-01-01",
    end: str = "2020-12-31",
) -> DataFrame:
    """Forecast each day of ``[start, end]`` from a trend and weekday model fitted on ``[fit_start, fit_end]``."""
    coef = sales.fit_trend_weekday(daily_revenue(spark, tables_dir, fit_start, fit_end), fit_start)
    actual = daily_revenue(spark, tables_dir, start, end).withColumnRenamed("ventes", "actual")
    return sales.calendar(spark, start, end).join(actual, "date", "left").select(
        "date", sales.trend_weekday_forecast(coef, "date", fit_start).alias("forecast"), "actual"
    )


def client_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.client_cohort_retention(inputs.purchases(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and reported revenue of every day, with what makes them differ.

    The report is stored and checked against the daily revenue of all dates; days that it does
    not explain are logged as a warning.
    """
    purchases, products = _tables(spark, tables_dir)
    report = runtime.stored(sales.revenue_reconciliation(purchases, products), "revenue_reconciliation")
    daily = sales.grouped_revenue(sales.sales_product_join(purchases, products), "date", "ventes")
    unexplained = sales.unexplained_days(report, daily)
    n_days = unexplained.count()
    if n_days:
        logger.warning("%d days not explained, the first: %s", n_days, unexplained.orderBy("date").first())
    return report


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of what each sales job returns, over the raw tables.

_LINES_2019 = """
FROM purchases t JOIN product_nomenclature p ON t.prod_id = p.product_id
WHERE t.date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'"""

LINES_OF_2019_SQL = """
SELECT * FROM purchases WHERE date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'"""

LINES_WITH_TYPE_SQL = """
SELECT t.date, t.order_id, t.client_id, t.prod_id, t.prod_price, t.prod_qty, t.ingested_at, p.product_type
FROM purchases t JOIN product_nomenclature p ON t.prod_id = p.product_id"""

PRODUCT_REVENUE_SQL = "SELECT prod_id, sum(prod_price * prod_qty) AS revenue FROM purchases GROUP BY prod_id"

SORTED_PRODUCT_REVENUE_SQL = PRODUCT_REVENUE_SQL + " ORDER BY prod_id"

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT * FROM purchases t
WHERE NOT EXISTS (SELECT 1 FROM product_nomenclature p WHERE p.product_id = t.prod_id)"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

MONTHLY_CATEGORY_ROLLUP_SQL = """
SELECT month, product_type,
       CASE g WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       revenue, n_lines
FROM (
    SELECT month, product_type, grouping(month, product_type) AS g,
           sum(amount) AS revenue, count(*) AS n_lines
    FROM (SELECT date_trunc('month', t.date)::DATE AS month, p.product_type,
                 t.prod_price * t.prod_qty AS amount
          FROM purchases t JOIN product_nomenclature p ON t.prod_id = p.product_id
          WHERE t.date IS NOT NULL)
    GROUP BY ROLLUP (month, product_type)
)"""

TOP_CLIENTS_PER_CATEGORY_SQL = f"""
WITH revenue AS (
    SELECT p.product_type, t.client_id, sum(t.prod_price * t.prod_qty) AS revenue {_LINES_2019}
    GROUP BY p.product_type, t.client_id
), ranked AS (
    SELECT product_type,
           CAST(row_number() OVER (PARTITION BY product_type
                                   ORDER BY revenue DESC, client_id ASC NULLS LAST) AS INTEGER) AS rank,
           client_id, revenue
    FROM revenue WHERE revenue IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

CATEGORY_PIVOT_SQL = f"""
SELECT t.client_id,
       sum(CASE WHEN p.product_type = 'MEUBLE' THEN t.prod_price * t.prod_qty ELSE 0 END) AS meuble,
       sum(CASE WHEN p.product_type = 'DECO' THEN t.prod_price * t.prod_qty ELSE 0 END) AS deco,
       sum(CASE WHEN p.product_type = 'LUMINAIRE' THEN t.prod_price * t.prod_qty ELSE 0 END) AS luminaire,
       sum(CASE WHEN p.product_type = 'TEXTILE' THEN t.prod_price * t.prod_qty ELSE 0 END) AS textile,
       sum(CASE WHEN p.product_type = 'JARDIN' THEN t.prod_price * t.prod_qty ELSE 0 END) AS jardin,
       sum(CASE WHEN p.product_type = 'CUISINE' THEN t.prod_price * t.prod_qty ELSE 0 END) AS cuisine
{_LINES_2019}
GROUP BY t.client_id"""

CLIENT_COHORT_RETENTION_SQL = """
WITH bought AS (
    SELECT DISTINCT client_id, date_trunc('month', date) AS month FROM purchases
    WHERE date IS NOT NULL AND client_id IS NOT NULL
),
cohorts AS (SELECT client_id, min(month) AS cohort FROM bought GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, datediff('month', cohort, month) AS months_since, count(*) AS n_clients,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohorts USING (client_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""

REVENUE_RECONCILIATION_SQL = """
WITH lines AS (SELECT *, coalesce(prod_price * prod_qty, 0) AS amount FROM purchases),
distinct_sales AS (SELECT date, sum(amount) AS sales FROM (SELECT DISTINCT * FROM lines) GROUP BY date),
listed AS (SELECT product_id, count(*) AS n FROM product_nomenclature GROUP BY product_id),
every AS (
    SELECT date, sum(amount) AS total, sum(CASE WHEN n IS NULL THEN amount ELSE 0 END) AS unknown,
           sum(CASE WHEN n > 1 THEN amount * (n - 1) ELSE 0 END) AS multiplied
    FROM lines LEFT JOIN listed ON prod_id = product_id GROUP BY date
)
SELECT e.date, sales, total - sales AS repeated, unknown, multiplied, total - unknown + multiplied AS reported
FROM every e JOIN distinct_sales d ON e.date IS NOT DISTINCT FROM d.date"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH bought AS (SELECT DISTINCT client_id, date FROM purchases WHERE client_id IS NOT NULL AND date IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY date) AS place FROM bought),
waits AS (
    SELECT coalesce(min(date) FILTER (place = 2), (SELECT max(date) FROM bought)) - min(date) AS days, count(*) > 1 AS back
    FROM ranked GROUP BY client_id
),
returns AS (
    SELECT days, count(*) AS n_back, (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS n_waiting
    FROM waits w WHERE back GROUP BY days
)
SELECT days, n_waiting, n_back,
       (SELECT product(1 - o.n_back / o.n_waiting) FROM returns o WHERE o.days <= r.days) AS share_not_back
FROM returns r"""

PRICE_HISTORY_SQL = """
WITH days AS (
    SELECT prod_id, date, max(prod_price) AS price FROM purchases
    WHERE date IS NOT NULL AND prod_price IS NOT NULL GROUP BY ALL
),
changes AS (SELECT *, lag(price) OVER (PARTITION BY prod_id ORDER BY date) AS previous FROM days),
periods AS (
    SELECT prod_id, price, previous, date AS valid_from, lead(date) OVER (PARTITION BY prod_id ORDER BY date) - 1 AS valid_to
    FROM changes WHERE previous IS DISTINCT FROM price
)
SELECT t.date, t.order_id, t.client_id, t.prod_id, t.prod_price, p.price, p.valid_from, p.valid_to, p.previous
FROM purchases t LEFT JOIN periods p
ON t.prod_id = p.prod_id AND t.date >= p.valid_from AND (p.valid_to IS NULL OR t.date <= p.valid_to)"""

DELIVERY_CHECK_SQL = """
WITH announced AS (
    SELECT arrival_day, count(DISTINCT file_id) AS n_files, sum(n_lines)::BIGINT AS lines, sum(n_units)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM purchase_files) GROUP BY arrival_day
),
received AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*) AS lines, sum(coalesce(prod_qty, 0))::BIGINT AS units
    FROM purchases GROUP BY ALL
)
SELECT arrival_day, coalesce(n_files, 0), a.lines, a.units, coalesce(r.lines, 0), coalesce(r.units, 0)::BIGINT,
       CASE WHEN n_files IS NULL THEN 'unannounced' WHEN coalesce(r.lines, 0) < a.lines THEN 'incomplete'
            WHEN coalesce(r.lines, 0) > a.lines THEN 'surplus' ELSE 'complete' END
FROM announced a FULL JOIN received r USING (arrival_day)"""
