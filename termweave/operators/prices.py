"""Price history of products: which price was valid on which days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def day_prices(purchases: DataFrame) -> DataFrame:
    """``prod_id, date, price``: the highest price of each product and day with lines; null when none has one."""
    return purchases.where("date IS NOT NULL").groupBy("prod_id", "date").agg(F.max("prod_price").alias("price"))


def price_periods(prices: DataFrame) -> DataFrame:
    """``prod_id, list_price, valid_from, valid_to, previous_price``: days of one price in a row form a period.

    A period ends on the day before the next begins, the last one is open. The windows hold the
    days of a product, which the calendar bounds, not its lines.
    """
    by_day = W.partitionBy("prod_id").orderBy("date")
    changes = (
        prices.where("price IS NOT NULL")
        .withColumn("before", F.lag("price").over(by_day))
        .where("before IS NULL OR before != price")
    )
    return changes.select(
        "prod_id",
        F.col("price").alias("list_price"),
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(by_day), 1).alias("valid_to"),
        F.col("before").alias("previous_price"),
    )


def with_valid_prices(purchases: DataFrame, prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Each purchase line with the period that holds its day.

    The period is looked up once per product and day. Lines then join on both, so the lines of a
    product that sells a lot are spread over its days.
    """
    starts = periods.select("prod_id", F.col("valid_from").alias("date"), F.struct("list_price", "valid_from", "valid_to", "previous_price").alias("period"))
    until = W.partitionBy("prod_id").orderBy("date").rowsBetween(W.unboundedPreceding, W.currentRow)
    valid = (
        prices.join(starts, ["prod_id", "date"], "left")
        .select("prod_id", "date", F.last("period", ignorenulls=True).over(until).alias("period"))
    )
    return purchases.join(valid, ["prod_id", "date"], "left").select(
        "date", "order_id", "client_id", "prod_id", "prod_price", "period.list_price", "period.valid_from", "period.valid_to", "period.previous_price"
    )
