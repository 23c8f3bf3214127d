"""When clients buy: spells of purchases between pauses, and the time until they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PAUSE_DAYS = 30


def buying_lines(purchases: DataFrame) -> DataFrame:
    """``client_id, date, revenue`` of the lines with a client and a date; an unknown amount counts 0."""
    amount = F.coalesce(F.col("prod_price") * F.col("prod_qty"), F.lit(0)).cast("decimal(38,2)")
    return purchases.where("client_id IS NOT NULL AND date IS NOT NULL").select("client_id", "date", amount.alias("revenue"))


def buying_spells(lines: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """``client_id, first_date, last_date, n_lines, revenue``: purchases with at most ``pause_days`` from day to day.

    ``lines`` are those of :func:`buying_lines`. They are first added up by client and day, so
    a client with a large share of all lines brings one row per day to its window.
    """
    by_day = W.partitionBy("client_id").orderBy("date")
    days = lines.groupBy("client_id", "date").agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(by_day)) > pause_days, F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("spell", F.count_if("begins").over(by_day))
    return numbered.groupBy("client_id", "spell").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    ).drop("spell")


def time_to_next_purchase(purchases: DataFrame) -> DataFrame:
    """``days, n_waiting, n_back, share_not_back``: how long new clients stay away after their first purchase.

    The Kaplan-Meier estimate: clients who have not come back count as waiting until the last
    day of the input. The final windows run over one row per number of days, which the calendar bounds.
    """
    dated = purchases.where("client_id IS NOT NULL AND date IS NOT NULL")
    last_day = F.broadcast(dated.agg(F.max("date").alias("last_day")))
    bought = F.sort_array(F.collect_set("date"))
    waits = (
        dated.groupBy("client_id")
        .agg(bought.alias("bought"))
        .join(last_day)
        .select(
            F.date_diff(F.coalesce(F.get("bought", F.lit(1)), "last_day"), F.get("bought", F.lit(0))).alias("days"),
            (F.size("bought") > 1).alias("back"),
        )
        .groupBy("days")
        .agg(F.count("*").alias("n"), F.count_if("back").alias("n_back"))
    )
    table = waits.withColumn("n_waiting", F.sum("n").over(W.orderBy(F.col("days").desc()))).where("n_back > 0")
    still_away = F.product(1 - F.col("n_back") / F.col("n_waiting")).over(W.orderBy("days"))
    return table.select("days", "n_waiting", "n_back", still_away.alias("share_not_back"))
