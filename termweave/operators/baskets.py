"""Association rules between products that are bought in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave import runtime

MIN_SUPPORT = Fraction(1, 1000)


def association_rules(lines: DataFrame, min_support: Fraction = MIN_SUPPORT) -> DataFrame:
    """``antecedent, consequent, n_orders, confidence, lift`` of every frequent product set.

    A set of products is frequent when at least ``min_support`` of all orders hold all of it.
    Spark's FP-growth finds the sets; every part of a frequent set is frequent too, so the counts
    that a rule needs are all among them. Lift is computed from whole counts, so that it is equal
    in both directions of a pair.
    """
    orders = runtime.stored(lines.groupBy("order_id").agg(F.collect_set("prod_id").alias("items")), "orders")
    n_orders = orders.count()
    # Half an order below the exact bound, which no rounding of the quotient can cross.
    least = max(math.ceil(min_support * n_orders), 1)
    support = (least - 0.5) / max(n_orders, 1)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(orders).freqItemsets
    frequent = runtime.stored(found.select(F.array_sort("items").alias("items"), "freq"), "product_sets")
    rules = (
        frequent.where(F.size("items") > 1)
        .select("items", F.col("freq").alias("n_orders"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    )
    before = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    after = frequent.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent")
    )
    count = lambda name: F.col(name).cast("double")
    return rules.join(before, "antecedent").join(after, "consequent").select(
        "antecedent",
        "consequent",
        "n_orders",
        (count("n_orders") / count("n_antecedent")).alias("confidence"),
        (count("n_orders") * F.lit(float(n_orders)) / (count("n_antecedent") * count("n_consequent"))).alias("lift"),
    )
