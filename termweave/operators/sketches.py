"""Approximate aggregates with bounded memory, for edge and sales tables too large to count exactly.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into Spark): each task
builds a sketch of a few kilobytes per group, sketches merge losslessly in the shuffle, and
small groups stay exact because the sketch keeps a plain list of hashes until it fills.

Heavy hitters use Spark's frequent-items sketch, which tracks a fixed number of values per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: 2^12 buckets, about 1.6% relative standard error.
# Below about a thousand distinct values the sketch still holds exact hashes.
HLL_LG_K = 12


def distinct_count_sketch(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: a mergeable HLL sketch (binary) of the distinct non-null values of ``c``."""
    return F.hll_sketch_agg(c, lg_k)


def approx_distinct_per_group(df: DataFrame, key: str, value: str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``key, name``: estimated distinct non-null ``value`` per ``key`` (null key a group)."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(distinct_count_sketch(value, lg_k)).cast("long").alias(name)
    )


def merge_distinct_sketches(sketches: DataFrame, key: str, sketch: str, name: str) -> DataFrame:
    """Combine stored sketches (for example one per day of data) into one estimate per key."""
    return sketches.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_union_agg(sketch, True)).cast("long").alias(name)
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` with an estimated share of at least ``support``: ``item, n_est``.

    One aggregation finds the values and the total. Estimates never undercount and exceed the
    true count by at most ``3.5 / tracked`` of all values; up to about three quarters of
    ``tracked`` distinct values they are exact.
    """
    most = min(tracked, math.ceil(2 / support))
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        found.select(F.explode("top").alias("hit"), "total")
        .where(F.col("hit.count") >= F.lit(support) * F.col("total"))
        .select(F.col("hit.item").alias("item"), F.col("hit.count").cast("long").alias("n_est"))
    )
