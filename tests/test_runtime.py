"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave import runtime


def test_rows_of_one_split_are_spread_over_many_tasks(spark):
    one_split_of_many = spark.range(0, 100_000, 1, 100).where("id < 1000")
    rows = runtime.spread(one_split_of_many).groupBy(F.spark_partition_id()).count().toDF("task", "n").collect()
    assert sum(row.n for row in rows) == 1000
    assert len(rows) >= 8 and max(row.n for row in rows) < 500
