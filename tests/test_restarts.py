"""Streams that stop at a bad moment, and files with many headers, on rows made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from termweave import schemas
from termweave.operators import journals
from termweave.runtime import scratch_path
from termweave.sources import tables, text_files
from termweave.sources.versioned import VersionedTable
from termweave.streaming import mentions, sales

LINES = "date string, order_id long, client_id long, prod_id long, prod_price string, prod_qty int, ingested_at string"


def land(spark, folder, day, price):
    row = spark.createDataFrame([(day, 1, 1, 1, price, 2, f"{day} 10:00:00")], LINES)
    row.select(*(row[f.name].cast(f.dataType) for f in schemas.PURCHASES)).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def products(spark):
    return spark.createDataFrame([(1, "DECO")], "product_id long, product_type string")


@pytest.mark.parametrize("start", [sales.start_daily_revenue, sales.start_daily_revenue_merge])
def test_a_stream_stopped_after_storing_a_batch_restarts(spark, products, start):
    root = scratch_path(spark, "restart")

    def run(table):
        start(sales.purchase_stream(spark, f"{root}/in", 1), products, table, f"{root}/checkpoint").awaitTermination()

    table = sales.daily_table(spark, f"{root}/table")
    land(spark, f"{root}/in", "2020-01-01", "1.00")
    run(table)
    stored, apply = [], table.apply

    def stop_after_storing(*args):
        stored.append(apply(*args))
        raise RuntimeError("stopped")

    table.apply = stop_after_storing
    land(spark, f"{root}/in", "2020-01-02", "3.00")
    with pytest.raises(Exception, match="stopped"):
        run(table)
    assert stored == [True]
    land(spark, f"{root}/in", "2020-01-01", "5.00")
    again = sales.daily_table(spark, f"{root}/table")
    run(again)
    assert {str(r.date): r.ventes for r in again.current().collect()} == {"2020-01-01": Decimal(12), "2020-01-02": Decimal(6)}


def test_terms_of_journals_are_kept_in_the_table_alone(spark):
    root = scratch_path(spark, "restart")
    edges = [[("J", "a"), ("J", "b"), (None, "a"), ("J", "a")], [("J", "b"), ("K", "a"), (None, "c")], []]
    for arrived in edges:
        spark.createDataFrame(arrived, mentions.JOURNAL_TERMS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(mentions.JOURNAL_TERMS).parquet(f"{root}/in")
        table = mentions.journal_terms_table(spark, f"{root}/table")
        mentions.start_journal_terms(stream, table, f"{root}/checkpoint").awaitTermination()
    counts = {r.journal: r.n_drugs for r in journals.count_distinct_per_journal(table.current()).collect()}
    assert counts == {"J": 2, None: 2, "K": 1}
    assert not tables.file_versions(spark, f"{root}/checkpoint/state")  # no second copy to load and save with each batch


def test_a_new_checkpoint_on_a_filled_table_is_refused(spark, products):
    root = scratch_path(spark, "restart")
    land(spark, f"{root}/in", "2020-01-01", "1.00")
    for checkpoint in ("a", "b"):
        query = sales.start_daily_revenue_merge(
            sales.purchase_stream(spark, f"{root}/in"), products, sales.daily_table(spark, f"{root}/table"), f"{root}/{checkpoint}"
        )
        if checkpoint == "a":
            query.awaitTermination()
    with pytest.raises(Exception, match="needs a table of its own"):
        query.awaitTermination()


def test_reading_more_csv_files_starts_no_more_jobs(spark, tmp_path):
    jobs = {}
    for files in (3, 30):
        folder = tmp_path / f"{files} files"
        folder.mkdir()
        for number in range(files):
            header, row = ('"b ""x""",a', f"1,{number}") if number % 2 else ("a,b,b", f"{number},2,3")
            (folder / f"{number}.csv").write_text(f"{header}\n{row}\n")
        (folder / "empty.csv").write_text("")
        spark.sparkContext.setJobGroup(str(files), "reading files")
        table = text_files.read_csv_text(spark, str(folder), ["a", 'b "x"', "missing"])
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(files)))
        want = {(str(n), "1" if n % 2 else None, None) for n in range(files)}
        assert {tuple(row) for row in table.collect()} == want
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[3] == jobs[30]


def test_a_merge_writes_few_files_into_each_bucket(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("n", T.LongType())]), ["n"], buckets=4)
    batch = spark.range(1000).withColumnRenamed("id", "n").repartition(8)
    table.apply(0, batch, lambda stored: stored.unionByName(batch))
    assert table.current().count() == 1000
    assert len(table.current().inputFiles()) == 4
