"""Jobs that follow publication deliveries one after another and keep stored tables right.

Deliveries are applied in the order of their numbers, each run taking the next few. A run commits
under the number of its last delivery, and every table takes only deliveries after the last it
holds: starting again after a failure, or after more deliveries have come, repeats none.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave import runtime, schemas
from termweave.operators import deliveries as D
from termweave.operators import graph
from termweave.plans import inputs
from termweave.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

DELIVERIES_PER_RUN = 10

DELIVERED_EDGES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source", schemas.S),
        T.StructField("id", schemas.S),
        *(T.StructField(name, schemas.S) for name in ("drug", "journal", "date", "type", "title")),
    ]
)
DELIVERY_COUNTS = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in ("delivery_id", "n_publications", "edges_added", "terms_touched", "new_terms")
    ]
)


def after(deliveries: DataFrame, last: int) -> DataFrame:
    return deliveries.where(F.col("delivery_id") > last)


def runs(deliveries: DataFrame, per_run: int) -> list[tuple[int, DataFrame]]:
    """The deliveries in order, ``per_run`` at a time, each with the number of its last delivery.

    The driver receives one number per delivery.
    """
    numbers = sorted(row[0] for row in deliveries.select("delivery_id").distinct().collect())
    parts = [numbers[start : start + per_run] for start in range(0, len(numbers), per_run)]
    return [(part[-1], deliveries.where(F.col("delivery_id").between(part[0], part[-1]))) for part in parts]


def corrected_mention_graph(
    spark: SparkSession, tables_dir: str, store: str | None = None, per_run: int = DELIVERIES_PER_RUN
) -> DataFrame:
    """The mention graph of all deliveries, without mentions that were replaced or withdrawn.

    ``store`` is the folder of the stored edges; a later call with the same folder adds only
    deliveries that came since.
    """
    drugs = inputs.drugs(spark, tables_dir)
    edges = VersionedTable(spark, store or runtime.scratch_path(spark, "current_edges"), DELIVERED_EDGES, ["source", "id"])
    deliveries = inputs.publication_deliveries(spark, tables_dir)
    for last, arrived in runs(after(deliveries, edges.last_version()), per_run):
        edges.apply(last, arrived, lambda stored: D.replace_delivered(stored, arrived, drugs))
    return graph.mention_graph(edges.current())


def mention_edges_by_batch_audit(
    spark: SparkSession, tables_dir: str, store: str | None = None, per_run: int = DELIVERIES_PER_RUN
) -> DataFrame:
    """What each delivery added to the stored edges, checked against the edges of one run over everything."""
    drugs, deliveries = inputs.drugs(spark, tables_dir), inputs.publication_deliveries(spark, tables_dir)
    store = store or runtime.scratch_path(spark, "delivery_audit")
    edges = VersionedTable(spark, f"{store}/edges", DELIVERED_EDGES, ["delivery_id"])
    counts = VersionedTable(spark, f"{store}/counts", DELIVERY_COUNTS, ["delivery_id"])
    for last, arrived in runs(after(deliveries, counts.last_version()), per_run):
        # After a failure between the two tables the edges are ahead of the counts.
        lacking = after(arrived, edges.last_version())
        edges.apply(last, lacking, lambda stored: stored.unionByName(D.delivered_edges(lacking, drugs)))
        counts.apply(last, arrived, lambda stored: stored.unionByName(D.delivery_counts(arrived, edges.current())))
    recorded = counts.current()
    report_difference(recorded, D.delivered_edges(deliveries, drugs))
    return recorded


def report_difference(counts: DataFrame, all_edges: DataFrame) -> bool:
    """Warn when the recorded counts do not add up to the edges and terms of one run; True if they differ."""
    added = tuple(counts.agg(F.coalesce(F.sum("edges_added"), F.lit(0)), F.coalesce(F.sum("new_terms"), F.lit(0))).first())
    at_once = tuple(all_edges.agg(F.count("*"), F.count_distinct("drug")).first())
    if added != at_once:
        logger.warning("deliveries added %s edges and %s terms, one run over all of them gives %s and %s", *added, *at_once)
    return added != at_once


def mention_edge_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every mention edge with the deliveries between which it was valid, stored as a table.

    Under ``store`` the edges of each delivery are kept, so a later call matches titles of new
    deliveries only. These tables are only added to, and a delivery counts as done once its number
    is written last. One that broke off is added again, as repeated rows do not change the history.
    """
    store = store or runtime.scratch_path(spark, "edge_history")
    done = spark.createDataFrame([], "delivery_id long")
    done.write.mode("append").parquet(f"{store}/deliveries")
    done = spark.read.schema(done.schema).parquet(f"{store}/deliveries")
    arrived = inputs.publication_deliveries(spark, tables_dir).join(done, "delivery_id", "left_anti")
    numbers = runtime.stored(arrived.select("delivery_id").distinct(), "new_deliveries")
    lasting = arrived.where(D.has_id() | ~D.is_withdrawn())
    D.delivered_edges(lasting, inputs.drugs(spark, tables_dir)).write.mode("append").parquet(f"{store}/edges")
    D.publication_versions(arrived).write.mode("append").parquet(f"{store}/versions")
    numbers.write.mode("append").parquet(f"{store}/deliveries")
    history = D.edge_history(spark.read.parquet(f"{store}/edges"), spark.read.parquet(f"{store}/versions"))
    return runtime.stored(history, "edge_history")
