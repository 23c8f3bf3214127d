"""Applying each micro-batch to a versioned table, idempotently.

The micro-batch id is the table version a batch writes, so a batch replayed after a failure
or restart finds its version committed and is skipped. A stream with a new checkpoint counts its
batches from 0 again; the table knows the stream that fills it and refuses another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.sources.versioned import VersionedTable


def run_each_batch(
    stream: DataFrame,
    apply: Callable[[DataFrame, int, str], None],
    checkpoint: str,
    output_mode: str = "append",
    reduced: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``apply(batch, batch_id, stream_id)`` per micro-batch; processes what has arrived, then stops.

    The micro-batch is read more than once (to find the buckets it touches, then to merge),
    so it is kept in memory for the duration of ``apply``. It is read in full first: after a stop
    between storing a batch and recording it, ``apply`` skips the repeated batch, but Spark
    still has to save the state that belongs to it. Where ``apply`` needs only sums of a batch,
    ``reduced`` makes them: they are worked out once and kept in place of the batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
        batch = (reduced(batch) if reduced else batch).persist()
        try:
            batch.count()
            apply(batch, batch_id, stream_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )


def replace_rows(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``updates`` in place of the rows sharing their keys (null keys match)."""
    touched = updates.select(*keys).distinct()
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    kept = current.alias("c").join(touched.alias("u"), same, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def start_table_upsert(
    updates: DataFrame, table: VersionedTable, keys: list[str], checkpoint: str
) -> StreamingQuery:
    """Upsert the rows of an update-mode aggregation into ``table`` by ``keys``.

    Each row carries the new total of its key, so replacing stored rows is idempotent.
    """

    def upsert(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        table.apply(batch_id, batch, lambda current: replace_rows(current, batch, keys), stream_id)

    return run_each_batch(updates, upsert, checkpoint, "update")
