"""Session-level helpers: where jobs may write intermediate tables, and size-checked broadcasts.

Nothing here changes session settings. Intermediate tables go under the shared folder the
cluster names in ``spark.checkpoint.dir``; a job that has no such folder fails loudly instead
of falling back to a machine-local directory that other executors cannot see.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on the rows of a side that may be broadcast. A dictionary or catalogue row is a
# few hundred bytes, so this keeps a broadcast well under 100 MB per executor.
BROADCAST_MAX_ROWS = 500_000

# The same bound for rows that hold one key of a few characters.
BROADCAST_MAX_KEYS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, read from the session.

    ``spark.checkpoint.dir`` names it on a cluster, and a cluster session without it is refused:
    executors would not see each other's files. A session that runs in one process (a notebook,
    a test) gets a folder inside its SQL warehouse, which is also registered as the checkpoint
    folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/termweave/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back, for results that several steps read."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts only up to ``max_rows + 1`` rows, so the check stays cheap on a large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small, else leave it to a shuffle join.

    Meant for sides read from stored tables (a dictionary, a catalogue), where counting is a
    cheap scan. A side computed from a large input is better left unhinted: adaptive
    execution broadcasts it at run time once its measured size is under the threshold.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` out evenly, over several tasks for each core.

    For CPU-heavy stages (substring matching, shingling). How the rows were stored says little about
    the work: a file may be one split, and a filter on what files are sorted by leaves all rows in one
    of them. One shuffle of the rows costs far less than a stage that waits for its longest task.
    """
    spark = df.sparkSession
    return df.repartition(max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
