"""The graph's JSON form: one object ``{"drug": ..., "mentions": [...]}`` per graph row.

Null fields are written as JSON ``null`` and never omitted, so a reader sees every key. Files are
compressed with gzip: all mentions of a term are one line, which one task has to read.
Parsing always uses the declared graph schema: an empty input still yields both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.schemas import GRAPH

KEEP_NULLS = {"ignoreNullFields": "false"}


def graph_to_json(graph: DataFrame) -> DataFrame:
    """``drug, json``: each graph row rendered as one JSON object text."""
    return graph.select(
        "drug", F.to_json(F.struct("drug", "mentions"), KEEP_NULLS).alias("json")
    )


def graph_from_json(texts: DataFrame, column: str = "json") -> DataFrame:
    """Parse JSON object texts back into ``drug, mentions`` under the declared graph schema."""
    parsed = texts.select(F.from_json(F.col(column), GRAPH).alias("g"))
    return parsed.select("g.drug", "g.mentions")


def write_graph_json(graph: DataFrame, path: str, replace: bool = False) -> None:
    """Write the graph as a JSON Lines folder, null fields kept.

    With ``replace=True`` an existing folder is replaced, not added to; otherwise an existing
    folder makes the write fail.
    """
    (
        graph.select("drug", "mentions")
        .write.mode("overwrite" if replace else "errorifexists")
        .options(ignoreNullFields="false", compression="gzip")
        .json(path)
    )


def read_graph_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines graph folder under the declared schema, failing on malformed lines."""
    return spark.read.schema(GRAPH).option("mode", "FAILFAST").json(path)
