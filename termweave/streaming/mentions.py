"""Mention edges and graph questions maintained as publication files arrive.

Arriving files of each feed land in their own folder; Structured Streaming's file source picks
up new files, the same cleaners and term matching as the batch job run on each micro-batch
(a stream-static join against the broadcast dictionary), and progress is kept in a
checkpoint, so a restarted query continues after its last committed batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termweave import schemas
from termweave.operators import cleaning, graph, matching
from termweave.plans import inputs
from termweave.sources.versioned import VersionedTable
from termweave.streaming.upserts import run_each_batch

FEEDS = ("articles_csv", "articles_json", "trials")


def publication_stream(
    spark: SparkSession,
    landing: Mapping[str, str],
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cleaned, aligned publications read as streams from the landing folder of each feed."""

    def feed(name: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).format(file_format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(landing[name])

    articles = inputs.cleaned_articles(feed("articles_csv", schemas.ARTICLES), feed("articles_json", schemas.ARTICLES))
    trials = cleaning.clean_trials(feed("trials", inputs.TRIALS_RAW))
    return inputs.aligned_publications(articles, trials)


def mention_edge_stream(publications: DataFrame, drugs: DataFrame) -> DataFrame:
    """Edges of streaming publications against a static dictionary, as the batch job builds them."""
    return matching.mention_edges(publications, drugs)


def start_edge_sink(edges: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append edges to a Parquet folder with exactly-once commits; processes what has arrived, then stops."""
    return (
        edges.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_journal_terms(edges: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Add the terms that each micro-batch mentions in a journal to ``table``, every pair once.

    The table is the only state, so a batch costs no more than its edges and the pairs stored so far.
    """

    def merge_batch(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        table.apply(batch_id, batch, lambda current: current.unionByName(batch).distinct(), stream_id)

    return run_each_batch(edges.select("journal", "drug"), merge_batch, checkpoint, "append")


def start_graph_upsert(edges: DataFrame, table: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch's edges into the stored nested graph by drug, lists kept sorted."""

    def merge_batch(batch: DataFrame, batch_id: int, stream_id: str) -> None:
        table.apply(batch_id, batch, lambda current: graph.merge_mention_lists(current, batch), stream_id)

    return run_each_batch(edges, merge_batch, checkpoint, "append")


def graph_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.GRAPH, ["drug"])


JOURNAL_TERMS = T.StructType([T.StructField("journal", T.StringType()), T.StructField("drug", T.StringType())])


def journal_terms_table(spark: SparkSession, root: str) -> VersionedTable:
    """The distinct terms of each journal; ``journals.count_distinct_per_journal`` counts them."""
    return VersionedTable(spark, root, JOURNAL_TERMS, ["journal"])
