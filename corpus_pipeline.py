"""From raw documents to training tokens: filter, de-duplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with their
columns; the last returns token ids. Between stages the documents are stored as Parquet, so a
lost executor never reaches back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweave.llm import exact_dedup, near_duplicates, quality_rules, sentence_pieces, source_mix
from termweave.llm.columns import documents, stored
from termweave.runtime import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.drop_rejected(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, scratch_path(spark, "digest_index")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and shuffle documents so that large sources weigh less."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return sentence_pieces.encode_and_decode(docs, sentence_pieces.default_model())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("exact_dedup", keep_one_copy),
    ("near_duplicates", keep_one_near_copy),
    ("source_mix", mix),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
