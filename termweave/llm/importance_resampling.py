"""Quality selection by importance resampling.

Two generative models, one of the target text and one of the raw corpus, give the probability of
hashed word n-grams (single words and pairs). A document's log importance weight is the sum over
its n-grams of the log ratio of both. Adding Gumbel noise to the weights and taking the k largest
samples k documents without replacement, in proportion to their importance.

The target are the documents labelled good, and the sample is as large as their share of the
labelled documents suggests, unless ``share`` says otherwise. Both models count every document.
Texts without words have weight 0. Without any label all documents stay; when there are labels but
no good one, none does. Rows with equal keys are ordered by ``doc_id``, nulls last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termweave.llm.columns import documents, stored
from termweave.llm.near_duplicates import Shingler, mixed
from termweave.runtime import broadcast_if_small

BUCKETS = 1 << 16
SEED = 23
SMOOTHING = 1.0


class NGrams:
    """The hash buckets of a text's words and word pairs."""

    def __init__(self):
        self.words = Shingler(1)

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words.word_hashes((text or "").encode())
        pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
        return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps ``text, good`` to one row per bucket and task: ``bucket, raw, target``."""
    ngrams, raw, target = NGrams(), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
            counts = np.bincount(ngrams(text.as_py()), minlength=BUCKETS) if text.is_valid else 0
            raw += counts
            if good:
                target += counts
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log ratio of target and raw probability per bucket, from all documents.

    The driver receives one row per bucket, whatever the size of the corpus.
    """
    good = good_ids.select(F.col("doc_id").alias("good_id")).distinct()
    flagged = docs.join(broadcast_if_small(good), F.col("doc_id") == F.col("good_id"), "left")
    counts = (
        flagged.select("text", F.col("good_id").isNotNull().alias("good"))
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
        .sort_values("bucket")
    )
    if not counts["target"].sum():
        return np.zeros(BUCKETS)
    share = lambda column: (counts[column] + SMOOTHING) / (counts[column].sum() + SMOOTHING * BUCKETS)
    return np.log(share("target") / share("raw")).to_numpy()


def weigher(spark: SparkSession, ratios: np.ndarray):
    """A column function from text to its log importance weight."""
    known = spark.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngrams = NGrams()
        for batch in batches:
            yield pa.array([float(known.value[ngrams(text.as_py())].sum()) for text in batch], pa.float64())

    return weigh


def ranked(keys: DataFrame) -> DataFrame:
    """Adds ``rank`` by falling ``key``: ranges of keys are ranked apart, then shifted by the rows before them."""
    order = (F.col("key").desc(), F.col("doc_id").asc_nulls_last())
    dealt = stored(keys.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "key_ranges")
    # One row per partition.
    sizes = dealt.groupBy("part").agg(F.count("*").alias("rows"))
    before = sizes.withColumn(
        "before", F.coalesce(F.sum("rows").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    )
    place = F.row_number().over(W.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(F.broadcast(before), "part").withColumn("rank", F.col("before") + F.col("place"))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = SEED) -> DataFrame:
    """Per document ``doc_id, log_weight, rank, kept``: its importance and whether the sample holds it.

    ``labels`` gives ``doc_id, quality`` with 1 for good documents.
    """
    texts = docs.select("doc_id", "text")
    ratios = log_ratios(texts, labels.where("quality = 1"))
    if share is None:
        labelled_good = labels.agg(F.avg(F.when(F.col("quality") == 1, 1.0).otherwise(0.0))).first()[0]
        share = 1.0 if labelled_good is None else labelled_good
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    keys = texts.select("doc_id", weigher(docs.sparkSession, ratios)("text").alias("log_weight")).withColumn(
        "key", F.col("log_weight") - F.ln(-F.ln(uniform))
    )
    placed = ranked(keys)
    size = round(share * docs.count())
    return placed.select("doc_id", "log_weight", "rank", (F.col("rank") <= size).alias("kept"))


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus resampled towards its documents labelled good."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return resample(documents(spark, tables_dir), labels)
