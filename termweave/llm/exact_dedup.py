"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text (``digest``, ``keep_id``,
``group_size``), bucketed and sorted by digest. A delivery of documents is first reduced to one
row per digest, then a sort-merge anti-join keeps the digests the index lacks, and those are
appended. The index side of that join is read bucket by bucket without a shuffle.

Every digest is stored with the name of its delivery, and a delivery is only compared with others.
So one that broke off after its digests were stored can be repeated and keeps the same documents.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
Of equal texts in one delivery the row with the largest ``doc_id`` stays; a text that the index
holds from an earlier delivery is dropped entirely. Rows that repeat both ``doc_id`` and text
are copies of each other: one of them stays. A null ``doc_id`` ranks below every number.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import ascii_lower, documents, stored
from termweave.runtime import scratch_path

BUCKETS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


class DigestIndex:
    """The stored digests under ``path``, created on first use.

    ``buckets`` must stay the same for all runs on one path; choose it so that a bucket of the
    full index is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT, delivery STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame, delivery: str) -> None:
        """Add rows of new digests; one file per bucket. What an earlier attempt has added is left out."""
        added = self.read().where(F.col("delivery") == delivery).select("digest").hint("merge")
        lacking = groups.join(added, "digest", "left_anti")
        lacking.select("digest", "keep_id", "group_size", F.lit(delivery)).repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """One row per document, dropped ones too, after adding the new texts to the index.

    ``delivery`` names the documents, so that they can be given again after a failure; without a
    name they count as a new delivery every time.

    Returns ``doc_id, keep_id, group_size, kept, digest``: the document that stays for this
    text, the number of rows of this delivery with the text, and whether this row stays.
    """
    # The row number only tells repeated rows apart; storing the rows fixes it.
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest(F.col("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    groups = rows.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")
    )
    groups = stored(groups.select("digest", F.col("last.doc_id").alias("keep_id"), "last.row", "group_size"), "digest_groups")
    delivery = delivery or uuid.uuid4().hex
    others = index.read().where(F.col("delivery") != delivery).select("digest").hint("merge")
    fresh = stored(groups.join(others, "digest", "left_anti"), "new_digests")
    index.append(fresh, delivery)
    earlier = index.read().select("digest", F.col("keep_id").alias("indexed_id"))
    # Only a row of a new digest can stay; every other digest was delivered before.
    verdicts = groups.join(earlier, "digest").join(
        fresh.select("digest", F.col("row").alias("stays")), "digest", "left"
    )
    return rows.join(
        verdicts.select("digest", F.col("indexed_id").alias("keep_id"), "group_size", "stays"), "digest"
    ).select("doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("stays"), F.lit(False)).alias("kept"), "digest")


def drop_copies(docs: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = deduplicate(docs, index, delivery).where("kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
    keyed = docs.withColumn("__text_digest", text_digest(F.col("text")))
    matched = keyed.join(
        kept, keyed["doc_id"].eqNullSafe(kept["__id"]) & (keyed["__text_digest"] == kept["__digest"]), "left_semi"
    )
    return matched.dropDuplicates(["doc_id", "__text_digest"]).drop("__text_digest")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies: the whole corpus as the first delivery to a new index."""
    index = DigestIndex(spark, scratch_path(spark, "digest_index"))
    decided = deduplicate(documents(spark, tables_dir), index)
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


# The same result in DuckDB SQL.
EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
    FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, h AS text_sha256
FROM hashed WINDOW w AS (PARTITION BY h)"""
