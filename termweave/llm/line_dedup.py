"""Line de-duplication by a deletion-neighbourhood join.

A line is dropped when an earlier line of the corpus is equal to it, or one edit away (a character
inserted, deleted or replaced) and both are long enough for that to be no real difference: ten
characters by default. ``Page 1`` and ``Page 2`` both stay. Earlier means a smaller ``doc_id``, then a smaller line
number. Two lines are one edit apart only if deleting one character from one or both makes them
equal, so lines emit all their one-deletion variants as hashed keys, equal variants are joined,
and the edit distance is verified.

Variants of whole lines would outnumber the text. An edit touches one quarter of a line, so the
other three quarters form an exact key first, and only lines that share such a key with another
line emit variants, of that quarter alone. Lines too short to be cut emit the few variants of the
whole line.

Equal lines of any length are repeats; only lines without a word always stay, as they set paragraphs
apart.
Everything runs as built-in column functions. A null text has no lines, and rows without a
``doc_id`` keep all of theirs. Rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termweave.llm.columns import WORD_BREAKS, documents, stored
from termweave.runtime import broadcast_if_small

QUARTERS = 4
# Lengths are rounded down to this step, so that most lines one character apart are cut alike.
# Lines shorter than one step are not cut.
LENGTH_STEP = 16
# Lines one edit apart are copies from this length on: at most one edit for so many characters.
CHARS_PER_EDIT = 10


def cut_length(line: Column, shorter: Column | int) -> Column:
    """The length by which a line is cut: its own, or (``shorter`` 1) the next smaller one, rounded down."""
    length = F.char_length(line) - shorter
    return F.greatest(length - length % LENGTH_STEP, F.lit(LENGTH_STEP))


def quarter(line: Column, size: Column, number: Column | int) -> tuple[Column, Column]:
    """Where a quarter of a line starts, counted from 0, and how many characters stand behind it."""
    before = F.floor(size * number / QUARTERS).cast("int")
    return before, size - F.floor(size * (number + 1) / QUARTERS).cast("int")


def rest_hashes(line: Column) -> Column:
    """For each quarter of a line the hash of everything else; null for lines that are not cut.

    A line whose length is a multiple of the step is also cut like the next shorter length.
    """

    def rest(size: Column, number: int) -> Column:
        before, after = quarter(line, size, number)
        return F.xxhash64(size, F.lit(number), F.substr(line, F.lit(1), before), F.right(line, after))

    own, next_shorter = (F.array(*(rest(cut_length(line, k), n) for n in range(QUARTERS))) for k in (0, 1))
    both = (F.char_length(line) % LENGTH_STEP == 0) & (F.char_length(line) > LENGTH_STEP)
    return F.when(both, F.concat(own, next_shorter)).when(F.char_length(line) >= LENGTH_STEP, own)


def deletions(text: Column) -> Column:
    """The text itself (``at`` 0) and its variants without the character at 1, 2, ..."""
    return F.transform(
        F.sequence(F.lit(0), F.char_length(text)),
        lambda at: F.struct(
            at.alias("at"),
            F.when(at == 0, text)
            .otherwise(F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1, F.char_length(text))))
            .alias("variant"),
        ),
    )


def near_repeats(lines: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Distinct lines with an earlier line one edit away: ``line_key``.

    ``lines`` has one row per distinct line: ``line_key, line, rests, first``, with the hashes of
    :func:`rest_hashes` and the first place where it stands. Both lines must have at least
    ``chars_per_edit`` characters.
    """
    line = F.col("line")
    length = F.char_length(line)
    long_enough = lines.where(length >= chars_per_edit)
    hashes = long_enough.select(F.explode("rests").alias("rest"))
    shared = stored(hashes.groupBy("rest").agg(F.count("*").alias("lines")).where("lines > 1").select("rest"), "quarters")
    # Only lines that share a hash with another are cut.
    size, number = cut_length(line, F.floor(F.col("at") / QUARTERS)), F.col("at") % QUARTERS
    before, after = quarter(line, size, number)
    cut = (
        long_enough.select("line_key", "first", "line", F.posexplode("rests").alias("at", "rest"))
        .join(broadcast_if_small(shared), "rest")
        .select("line_key", "first", "rest", F.substr(line, before + 1, length - before - after).alias("quarter"))
    )
    # Lines of exactly one step take both ways, to meet shorter and longer ones.
    whole = long_enough.where(length <= LENGTH_STEP).select(
        "line_key", "first", F.lit(0).cast("long").alias("rest"), line.alias("quarter")
    )
    variants = (
        cut.unionByName(whole)
        .select("line_key", "first", "quarter", "rest", F.explode(deletions(F.col("quarter"))).alias("v"))
        .select("line_key", "first", "quarter", "v.at", F.xxhash64("rest", "v.variant").alias("variant"))
    )
    # Different lines with one variant are few: they differ in one character or its place.
    same_variant, same_place = W.partitionBy("variant"), W.partitionBy("variant", "at")
    candidate = F.struct("first", "quarter")
    compared = (
        variants.withColumn("shorter", F.min(F.when(F.col("at") == 0, candidate)).over(same_variant))
        .withColumn("longer", F.min(F.when(F.col("at") > 0, candidate)).over(same_variant))
        .withColumn("replaced", F.min(candidate).over(same_place))
        .withColumn("inserted", F.when(F.col("at") == 0, F.col("longer")).otherwise(F.col("shorter")))
    )
    earlier = lambda other: (F.col(other)["first"] < F.col("first")) & (
        F.levenshtein(F.col(other)["quarter"], F.col("quarter"), 1) >= 0
    )
    return compared.where(earlier("replaced") | earlier("inserted")).select("line_key").distinct()


def repeated_lines(docs: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Documents that lose lines: ``doc_id, dropped_lines``, the numbers of these lines from 0 on."""
    placed = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_number", "line"))
        .where(F.ltrim("line", F.lit(WORD_BREAKS)) != "")
        .select(F.struct("doc_id", "line_number").alias("place"), "line")
    )
    key = F.unhex(F.md5("line"))
    distinct = stored(
        placed.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("copies")).select(
            "*", key.alias("line_key"), rest_hashes(F.col("line")).alias("rests")
        ),
        "distinct_lines",
    )
    near = near_repeats(distinct, chars_per_edit).withColumn("near", F.lit(True))
    decided = stored(
        distinct.select("line_key", "first", "copies")
        .join(near, "line_key", "left")
        .where("copies > 1 OR near")
        .select("line_key", "first", F.coalesce("near", F.lit(False)).alias("near")),
        "repeated_lines",
    )
    return (
        placed.select("place", key.alias("line_key"))
        .join(broadcast_if_small(decided), "line_key")
        .where("near OR place != first")
        .groupBy("place.doc_id")
        .agg(F.array_sort(F.collect_set("place.line_number")).alias("dropped_lines"))
    )


def drop_repeated_lines(docs: DataFrame, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """The documents with all their columns, their texts without the repeated lines."""
    dropped = repeated_lines(docs, chars_per_edit).select(F.col("doc_id").alias("__id"), F.col("dropped_lines").alias("__dropped"))
    kept = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("__dropped", number))
    return (
        docs.join(dropped, docs["doc_id"] == dropped["__id"], "left")
        .withColumn("text", F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("__id", "__dropped")
    )


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document of the corpus its number of lines and the lines that repeat earlier ones."""
    docs = documents(spark, tables_dir)
    dropped = repeated_lines(docs).withColumnRenamed("doc_id", "dropped_id")
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return lines.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left").select(
        "doc_id",
        "n_lines",
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"),
    )
