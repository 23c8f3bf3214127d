"""Mixing sources to target weights by Poisson replication.

Every source has a mean repetition rate: its target number of characters over the number it has.
Each document gets a number of copies from the Poisson distribution with that mean, by inverting
the distribution at a number hashed from the seed and the document. High rates are drawn in parts,
whose sum has the same distribution, so the inverted table stays short. A tiny source can get a very
high rate; every copy tells its rate, and ``max_rate`` bounds them. Documents are repeated that
often, none at all included, and the copies are shuffled globally. The same seed gives the same
mixture on every run.

Columns named ``mix_*`` are used on the way; input columns of these names do not survive.
A null source is a source of its own. Null and empty texts count one character, so every source
has a rate. Rows that repeat both ``doc_id`` and text get equal numbers of copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.columns import documents, stored
from termweave.runtime import broadcast_if_small

SEED = 17
# Without explicit weights a source's share is proportional to this power of its characters:
# 1 keeps the sources as they are, 0 makes them equal.
FLATTENING = 0.5
# Rates above this are drawn as a sum of several Poisson numbers.
RATE_OF_A_PART = 16


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    max_rate: float | None = None,
) -> DataFrame:
    """Mean copies per document of each source: ``mix_source, characters, rate``.

    ``weights`` gives the target share of each source, in any unit; a source it lacks is left
    out. The mixture has about ``epochs`` times the characters of the input, or less when
    ``max_rate`` bounds a source.
    """
    characters = F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1))
    sizes = stored(
        docs.groupBy(F.col("source").alias("mix_source")).agg(F.sum(characters).cast("double").alias("characters")),
        "source_sizes",
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("characters", F.lit(FLATTENING)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()], "given_source string, weight double"
        )
        weighted = sizes.join(F.broadcast(given), F.col("mix_source").eqNullSafe(F.col("given_source"))).drop("given_source")
    all_characters = sizes.agg(F.sum("characters")).first()[0]
    all_weight = weighted.agg(F.sum("weight")).first()[0]
    rate = F.lit(epochs) * F.lit(all_characters) * F.col("weight") / F.lit(all_weight) / F.col("characters")
    bounded = rate if max_rate is None else F.least(rate, F.lit(float(max_rate)))
    return weighted.select("mix_source", "characters", bounded.alias("rate"))


def poisson_distribution(rate: Column) -> Column:
    """Probabilities of at most 0, 1, 2, ... copies, up to where the rest is negligible."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def add(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = done["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(done["all"], F.array(total)).alias("all"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["all"]).otherwise(F.array(F.lit(1.0)))


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0**53)


def replicate(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = SEED,
    max_rate: float | None = None,
) -> DataFrame:
    """The shuffled mixture: all columns of ``docs``, the number of the copy and the rate of its source.

    The last two are named ``mix_copy`` and ``mix_rate``.
    """
    parts = F.greatest(F.ceil(F.col("rate") / RATE_OF_A_PART).cast("int"), F.lit(1))
    rates = source_rates(docs, weights, epochs, max_rate).select(
        "mix_source",
        F.col("rate").alias("mix_rate"),
        parts.alias("mix_parts"),
        poisson_distribution(F.col("rate") / parts).alias("mix_distribution"),
    )
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))

    def with_part(copies: Column, part: Column) -> Column:
        at = uniform(F.col("mix_drawn"), part)
        return copies + F.size(F.filter("mix_distribution", lambda at_most: at_most <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("mix_parts")), F.lit(0), with_part)
    repeated = (
        docs.join(broadcast_if_small(rates), docs["source"].eqNullSafe(rates["mix_source"]))
        .withColumn("mix_drawn", drawn)
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
        .drop("mix_source", "mix_parts", "mix_distribution", "mix_drawn", "mix_copies")
    )
    # One hash deals the copies over the partitions, another orders them there.
    place = (F.col("doc_id"), F.col("mix_copy"))
    return repeated.repartition(F.xxhash64(F.lit(seed + 1), *place)).sortWithinPartitions(
        F.xxhash64(F.lit(seed + 2), *place)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = SEED,
    max_rate: float | None = None,
) -> DataFrame:
    """The shuffled mixture with the columns of ``docs``."""
    return replicate(docs, weights, epochs, seed, max_rate).drop("mix_copy", "mix_rate")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed so that large sources weigh less: one row per copy of a document, in shuffled order."""
    return replicate(documents(spark, tables_dir)).select(
        "doc_id", "source", F.col("mix_copy").alias("copy"), F.col("mix_rate").alias("rate"), "text"
    )
