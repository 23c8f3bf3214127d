"""Mentions rolled up the levels of the drug classification.

A code such as ``N05CM`` belongs to the classes named by its first 1, 3, 4 and 5 characters,
levels 1 to 4; a shorter code to as many as it has. Every other code, null included, belongs
to the class without a code, level 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_PATTERN = r"\A[A-Z][0-9]{2}[A-Z]{0,2}\z"
CLASS_LENGTHS = (1, 3, 4, 5)


def classes_of(code: Column) -> Column:
    """The class codes of a classification code; one null for a code outside the classification."""
    prefixes = F.array_distinct(F.array(*[F.substring(code, 1, n) for n in CLASS_LENGTHS]))
    return F.when(code.rlike(CODE_PATTERN), prefixes).otherwise(F.array(F.lit(None).cast("string")))


def class_level(class_code: Column) -> Column:
    """1 to 4 by the length of the class code, 0 for null."""
    position = F.array_position(F.array(*[F.lit(n) for n in CLASS_LENGTHS]), F.length(class_code))
    return F.coalesce(position, F.lit(0)).cast("int")


def class_mentions(drugs: DataFrame, matches: DataFrame) -> DataFrame:
    """``class_code, level, n_terms, n_mentioned, n_publications`` for every class of the dictionary.

    ``matches`` holds ``pub_id, drug``, one row or more per publication and term it mentions. A
    publication's classes are gathered before they are counted, so it counts once per class
    and a large class combines partially before the shuffle.
    """
    listed = drugs.select(F.lower("drug").alias("drug"), F.explode(classes_of(F.col("atccode"))).alias("class_code"))
    mentioned = matches.select("drug").distinct().withColumn("_mentioned", F.lit(True))
    terms = (
        listed.distinct()
        .join(mentioned, "drug", "left")
        .groupBy("class_code")
        .agg(
            F.count("drug").alias("n_terms"),
            F.count_if(F.col("_mentioned")).alias("n_mentioned"),
            F.lit(0).cast("long").alias("n_publications"),
        )
    )
    term_classes = listed.where(F.col("drug").isNotNull()).groupBy("drug").agg(
        # wrapped in structs, as a set leaves nulls out
        F.collect_set(F.struct("class_code")).alias("classes")
    )
    publications = (
        matches.join(term_classes, "drug")
        .groupBy("pub_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("classes"))).alias("classes"))
        .select(F.explode("classes").alias("c"))
        .groupBy("c.class_code")
        .agg(F.count(F.lit(1)).alias("n_publications"))
    )
    none = F.lit(0).cast("long")
    counted = publications.select("class_code", none.alias("n_terms"), none.alias("n_mentioned"), "n_publications")
    return (
        terms.union(counted)
        .groupBy("class_code")
        .agg(*[F.sum(c).alias(c) for c in ("n_terms", "n_mentioned", "n_publications")])
        .select("class_code", class_level(F.col("class_code")).alias("level"), "n_terms", "n_mentioned", "n_publications")
    )
