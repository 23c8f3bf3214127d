"""Publications that arrive in numbered deliveries, later ones correcting earlier ones.

Records with equal source and equal id are versions of one publication; a record without an id is
a publication of its own. Current are the records of a publication's latest delivery. When one of
them withdraws the publication, it has no current records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from termweave.operators import cleaning, matching
from termweave.schemas import ARTICLE_TYPE, TRIAL_TYPE

KEYS = ("delivery_id", "source", "id")
EDGE = ("drug", "journal", "date", "type", "title")

# Stands for the end of what is still valid.
NO_END = 2**63 - 1


def has_id() -> F.Column:
    return F.coalesce(F.col("id") != "", F.lit(False))


def is_withdrawn() -> F.Column:
    return F.coalesce("retracted", F.lit(False))


def cleaned_deliveries(deliveries: DataFrame) -> DataFrame:
    """Records cleaned as articles or trials by their source: ``delivery_id, source, id, title, journal, date, type``."""
    is_trial = F.col("source") == TRIAL_TYPE
    articles = cleaning.clean_articles(deliveries.where(~is_trial)).withColumn("type", F.lit(ARTICLE_TYPE))
    trials = cleaning.clean_trials(deliveries.where(is_trial).withColumnRenamed("title", "scientific_title"))
    trials = trials.withColumnRenamed("scientific_title", "title").withColumn("type", F.lit(TRIAL_TYPE))
    columns = (*KEYS, "title", "journal", "date", "type")
    return articles.select(*columns).unionByName(trials.select(*columns))


def delivered_edges(deliveries: DataFrame, drugs: DataFrame) -> DataFrame:
    """Mention edges of the cleaned records, with the record's delivery, source and id."""
    edges = matching.match_terms(cleaned_deliveries(deliveries), drugs)
    return edges.select(*KEYS, *EDGE)


def current_records(deliveries: DataFrame) -> DataFrame:
    """The records that no later delivery replaces and that are not withdrawn, repeats kept.

    The latest delivery of a publication comes from an aggregation that combines before its
    shuffle; records without an id take no part in it.
    """
    latest = (
        deliveries.where(has_id())
        .groupBy("source", "id")
        .agg(F.max(F.struct("delivery_id", is_withdrawn().alias("withdrawn"))).alias("last"))
        .where("NOT last.withdrawn")
        .select("source", "id", F.col("last.delivery_id").alias("delivery_id"))
    )
    return deliveries.where(has_id()).join(latest, list(KEYS), "left_semi").unionByName(
        deliveries.where(~has_id() & ~is_withdrawn())
    )


def replace_delivered(edges: DataFrame, deliveries: DataFrame, drugs: DataFrame) -> DataFrame:
    """Stored ``edges`` after newer deliveries: their publications lose all old edges and get new ones."""
    renewed = deliveries.where(has_id()).select("source", "id").distinct()
    kept = edges.join(renewed, ["source", "id"], "left_anti").select(*edges.columns)
    return kept.unionByName(delivered_edges(current_records(deliveries), drugs))


def delivery_counts(deliveries: DataFrame, edges: DataFrame) -> DataFrame:
    """Per delivery its cleaned records, edges, distinct drugs, and drugs that no earlier delivery has.

    ``edges`` holds those of all deliveries up to the last one counted.
    """
    publications = cleaned_deliveries(deliveries).groupBy("delivery_id").agg(F.count("*").alias("n_publications"))
    per_drug = edges.groupBy("drug", "delivery_id").agg(F.count("*").alias("edges"))
    first = edges.groupBy("drug").agg(F.min("delivery_id").alias("first_delivery"))
    touched = (
        per_drug.join(first, "drug")
        .groupBy("delivery_id")
        .agg(
            F.sum("edges").alias("edges_added"),
            F.count("*").alias("terms_touched"),
            F.count_if(F.col("delivery_id") == F.col("first_delivery")).alias("new_terms"),
        )
    )
    counted = deliveries.select("delivery_id").distinct().join(publications, "delivery_id", "left").join(touched, "delivery_id", "left")
    return counted.select(
        "delivery_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_publications", "edges_added", "terms_touched", "new_terms")),
    )


def publication_versions(deliveries: DataFrame) -> DataFrame:
    """``source, id, delivery_id, withdrawn``: one row for each delivery that has records of a publication."""
    versions = deliveries.where(has_id()).groupBy("source", "id", "delivery_id")
    return versions.agg(F.bool_or(is_withdrawn()).alias("withdrawn"))


def edge_history(edges: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct edge with the deliveries ``valid_from`` and ``valid_to`` between which it was valid.

    ``edges`` are those of all deliveries, without records that have no id and are withdrawn, and
    ``versions`` are the publications' versions; repeated rows in either change nothing. An edge is valid
    from its delivery until the next version of its publication; ``valid_to`` is null where none
    has come. Periods that overlap or touch are one, whichever publications they come from.
    """
    by_publication = W.partitionBy("source", "id").orderBy("delivery_id")
    ends = versions.distinct().withColumn("replaced", F.lead("delivery_id").over(by_publication)).where("NOT withdrawn")
    valid = edges.where(has_id()).join(ends, list(KEYS)).select(*EDGE, "delivery_id", "replaced")
    valid = valid.union(edges.where(~has_id()).select(*EDGE, "delivery_id", F.lit(None).cast("long")))
    periods = valid.groupBy(*EDGE, F.col("delivery_id").alias("valid_from")).agg(
        F.max(F.coalesce("replaced", F.lit(NO_END))).alias("valid_to")
    )
    by_edge = W.partitionBy(*EDGE).orderBy("valid_from")
    end_so_far = F.max("valid_to").over(by_edge.rowsBetween(W.unboundedPreceding, -1))
    begins = F.coalesce(F.col("valid_from") > end_so_far, F.lit(True))
    runs = periods.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(by_edge))
    return runs.groupBy(*EDGE, "run").agg(
        F.min("valid_from").alias("valid_from"), F.nullif(F.max("valid_to"), F.lit(NO_END)).alias("valid_to")
    ).drop("run")
