"""Questions answered on the flat mention edges ``drug, journal, date, type, title``.

Journal names compare as exact text: case, spaces and escape text make different journals.
A null journal forms its own group where a query groups by journal, and never joins.

Small sides derived from the edges (anchor journals, rank histograms, degrees, salt counts)
carry no broadcast hint: adaptive execution measures them once materialised and broadcasts
them only when they are under its threshold, without computing them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions import dates
from termweave.operators.pairs import PAIR_CHUNK, pairs_sharing_group
from termweave.schemas import ARTICLE_TYPE, TRIAL_TYPE

def count_distinct_per_journal(edges: DataFrame) -> DataFrame:
    """``journal, n_drugs``: exact number of distinct drugs per journal, null journal included."""
    return edges.groupBy("journal").agg(F.count_distinct("drug").alias("n_drugs"))


def rank_order(count_column: str = "n_drugs", key: str = "journal") -> list[Column]:
    """Count descending, then key ascending by code point with null after every named key."""
    return [F.col(count_column).desc(), F.col(key).asc_nulls_last()]


def top_k_groups(counts: DataFrame, k: int = 10, count_column: str = "n_drugs", key: str = "journal") -> DataFrame:
    """The first ``k`` groups by :func:`rank_order`; a per-partition top-k, then one merge."""
    return counts.orderBy(*rank_order(count_column, key)).limit(k)


def top_journal(edges: DataFrame) -> DataFrame:
    """``journal_with_most_drugs``: the journal whose edges cover most distinct drugs; no edges, no row."""
    best = top_k_groups(count_distinct_per_journal(edges), 1)
    return best.select(F.col("journal").alias("journal_with_most_drugs"))


def journal_ranking(edges: DataFrame) -> DataFrame:
    """``journal, n_drugs, rank``: rank = 1 + journals with a larger count, ties share a rank.

    A global window would pull every journal into one task. Instead the ranks come from the
    histogram of counts, whose size is bounded by the number of distinct drugs, and are
    joined back to the journals.
    """
    counts = count_distinct_per_journal(edges)
    histogram = counts.groupBy("n_drugs").agg(F.count(F.lit(1)).alias("_journals"))
    larger = Window.orderBy(F.col("n_drugs").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranks = histogram.select(
        "n_drugs",
        (F.sum("_journals").over(larger) - F.col("_journals") + F.lit(1)).cast("int").alias("rank"),
    )
    return counts.join(ranks, "n_drugs").select(
        "journal", "n_drugs", "rank"
    )


def distinct_drugs(edges: DataFrame) -> DataFrame:
    return edges.select("drug").distinct()


def drugs_by_journal(edges: DataFrame) -> DataFrame:
    """``journal, drugs``: each journal's distinct drugs with their mention counts, sorted by drug.

    Mentions are counted before the lists are built, so a list grows with the dictionary only.
    """
    counts = edges.groupBy("journal", "drug").agg(F.count(F.lit(1)).alias("n_mentions"))
    return counts.groupBy("journal").agg(F.sort_array(F.collect_list(F.struct("drug", "n_mentions"))).alias("drugs"))


def default_anchor(edges: DataFrame, min_edges: int = 3) -> str | None:
    """Among drugs with at least ``min_edges`` article edges, the one with fewest; ties to the smallest name.

    The hottest term would be co-mentioned with nearly every other, so a moderately
    mentioned term makes a more telling default. Returns one value to the driver.
    """
    counts = (
        edges.where(F.col("type") == F.lit(ARTICLE_TYPE))
        .groupBy("drug")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_edges)
    )
    row = counts.orderBy(F.col("n").asc(), F.col("drug").asc()).select("drug").first()
    return None if row is None else row[0]


def filter_mentions(edges: DataFrame, anchor: str, source_type: str = ARTICLE_TYPE) -> DataFrame:
    """Edges of ``source_type`` whose drug is not the (lower-cased) anchor; null journals kept."""
    return edges.where(
        (F.col("type") == F.lit(source_type)) & (F.col("drug") != F.lower(F.lit(anchor)))
    )


def anchor_journals(edges: DataFrame, anchor: str, source_type: str = ARTICLE_TYPE) -> DataFrame:
    """Distinct non-null journals where the anchor has an edge of ``source_type``."""
    return (
        edges.where(
            (F.col("type") == F.lit(source_type))
            & (F.col("drug") == F.lower(F.lit(anchor)))
            & F.col("journal").isNotNull()
        )
        .select("journal")
        .distinct()
    )


def journal_self_join(edges: DataFrame, anchor: str, source_type: str = ARTICLE_TYPE) -> DataFrame:
    """Edges of ``source_type`` whose journal also carries an edge of the anchor, each edge once.

    Written as a semi-join against the anchor's distinct journals, so an edge is never
    multiplied by the anchor's edge count; the anchor's own edges are included.
    """
    left = edges.where(F.col("type") == F.lit(source_type))
    right = anchor_journals(edges, anchor, source_type)
    return left.join(right, "journal", "left_semi").select("drug", "journal", "date", "type", "title")


def co_mentioned_drugs(edges: DataFrame, anchor: str) -> DataFrame:
    """``drugs_in_same_journals``: other drugs with an article edge in a journal of the anchor's article edges.

    The anchor is bound as a value, never spliced into query text.
    """
    shared = journal_self_join(edges, anchor)
    return (
        shared.where(F.col("drug") != F.lower(F.lit(anchor)))
        .select(F.col("drug").alias("drugs_in_same_journals"))
        .distinct()
    )


def strict_co_mentioned_drugs(edges: DataFrame, anchor: str) -> DataFrame:
    """:func:`co_mentioned_drugs` without every drug that has any trial edge."""
    with_trials = (
        edges.where(F.col("type") == F.lit(TRIAL_TYPE))
        .select(F.col("drug").alias("drugs_in_same_journals"))
        .distinct()
    )
    return co_mentioned_drugs(edges, anchor).join(with_trials, "drugs_in_same_journals", "left_anti")


def drug_mention_counts(edges: DataFrame) -> DataFrame:
    """``drug, n_pubmed, n_clinical, n_journals`` in one aggregation."""
    return edges.groupBy("drug").agg(
        F.count_if(F.col("type") == F.lit(ARTICLE_TYPE)).alias("n_pubmed"),
        F.count_if(F.col("type") == F.lit(TRIAL_TYPE)).alias("n_clinical"),
        F.count_distinct("journal").alias("n_journals"),
    )


def drug_journal_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(drug, journal)`` links with a non-null journal."""
    return edges.where(F.col("journal").isNotNull()).select("drug", "journal").distinct()


def drug_pair_shared_journals(edges: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """``drug_a, drug_b, n_shared, jaccard`` for every two drugs sharing a journal.

    Pairs of each journal's drugs are counted; counts combine partially before their shuffle.
    """
    links = drug_journal_pairs(edges)
    shared = (
        pairs_sharing_group(links, ["journal"], "drug", chunk)
        .groupBy(F.col("a").alias("drug_a"), F.col("b").alias("drug_b"))
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    degree = links.groupBy("drug").agg(F.count(F.lit(1)).alias("n"))
    da = degree.select(F.col("drug").alias("drug_a"), F.col("n").alias("na"))
    db = degree.select(F.col("drug").alias("drug_b"), F.col("n").alias("nb"))
    return shared.join(da, "drug_a").join(db, "drug_b").select(
        "drug_a",
        "drug_b",
        "n_shared",
        (F.col("n_shared") / (F.col("na") + F.col("nb") - F.col("n_shared"))).cast("double").alias("jaccard"),
    )


def first_mention_per_drug(edges: DataFrame) -> DataFrame:
    """``drug, first_date, journal, n_on_first_date`` from edges with a usable date.

    Two aggregations: per (drug, day) the smallest journal and the edge count, then per drug
    the earliest day; no join back to the edges.
    """
    per_day = (
        edges.select("drug", "journal", dates.usable_date("date").alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy("drug", "_day")
        .agg(F.min("journal").alias("_journal"), F.count(F.lit(1)).alias("_n"))
    )
    first = per_day.groupBy("drug").agg(F.min(F.struct("_day", "_journal", "_n")).alias("_f"))
    return first.select(
        "drug",
        F.col("_f._day").alias("first_date"),
        F.col("_f._journal").alias("journal"),
        F.col("_f._n").alias("n_on_first_date"),
    )


def drug_mentions_per_year(edges: DataFrame) -> DataFrame:
    """``drug, year, n_mentions, prev_year`` from edges with a usable date.

    ``prev_year`` is the count of the calendar year before, found with a range window of one
    year over the per-(drug, year) counts, 0 when that year has none.
    """
    per_year = (
        edges.select("drug", F.year(dates.usable_date("date")).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("drug", "year")
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    year_before = Window.partitionBy("drug").orderBy("year").rangeBetween(-1, -1)
    return per_year.select(
        "drug",
        F.col("year").cast("int").alias("year"),
        "n_mentions",
        F.coalesce(F.sum("n_mentions").over(year_before), F.lit(0)).cast("long").alias("prev_year"),
    )


def unmatched_terms(drugs: DataFrame, edges: DataFrame) -> DataFrame:
    """Dictionary rows, repeats kept, whose lower-cased non-null term is the drug of no edge."""
    linked = distinct_drugs(edges).withColumnRenamed("drug", "_linked")
    return (
        drugs.where(F.col("drug").isNotNull())
        .join(linked, F.lower(F.col("drug")) == F.col("_linked"), "left_anti")
        .select("atccode", "drug")
    )


def top_drugs_per_journal(edges: DataFrame, k: int = 3) -> DataFrame:
    """``journal, rank, drug, n_mentions``: the ``k`` drugs with most edges in each journal.

    Ties go to the smaller drug name; the null journal is a group of its own. The filter on
    ``row_number() <= k`` lets Spark keep only ``k`` rows per journal and partition before
    the shuffle, so a journal with a large share of the edges never sorts them all in one task.
    """
    counts = edges.groupBy("journal", "drug").agg(F.count(F.lit(1)).alias("n_mentions"))
    order = Window.partitionBy("journal").orderBy(F.col("n_mentions").desc(), F.col("drug").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("journal", F.col("rank").cast("int"), "drug", "n_mentions")
