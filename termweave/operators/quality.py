"""Data-quality reports: what the cleaners drop, keep apart or cannot read.

Each report is one or two aggregations over the raw or cleaned tables; none repairs data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import dates
from termweave.operators.cleaning import ARTICLE_REQUIRED

_SURROUNDING_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """``c`` without leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(c, _SURROUNDING_SPACE, "")


def journal_variant_groups(journals: DataFrame) -> DataFrame:
    """``name, spellings, n_rows`` for journal names that differ only in case or surrounding space.

    ``journals`` has one column ``journal``, one row per table row. Groups with a single
    spelling are left out.
    """
    named = journals.where(F.col("journal").isNotNull()).select(
        F.lower(strip_space(F.col("journal"))).alias("name"), "journal"
    )
    return (
        named.groupBy("name")
        .agg(
            F.sort_array(F.collect_set("journal")).alias("spellings"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("spellings") >= 2)
    )


def duplicate_trial_records(trials: DataFrame) -> DataFrame:
    """Groups of cleaned trials repeating one non-blank title and date (null date a group)."""
    titled = trials.where(
        F.col("scientific_title").isNotNull() & ~dates.is_blank("scientific_title")
    )
    return (
        titled.groupBy("scientific_title", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_if(F.col("id").isNull()).alias("n_null_id"),
            F.count_if(F.col("journal").isNull()).alias("n_null_journal"),
        )
        .where(F.col("n_rows") >= 2)
    )


def first_null_reason(columns=ARTICLE_REQUIRED) -> Column:
    """``'null <field>'`` for the first null of ``columns``, else null."""
    reason = F.lit(None).cast("string")
    for c in reversed(columns):
        reason = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(reason)
    return reason


def quarantine_invalid_articles(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Raw article rows the cleaner drops, tagged with their feed and the first null field."""
    parts = [
        df.where(first_null_reason().isNotNull()).select(
            F.lit(name).alias("source"), "id", "title", "date", "journal",
            first_null_reason().alias("reason"),
        )
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_TWO_DIGITS_SLASH = r"^([0-9]{2})/([0-9]{2})/[0-9]{4}\z"


def _ambiguous(c: Column) -> Column:
    first = F.regexp_extract(c, _TWO_DIGITS_SLASH, 1).try_cast("int")
    second = F.regexp_extract(c, _TWO_DIGITS_SLASH, 2).try_cast("int")
    return (
        c.rlike(_TWO_DIGITS_SLASH)
        & first.between(1, 12)
        & second.between(1, 12)
        & (first != second)
    )


def date_quality(dated: DataFrame) -> DataFrame:
    """Per ``source``: rows, null, blank, readable and unreadable dates, invalid ISO and ambiguous values.

    ``dated`` has columns ``source, date``. A date counts as readable when the table
    cleaner's layouts read it; the four classes add up to the row count.
    """
    d = F.col("date")
    present = d.isNotNull() & ~dates.is_blank(d)
    parsed = dates.parse_first_layout(d).isNotNull()
    return dated.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d.isNull()).alias("n_null"),
        F.count_if(d.isNotNull() & dates.is_blank(d)).alias("n_blank"),
        F.count_if(present & parsed).alias("n_parsed"),
        F.count_if(present & ~parsed).alias("n_failed"),
        F.count_if(dates.is_iso_shaped(d) & dates.parse_layout(d, dates.ISO_LAYOUT).isNull()).alias(
            "n_iso_invalid"
        ),
        F.count_if(F.coalesce(_ambiguous(d), F.lit(False))).alias("n_ambiguous"),
    )


def duplicate_dictionary_terms(drugs: DataFrame) -> DataFrame:
    """Lower-cased terms held by more than one dictionary row, with their distinct codes."""
    return (
        drugs.where(F.col("drug").isNotNull())
        .groupBy(F.lower(F.col("drug")).alias("drug"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("atccode")).alias("atccodes"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with their distinct non-null types."""
    return (
        products.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("product_type")).alias("types"),
        )
        .where(F.col("n_rows") > 1)
    )
