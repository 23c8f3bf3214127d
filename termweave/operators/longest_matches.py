"""The longest terms of each title that do not overlap.

Plain matching also finds a term inside the name of a longer one. Here every place at which a term
stands is found, and within a title the longest occurrences are kept first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave import runtime
from termweave.operators import matching


def trimmed_terms(*dictionaries: DataFrame) -> DataFrame:
    """``term``: the distinct lower-cased names without surrounding white space, empty ones left out."""
    names = dictionaries[0].select("drug")
    for more in dictionaries[1:]:
        names = names.union(more.select("drug"))
    term = F.regexp_replace(F.lower("drug"), r"(?U)^\s+|\s+$", "")
    return names.select(term.alias("term")).where("term != ''").distinct()


def occurrences(titles: DataFrame, terms: DataFrame) -> DataFrame:
    """``title_lc, start, term`` for every place, counted from 1, at which a term stands in a title.

    The places come from the lookup that plain matching uses, and each is confirmed.
    """
    placed = matching.possible_places(titles.where("title_lc != ''"), terms, "title_lc")
    stands = F.substr(F.col("title_lc"), F.col("_place"), F.char_length("term")) == F.col("term")
    return placed.where(stands).select("title_lc", F.col("_place").alias("start"), "term")


def longest_first(found: Column) -> Column:
    """Of structs ``shorter, start, term``, sorted by these, those that overlap none kept before."""
    ends = lambda o: o["start"] - o["shorter"]
    overlaps = lambda a, b: (a["start"] < ends(b)) & (b["start"] < ends(a))
    none = F.array().cast("array<struct<shorter:int,start:int,term:string>>")
    return F.aggregate(
        found, none, lambda kept, o: F.when(F.exists(kept, lambda k: overlaps(k, o)), kept).otherwise(F.concat(kept, F.array(o)))
    )


def longest_term_mentions(publications: DataFrame, *dictionaries: DataFrame) -> DataFrame:
    """``drug, start, journal, date, type, title``: one row per publication row and kept occurrence.

    Each distinct title is searched once. Its occurrences, which its length and the terms
    bound, meet in one row.
    """
    named = publications.where("title IS NOT NULL").withColumn("title_lc", F.lower("title"))
    titles = runtime.spread(named.select("title_lc").distinct())
    occurrence = F.struct((-F.char_length("term")).alias("shorter"), "start", "term")
    kept = (
        occurrences(titles, trimmed_terms(*dictionaries))
        .groupBy("title_lc")
        .agg(longest_first(F.array_sort(F.collect_list(occurrence))).alias("kept"))
    )
    return named.join(kept, "title_lc").select("*", F.explode("kept").alias("o")).select(
        F.col("o.term").alias("drug"), F.col("o.start"), "journal", "date", "type", "title"
    )
