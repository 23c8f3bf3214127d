"""Title words that misspell a dictionary term by one character.

Two texts that differ by one inserted, removed or replaced character share a variant: the text
itself or the text without one of its characters. Words and terms are joined on equal variants
and each candidate is confirmed by its edit distance, so no word is compared with every term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LETTERS = 6


def deletion_variants(text: Column) -> Column:
    """``text`` and every text made by removing one of its characters, each once."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def title_words(titles: DataFrame) -> DataFrame:
    """``word, n_titles``: runs of letters in the lower-cased titles, and how many titles hold each."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"\p{L}+"), 0))
    return titles.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_titles"))


def misspelled_mentions(titles: DataFrame, drugs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, drug, n_titles``: words one character away from a term of at least ``min_letters`` characters.

    Words that are terms themselves are left out. Repeated titles each count; null titles hold
    no word. Case does not matter, accents do.
    """
    terms = drugs.select(F.regexp_replace(F.lower("drug"), r"(?U)\A\s+|\s+\z", "").alias("drug")).where(
        F.col("drug").isNotNull()
    ).distinct()
    long_terms = terms.where(F.length("drug") >= min_letters)
    longest = long_terms.agg(F.max(F.length("drug"))).first()[0] or 0
    words = (
        title_words(titles)
        .where(F.length("word").between(min_letters - 1, longest + 1))
        .join(terms, F.col("word") == F.col("drug"), "left_anti")
    )
    word_variants = words.select("*", F.explode(deletion_variants(F.col("word"))).alias("variant"))
    term_variants = long_terms.select("drug", F.explode(deletion_variants(F.col("drug"))).alias("variant"))
    return (
        word_variants.join(term_variants, "variant")
        .where(F.levenshtein("word", "drug") == 1)
        .select("word", "drug", "n_titles")
        .distinct()
    )
