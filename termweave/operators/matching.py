"""Linking dictionary terms to the publication titles that contain them.

The match is literal, case-insensitive substring containment: the lower-cased title contains
the lower-cased term, anywhere, inside words included, with no trimming or accent folding.
One edge per (dictionary row, publication row) pair however often the term occurs; repeated
dictionary rows and repeated publications give repeated edges.

Spark has no index for ``contains``, so two plans are offered:

``nested``
    Broadcast the distinct terms and test every (title, term) pair in a broadcast
    nested-loop join. Cost: titles x terms ``contains`` calls, no shuffle.
``qgram``
    Cut each title into consecutive blocks of ``q`` characters. Wherever a term of at least
    ``2q - 1`` characters stands, a whole block lies inside it and begins at one of its first
    ``q`` characters, so the term is keyed by the ``q`` pieces that begin there. Shorter terms use
    blocks of half the length, and so on; the empty term matches every title. An equi-join of
    blocks and pieces also tells where the term would start, and a pair counts if the term's first
    occurrence starts there: no match is lost, and each pair comes once. One scan, one join. Cost:
    one hash probe per block instead of one ``contains`` per term.

Both plans broadcast the term side only after checking its row count. A larger dictionary is
joined by a shuffle on the piece, where AQE splits hot pieces; pieces that start no term are
dropped before that shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave import runtime
from termweave.schemas import ARTICLE_TYPE

DEFAULT_Q = 4
STRATEGIES = ("qgram", "nested")

# So many short terms are looked for one by one before a title is cut into small blocks.
FEW_TERMS = 20


def dictionary_terms(drugs: DataFrame, term_column: str = "drug") -> DataFrame:
    """One row per distinct lower-cased, non-null term, with the number of dictionary rows holding it."""
    return (
        drugs.where(F.col(term_column).isNotNull())
        .groupBy(F.lower(F.col(term_column)).alias("term"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def title_blocks(title_lc: Column, size: int) -> Column:
    """The consecutive blocks of ``size`` characters of ``title_lc``; a shorter rest is left out.

    Size 0 stands for the empty term and gives one empty block.
    """
    if size == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(title_lc, F.lit(f"(?s).{{{size}}}"), F.lit(0))


def block_size(term: Column, q: int) -> Column:
    """``q``, or as often halved as it takes for a block to lie inside every occurrence of ``term``."""
    size, chosen = q, F
    while size:
        chosen = chosen.when(F.length(term) >= 2 * size - 1, size)
        size //= 2
    return chosen.otherwise(0)


def _nested_matches(docs: DataFrame, terms: DataFrame) -> DataFrame:
    return docs.join(
        runtime.broadcast_if_small(terms), F.col("_title_lc").contains(F.col("term")), "inner"
    )


def possible_places(docs: DataFrame, terms: DataFrame, title_column: str, q: int = DEFAULT_Q) -> DataFrame:
    """``docs`` joined to ``terms`` by blocks, with the ``_place``, counted from 1, where the term may stand.

    Every place where a ``term`` stands in the lower-cased title comes once, among others to be ruled out.
    """
    sized = terms.withColumn("_size", block_size(F.col("term"), q))
    # Two small jobs over the dictionary: its size, for the broadcast decision, with its few block sizes, and short terms.
    n_terms, sizes = sized.agg(F.count(F.lit(1)), F.collect_set("_size")).first()
    short = [row[0] for row in sized.where(F.col("_size") < q).select("term").limit(FEW_TERMS + 1).collect()]
    title = F.col(title_column)
    # The blocks of all sizes stand in one list; ``start`` is where in the title a block begins.
    none = F.array().cast("array<string>")
    blocks, small_blocks, before, start = none, none, F.lit(0), F.lit(1)
    for size in sorted(sizes, reverse=True):
        if size == q:
            blocks = title_blocks(title, size)
        else:
            small_blocks = F.concat(small_blocks, title_blocks(title, size))
        if size:
            start = F.when(F.col("_size") == size, (F.col("_block") - before) * size + 1).otherwise(start)
            before = before + F.floor(F.length(title) / size)
    if len(short) <= FEW_TERMS:  # small blocks are many, so only titles that hold a short term are cut into them
        small_blocks = F.when(reduce(or_, (title.contains(F.lit(term)) for term in short), F.lit(False)), small_blocks).otherwise(none)
    found = docs.select("*", F.posexplode(F.concat(blocks, small_blocks)).alias("_block", "_gram"))
    shifts = F.sequence(F.lit(0), F.greatest(F.col("_size") - 1, F.lit(0)))
    keyed = sized.select("*", F.explode(shifts).alias("_shift")).withColumn(
        "_gram", F.substring(F.col("term"), F.col("_shift") + 1, F.col("_size"))
    )
    if n_terms * q <= runtime.BROADCAST_MAX_ROWS:
        keyed = F.broadcast(keyed)
    else:
        keys = runtime.broadcast_if_small(keyed.select("_gram").distinct(), runtime.BROADCAST_MAX_KEYS)
        found = found.join(keys, "_gram", "left_semi")
    placed = found.join(keyed, "_gram").withColumn("_place", (start - F.col("_shift")).cast("int"))
    return placed.where("_place > 0").drop("_gram", "_block", "_size", "_shift")


def _qgram_matches(docs: DataFrame, terms: DataFrame, q: int) -> DataFrame:
    first = F.instr(F.col("_title_lc"), F.col("term"))
    return possible_places(docs, terms, "_title_lc", q).where(F.col("_place") == first).drop("_place")


def match_terms(
    publications: DataFrame,
    drugs: DataFrame,
    title_column: str = "title",
    strategy: str = "qgram",
    q: int = DEFAULT_Q,
) -> DataFrame:
    """Rows of ``publications`` joined to every dictionary term their title contains.

    Adds ``drug`` (the lower-cased term) to the publication's columns; one row per
    (dictionary row, publication row) match. Rows with a null title match nothing.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    docs = runtime.spread(publications.where(F.col(title_column).isNotNull())).withColumn(
        "_title_lc", F.lower(F.col(title_column))
    )
    terms = dictionary_terms(drugs)
    if strategy == "nested":
        matched = _nested_matches(docs, terms)
    else:
        matched = _qgram_matches(docs, terms, q)
    replicated = matched.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return replicated.drop("_title_lc", "copies", "_copy").withColumnRenamed("term", "drug")


def mention_edges(publications: DataFrame, drugs: DataFrame, **kwargs) -> DataFrame:
    """Flat mention edges ``drug, journal, date, type, title`` of aligned publications."""
    return match_terms(publications, drugs, **kwargs).select(
        "drug", "journal", "date", "type", "title"
    )


def mention_join(articles: DataFrame, drugs: DataFrame, **kwargs) -> DataFrame:
    """Article edges: cleaned articles linked to the terms their titles contain, typed ``pubmed``."""
    return match_terms(articles, drugs, **kwargs).select(
        "drug", "journal", "date", F.lit(ARTICLE_TYPE).alias("type"), "title"
    )
