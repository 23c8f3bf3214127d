"""Cleaning operators for the dictionary, the article feeds and the trial export.

All of them are narrow transformations (projections and filters) with no shuffle, except
:func:`dedup_rows`. Every value is kept as delivered unless a rule below says otherwise:
no trimming, case change or zero stripping of ids, titles or journals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave import schemas
from termweave.functions import dates

# Fields an article must have to be kept.
ARTICLE_REQUIRED = ("id", "title", "journal")


def snake_case(name: str) -> str:
    """Header rule: strip surrounding white space, lower-case, each space becomes ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame, date_column: str = "date") -> DataFrame:
    """Rename every column to snake case, by position, then normalise ``date_column`` if present.

    Renaming by position means names holding ``.`` need no quoting. Two names that collide
    after the rule raise ``ValueError`` rather than leave an ambiguous table.
    """
    names = [snake_case(n) for n in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both become {new!r}")
        seen[new] = raw
    out = df.toDF(*names)
    if date_column in names:
        out = out.withColumn(date_column, dates.normalize_date(F.col(date_column)))
    return out


def named(column: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns in place, append missing ones as typed nulls, keep extra columns.

    A value that cannot be cast becomes null. The result is one projection.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = [
        named(c).try_cast(declared[c]).alias(c) if c in declared else named(c)
        for c in df.columns
    ]
    cols += [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
        if f.name not in df.columns
    ]
    return df.select(*cols)


def required_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def drop_null_by_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Drop rows that are null in any field ``schema`` marks non-nullable."""
    required = required_fields(schema)
    return df.dropna(how="any", subset=required) if required else df


def drop_null_required(df: DataFrame, columns: Sequence[str] = ARTICLE_REQUIRED) -> DataFrame:
    """Drop rows null in any of ``columns``; empty or blank strings are not null."""
    return df.dropna(how="any", subset=list(columns))


def cast_columns(df: DataFrame, columns: Iterable[str], to: T.DataType | str = "string") -> DataFrame:
    """Cast ``columns`` to ``to`` in place, keeping column order."""
    wanted = set(columns)
    return df.select(*[named(c).cast(to).alias(c) if c in wanted else named(c) for c in df.columns])


def clean_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cleaner of the dictionary and the trials: names and dates, schema, required fields."""
    return drop_null_by_schema(conform_schema(normalize_column_names(df), schema), schema)


def clean_trials(df: DataFrame) -> DataFrame:
    return clean_table(df, schemas.TRIALS)


def clean_drugs(df: DataFrame) -> DataFrame:
    return clean_table(df, schemas.DRUGS)


def clean_article_dates(c: str = "date"):
    """ISO-shaped dates become ``MM/dd/yyyy`` (or the default when no such day); nulls the default."""
    return dates.fill_default(dates.rewrite_iso_date(F.col(c)))


def clean_articles(df: DataFrame) -> DataFrame:
    """Cleaner of one article feed: drop incomplete rows, ids and text as text, ISO dates rewritten.

    Column names are left as they are.
    """
    out = cast_columns(drop_null_required(df), ARTICLE_REQUIRED)
    return out.withColumn("date", clean_article_dates("date"))


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiset union, the i-th column of each input in the i-th output column."""
    return first.union(second)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Multiset union matching columns by name whatever their order."""
    return first.unionByName(second)


def tag_and_align_sources(df: DataFrame, source_type: str, title_column: str = "title") -> DataFrame:
    """Publication shape: ``title, journal, date`` and the source ``type``; the id is dropped."""
    return df.select(
        F.col(title_column).alias("title"),
        F.col("journal"),
        F.col("date"),
        F.lit(source_type).alias("type"),
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; values compare exactly, null equal to null.

    Spark aggregates partially before the shuffle, so repeated rows collapse map-side.
    """
    return df.distinct()
