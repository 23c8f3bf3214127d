"""Reading and cleaning the raw inputs of a tables folder, shared by every job.

The publication tables are read under all-text declared schemas, so ids such as
``000000000123`` keep their zeros whatever the storage format inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from termweave import schemas
from termweave.operators import cleaning
from termweave.sources.tables import table_path

# The trial export as delivered: the declared trial fields plus the phase.
TRIALS_RAW = T.StructType([*schemas.TRIALS.fields, T.StructField("phase", schemas.S)])


def drugs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.DRUGS).parquet(table_path(folder, "drugs"))


def drug_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.DRUGS).parquet(table_path(folder, "drug_derivatives"))


def articles_csv(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.ARTICLES).parquet(table_path(folder, "articles_csv"))


def articles_json(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.ARTICLES).parquet(table_path(folder, "articles_json"))


def trials(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRIALS_RAW).parquet(table_path(folder, "trials"))


def publication_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "publication_deliveries"))


def preprints(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "preprints"))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "purchases"))


def purchase_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "purchase_files"))


def products(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "product_nomenclature"))


def cleaned_articles(csv_feed: DataFrame, json_feed: DataFrame) -> DataFrame:
    """Both feeds cleaned and united by column name."""
    return cleaning.union_by_name(cleaning.clean_articles(csv_feed), cleaning.clean_articles(json_feed))


def aligned_publications(articles: DataFrame, cleaned_trials: DataFrame) -> DataFrame:
    """Cleaned articles and trials in one shape ``title, journal, date, type``."""
    return cleaning.union_by_name(
        cleaning.tag_and_align_sources(articles, schemas.ARTICLE_TYPE),
        cleaning.tag_and_align_sources(cleaned_trials, schemas.TRIAL_TYPE, "scientific_title"),
    )


# ---------------------------------------------------------------- the same results in SQL
# DuckDB SQL stating the same cleaning rules over the raw tables (views named after them).
# Query constants in the job modules build on these common table expressions.

# The article cleaner's date rule applied to a column named ``date``.
ARTICLE_DATE_SQL = """CASE
    WHEN date IS NULL THEN '01/01/1900'
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN coalesce(strftime(try_strptime(date, '%Y-%m-%d'), '%m/%d/%Y'), '01/01/1900')
    ELSE date END"""

# The table cleaner's five layouts, first match wins, as DATE, over a column named ``{c}``.
PARSED_DATE_SQL_TEMPLATE = """coalesce(
    CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN try_strptime({c}, '%d %B %Y') END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime({c}, '%m-%d-%Y') END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%d/%m/%Y') END)"""

NORMALIZED_DATE_SQL = "strftime(" + PARSED_DATE_SQL_TEMPLATE.format(c="date") + ", '%m/%d/%Y')"

CLEANED_TABLES_CTE = f"""
cleaned_articles AS (
    SELECT id, title, {ARTICLE_DATE_SQL} AS date, journal
    FROM (SELECT id, title, date, journal FROM articles_csv
          UNION ALL SELECT id, title, date, journal FROM articles_json)
    WHERE id IS NOT NULL AND title IS NOT NULL AND journal IS NOT NULL
),
cleaned_trials AS (
    SELECT id, scientific_title, {NORMALIZED_DATE_SQL} AS date, journal, phase FROM trials
),
publications AS (
    SELECT title, journal, date, 'pubmed' AS type FROM cleaned_articles
    UNION ALL
    SELECT scientific_title AS title, journal, date, 'clinical' AS type FROM cleaned_trials
),
terms AS (SELECT lower(drug) AS term FROM drugs WHERE drug IS NOT NULL)"""

# Flat mention edges: every (dictionary row, publication row) whose lower-cased title contains the term.
EDGES_CTE = CLEANED_TABLES_CTE + """,
edges AS (
    SELECT t.term AS drug, p.journal, p.date, p.type, p.title
    FROM publications p JOIN terms t ON contains(lower(p.title), t.term)
    WHERE p.title IS NOT NULL
)"""
