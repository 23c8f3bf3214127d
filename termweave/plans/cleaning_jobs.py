"""Cleaning and data-quality jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave import runtime, schemas
from termweave.functions import dates
from termweave.operators import cleaning, master_records, quality
from termweave.plans import inputs
from termweave.plans.graph_jobs import write_table

PUBLICATION_DATES = (
    ("articles_csv", inputs.articles_csv),
    ("articles_json", inputs.articles_json),
    ("trials", inputs.trials),
)


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table cleaner applied to the term dictionary."""
    return cleaning.clean_drugs(inputs.drugs(spark, tables_dir))


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article cleaner applied to the JSON feed."""
    return cleaning.clean_articles(inputs.articles_json(spark, tables_dir))


def _distinct_dates(spark: SparkSession, tables_dir: str, tables: Sequence[str]) -> DataFrame:
    readers = dict(PUBLICATION_DATES)
    parts = [readers[t](spark, tables_dir).select(F.col("date").alias("raw")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``raw, normalized`` for every distinct trial date text."""
    raw = _distinct_dates(spark, tables_dir, ["trials"])
    return raw.select("raw", dates.normalize_date("raw").alias("normalized"))


def normalize_date_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``raw, normalized`` under the four-layout cleaner with its fixed default, all publication dates."""
    raw = _distinct_dates(spark, tables_dir, ["articles_csv", "articles_json", "trials"])
    return raw.select("raw", dates.normalize_date_with_default("raw").alias("normalized"))


def rewrite_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _distinct_dates(spark, tables_dir, ["articles_csv", "articles_json"])
    return raw.select("raw", dates.rewrite_iso_date("raw").alias("rewritten"))


def fill_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.articles_csv(spark, tables_dir).withColumn("date", dates.fill_default("date"))


def drop_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_null_required(inputs.articles_csv(spark, tables_dir))


def normalized_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_column_names(inputs.trials(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str, schema: T.StructType = schemas.ARTICLES) -> DataFrame:
    """Normalised trials fitted to a declared schema (the article schema by default)."""
    return cleaning.conform_schema(normalized_trials(spark, tables_dir), schema)


def drop_null_by_schema(spark: SparkSession, tables_dir: str, required: Sequence[str] = ()) -> DataFrame:
    """Normalised trials without rows null in a required field of the trial schema.

    The trial schema declares every field nullable, so by default nothing is dropped.
    """
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, f.name not in required) for f in schemas.TRIALS.fields]
    )
    return cleaning.drop_null_by_schema(normalized_trials(spark, tables_dir), schema)


def cast_columns(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("order_id", "client_id", "prod_id")
) -> DataFrame:
    return cleaning.cast_columns(inputs.purchases(spark, tables_dir), columns, "string")


def union_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.union_by_position(
        cleaning.clean_articles(inputs.articles_csv(spark, tables_dir)),
        cleaning.clean_articles(inputs.articles_json(spark, tables_dir)),
    )


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = inputs.cleaned_articles(
        inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir)
    )
    return inputs.aligned_publications(articles, cleaning.clean_trials(inputs.trials(spark, tables_dir)))


def tag_and_align_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    trials = cleaning.clean_trials(inputs.trials(spark, tables_dir))
    return cleaning.tag_and_align_sources(trials, schemas.TRIAL_TYPE, "scientific_title")


def dedup_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = inputs.cleaned_articles(
        inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir)
    )
    return cleaning.dedup_rows(articles)


def journal_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    journals = [reader(spark, tables_dir).select("journal") for _, reader in PUBLICATION_DATES]
    return quality.journal_variant_groups(journals[0].unionByName(journals[1]).unionByName(journals[2]))


def duplicate_trial_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_trial_records(cleaning.clean_trials(inputs.trials(spark, tables_dir)))


def quarantine_invalid_articles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the article rows cleaning drops, with the reason, and return the stored table."""
    bad = quality.quarantine_invalid_articles(
        {
            "articles_csv": inputs.articles_csv(spark, tables_dir),
            "articles_json": inputs.articles_json(spark, tables_dir),
        }
    )
    return write_table(bad, out or runtime.scratch_path(spark, "quarantine"))


def date_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        reader(spark, tables_dir).select(F.lit(name).alias("source"), "date")
        for name, reader in PUBLICATION_DATES
    ]
    # Reading five layouts is CPU work per row: spread small inputs over the cores first.
    return quality.date_quality(runtime.spread(parts[0].unionByName(parts[1]).unionByName(parts[2])))


def duplicate_dictionary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_dictionary_terms(inputs.drugs(spark, tables_dir))


def publication_master_job(spark: SparkSession, tables_dir: str, out: str | None = None, replace: bool = False) -> DataFrame:
    """Store one record per publication, gathered from both article feeds and the trial registry."""
    trials = inputs.trials(spark, tables_dir).withColumnRenamed("scientific_title", "title")
    sources = (inputs.articles_csv(spark, tables_dir), inputs.articles_json(spark, tables_dir), trials)
    csv_feed, json_feed, registry = (source.select(*master_records.FIELDS) for source in sources)
    records = master_records.master_records(csv_feed.union(json_feed).union(registry))
    return write_table(records, out or runtime.scratch_path(spark, "publications"), replace)


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_product_ids(inputs.products(spark, tables_dir))


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of what each cleaning job returns, over the raw tables.

_W = "WITH " + inputs.CLEANED_TABLES_CTE

CLEANED_ARTICLES_SQL = _W + "\nSELECT id, title, date, journal FROM cleaned_articles"

CLEANED_TRIALS_SQL = _W + "\nSELECT id, scientific_title, date, journal, phase FROM cleaned_trials"

DICTIONARY_SQL = "SELECT atccode, drug FROM drugs"

CLEANED_JSON_ARTICLES_SQL = f"""
SELECT id, title, {inputs.ARTICLE_DATE_SQL} AS date, journal FROM articles_json
WHERE id IS NOT NULL AND title IS NOT NULL AND journal IS NOT NULL"""

NORMALIZED_TRIAL_DATES_SQL = f"""
SELECT raw, strftime({inputs.PARSED_DATE_SQL_TEMPLATE.format(c="raw")}, '%m/%d/%Y') AS normalized
FROM (SELECT DISTINCT date AS raw FROM trials)"""

DEFAULT_NORMALIZED_DATES_SQL = """
SELECT raw, coalesce(strftime(coalesce(
    CASE WHEN regexp_full_match(raw, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(raw, '%m/%d/%Y') END,
    CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(raw, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(raw, '%m-%d-%Y') END,
    CASE WHEN regexp_full_match(raw, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(raw, '%d %B %Y') END
    ), '%m/%d/%Y'), '01/01/1900') AS normalized
FROM (SELECT date AS raw FROM articles_csv UNION SELECT date FROM articles_json UNION SELECT date FROM trials)"""

REWRITTEN_ISO_DATES_SQL = """
SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN strftime(try_strptime(raw, '%Y-%m-%d'), '%m/%d/%Y') ELSE raw END AS rewritten
FROM (SELECT date AS raw FROM articles_csv UNION SELECT date FROM articles_json)"""

FILLED_DATES_SQL = "SELECT id, title, coalesce(date, '01/01/1900') AS date, journal FROM articles_csv"

COMPLETE_ARTICLES_SQL = """
SELECT id, title, date, journal FROM articles_csv
WHERE id IS NOT NULL AND title IS NOT NULL AND journal IS NOT NULL"""

CONFORMED_TRIALS_SQL = f"""
SELECT id, scientific_title, {inputs.NORMALIZED_DATE_SQL} AS date, journal, phase,
       CAST(NULL AS VARCHAR) AS title
FROM trials"""

NORMALIZED_TRIALS_SQL = f"SELECT id, scientific_title, {inputs.NORMALIZED_DATE_SQL} AS date, journal, phase FROM trials"

TEXT_ID_PURCHASES_SQL = """
SELECT date, CAST(order_id AS VARCHAR) AS order_id, CAST(client_id AS VARCHAR) AS client_id,
       CAST(prod_id AS VARCHAR) AS prod_id, prod_price, prod_qty, ingested_at
FROM purchases"""

ALIGNED_PUBLICATIONS_SQL = _W + "\nSELECT title, journal, date, type FROM publications"

ALIGNED_TRIALS_SQL = _W + "\nSELECT scientific_title AS title, journal, date, 'clinical' AS type FROM cleaned_trials"

DISTINCT_ARTICLES_SQL = _W + "\nSELECT DISTINCT id, title, date, journal FROM cleaned_articles"

JOURNAL_VARIANTS_SQL = """
WITH j AS (
    SELECT journal, lower(regexp_replace(journal, '^\\s+|\\s+$', '', 'g')) AS name
    FROM (SELECT journal FROM articles_csv UNION ALL SELECT journal FROM articles_json
          UNION ALL SELECT journal FROM trials)
    WHERE journal IS NOT NULL
)
SELECT name, list_sort(list(DISTINCT journal)) AS spellings, count(*) AS n_rows
FROM j GROUP BY name HAVING count(DISTINCT journal) >= 2"""

DUPLICATE_TRIALS_SQL = _W + """
SELECT scientific_title, date, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE journal IS NULL) AS n_null_journal
FROM cleaned_trials
WHERE scientific_title IS NOT NULL AND NOT regexp_full_match(scientific_title, '\\s*')
GROUP BY scientific_title, date HAVING count(*) >= 2"""

QUARANTINED_ARTICLES_SQL = """
SELECT source, id, title, date, journal,
       CASE WHEN id IS NULL THEN 'null id' WHEN title IS NULL THEN 'null title' ELSE 'null journal' END AS reason
FROM (SELECT 'articles_csv' AS source, * FROM articles_csv
      UNION ALL SELECT 'articles_json' AS source, * FROM articles_json)
WHERE id IS NULL OR title IS NULL OR journal IS NULL"""

DATE_QUALITY_SQL = f"""
WITH d AS (
    SELECT 'articles_csv' AS source, date FROM articles_csv
    UNION ALL SELECT 'articles_json', date FROM articles_json
    UNION ALL SELECT 'trials', date FROM trials
), c AS (
    SELECT source, date,
           date IS NOT NULL AND regexp_full_match(date, '\\s*') AS blank,
           {inputs.PARSED_DATE_SQL_TEMPLATE.format(c="date")} IS NOT NULL AS parsed,
           regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
               AND try_strptime(date, '%Y-%m-%d') IS NULL AS iso_invalid,
           regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
               AND TRY_CAST(substr(date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
               AND TRY_CAST(substr(date, 4, 2) AS INTEGER) BETWEEN 1 AND 12
               AND substr(date, 1, 2) <> substr(date, 4, 2) AS ambiguous
    FROM d
)
SELECT source, count(*) AS n_rows,
       count(*) FILTER (WHERE date IS NULL) AS n_null,
       count(*) FILTER (WHERE blank) AS n_blank,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT blank AND parsed) AS n_parsed,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT blank AND NOT parsed) AS n_failed,
       count(*) FILTER (WHERE iso_invalid) AS n_iso_invalid,
       count(*) FILTER (WHERE ambiguous) AS n_ambiguous
FROM c GROUP BY source"""

DUPLICATE_TERMS_SQL = """
SELECT lower(drug) AS drug, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT atccode) FILTER (WHERE atccode IS NOT NULL)), []) AS atccodes
FROM drugs WHERE drug IS NOT NULL GROUP BY lower(drug) HAVING count(*) > 1"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)), []) AS types
FROM product_nomenclature GROUP BY product_id HAVING count(*) > 1"""
