"""Approximate, iterative and similarity jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import communities, graph_algorithms, reworded_titles, sales, similarity, sketches, title_search
from termweave.plans import inputs
from termweave.plans.graph_jobs import clean_articles_job, clean_trials_job, cleaned_publications, drug_pairs_same_title, resolve_anchor, stored_edges


def approx_distinct_drugs_per_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_group(stored_edges(spark, tables_dir), "journal", "drug", "n_drugs_est")


def approx_heavy_hitter_drugs(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    hitters = sketches.heavy_hitters(stored_edges(spark, tables_dir), "drug", support)
    return hitters.select(F.col("item").alias("drug"), "n_est")


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    dated = inputs.purchases(spark, tables_dir).where(F.col("date").isNotNull())
    return sketches.approx_distinct_per_group(dated, "date", "client_id", "n_clients_est")


def approx_client_revenue_quantiles(
    spark: SparkSession,
    tables_dir: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    start: str = sales.DEFAULT_START,
    end: str = sales.DEFAULT_END,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of per-client revenue over the range (rank error at most n / accuracy)."""
    lines = sales.joined_lines(inputs.purchases(spark, tables_dir), inputs.products(spark, tables_dir), start, end)
    per_client = (
        sales.grouped_revenue(lines.where(F.col("client_id").isNotNull()), "client_id")
        .where(F.col("revenue").isNotNull())
    )
    values = per_client.agg(
        F.percentile_approx("revenue", list(quantiles), accuracy).alias("v")
    )
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("decimal(38,2)").alias("value"),
    )


def drug_journal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_algorithms.drug_journal_components(stored_edges(spark, tables_dir))


def drug_journal_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_algorithms.drug_journal_pagerank(stored_edges(spark, tables_dir))


def drug_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms grouped by how much more often they share a publication than chance suggests."""
    return communities.communities(drug_pairs_same_title(spark, tables_dir))


def term_distances(spark: SparkSession, tables_dir: str, anchor: str | None = None) -> DataFrame:
    """Steps over shared journals from a term to every other; without ``anchor`` from the default one."""
    edges = stored_edges(spark, tables_dir)
    return graph_algorithms.term_distances(edges, resolve_anchor(edges, anchor) or "")


def core_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each term sits in the core of terms that share publications."""
    return graph_algorithms.core_terms(drug_pairs_same_title(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str, min_similarity: float = 0.8) -> DataFrame:
    titles = cleaned_publications(spark, tables_dir).select("title")
    return similarity.near_duplicate_titles(titles, min_similarity)


def related_articles_per_trial(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The article titles that fit each trial's title best, rare shared words counting most."""
    trials = clean_trials_job(spark, tables_dir).select(F.col("scientific_title").alias("title"))
    return title_search.related_titles(trials, clean_articles_job(spark, tables_dir).select("title"), k)


def preprint_article_links(spark: SparkSession, tables_dir: str, max_share: float = reworded_titles.MAX_SHARE) -> DataFrame:
    """The published articles whose titles are closest to each preprint's, a few words changed at most."""
    preprints = inputs.preprints(spark, tables_dir).select(F.col("id").alias("preprint_id"), F.col("title").alias("preprint_title"))
    articles = clean_articles_job(spark, tables_dir).select(F.col("id").alias("article_id"), F.col("title").alias("article_title"))
    titles = (preprints.select(F.col("preprint_title").alias("title")), articles.select(F.col("article_title").alias("title")))
    links = reworded_titles.reworded_titles(*titles, max_share).toDF("preprint_title", "article_title", "edits")
    return (
        links.join(preprints.distinct(), "preprint_title")
        .join(articles.distinct(), "article_title")
        .select("preprint_id", "preprint_title", "article_id", "article_title", "edits")
    )
