"""Every job whose result is also stated in SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from termweave.plans import cleaning_jobs as C
from termweave.plans import graph_jobs as G
from termweave.plans import sales_jobs as S
from tests.compare import diff, duckdb_over, spark_rows, sql_rows

# job, the same result in SQL, whether row order is part of the result
CASES = {
    "mention_edges_job": (G.mention_edges_job, G.MENTION_EDGES_SQL, False),
    "mention_graph": (G.mention_graph, G.MENTION_GRAPH_SQL, False),
    "files_to_graph": (G.files_to_graph, G.MENTION_GRAPH_SQL, False),
    "mention_join": (G.mention_join, G.ARTICLE_EDGES_SQL, False),
    "collect_mentions": (G.collect_mentions, G.ARTICLE_MENTION_GRAPH_SQL, False),
    "flatten_mentions": (G.flatten_mentions, G.MENTION_EDGES_SQL, False),
    "graph_from_json": (G.graph_from_json, G.MENTION_GRAPH_SQL, False),
    "sink_graph_json": (G.sink_graph_json, G.MENTION_GRAPH_SQL, False),
    "top_journal": (G.top_journal, G.TOP_JOURNAL_SQL, True),
    "count_distinct_per_journal": (G.count_distinct_per_journal, G.DISTINCT_DRUGS_PER_JOURNAL_SQL, False),
    "top_k_groups": (G.top_k_groups, G.TOP_10_JOURNALS_SQL, True),
    "journal_ranking_job": (G.journal_ranking_job, G.JOURNAL_RANKING_SQL, False),
    "distinct_drugs": (G.distinct_drugs, G.DISTINCT_DRUGS_SQL, False),
    "filter_mentions": (G.filter_mentions, G.ARTICLE_EDGES_BUT_ANCHOR_SQL, False),
    "journal_self_join": (G.journal_self_join, G.ANCHOR_JOURNAL_EDGES_SQL, False),
    "co_mentioned_drugs": (G.co_mentioned_drugs, G.CO_MENTIONED_DRUGS_SQL, False),
    "strict_co_mentioned_drugs": (G.strict_co_mentioned_drugs, G.STRICT_CO_MENTIONED_DRUGS_SQL, False),
    "sql_over_mentions": (G.sql_over_mentions, G.ARTICLE_EDGES_SQL, False),
    "drug_mention_counts": (G.drug_mention_counts, G.DRUG_MENTION_COUNTS_SQL, False),
    "drug_pair_shared_journals": (G.drug_pair_shared_journals, G.DRUG_PAIR_SHARED_JOURNALS_SQL, False),
    "drug_pairs_same_title": (G.drug_pairs_same_title, G.DRUG_PAIRS_SAME_TITLE_SQL, False),
    "unmatched_terms": (G.unmatched_terms, G.UNMATCHED_TERMS_SQL, False),
    "mention_coverage_by_source": (G.mention_coverage_by_source, G.MENTION_COVERAGE_SQL, False),
    "first_mention_per_drug": (G.first_mention_per_drug, G.FIRST_MENTION_PER_DRUG_SQL, False),
    "top_drugs_per_journal": (G.top_drugs_per_journal, G.TOP_3_DRUGS_PER_JOURNAL_SQL, False),
    "drug_mentions_per_year": (G.drug_mentions_per_year, G.DRUG_MENTIONS_PER_YEAR_SQL, False),
    "partitioned_edge_table": (G.partitioned_edge_table, G.MENTION_EDGES_SQL, False),
    "clean_articles_job": (G.clean_articles_job, C.CLEANED_ARTICLES_SQL, False),
    "clean_trials_job": (G.clean_trials_job, C.CLEANED_TRIALS_SQL, False),
    "clean_table": (C.clean_table, C.DICTIONARY_SQL, False),
    "clean_articles": (C.clean_articles, C.CLEANED_JSON_ARTICLES_SQL, False),
    "normalize_date": (C.normalize_date, C.NORMALIZED_TRIAL_DATES_SQL, False),
    "normalize_date_with_default": (C.normalize_date_with_default, C.DEFAULT_NORMALIZED_DATES_SQL, False),
    "rewrite_iso_date": (C.rewrite_iso_date, C.REWRITTEN_ISO_DATES_SQL, False),
    "fill_default": (C.fill_default, C.FILLED_DATES_SQL, False),
    "drop_null_required": (C.drop_null_required, C.COMPLETE_ARTICLES_SQL, False),
    "conform_schema": (C.conform_schema, C.CONFORMED_TRIALS_SQL, False),
    "drop_null_by_schema": (C.drop_null_by_schema, C.NORMALIZED_TRIALS_SQL, False),
    "cast_columns": (C.cast_columns, C.TEXT_ID_PURCHASES_SQL, False),
    "union_by_position": (C.union_by_position, C.CLEANED_ARTICLES_SQL, False),
    "union_by_name": (C.union_by_name, C.ALIGNED_PUBLICATIONS_SQL, False),
    "tag_and_align_sources": (C.tag_and_align_sources, C.ALIGNED_TRIALS_SQL, False),
    "dedup_publications": (C.dedup_publications, C.DISTINCT_ARTICLES_SQL, False),
    "journal_variant_groups": (C.journal_variant_groups, C.JOURNAL_VARIANTS_SQL, False),
    "duplicate_trial_records": (C.duplicate_trial_records, C.DUPLICATE_TRIALS_SQL, False),
    "quarantine_invalid_articles": (C.quarantine_invalid_articles, C.QUARANTINED_ARTICLES_SQL, False),
    "date_quality_report": (C.date_quality_report, C.DATE_QUALITY_SQL, False),
    "duplicate_dictionary_terms": (C.duplicate_dictionary_terms, C.DUPLICATE_TERMS_SQL, False),
    "duplicate_product_ids": (C.duplicate_product_ids, C.DUPLICATE_PRODUCT_IDS_SQL, False),
    "filter_date_range": (S.filter_date_range, S.LINES_OF_2019_SQL, False),
    "sales_product_join": (S.sales_product_join, S.LINES_WITH_TYPE_SQL, False),
    "grouped_revenue": (S.grouped_revenue, S.PRODUCT_REVENUE_SQL, False),
    "sort_report": (S.sort_report, S.SORTED_PRODUCT_REVENUE_SQL, True),
    "unknown_product_lines": (S.unknown_product_lines, S.UNKNOWN_PRODUCT_LINES_SQL, False),
    "dedup_purchases": (S.dedup_purchases, S.DISTINCT_PURCHASES_SQL, False),
    "monthly_category_revenue_rollup": (S.monthly_category_revenue_rollup, S.MONTHLY_CATEGORY_ROLLUP_SQL, False),
    "top_clients_per_category": (S.top_clients_per_category, S.TOP_CLIENTS_PER_CATEGORY_SQL, False),
    "client_cohort_retention": (S.client_cohort_retention, S.CLIENT_COHORT_RETENTION_SQL, False),
    "revenue_reconciliation": (S.revenue_reconciliation, S.REVENUE_RECONCILIATION_SQL, False),
    "atc_class_mentions": (G.atc_class_mentions, G.ATC_CLASS_MENTIONS_SQL, False),
    "time_to_next_purchase": (S.time_to_next_purchase, S.TIME_TO_NEXT_PURCHASE_SQL, False),
    "product_price_history": (S.product_price_history, S.PRICE_HISTORY_SQL, False),
    "purchase_delivery_check": (S.purchase_delivery_check, S.DELIVERY_CHECK_SQL, False),
    "category_revenue_pivot": (S.category_revenue_pivot, S.CATEGORY_PIVOT_SQL, False),
}


# sf0.01, and a small copy of the tables with extra nulls, repeated rows and repeated keys
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, folder, spark, data_root):
    tables = os.path.join(data_root, folder)
    job, sql, ordered = CASES[name]
    got = spark_rows(job(spark, tables))
    want = sql_rows(duckdb_over(tables), sql)
    assert got, f"{name} returned no rows, which checks nothing"
    problem = diff(got, want, ordered)
    assert not problem, f"{name}: {problem}"
