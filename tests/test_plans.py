"""Physical plans of the jobs: no cartesian products, no row-at-a-time Python, filters at the scan."""

from __future__ import annotations

import pytest

from termweave.plans import cleaning_jobs as C
from termweave.plans import graph_jobs as G
from termweave.plans import sales_jobs as S

JOBS = {
    "mention_join": G.mention_join,
    "build_mention_edges": G.build_mention_edges,
    "co_mentioned_drugs": G.co_mentioned_drugs,
    "journal_ranking": lambda spark, d: G.journals.journal_ranking(G.stored_edges(spark, d)),
    "drug_pair_shared_journals": G.drug_pair_shared_journals,
    "drug_pairs_same_title": G.drug_pairs_same_title,
    "date_quality_report": C.date_quality_report,
    "daily_revenue": S.daily_revenue,
    "client_revenue_by_category": S.client_revenue_by_category,
    "top_clients_per_category": S.top_clients_per_category,
    "monthly_category_revenue_rollup": S.monthly_category_revenue_rollup,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python_rows(name, spark, sf001):
    plan = physical_plan(JOBS[name](spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sales_range_reaches_the_scan(spark, sf001):
    plan = physical_plan(S.daily_revenue(spark, sf001, "2019-01-01", "2019-12-31"))
    assert "GreaterThanOrEqual(date,2019-01-01)" in plan and "LessThanOrEqual(date,2019-12-31)" in plan
    assert "BroadcastHashJoin" in plan


def test_top_clients_limit_before_shuffle(spark, sf001):
    plan = physical_plan(S.top_clients_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan
