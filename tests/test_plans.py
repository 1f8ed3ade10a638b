"""Physical plan checks: no Python UDFs, no Cartesian or nested-loop joins,
pruned scans and pushed filters."""

from __future__ import annotations

import pytest

from starloom import jobs
from tests.compare import plan_text

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")

PLANNED = ["fact_sales", "customer_report", "product_report", "sales_by_year",
           "cumulative_sales", "product_year_over_year", "category_share",
           "customer_segments", "top_products", "revenue_by_category", "customer_rfm",
           "customer_revenue_deciles", "pareto_products", "customer_cohorts", "product_pairs",
           "sales_with_product_version", "orphan_sales", "profile_feeds", "check_silver",
           "sample_fact_by_year", "approx_top_products", "sales_rollup_country_category",
           "category_year_pivot", "inactive_customers", "unsold_products"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_forbidden_operators(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.sales_by_year(spark, f"{data_dir}/sf0.001"))
    sales_scans = [line for line in text.splitlines()
                   if line.startswith("ReadSchema") and "sls_" in line]
    assert sales_scans
    for line in sales_scans:
        assert "sls_ship_dt" not in line and "sls_due_dt" not in line


def test_null_key_filter_reaches_scan(spark, data_dir):
    text = plan_text(jobs.clean_customers(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text
