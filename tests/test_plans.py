"""Physical plans: no cartesian products, no Python evaluation, top-k and pruning where expected."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ledgerlake import jobs

BATCH_QUERIES = [
    "clean_customers", "clean_products", "clean_orders", "clean_order_items", "clean_payments",
    "clean_refunds", "payments_by_order", "refunds_by_order", "order_totals", "refunded_payments",
    "summary_metrics", "monthly_revenue", "revenue_by_category", "refund_rate_by_category",
    "refund_rate_by_region", "orders_by_region", "revenue_by_state", "daily_revenue",
    "revenue_by_month_of_year", "top_products", "refund_overview", "highest_refund_category",
    "dashboard_series", "format_report", "customer_rfm", "top_customers", "cohort_retention",
    "new_vs_returning_revenue", "signup_to_first_order", "average_order_value_by_month",
    "month_over_month_growth", "revenue_running_total", "category_share_by_month",
    "top_products_per_category", "basket_size_distribution", "sales_cube", "product_sales_velocity",
    "daily_revenue_anomalies", "median_order_value_by_region", "orders_missing_payment",
    "payment_method_mix", "refund_reason_breakdown", "refund_lag_distribution", "order_status_by_month",
    "payment_reconciliation", "price_deviation_report", "data_quality_report", "duplicate_key_report",
    "referential_integrity_report", "late_arrival_report", "customer_profile_history",
    "product_price_history", "product_copurchase_pairs", "approx_distinct_customers_by_month",
    "approx_order_value_quantiles", "approx_heavy_hitter_products", "sampled_order_audit",
    "fact_partition_counts", "fact_row_count", "raw_row_counts", "revenue_by_payment_method",
    "refund_amount_by_month",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_top_k_is_taken_before_ranking(spark, sf_small):
    df = jobs.top_products(spark, sf_small)
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_fact_scans_are_pruned(spark, sf_small):
    plan = _plan(jobs.revenue_by_category(spark, sf_small))
    assert "ReadSchema: struct<category:string,recognized_revenue:double>" in plan


def test_dedup_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.clean_order_items(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quality_report_keeps_only_fingerprints_of_rows(spark, sf_small):
    grouped = re.findall(r"HashAggregate\(keys=\[[^\]]*_fp1[^\]]*\], functions=\[([^\]]*)\]", _plan(jobs.data_quality_report(spark, sf_small)))
    assert grouped and {f.removeprefix("partial_") for f in grouped} == {"count(1)"}
