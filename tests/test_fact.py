"""The fact build and metrics against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.plans import metrics


def test_fact_unique_on_line(spark, sf_small):
    fact = jobs.curated_fact(spark, sf_small)
    assert fact.count() == fact.select("order_item_id").distinct().count()


ORDERED = [
    ("summary_metrics", metrics.SUMMARY_METRICS_SQL),
    ("monthly_revenue", metrics.MONTHLY_REVENUE_SQL),
    ("revenue_by_category", metrics.REVENUE_BY_CATEGORY_SQL),
    ("refund_rate_by_category", metrics.REFUND_RATE_BY_CATEGORY_SQL),
    ("orders_by_region", metrics.ORDERS_BY_REGION_SQL),
    ("daily_revenue", metrics.DAILY_REVENUE_SQL),
    ("revenue_by_month_of_year", metrics.REVENUE_BY_MONTH_OF_YEAR_SQL),
    ("top_products", metrics.TOP_PRODUCTS_SQL),
    ("fact_row_count", metrics.FACT_ROW_COUNT_SQL),
    ("fact_partition_counts", metrics.FACT_PARTITION_COUNTS_SQL),
    ("revenue_by_state", metrics.REVENUE_BY_STATE_SQL),
    ("refund_rate_by_region", metrics.REFUND_RATE_BY_REGION_SQL),
    ("refund_overview", metrics.REFUND_OVERVIEW_SQL),
]


def test_revenue_laws(spark, sf_small):
    total = jobs.summary_metrics(spark, sf_small).first().total_revenue
    for name in ["monthly_revenue", "revenue_by_category", "orders_by_region"]:
        parts = [r.revenue or 0.0 for r in getattr(jobs, name)(spark, sf_small).collect()]
        assert abs(sum(parts) - total) < 0.01 * len(parts) + 0.01
    overview = jobs.refund_overview(spark, sf_small).first()
    assert overview.overall_refund_rate == jobs.summary_metrics(spark, sf_small).first().refund_rate_percent


def test_month_of_year_prunes_partitions(spark, sf_small):
    df = jobs.revenue_by_month_of_year(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2026)" in plan


def test_highest_refund_category(spark):
    rates = spark.createDataFrame(
        [("a", 10.0), ("b", 12.5), (None, 12.5), ("c", None)],
        "category STRING, refund_rate_percent DOUBLE",
    )
    row = metrics.highest_refund_category(rates).first()
    assert (row.category, row.refund_rate_percent) == ("b", 12.5)
    empty = rates.limit(0)
    row = metrics.highest_refund_category(empty).first()
    assert (row.category, row.refund_rate_percent) == ("N/A", None)
    only_null = spark.createDataFrame([(None, 3.0)], "category STRING, refund_rate_percent DOUBLE")
    row = metrics.highest_refund_category(only_null).first()
    assert (row.category, row.refund_rate_percent) == (None, 3.0)


def test_metrics_survive_repartitioning(spark, sf_small):
    fact = jobs.curated_fact(spark, sf_small)
    for fn in (metrics.summary_metrics, metrics.monthly_revenue, metrics.orders_by_region, metrics.top_products):
        a = fn(fact).collect()
        b = fn(fact.repartition(7, "product_id")).collect()
        c = fn(fact.coalesce(1)).collect()
        assert a == b == c, fn.__name__


def test_registered_tables_read_by_name(spark, sf_small):
    from ledgerlake.sources.lake import scan_catalog_table

    rows = {(r.database_name, r.table_name): r.row_count for r in jobs.register_lake_tables(spark, sf_small).collect()}
    assert rows[("retail_curated", "fact_sales")] == jobs.curated_fact(spark, sf_small).count()
    pruned = scan_catalog_table(spark, "retail_curated", "fact_sales").where("order_year = 2026")
    assert "PartitionFilters: [isnotnull(order_year" in pruned._jdf.queryExecution().executedPlan().toString()
