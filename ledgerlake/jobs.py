"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each reads the raw
Parquet tables of ``source`` (``<source>/<table>.parquet``), runs one job or
report, and returns a DataFrame. Jobs that read the curated fact use the fact
written by :func:`build_fact_sales` for the same source, building it once
(under the shared work folder) when it is missing or the raw files changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session
from ledgerlake.operators import cleaning, history, rollups
from ledgerlake.operators import fact as fact_ops
from ledgerlake.plans import (
    approx,
    baskets,
    catch_up,
    changes,
    customers,
    incremental,
    metrics,
    models,
    payments,
    privacy,
    quality,
    recommendations,
    reports,
    restatement,
    retention,
    sales,
    store,
    upserts,
)
from ledgerlake.operators.state import key_range_widths
from ledgerlake.schemas import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES
from ledgerlake.sources import fact_store, lake
from ledgerlake.sources import raw as raw_io
from ledgerlake.sources.versions import VersionedPartitions
from ledgerlake.streaming import bronze, daily_sales, summary

# The refresh time stamped on stored metric items by the jobs below, fixed so
# that reruns over the same input give the same store.
DEFAULT_REFRESH_TIME = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)


def _midnight(year: int, month: int) -> _dt.datetime:
    return _dt.datetime(year, month, 1, tzinfo=_dt.timezone.utc)


def raw_tables(spark: SparkSession, source: str) -> raw_io.RawTables:
    """The six raw Parquet tables of a source folder."""
    return raw_io.read_raw_tables(spark, source)


def _fact_location(spark: SparkSession, source: str) -> str:
    paths = [raw_io.raw_table_path(source, t) for t in RAW_TABLES]
    return f"{session.work_root(spark)}/fact_sales-{session.source_fingerprint(spark, paths)}"


def written_fact_path(spark: SparkSession, source: str) -> str:
    """The folder of the fact built from ``source``, writing it if not yet complete."""
    target = _fact_location(spark, source)
    if not session.path_exists(spark, f"{target}/_SUCCESS"):
        fact_store.write_fact_partitioned(fact_ops.build_fact(raw_tables(spark, source)), target)
    return target


def curated_fact(spark: SparkSession, source: str) -> DataFrame:
    """The curated fact of ``source`` read back from its partitioned folder."""
    return fact_store.read_fact_partitioned(spark, written_fact_path(spark, source))


# ---------------------------------------------------------------------------
# Batch ETL
# ---------------------------------------------------------------------------


def build_fact_sales(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Clean, join and write the fact partitioned by year and month; return it read back."""
    target = target or _fact_location(spark, source)
    fact_store.write_fact_partitioned(fact_ops.build_fact(raw_tables(spark, source)), target)
    return fact_store.read_fact_partitioned(spark, target)


def fact_before(spark: SparkSession, source: str, time: _dt.datetime) -> DataFrame:
    """The fact as it would have been built at ``time``, from the rows landed before it."""
    return fact_ops.build_fact(raw_io.RawTables(*(df.where(F.col("landed_at") < F.lit(time)) for df in raw_tables(spark, source).as_tuple())))


def build_point_in_time_fact(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the fact with customers, products and prices as they were on each order date; return it read back."""
    target = target or session.new_run_dir(spark, "point_in_time_fact")
    fact_store.write_fact_partitioned(fact_ops.build_point_in_time_fact(raw_tables(spark, source)), target)
    return fact_store.read_fact_partitioned(spark, target, "catalog_price DOUBLE")


def read_fact_partitioned(spark: SparkSession, source: str) -> DataFrame:
    """The written fact read back with partition discovery, in documented column order and types."""
    return curated_fact(spark, source)


def fact_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of rows of the curated fact."""
    return metrics.fact_row_count(curated_fact(spark, source))


def fact_partition_counts(spark: SparkSession, source: str) -> DataFrame:
    """Lines, orders and revenue per written year-month partition, to validate a fact write."""
    return metrics.fact_partition_counts(curated_fact(spark, source))


def raw_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row count of each raw table, repeats and NULL rows included."""
    return raw_io.raw_row_counts(raw_tables(spark, source))


def preview_table(spark: SparkSession, source: str, table: str = "raw_orders", n: int = 10) -> DataFrame:
    """Any ``n`` rows of a raw table, or the newest ``n`` lines of ``fact_sales``, for inspection."""
    if table == "fact_sales":
        newest = (F.desc_nulls_last("order_date"), F.asc("order_item_id"))
        return curated_fact(spark, source).orderBy(*newest).limit(n)
    return raw_io.read_raw_table(spark, source, table).limit(n)


def preview_fact(spark: SparkSession, source: str) -> DataFrame:
    """The newest ten lines of the curated fact."""
    return preview_table(spark, source, "fact_sales")


# ---------------------------------------------------------------------------
# Cleaning and rollups
# ---------------------------------------------------------------------------


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """One current, typed row per customer."""
    return cleaning.clean_customers(raw_io.read_raw_table(spark, source, "raw_customers"))


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """One current row per product; names and categories kept exactly."""
    return cleaning.clean_products(raw_io.read_raw_table(spark, source, "raw_products"))


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """One current, typed row per order, orders without a customer kept."""
    return cleaning.clean_orders(raw_io.read_raw_table(spark, source, "raw_orders"))


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Current line versions with a positive quantity."""
    return cleaning.clean_order_items(raw_io.read_raw_table(spark, source, "raw_order_items"))


def clean_payments(spark: SparkSession, source: str) -> DataFrame:
    """One current, normalised row per payment."""
    return cleaning.clean_payments(raw_io.read_raw_table(spark, source, "raw_payments"))


def clean_refunds(spark: SparkSession, source: str) -> DataFrame:
    """One current, typed row per refund."""
    return cleaning.clean_refunds(raw_io.read_raw_table(spark, source, "raw_refunds"))


def payments_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Payments rolled up per order: method, status, amount and paid/refunded flags."""
    return rollups.payments_by_order(clean_payments(spark, source))


def refunds_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Refunds rolled up per order: total amount, a reason and the latest date."""
    return rollups.refunds_by_order(clean_refunds(spark, source))


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Amount due per order over all its current lines, floored at zero."""
    lines = cleaning.latest_order_items(raw_io.read_raw_table(spark, source, "raw_order_items"))
    return rollups.order_totals(lines)


def refunded_payments(spark: SparkSession, source: str) -> DataFrame:
    """Refunded payments of existing orders with the order date."""
    return rollups.refunded_payments(clean_payments(spark, source), clean_orders(spark, source))


# ---------------------------------------------------------------------------
# Metrics over the fact
# ---------------------------------------------------------------------------


def summary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Headline KPIs: revenue, distinct orders, average order value, refunded share of lines."""
    return metrics.summary_metrics(curated_fact(spark, source))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Recognized revenue per year-month, oldest first."""
    return metrics.monthly_revenue(curated_fact(spark, source))


def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Recognized revenue per category, highest first."""
    return metrics.revenue_by_category(curated_fact(spark, source))


def refund_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Refunded share of lines per category, highest first."""
    return metrics.refund_rate_by_category(curated_fact(spark, source))


def refund_rate_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Refunded share of lines per order region."""
    return metrics.refund_rate_by_region(curated_fact(spark, source))


def orders_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders and revenue per order region, highest revenue first."""
    return metrics.orders_by_region(curated_fact(spark, source))


def revenue_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Distinct orders and revenue per customer state, highest revenue first."""
    return metrics.revenue_by_state(curated_fact(spark, source))


def daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Recognized revenue per order date, oldest first."""
    return metrics.daily_revenue(curated_fact(spark, source))


def revenue_by_month_of_year(spark: SparkSession, source: str, year: int = 2026) -> DataFrame:
    """Revenue per month of one year, reading only that year's partitions."""
    return metrics.revenue_by_month_of_year(curated_fact(spark, source), year)


def top_products(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The n best-earning (name, category) products with units and a rank key."""
    return metrics.top_products(curated_fact(spark, source), n)


def refund_overview(spark: SparkSession, source: str) -> DataFrame:
    """Per-category refund rates rolled up to one weighted rate."""
    return metrics.refund_overview(metrics.refund_rate_by_category(curated_fact(spark, source)))


def highest_refund_category(spark: SparkSession, source: str) -> DataFrame:
    """The category with the highest refund rate, or N/A."""
    return metrics.highest_refund_category(
        metrics.refund_rate_by_category(curated_fact(spark, source))
    )


# ---------------------------------------------------------------------------
# Lake catalog and CSV landing
# ---------------------------------------------------------------------------


def raw_schema_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Table, position, name and SQL type of every raw column, as stored."""
    return lake.raw_schema_catalog(spark, source)


def land_raw_csv(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Land every raw table as header-first CSV and report what reads back."""
    root = root or session.new_run_dir(spark, "raw_zone")
    return lake.land_raw_csv(raw_tables(spark, source).by_name(), root)


def register_lake_tables(spark: SparkSession, source: str) -> DataFrame:
    """Register raw tables and the partitioned fact in a raw and a curated database."""
    warehouse = f"{session.work_root(spark)}/warehouse"
    return lake.register_lake_tables(spark, source, written_fact_path(spark, source), warehouse)


def rebuild_fact_month(
    spark: SparkSession, source: str, year: int = 2026, month: int = 3, target: str | None = None
) -> DataFrame:
    """Rebuild one year-month partition of a written fact from all raw rows.

    Without ``target`` a fresh copy of the fact is written first, so the
    shared curated fact is never modified by this job.
    """
    if target is None:
        target = session.new_run_dir(spark, "fact_sales")
        fact_store.write_fact_partitioned(fact_ops.build_fact(raw_tables(spark, source)), target)
    month_rows = fact_ops.build_fact(raw_tables(spark, source)).where(
        (F.col("order_year") == year) & (F.col("order_month") == month)
    )
    fact_store.overwrite_fact_month(month_rows, target, year, month)
    return (
        fact_store.read_fact_partitioned(spark, target)
        .where((F.col("order_year") == year) & (F.col("order_month") == month))
        .select(
            "order_id", "order_item_id", "customer_id", "region", "order_date", "order_status",
            "product_id", "category", "quantity", "line_item_revenue", "recognized_revenue",
            "is_refunded",
        )
    )


# ---------------------------------------------------------------------------
# Metric store
# ---------------------------------------------------------------------------

SECOND_REFRESH_TIME = _dt.datetime(2027, 1, 2, 0, 0, 0, tzinfo=_dt.timezone.utc)


def _store_location(spark: SparkSession, source: str) -> str:
    return _fact_location(spark, source).replace("fact_sales-", "metric_store-")


def written_store_path(spark: SparkSession, source: str) -> str:
    """The metric store refreshed at the default time from ``source``'s fact."""
    target = _store_location(spark, source)
    marker = f"{target}/_REFRESHED"
    if session.read_marker(spark, marker) is None:
        config = store.RefreshConfig(curated_path=written_fact_path(spark, source), metric_store_path=target)
        store.refresh_metric_store(curated_fact(spark, source), target, DEFAULT_REFRESH_TIME, config)
        session.write_marker(spark, marker, DEFAULT_REFRESH_TIME.isoformat())
    return target


def metric_store(spark: SparkSession, source: str) -> DataFrame:
    """The metric store refreshed from this source's fact."""
    return store.read_metric_store(spark, written_store_path(spark, source))


def refresh_metric_store(spark: SparkSession, source: str) -> DataFrame:
    """Refresh all seven metric groups from the fact into a store; return the store."""
    target = session.new_run_dir(spark, "metric_store")
    store.refresh_metric_store(curated_fact(spark, source), target, DEFAULT_REFRESH_TIME)
    return store.read_metric_store(spark, target)


def replace_metric_group(spark: SparkSession, source: str) -> DataFrame:
    """Refresh a store, then replace its top_products group with the top 3 at a later time."""
    target = session.new_run_dir(spark, "metric_store")
    fact = curated_fact(spark, source)
    store.refresh_metric_store(fact, target, DEFAULT_REFRESH_TIME)
    items = store.metric_items(metrics.top_products(fact, 3), "top_products", SECOND_REFRESH_TIME)
    store.replace_metric_group(items, target, "top_products")
    return store.read_metric_store(spark, target)


def get_metric_item(spark: SparkSession, source: str) -> DataFrame:
    """The summary item of the store with typed attributes."""
    return store.get_metric_item(metric_store(spark, source), "summary", "latest")


def refresh_status(spark: SparkSession, source: str) -> DataFrame:
    """The record of the store's last refresh: databases, tables and locations it used, and that it finished."""
    return store.get_metric_item(metric_store(spark, source), "pipeline_status", "latest").select(
        "metric_key", "raw_database", "curated_database", "curated_table", "metric_table", "curated_path", "metric_store_path", "status"
    )


def get_metric_group(spark: SparkSession, source: str) -> DataFrame:
    """Every monthly-revenue item of the store with typed attributes, by key."""
    return store.get_metric_group(metric_store(spark, source), "monthly_revenue")


def export_metrics_json(spark: SparkSession, source: str) -> DataFrame:
    """One JSON document per metric group, as a dashboard API serves it."""
    return store.export_metrics_json(metric_store(spark, source))


def metric_store_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Stored breakdowns checked against the stored summary."""
    return store.consistency_checks(metric_store(spark, source))


def nightly_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the fact from the raw tables, then refresh the store from the written fact.

    The store is refreshed only after the fact write has completed; a stop
    before that leaves the store as it was, and a rerun rewrites both.
    """
    run = session.new_run_dir(spark, "nightly")
    fact_path = f"{run}/fact_sales"
    fact_store.write_fact_partitioned(fact_ops.build_fact(raw_tables(spark, source)), fact_path)
    store_path = f"{run}/metric_store"
    store.refresh_metric_store(
        fact_store.read_fact_partitioned(spark, fact_path), store_path, DEFAULT_REFRESH_TIME
    )
    return store.read_metric_store(spark, store_path)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def dashboard_series(spark: SparkSession, source: str) -> DataFrame:
    """The dashboard's five series as (series, position, label, value) rows in display order."""
    fact = curated_fact(spark, source)
    return reports.dashboard_series(
        metrics.monthly_revenue(fact),
        metrics.revenue_by_category(fact),
        metrics.orders_by_region(fact),
        metrics.top_products(fact, 10),
        metrics.refund_rate_by_category(fact),
    )


def format_report(spark: SparkSession, source: str) -> DataFrame:
    """The top products as display text: short names, separators, dollars, percents."""
    return reports.format_report(metrics.top_products(curated_fact(spark, source), 10))


# ---------------------------------------------------------------------------
# Customer, sales and payment analytics
# ---------------------------------------------------------------------------


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return customers.customer_rfm(curated_fact(spark, source))


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids of one person, found by shared email addresses."""
    return customers.customer_identity_groups(raw_io.read_raw_table(spark, source, "raw_customers"))


def build_customer_master(spark: SparkSession, source: str) -> DataFrame:
    """One current record per person, merged from all their customer ids."""
    return customers.customer_master(raw_io.read_raw_table(spark, source, "raw_customers"), clean_customers(spark, source), curated_fact(spark, source))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    """The hundred customers with the most revenue."""
    return customers.top_customers(curated_fact(spark, source), 100)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Customers of each first-order month who order again k months later."""
    return customers.cohort_retention(curated_fact(spark, source))


def new_vs_returning_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning."""
    return customers.new_vs_returning_revenue(curated_fact(spark, source))


def signup_to_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Days from signup to first order per customer."""
    return customers.signup_to_first_order(curated_fact(spark, source), clean_customers(spark, source))


def average_order_value_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Orders, revenue and revenue per order for each month."""
    return sales.average_order_value_by_month(curated_fact(spark, source))


def month_over_month_growth(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with growth."""
    return sales.month_over_month_growth(metrics.monthly_revenue(curated_fact(spark, source)))


def revenue_running_total(spark: SparkSession, source: str) -> DataFrame:
    """Daily revenue with running and year-to-date totals."""
    return sales.revenue_running_total(metrics.daily_revenue(curated_fact(spark, source)))


def category_share_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Each category's share of its month's revenue."""
    return sales.category_share_by_month(curated_fact(spark, source))


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """The three best-selling products by units within each category."""
    return sales.top_products_per_category(curated_fact(spark, source), 3)


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """How many orders have one, two, three or more lines."""
    return sales.basket_size_distribution(curated_fact(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, lines and orders for every region x category combination with subtotals."""
    return sales.sales_cube(curated_fact(spark, source))


def product_sales_velocity(spark: SparkSession, source: str) -> DataFrame:
    """Units per product and day with the trailing seven-day total."""
    return sales.product_sales_velocity(curated_fact(spark, source))


def daily_revenue_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Days whose revenue departs from the previous four weeks by over three deviations."""
    return sales.daily_revenue_anomalies(metrics.daily_revenue(curated_fact(spark, source)))


def median_order_value_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Exact quartiles of order value per region."""
    return sales.median_order_value_by_region(curated_fact(spark, source))


def orders_missing_payment(spark: SparkSession, source: str) -> DataFrame:
    """Completed orders with lines but no paid payment."""
    return sales.orders_missing_payment(curated_fact(spark, source))


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Why each category's revenue changed from the last quarter of 2025 to that of 2026."""
    quarter = lambda year: (_dt.date(year, 10, 1), _dt.date(year, 12, 31))
    return sales.revenue_change_drivers(curated_fact(spark, source), quarter(2025), quarter(2026))


def payment_method_mix(spark: SparkSession, source: str) -> DataFrame:
    """Payments, orders and amounts per payment method and status."""
    return payments.payment_method_mix(clean_payments(spark, source))


def refund_reason_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Refunds, refunded orders and money per refund reason."""
    return payments.refund_reason_breakdown(clean_refunds(spark, source))


def refund_lag_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Histogram of days from order to refund with cumulative share."""
    return payments.refund_lag_distribution(clean_refunds(spark, source), clean_orders(spark, source))


def order_status_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Orders per month and status, including orders without lines."""
    return payments.order_status_by_month(clean_orders(spark, source))


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Amount due against amount paid per order, classified."""
    return payments.payment_reconciliation(
        clean_orders(spark, source), order_totals(spark, source), clean_payments(spark, source)
    )


def revenue_by_payment_method(spark: SparkSession, source: str) -> DataFrame:
    """Orders, lines, paid orders and revenue per payment method of the order."""
    return payments.revenue_by_payment_method(curated_fact(spark, source))


def revenue_restatement_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Each month's revenue as it stood when the month closed, beside what it is now."""
    raw = raw_tables(spark, source)
    return restatement.revenue_restatement_by_month(raw.orders, raw.order_items, raw.payments)


def refund_amount_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Refunded money per refund month beside that month's recognized revenue."""
    return payments.refund_amount_by_month(clean_refunds(spark, source), curated_fact(spark, source))


def refund_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Refunds against money received, per refunded order."""
    return payments.refund_reconciliation(clean_payments(spark, source), clean_refunds(spark, source))


def failed_payment_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose first payment failed, and what later attempts recovered."""
    return payments.failed_payment_recovery(clean_payments(spark, source))


def price_deviation_report(spark: SparkSession, source: str) -> DataFrame:
    """Sale prices against catalog price per product."""
    return payments.price_deviation_report(clean_order_items(spark, source), clean_products(spark, source))


# ---------------------------------------------------------------------------
# Load validation and histories
# ---------------------------------------------------------------------------


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Failing-row counts for every load-validation check of every raw table."""
    return quality.data_quality_report(raw_tables(spark, source).by_name())


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Every raw key seen more than once, with row and version counts."""
    return quality.duplicate_key_report(raw_tables(spark, source).by_name())


def quarantine_bad_rows(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table (and the passing rows) and return the quarantine read back."""
    raw = raw_tables(spark, source)
    target = target or session.new_run_dir(spark, "quarantine")
    quality.quarantine_rules(raw.orders, raw.order_items).write.mode("overwrite").parquet(
        f"{target}/quarantine"
    )
    good_orders, good_items = quality.passing_rows(raw.orders, raw.order_items)
    good_orders.write.mode("overwrite").parquet(f"{target}/raw_orders")
    good_items.write.mode("overwrite").parquet(f"{target}/raw_order_items")
    return spark.read.parquet(f"{target}/quarantine")


def referential_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """References that point at nothing, per relation."""
    return quality.referential_integrity_report(
        clean_orders(spark, source),
        clean_order_items(spark, source),
        clean_products(spark, source),
        clean_customers(spark, source),
        clean_payments(spark, source),
        clean_refunds(spark, source),
    )


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """How late order and line rows land, per landing day."""
    raw = raw_tables(spark, source)
    return quality.late_arrival_report(raw.orders, raw.order_items, clean_orders(spark, source))


def customer_profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Dated history of customer profile versions."""
    return history.customer_profile_history(raw_io.read_raw_table(spark, source, "raw_customers"))


def anonymize_inactive_customers(
    spark: SparkSession, source: str, active_since: _dt.date = _dt.date(2026, 1, 1), target: str | None = None
) -> DataFrame:
    """Remove names and email addresses of inactive customers from the customer table stored at ``target``; return it.

    The table is first stored from the raw customers if ``target`` has none.
    Its new content is written whole before it takes the old one's place, and
    the old files are removed afterwards if this process wrote them.
    """
    table = VersionedPartitions(spark, target or session.new_run_dir(spark, "customers"), RAW_SCHEMAS["raw_customers"], [])
    if not table.exists():
        table.replace([()], raw_io.read_raw_table(spark, source, "raw_customers"))
    stored = table.read()
    table.replace([()], privacy.anonymized_customers(stored, cleaning.clean_customers(stored), clean_orders(spark, source), active_since))
    return table.read()


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Dated history of catalog prices."""
    return history.product_price_history(raw_io.read_raw_table(spark, source, "raw_products"))


# ---------------------------------------------------------------------------
# Market-basket analysis
# ---------------------------------------------------------------------------


def product_copurchase_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Product pairs bought together in at least five orders, with Jaccard similarity."""
    return baskets.product_copurchase_pairs(curated_fact(spark, source), 5)


def frequent_itemsets(spark: SparkSession, source: str) -> DataFrame:
    """Product sets in at least 0.2% of baskets (FP-growth)."""
    return baskets.frequent_itemsets(curated_fact(spark, source), 0.002)


def association_rules(spark: SparkSession, source: str) -> DataFrame:
    """Rules from the frequent product sets with confidence and lift."""
    return baskets.association_rules(curated_fact(spark, source), 0.002, 0.1)


def product_affinity_components(spark: SparkSession, source: str) -> DataFrame:
    """Connected product clusters of the co-purchase graph without the best seller."""
    return baskets.product_affinity_components(curated_fact(spark, source), 5)


# ---------------------------------------------------------------------------
# Sketches, samples and models
# ---------------------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_distinct_customers_by_month(curated_fact(spark, source))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per region."""
    return approx.approx_order_value_quantiles(curated_fact(spark, source))


def approx_heavy_hitter_products(spark: SparkSession, source: str) -> DataFrame:
    """Products with at least 1% of all fact lines."""
    return approx.approx_heavy_hitter_products(curated_fact(spark, source))


def sampled_order_audit(spark: SparkSession, source: str) -> DataFrame:
    """A stratified 1% sample of orders per region for manual audit."""
    return approx.sampled_order_audit(curated_fact(spark, source), 0.01)


def refund_propensity_model(spark: SparkSession, source: str) -> DataFrame:
    """Refund probability for orders from July 2026 on, learned from earlier orders."""
    return models.refund_propensity_model(curated_fact(spark, source))


def category_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Units forecast per category for October to December 2026."""
    return models.category_demand_forecast(curated_fact(spark, source))


def customer_value_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Revenue expected from each customer in the second half of 2026, from what was known before."""
    known = fact_before(spark, source, _midnight(2026, 7))
    return models.customer_value_forecast(known, _dt.date(2026, 7, 1), 184, _dt.date(2025, 1, 1))


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Ten products to offer each customer, learned from orders before July 2026."""
    return recommendations.product_recommendations(curated_fact(spark, source), _dt.date(2026, 7, 1))


def customer_segments_kmeans(spark: SparkSession, source: str) -> DataFrame:
    """Customer segments from k-means on recency, frequency and monetary value."""
    return models.customer_segments_kmeans(customers.customer_activity(curated_fact(spark, source)))


# ---------------------------------------------------------------------------
# Incremental maintenance
# ---------------------------------------------------------------------------


# Each of these jobs keeps its tables and its progress under ``root``. Called again
# with the same folder, it goes on from there; without one, it starts afresh.


def incremental_fact_refresh(spark: SparkSession, source: str, batches: int = 4, root: str | None = None) -> DataFrame:
    """Bring the fact up to date through ``batches`` landing-time batches; return it."""
    raw = raw_tables(spark, source).by_name()
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, t) for t in RAW_TABLES])
    widths = key_range_widths(raw, RAW_KEYS, buckets)
    refresher = incremental.IncrementalFact(
        spark, root or session.new_run_dir(spark, "incremental"), buckets, range_widths=widths
    )
    for cutoff in incremental.landing_cutoffs(raw, batches):
        refresher.run_until(raw, cutoff)
    return refresher.fact()


def fact_change_feed(
    spark: SparkSession, source: str, since: _dt.datetime = _midnight(2026, 12), until: _dt.datetime = _midnight(2027, 1)
) -> DataFrame:
    """Fact lines that rows landed from ``since`` on and before ``until`` inserted, updated or deleted."""
    raw = raw_tables(spark, source).by_name()
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, t) for t in RAW_TABLES])
    kept = incremental.IncrementalFact(
        spark, session.new_run_dir(spark, "changes"), buckets, range_widths=key_range_widths(raw, RAW_KEYS, buckets), keep_versions=True
    )
    snapshots = []
    for before in (since, until):
        kept.run_until(raw, before - _dt.timedelta(microseconds=1))
        snapshots.append(kept.lines.snapshot())
    return changes.changes_between(kept.lines, *snapshots)


def expire_fact_versions(spark: SparkSession, source: str, days: int = 90) -> DataFrame:
    """Publish the fact of every month from January 2026 to January 2027, with upkeep each time; return the versions left."""
    raw = raw_tables(spark, source).by_name()
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, t) for t in RAW_TABLES])
    kept = incremental.IncrementalFact(
        spark, session.new_run_dir(spark, "versions"), buckets, range_widths=key_range_widths(raw, RAW_KEYS, buckets), keep_versions=True
    )
    published = retention.PublishedVersions(kept.lines)
    for month in range(13):
        now = _midnight(2026 + month // 12, month % 12 + 1)
        kept.run_until(raw, now - _dt.timedelta(microseconds=1))
        published.publish(now)
        published.expire(now, days)
    return published.summary()


def catch_up_once(spark: SparkSession, source: str, root: str, cutoff: _dt.datetime | None = None, refreshed_at: _dt.datetime | None = None) -> catch_up.CatchUp:
    """One call of the recurring job at ``root``: take what landed since its last run, refresh fact and metrics, log the run."""
    raw = raw_tables(spark, source).by_name()
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, t) for t in RAW_TABLES])
    # Only the first run lays the tables out.
    widths = None if session.path_exists(spark, f"{root}/runs") else key_range_widths(raw, RAW_KEYS, buckets)
    job = catch_up.CatchUp(spark, root, buckets, widths)
    job.run(raw, cutoff, refreshed_at)
    return job


def scheduled_catch_up(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Four calls of the recurring job at one place: up to January and July 2026, July again, and all; return its log."""
    root = root or session.new_run_dir(spark, "catch_up")
    for cutoff in (_midnight(2026, 1), _midnight(2026, 7), _midnight(2026, 7), None):
        job = catch_up_once(spark, source, root, cutoff, DEFAULT_REFRESH_TIME)
    return job.log().select("run", "cutoff", "new_rows", "fact_lines", "total_revenue").orderBy("run")


def upsert_latest_orders(
    spark: SparkSession, source: str, days_per_commit: int = 31, root: str | None = None
) -> DataFrame:
    """Merge every landing day of raw orders into a current-orders table; return it."""
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, "raw_orders")])
    raw_orders = raw_io.read_raw_table(spark, source, "raw_orders")
    width = key_range_widths({"raw_orders": raw_orders}, RAW_KEYS, buckets)["raw_orders"]
    table = upserts.CurrentOrders(spark, root or session.new_run_dir(spark, "current_orders"), buckets, width)
    table.catch_up(raw_orders, days_per_commit)
    return table.read()


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def stream_bronze_order_items(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream raw order lines into a bronze table until caught up; return the table."""
    run = root or session.new_run_dir(spark, "bronze")
    bronze.ingest_bronze_order_items(spark, source, f"{run}/bronze_order_items", f"{run}/_checkpoint")
    return bronze.read_bronze(spark, f"{run}/bronze_order_items")


def stream_daily_sales_late_aware(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream raw orders and their lines into per-date units with late lines apart; return the result."""
    run = root or session.new_run_dir(spark, "daily_sales_stream")
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, "raw_order_items")])
    job = daily_sales.DailySalesStream(spark, source, run, buckets)
    job.run(f"{run}/_checkpoint")
    return job.result()


def stream_summary_metrics(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream all six raw tables into an incrementally kept fact and KPI row; return the row."""
    run = root or session.new_run_dir(spark, "summary_stream")
    buckets = session.buckets_for(spark, [raw_io.raw_table_path(source, t) for t in RAW_TABLES])
    job = summary.SummaryStream(spark, source, run, buckets)
    job.run(f"{run}/_checkpoint")
    return job.result()
