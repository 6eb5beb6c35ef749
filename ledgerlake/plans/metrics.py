"""Business metrics over the curated fact.

"Revenue" is always the sum of ``recognized_revenue``, accumulated exactly as
a decimal and rounded half up to cents. Every grouping keeps NULL as its own
group; sort orders state where NULLs go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import CENTS, money_sum, percent, ratio, to_double
from ledgerlake.functions.reference_sql import REV as REV_SQL
from ledgerlake.functions.reference_sql import cents, cents_ratio, money, pct

REVENUE = "recognized_revenue"


def _revenue_sum() -> Column:
    return money_sum(REVENUE, CENTS)


def _refunded_lines() -> Column:
    # NULL is_refunded counts as not refunded.
    return F.count(F.when(F.col("is_refunded"), 1))


def month_key(year: Column, month: Column) -> Column:
    """``YYYY-MM`` text, NULL when either part is NULL."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def summary_metrics(fact: DataFrame) -> DataFrame:
    """One row of headline KPIs keyed ``latest``."""
    agg = fact.agg(
        _revenue_sum().alias("rev"),
        F.count_distinct("order_id").alias("total_orders"),
        _refunded_lines().alias("refunded"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        F.lit("latest").alias("metric_key"),
        to_double(F.col("rev")).alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        ratio(F.col("rev"), F.col("total_orders")).alias("avg_order_value"),
        percent(F.col("refunded"), F.col("lines")).alias("refund_rate_percent"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per (order_year, order_month), the NULL pair included, oldest first."""
    return (
        fact.groupBy("order_year", "order_month")
        .agg(_revenue_sum().alias("rev"))
        .select(
            month_key(F.col("order_year"), F.col("order_month")).alias("metric_key"),
            F.col("order_year").cast("int").alias("order_year"),
            F.col("order_month").cast("int").alias("order_month"),
            to_double(F.col("rev")).alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("order_month"))
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue per exact category value, highest first."""
    return (
        fact.groupBy("category")
        .agg(_revenue_sum().alias("rev"))
        .select(
            F.col("category").alias("metric_key"),
            "category",
            to_double(F.col("rev")).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category"))
    )


def refund_rate_by(fact: DataFrame, dimension: str) -> DataFrame:
    """Lines, refunded lines and the refunded share of lines per ``dimension``."""
    return (
        fact.groupBy(dimension)
        .agg(F.count(F.lit(1)).alias("line_items"), _refunded_lines().alias("refunded_line_items"))
        .select(
            dimension,
            F.col("line_items").cast("bigint").alias("line_items"),
            F.col("refunded_line_items").cast("bigint").alias("refunded_line_items"),
            percent(F.col("refunded_line_items"), F.col("line_items")).alias("refund_rate_percent"),
        )
    )


def refund_rate_by_category(fact: DataFrame) -> DataFrame:
    """Refunded share of lines per category, highest rate first."""
    return (
        refund_rate_by(fact, "category")
        .select(F.col("category").alias("metric_key"), "*")
        .orderBy(F.desc_nulls_last("refund_rate_percent"), F.asc_nulls_last("category"))
    )


def refund_rate_by_region(fact: DataFrame) -> DataFrame:
    """Refunded share of lines per order region, highest rate first."""
    return refund_rate_by(fact, "region").orderBy(
        F.desc_nulls_last("refund_rate_percent"), F.asc_nulls_last("region")
    )


def orders_by_region(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per order region, highest revenue first."""
    return (
        fact.groupBy("region")
        .agg(F.count_distinct("order_id").alias("total_orders"), _revenue_sum().alias("rev"))
        .select(
            F.col("region").alias("metric_key"),
            "region",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            to_double(F.col("rev")).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("region"))
    )


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """Distinct orders and revenue per customer state (exact text), highest revenue first."""
    return (
        fact.groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("total_orders"), _revenue_sum().alias("rev"))
        .select(
            "customer_state",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            to_double(F.col("rev")).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_state"))
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per order date, oldest first; days without lines have no row."""
    return (
        fact.groupBy("order_date")
        .agg(to_double(_revenue_sum()).alias("daily_revenue"))
        .orderBy(F.asc_nulls_last("order_date"))
    )


def revenue_by_month_of_year(fact: DataFrame, year: int) -> DataFrame:
    """Revenue per month of one year.

    Given the partitioned fact read from disk, the filter on ``order_year``
    becomes a partition filter, so only that year's folders are listed and read.
    """
    return (
        fact.where(F.col("order_year") == F.lit(year))
        .groupBy("order_month")
        .agg(to_double(_revenue_sum()).alias("revenue"))
        .select(F.col("order_month").cast("int").alias("order_month"), "revenue")
        .orderBy("order_month")
    )


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (name, category) groups with the most revenue, ranked ``001``...

    Units count every line, including lines that earn nothing. The limit is
    taken first (a top-k per task, then a merge of k rows per task), and only
    those ``n`` rows are ranked.
    """
    order = [
        F.desc_nulls_last("rev"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("category"),
    ]
    best = (
        fact.groupBy("product_name", "category")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"), _revenue_sum().alias("rev"))
        .orderBy(*order)
        .limit(n)
    )
    width = max(3, len(str(n)))
    return best.select(
        F.lpad(F.row_number().over(Window.orderBy(*order)).cast("string"), width, "0").alias(
            "metric_key"
        ),
        "product_name",
        "category",
        "units_sold",
        to_double(F.col("rev")).alias("revenue"),
    ).orderBy("metric_key")


def refund_overview(rates: DataFrame) -> DataFrame:
    """Roll per-category refund rates up to one weighted rate (all 0 without lines)."""
    totals = rates.agg(
        F.coalesce(F.sum("line_items"), F.lit(0)).cast("bigint").alias("total_line_items"),
        F.coalesce(F.sum("refunded_line_items"), F.lit(0)).cast("bigint").alias(
            "total_refunded_line_items"
        ),
    )
    return totals.select(
        "total_line_items",
        "total_refunded_line_items",
        F.coalesce(
            percent(F.col("total_refunded_line_items"), F.col("total_line_items")), F.lit(0.0)
        ).alias("overall_refund_rate"),
    )


def highest_refund_category(rates: DataFrame) -> DataFrame:
    """The category with the highest refund rate, ties to the first category; ``N/A`` if none."""
    rate = F.col("refund_rate_percent")
    order = F.struct(
        rate.isNull(), -rate, F.col("category").isNull(), F.col("category")
    )
    best = rates.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("category", "refund_rate_percent"), order).alias("best"),
    )
    return best.select(
        F.when(F.col("n") == 0, F.lit("N/A")).otherwise(F.col("best.category")).alias("category"),
        F.col("best.refund_rate_percent").alias("refund_rate_percent"),
    )


def fact_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def fact_partition_counts(fact: DataFrame) -> DataFrame:
    """Lines, orders and revenue per written (order_year, order_month) partition."""
    return (
        fact.groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            to_double(_revenue_sum()).alias("revenue"),
        )
        .select(
            F.col("order_year").cast("int").alias("order_year"),
            F.col("order_month").cast("int").alias("order_month"),
            "lines",
            "orders",
            "revenue",
        )
        .orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("order_month"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``fact_sales``; wrap with
# ``ledgerlake.operators.fact.over_fact_sql`` to run it on the raw tables.
# ---------------------------------------------------------------------------

_REV = REV_SQL
_REFUNDED = "count(CASE WHEN is_refunded THEN 1 END)"

SUMMARY_METRICS_SQL = f"""
SELECT 'latest' AS metric_key, {money(_REV)} AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       {cents_ratio(cents(_REV), 'count(DISTINCT order_id)')} AS avg_order_value,
       {pct(_REFUNDED, 'count(*)')} AS refund_rate_percent
FROM fact_sales
"""

MONTHLY_REVENUE_SQL = f"""
SELECT lpad(CAST(order_year AS VARCHAR), 4, '0') || '-' || lpad(CAST(order_month AS VARCHAR), 2, '0') AS metric_key,
       CAST(order_year AS INTEGER) AS order_year, CAST(order_month AS INTEGER) AS order_month,
       {money(_REV)} AS revenue
FROM fact_sales GROUP BY order_year, order_month
ORDER BY order_year NULLS LAST, order_month NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category AS metric_key, category, {money(_REV)} AS revenue
FROM fact_sales GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS LAST
"""

REFUND_RATE_BY_CATEGORY_SQL = f"""
SELECT category AS metric_key, category, CAST(count(*) AS BIGINT) AS line_items,
       CAST({_REFUNDED} AS BIGINT) AS refunded_line_items,
       {pct(_REFUNDED, 'count(*)')} AS refund_rate_percent
FROM fact_sales GROUP BY category ORDER BY refund_rate_percent DESC NULLS LAST, category NULLS LAST
"""

ORDERS_BY_REGION_SQL = f"""
SELECT region AS metric_key, region, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       {money(_REV)} AS revenue
FROM fact_sales GROUP BY region ORDER BY revenue DESC NULLS LAST, region NULLS LAST
"""

DAILY_REVENUE_SQL = f"""
SELECT order_date, {money(_REV)} AS daily_revenue
FROM fact_sales GROUP BY order_date ORDER BY order_date NULLS LAST
"""

REVENUE_BY_MONTH_OF_YEAR_SQL = f"""
SELECT CAST(order_month AS INTEGER) AS order_month, {money(_REV)} AS revenue
FROM fact_sales WHERE order_year = 2026 GROUP BY order_month ORDER BY order_month
"""

TOP_PRODUCTS_SQL = f"""
SELECT lpad(CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST) AS VARCHAR), 3, '0') AS metric_key,
       product_name, category, units_sold, {money('rev')} AS revenue
FROM (SELECT product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold, {_REV} AS rev
      FROM fact_sales GROUP BY product_name, category)
ORDER BY rev DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST
LIMIT 10
"""

FACT_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM fact_sales"

FACT_PARTITION_COUNTS_SQL = f"""
SELECT order_year, order_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {money(_REV)} AS revenue
FROM fact_sales GROUP BY order_year, order_month ORDER BY order_year NULLS LAST, order_month NULLS LAST
"""

REVENUE_BY_STATE_SQL = f"""
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, {money(_REV)} AS revenue
FROM fact_sales GROUP BY customer_state ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST
"""

REFUND_RATE_BY_REGION_SQL = f"""
SELECT region, CAST(count(*) AS BIGINT) AS line_items, CAST({_REFUNDED} AS BIGINT) AS refunded_line_items,
       {pct(_REFUNDED, 'count(*)')} AS refund_rate_percent
FROM fact_sales GROUP BY region ORDER BY refund_rate_percent DESC NULLS LAST, region NULLS LAST
"""

REFUND_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_line_items, CAST({_REFUNDED} AS BIGINT) AS total_refunded_line_items,
       COALESCE({pct(_REFUNDED, 'count(*)')}, 0.0) AS overall_refund_rate
FROM fact_sales
"""

HIGHEST_REFUND_CATEGORY_SQL = f"""
WITH r AS ({REFUND_RATE_BY_CATEGORY_SQL}),
     best AS (SELECT category, refund_rate_percent FROM r
              ORDER BY refund_rate_percent DESC NULLS LAST, category NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM r) = 0 THEN 'N/A' ELSE (SELECT category FROM best) END AS category,
       (SELECT refund_rate_percent FROM best) AS refund_rate_percent
"""
