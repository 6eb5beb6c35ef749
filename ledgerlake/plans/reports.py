"""Display-ready reports: dashboard series order and a formatted top-products table.

Both take the small, already aggregated metric results (bounded by the
number of months, categories, regions or the top-n), so the global windows
used for positions and shares run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.formatting import percent_text, short_label, thousands, whole_dollars
from ledgerlake.functions.money import money_percent
from ledgerlake.functions.reference_sql import cents, pct
from ledgerlake.plans.metrics import (
    MONTHLY_REVENUE_SQL,
    ORDERS_BY_REGION_SQL,
    REFUND_RATE_BY_CATEGORY_SQL,
    REVENUE_BY_CATEGORY_SQL,
    TOP_PRODUCTS_SQL,
)


def _series(df: DataFrame, name: str, label: str, value: str, by_key: bool) -> DataFrame:
    return df.select(
        F.lit(name).alias("series"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
        (F.col("metric_key") if by_key else F.lit(None).cast("string")).alias("_key"),
    )


def dashboard_series(
    monthly: DataFrame,
    categories: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    refund_rates: DataFrame,
) -> DataFrame:
    """Rows of (series, position, label, value) in the dashboard's display order.

    Months and products go by key; categories and products by revenue,
    regions by order count and refund rates by rate, all descending. Ties and
    NULL values go by label ascending, NULL labels last.
    """
    parts = [
        _series(monthly, "monthly_revenue", "metric_key", "revenue", True),
        _series(categories, "revenue_by_category", "category", "revenue", False),
        _series(regions, "orders_by_region", "region", "total_orders", False),
        _series(products, "top_products", "product_name", "revenue", True),
        _series(refund_rates, "refund_rate_by_category", "category", "refund_rate_percent", False),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.partitionBy("series").orderBy(
        F.asc_nulls_last("_key"), F.desc_nulls_last("value"), F.asc_nulls_last("label")
    )
    return rows.select(
        "series", F.row_number().over(order).cast("int").alias("position"), "label", "value"
    ).orderBy("series", "position")


def format_report(top: DataFrame) -> DataFrame:
    """A text report of top products: truncated names, separators, dollars, percents.

    Names longer than 18 characters are cut to 18 plus ``...``; units get
    comma separators; revenue is rounded half up to whole dollars with the
    sign before ``$``; the share of the listed revenue is rounded to 2 places
    without trailing zeros. The share's total is a window over the listed
    rows, at most the top-n.
    """
    total = F.sum(F.col("revenue").cast("decimal(38,2)")).over(Window.partitionBy(F.lit(1)))
    share = F.when(total != 0, money_percent(F.col("revenue").cast("decimal(38,2)"), total))
    return top.select(
        F.col("metric_key").cast("int").alias("rank"),
        short_label(F.col("product_name")).alias("product_label"),
        "category",
        thousands(F.col("units_sold")).alias("units_text"),
        whole_dollars(F.col("revenue")).alias("revenue_text"),
        percent_text(share).alias("share_text"),
    ).orderBy("rank")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``fact_sales``.
# ---------------------------------------------------------------------------

DASHBOARD_SERIES_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}), c AS ({REVENUE_BY_CATEGORY_SQL}), r AS ({ORDERS_BY_REGION_SQL}),
     t AS ({TOP_PRODUCTS_SQL}), f AS ({REFUND_RATE_BY_CATEGORY_SQL}),
u AS (
  SELECT 'monthly_revenue' AS series, metric_key AS label, revenue AS value, metric_key AS k FROM m
  UNION ALL SELECT 'revenue_by_category', category, revenue, NULL FROM c
  UNION ALL SELECT 'orders_by_region', region, CAST(total_orders AS DOUBLE), NULL FROM r
  UNION ALL SELECT 'top_products', product_name, revenue, metric_key FROM t
  UNION ALL SELECT 'refund_rate_by_category', category, refund_rate_percent, NULL FROM f)
SELECT series,
       CAST(row_number() OVER (PARTITION BY series ORDER BY k NULLS LAST, value DESC NULLS LAST, label NULLS LAST) AS INTEGER)
         AS position,
       label, value
FROM u ORDER BY series, position
"""

FORMAT_REPORT_SQL = f"""
WITH t AS ({TOP_PRODUCTS_SQL}),
s AS (SELECT *, round(CAST(revenue AS DECIMAL(38,2)), 0) AS dollars,
             sum(CAST(revenue AS DECIMAL(38,2))) OVER () AS total FROM t),
p AS (SELECT *, CASE WHEN total IS NULL OR total = 0 OR revenue IS NULL THEN NULL
                     ELSE CAST({pct(cents('CAST(revenue AS DECIMAL(38,2))'), cents('total'))} AS DECIMAL(38,2)) END AS share
      FROM s)
SELECT CAST(metric_key AS INTEGER) AS rank,
       CASE WHEN product_name IS NULL THEN '' WHEN length(product_name) <= 18 THEN product_name
            ELSE substr(product_name, 1, 18) || '...' END AS product_label,
       category,
       COALESCE(format('{{:,}}', units_sold), '0') AS units_text,
       CASE WHEN revenue IS NULL THEN '$0'
            ELSE (CASE WHEN dollars < 0 THEN '-' ELSE '' END) || '$' || format('{{:,}}', CAST(abs(dollars) AS BIGINT)) END
         AS revenue_text,
       CASE WHEN share IS NULL THEN '0%'
            ELSE regexp_replace(CAST(share AS VARCHAR), '\\.?0+$', '') || '%' END AS share_text
FROM p ORDER BY rank
"""
