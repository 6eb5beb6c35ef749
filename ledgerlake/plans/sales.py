"""Sales analytics over the fact: months, days, categories, baskets and cubes.

Windows here run over results already aggregated to a bounded grain (one row
per day, per month, per category of a month, per product-day), never over
raw lines, and are partitioned wherever the grain has a natural key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import CENTS, exact_ratio, money_percent, money_sum, percent, ratio, to_double
from ledgerlake.functions.reference_sql import REV, cents, cents_ratio, money, pct


def _month(date_col: str = "order_date") -> F.Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Per month: distinct orders, revenue and revenue per order."""
    out = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(_month().alias("month"))
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            money_sum("recognized_revenue", CENTS).alias("_rev"),
        )
    )
    return out.select(
        "month",
        "orders",
        to_double(F.col("_rev")).alias("revenue"),
        ratio(F.col("_rev"), F.col("orders")).alias("avg_order_value"),
    ).orderBy("month")


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with growth in percent.

    The previous month is found by key (the month one calendar month earlier),
    not by position, so a gap month gives NULL.
    """
    months = monthly.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull()).select(
        F.make_date("order_year", "order_month", F.lit(1)).alias("_start"), "revenue"
    )
    previous = months.select(
        F.add_months("_start", 1).alias("_start"), F.col("revenue").alias("previous_revenue")
    )
    growth = F.when(
        F.col("previous_revenue") != 0,
        money_percent(
            F.col("revenue").cast(CENTS) - F.col("previous_revenue").cast(CENTS),
            F.col("previous_revenue").cast(CENTS),
        ),
    )
    return (
        months.join(previous, "_start", "left")
        .select(
            F.date_format("_start", "yyyy-MM").alias("month"),
            "revenue",
            "previous_revenue",
            growth.alias("growth_percent"),
        )
        .orderBy("month")
    )


def revenue_running_total(daily: DataFrame) -> DataFrame:
    """Daily revenue with its running total overall and within each calendar year.

    The input has one row per calendar day, so the overall running window
    spans at most a few thousand rows whatever the data volume.
    """
    days = daily.where(F.col("order_date").isNotNull()).withColumn(
        "_d", F.coalesce(F.col("daily_revenue"), F.lit(0.0)).cast(CENTS)
    )
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (
        Window.partitionBy(F.year("order_date"))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return days.select(
        "order_date",
        "daily_revenue",
        to_double(F.sum("_d").over(upto)).alias("running_revenue"),
        to_double(F.sum("_d").over(ytd)).alias("year_to_date_revenue"),
    ).orderBy("order_date")


def category_share_by_month(fact: DataFrame) -> DataFrame:
    """Each category's share of a month's revenue."""
    per = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(_month().alias("month"), "category")
        .agg(money_sum("recognized_revenue", CENTS).alias("_rev"))
    )
    month_total = F.sum("_rev").over(Window.partitionBy("month"))
    return per.select(
        "month",
        "category",
        to_double(F.col("_rev")).alias("revenue"),
        F.when(month_total != 0, money_percent(F.col("_rev"), month_total)).alias("share_percent"),
    ).orderBy("month", F.asc_nulls_last("category"))


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the most units in each category.

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows
    per category on the map side before the shuffle.
    """
    per = fact.groupBy("category", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        money_sum("recognized_revenue", CENTS).alias("_rev"),
        F.max("product_name").alias("product_name"),
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_last("product_id"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "category",
            "rank",
            "product_id",
            "product_name",
            "units_sold",
            to_double(F.col("_rev")).alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("category"), "rank")
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3... fact lines, with mean units and share."""
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines_per_order"),
        F.sum("quantity").alias("_units"),
    )
    per_size = per_order.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum(F.col("_units").cast("decimal(38,0)")).alias("_u"),
    )
    all_orders = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    return per_size.select(
        "lines_per_order",
        "orders",
        exact_ratio(F.col("_u"), F.col("orders")).alias("avg_units"),
        percent(F.col("orders"), all_orders).alias("share_percent"),
    ).orderBy("lines_per_order")


def sales_cube(fact: DataFrame) -> DataFrame:
    """Revenue, lines and orders for every region x category combination, with subtotals."""
    out = fact.cube("region", "category").agg(
        F.grouping("region").cast("boolean").alias("region_total"),
        F.grouping("category").cast("boolean").alias("category_total"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        money_sum("recognized_revenue", CENTS).alias("_rev"),
    )
    return out.select(
        "region",
        "category",
        "region_total",
        "category_total",
        "lines",
        "orders",
        to_double(F.col("_rev")).alias("revenue"),
    ).orderBy("region_total", "category_total", F.asc_nulls_last("region"), F.asc_nulls_last("category"))


def product_sales_velocity(fact: DataFrame) -> DataFrame:
    """Units per product and day with the trailing seven-calendar-day total."""
    per_day = (
        fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    last7 = Window.partitionBy("product_id").orderBy("_day").rangeBetween(-6, 0)
    units_7d = F.sum("units").over(last7).cast("bigint")
    return per_day.select(
        "product_id",
        "order_date",
        "units",
        units_7d.alias("units_7d"),
        F.round(units_7d.cast("decimal(38,10)") / 7, 4).cast("double").alias("avg_units_7d"),
    )


def daily_revenue_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 14) -> DataFrame:
    """Days whose revenue is more than three standard deviations from the previous four weeks.

    The input has one row per calendar day, so the trailing window runs over
    a bounded number of rows.
    """
    days = daily.where(F.col("order_date").isNotNull()).withColumn("_day", F.unix_date("order_date"))
    before = Window.orderBy("_day").rangeBetween(-window_days, -1)
    stats = days.select(
        "order_date",
        "daily_revenue",
        F.count("daily_revenue").over(before).alias("_n"),
        F.avg("daily_revenue").over(before).alias("baseline_mean"),
        F.stddev_samp("daily_revenue").over(before).alias("baseline_stddev"),
    ).where(F.col("_n") >= min_days)
    z = F.when(
        F.col("baseline_stddev") != 0,
        (F.col("daily_revenue") - F.col("baseline_mean")) / F.col("baseline_stddev"),
    )
    return stats.select(
        "order_date",
        "daily_revenue",
        "baseline_mean",
        "baseline_stddev",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > 3, F.lit(False)).alias("is_anomaly"),
    ).orderBy("order_date")


def order_values(fact: DataFrame) -> DataFrame:
    """One row per fact order: its region and recognized order value (0.0 without values)."""
    return fact.groupBy("order_id", "region").agg(
        F.coalesce(money_sum("recognized_revenue", CENTS), F.lit(0).cast(CENTS)).cast("double").alias("order_value"),
    )


def median_order_value_by_region(fact: DataFrame) -> DataFrame:
    """Exact quartiles of order value per region, linearly interpolated.

    ``percentile`` keeps a count per distinct value, so its memory follows the
    number of distinct order values (a cents domain), not the number of orders.
    """
    q = order_values(fact).groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile("order_value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    return q.select(
        "region",
        "orders",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"),
    ).orderBy(F.asc_nulls_last("region"))


def orders_missing_payment(fact: DataFrame) -> DataFrame:
    """Completed orders with lines but no paid payment, which earn no revenue."""
    flagged = fact.where(F.col("is_completed_order") & ~F.coalesce(F.col("is_paid_order"), F.lit(False)))
    # Region and date belong to the order, so grouping by them keeps one row per order.
    return flagged.groupBy("order_id", "region", "order_date").agg(
        F.max(F.col("is_paid_order").isNotNull()).alias("has_payment"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        to_double(money_sum("line_item_revenue", CENTS)).alias("line_revenue"),
    )


def revenue_change_drivers(fact: DataFrame, old: tuple[dt.date, dt.date], new: tuple[dt.date, dt.date]) -> DataFrame:
    """Why each category's revenue differs between two periods (first and last day): units, prices, added and dropped products.

    Only lines that earn revenue count. For products sold in both periods the
    change splits into more or fewer units at the old average price
    (``volume_effect``) and the new units' other price (``price_effect``). The
    four effects add up to the change.
    """
    within = lambda days: F.col("order_date").between(*map(F.lit, days))
    period = F.when(within(old), "old").when(within(new), "new")
    earning = F.col("is_completed_order") & F.col("is_paid_order") & F.col("recognized_revenue").isNotNull()
    sold = fact.where(earning).withColumn("period", period).where(F.col("period").isNotNull())
    of = lambda p, value: F.when(F.col("period") == p, value)
    products = sold.groupBy("category", "product_id").agg(
        *(F.coalesce(F.sum(of(p, F.col("quantity"))), F.lit(0)).cast("decimal(18,0)").alias(f"{p}_units") for p in ("old", "new")),
        *(F.coalesce(money_sum(of(p, F.col("recognized_revenue"))), F.lit(0)).cast("decimal(20,2)").alias(f"{p}_revenue") for p in ("old", "new")),
    )
    had, has = F.col("old_units") > 0, F.col("new_units") > 0
    at_old_price = F.col("new_units") * F.col("old_revenue") / F.nullif("old_units", F.lit(0).cast("decimal(18,0)"))
    effects = {
        "volume_effect": F.when(had & has, at_old_price - F.col("old_revenue")),
        "price_effect": F.when(had & has, F.col("new_revenue") - at_old_price),
        "added_effect": F.when(~had, F.col("new_revenue")),
        "dropped_effect": F.when(~has, -F.col("old_revenue")),
    }
    sums = {"old_revenue": F.col("old_revenue"), "new_revenue": F.col("new_revenue")} | effects
    return products.groupBy("category").agg(
        *(to_double(F.coalesce(F.sum(value.cast("decimal(38,10)")), F.lit(0).cast("decimal(38,10)"))).alias(name) for name, value in sums.items())
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``fact_sales``; see
# ``ledgerlake.operators.fact.over_fact_sql``.
# ---------------------------------------------------------------------------

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       {money(REV)} AS revenue, {cents_ratio(cents(REV), 'count(DISTINCT order_id)')} AS avg_order_value
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL ORDER BY month
"""

_MONTHLY_SQL = f"""
m AS (SELECT make_date(CAST(order_year AS BIGINT), CAST(order_month AS BIGINT), 1) AS start, {REV} AS rev
      FROM fact_sales WHERE order_year IS NOT NULL GROUP BY order_year, order_month)
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {_MONTHLY_SQL}
SELECT strftime(m.start, '%Y-%m') AS month, {money('m.rev')} AS revenue, {money('p.rev')} AS previous_revenue,
       CASE WHEN round(p.rev, 2) <> 0 THEN {pct(cents('round(m.rev, 2) - round(p.rev, 2)'), cents('round(p.rev, 2)'))} END
         AS growth_percent
FROM m LEFT JOIN m AS p ON p.start = m.start - INTERVAL 1 MONTH
ORDER BY month
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS (SELECT order_date, round({REV}, 2) AS rev FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, CAST(rev AS DOUBLE) AS daily_revenue,
       {money('sum(COALESCE(rev, 0)) OVER (ORDER BY order_date)')} AS running_revenue,
       {money('sum(COALESCE(rev, 0)) OVER (PARTITION BY year(order_date) ORDER BY order_date)')} AS year_to_date_revenue
FROM d ORDER BY order_date
"""

CATEGORY_SHARE_BY_MONTH_SQL = f"""
WITH c AS (SELECT strftime(order_date, '%Y-%m') AS month, category, {REV} AS rev
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(rev) OVER (PARTITION BY month) AS total FROM c)
SELECT month, category, {money('rev')} AS revenue,
       CASE WHEN total <> 0 THEN {pct(cents('rev'), cents('total'))} END AS share_percent
FROM t ORDER BY month, category NULLS LAST
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH p AS (SELECT category, product_id, max(product_name) AS product_name,
                  CAST(sum(quantity) AS BIGINT) AS units_sold, {REV} AS rev
           FROM fact_sales GROUP BY category, product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY units_sold DESC NULLS LAST, product_id NULLS LAST) AS INTEGER) AS rank FROM p)
SELECT category, rank, product_id, product_name, units_sold, {money('rev')} AS revenue
FROM r WHERE rank <= 3 ORDER BY category NULLS LAST, rank
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH o AS (SELECT order_id, CAST(count(*) AS INTEGER) AS lines_per_order, sum(quantity) AS units FROM fact_sales GROUP BY order_id),
s AS (SELECT lines_per_order, CAST(count(*) AS BIGINT) AS orders, sum(units) AS units FROM o GROUP BY lines_per_order)
SELECT lines_per_order, orders, {cents_ratio('100 * units', 'orders')} AS avg_units,
       {pct('orders', 'sum(orders) OVER ()')} AS share_percent
FROM s ORDER BY lines_per_order
"""

SALES_CUBE_SQL = f"""
SELECT region, category, grouping(region) = 1 AS region_total, grouping(category) = 1 AS category_total,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {money(REV)} AS revenue
FROM fact_sales GROUP BY CUBE (region, category)
ORDER BY region_total, category_total, region NULLS LAST, category NULLS LAST
"""

PRODUCT_SALES_VELOCITY_SQL = """
WITH d AS (SELECT product_id, order_date, CAST(sum(quantity) AS BIGINT) AS units
           FROM fact_sales WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT product_id, order_date, units,
       CAST(sum(units) OVER w AS BIGINT) AS units_7d,
       CAST(round(CAST(sum(units) OVER w AS DECIMAL(38,10)) / 7, 4) AS DOUBLE) AS avg_units_7d
FROM d
WINDOW w AS (PARTITION BY product_id ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

MEDIAN_ORDER_VALUE_BY_REGION_SQL = f"""
WITH o AS (SELECT order_id, region, CAST(COALESCE({REV}, 0) AS DOUBLE) AS v FROM fact_sales GROUP BY order_id, region)
SELECT region, CAST(count(*) AS BIGINT) AS orders,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75
FROM o GROUP BY region ORDER BY region NULLS LAST
"""

ORDERS_MISSING_PAYMENT_SQL = """
SELECT order_id, region, order_date, bool_or(is_paid_order IS NOT NULL) AS has_payment,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(round(sum(CAST(line_item_revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS line_revenue
FROM fact_sales WHERE is_completed_order AND NOT COALESCE(is_paid_order, false)
GROUP BY order_id, region, order_date
"""

DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT order_date, CAST(round({REV}, 2) AS DOUBLE) AS daily_revenue
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date),
s AS (SELECT order_date, daily_revenue, count(daily_revenue) OVER w AS n,
             avg(daily_revenue) OVER w AS baseline_mean, stddev_samp(daily_revenue) OVER w AS baseline_stddev
      FROM d WINDOW w AS (ORDER BY order_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT order_date, daily_revenue, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev <> 0 THEN (daily_revenue - baseline_mean) / baseline_stddev END AS z_score,
       COALESCE(abs(CASE WHEN baseline_stddev <> 0 THEN (daily_revenue - baseline_mean) / baseline_stddev END) > 3, false)
         AS is_anomaly
FROM s WHERE n >= 14 ORDER BY order_date
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH p AS (
  SELECT category, product_id,
         coalesce(sum(quantity) FILTER (old), 0)::DOUBLE AS ou, coalesce(sum(quantity) FILTER (NOT old), 0)::DOUBLE AS nu,
         coalesce(sum(recognized_revenue::DECIMAL(38,2)) FILTER (old), 0)::DOUBLE AS o,
         coalesce(sum(recognized_revenue::DECIMAL(38,2)) FILTER (NOT old), 0)::DOUBLE AS n
  FROM (SELECT *, order_date < DATE '2026-01-01' AS old FROM fact_sales
        WHERE is_completed_order AND is_paid_order AND recognized_revenue IS NOT NULL
          AND (order_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' OR order_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31'))
  GROUP BY category, product_id)
SELECT category, round(sum(o), 2) AS old_revenue, round(sum(n), 2) AS new_revenue,
       round(coalesce(sum((nu - ou) * o / ou) FILTER (ou > 0 AND nu > 0), 0), 2) AS volume_effect,
       round(coalesce(sum(n - nu * o / ou) FILTER (ou > 0 AND nu > 0), 0), 2) AS price_effect,
       round(coalesce(sum(n) FILTER (ou = 0), 0), 2) AS added_effect, round(coalesce(-sum(o) FILTER (nu = 0), 0), 2) AS dropped_effect
FROM p GROUP BY category
"""
