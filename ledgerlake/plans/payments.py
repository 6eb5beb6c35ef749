"""Reports over the cleaned payment, refund, order and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import FINE, exact_ratio, money_percent, percent, to_cents, to_double
from ledgerlake.functions.reference_sql import cents, pct
from ledgerlake.operators.cleaning import (
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_REFUNDS_SQL,
)
from ledgerlake.operators.rollups import ORDER_TOTALS_SQL


def _share_of_all(count_col: str) -> F.Column:
    # The input is already grouped to a handful of rows, so one window is cheap.
    return percent(F.col(count_col), F.sum(count_col).over(Window.partitionBy(F.lit(1))))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and amounts per (method, status)."""
    per = payments.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        to_double(F.sum(F.col("payment_amount").cast(FINE))).alias("amount"),
    )
    return per.select(
        "payment_method", "payment_status", "payments", "orders", "amount", _share_of_all("payments").alias("share_percent")
    ).orderBy(F.asc_nulls_last("payment_method"), F.asc_nulls_last("payment_status"))


def refund_reason_breakdown(refunds: DataFrame) -> DataFrame:
    """Refunds, refunded orders and money per reason, most refunds first."""
    per = refunds.groupBy("refund_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        to_double(F.sum(F.col("refund_amount").cast(FINE))).alias("refund_amount"),
    )
    return per.select(
        "refund_reason", "refunds", "orders", "refund_amount", _share_of_all("refunds").alias("share_percent")
    ).orderBy(F.desc("refunds"), F.asc_nulls_last("refund_reason"))


def refund_lag_distribution(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Histogram of days from order date to refund date, with cumulative share."""
    lags = (
        refunds.select("order_id", "refund_date", "refund_amount")
        .join(orders.select("order_id", "order_date"), "order_id", "inner")
        .where(F.col("refund_date").isNotNull() & F.col("order_date").isNotNull())
        .select(F.datediff("refund_date", "order_date").cast("int").alias("lag_days"), "refund_amount")
    )
    per = lags.groupBy("lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        to_double(F.sum(F.col("refund_amount").cast(FINE))).alias("refund_amount"),
    )
    # One row per distinct lag: a short table.
    upto = F.sum("refunds").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("refunds").over(Window.partitionBy(F.lit(1)))
    return per.select(
        "lag_days", "refunds", "refund_amount", percent(upto, total).alias("cumulative_percent")
    ).orderBy("lag_days")


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per month and status, including orders without lines."""
    per = orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    of_month = F.sum("orders").over(Window.partitionBy("month"))
    return per.select(
        "month", "order_status", "orders", percent(F.col("orders"), of_month).alias("share_percent")
    ).orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("order_status"))


def payment_reconciliation(orders: DataFrame, totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount due against amount paid per order, classified.

    ``unpaid`` when no payment has status ``paid``; otherwise ``matched``
    within half a cent, else ``underpaid`` or ``overpaid``.
    """
    paid = payments.groupBy("order_id").agg(
        F.max(F.when(F.col("payment_status") == "paid", 1).otherwise(0)).alias("_has_paid"),
        F.sum(F.when(F.col("payment_status") == "paid", F.col("payment_amount").cast(FINE))).alias("_paid"),
    )
    joined = (
        orders.select("order_id")
        .join(totals.select("order_id", "amount_due"), "order_id", "inner")
        .join(paid, "order_id", "left")
    )
    paid_amount = F.round(F.coalesce(F.col("_paid"), F.lit(0).cast(FINE)), 2)
    diff = F.round(paid_amount - F.col("amount_due").cast("decimal(38,2)"), 2)
    status = (
        F.when(F.coalesce(F.col("_has_paid"), F.lit(0)) == 0, F.lit("unpaid"))
        .when(F.abs(diff) < F.lit(0.005), F.lit("matched"))
        .when(diff < 0, F.lit("underpaid"))
        .otherwise(F.lit("overpaid"))
    )
    return joined.select(
        "order_id",
        "amount_due",
        paid_amount.cast("double").alias("paid_amount"),
        diff.cast("double").alias("difference"),
        status.alias("reconciliation_status"),
    )


def price_deviation_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with a positive catalog price: lines, discounted lines, price range, mean discount."""
    # Lines are counted per product and price first, so a best seller's lines never meet in one task.
    priced = (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("sold"))
        .join(
            products.where(F.col("catalog_price") > 0).select("product_id", "catalog_price"),
            "product_id",
            "inner",
        )
    )
    # The catalog price is one value per product, so the mean of the per-line
    # discount percentages is 100 * (lines * catalog - sum of prices) / (lines * catalog),
    # computed exactly in cents.
    per = priced.groupBy("product_id", "catalog_price").agg(
        F.sum("sold").alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("catalog_price"), F.col("sold")).otherwise(0)).alias("discounted_lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum(to_cents(F.col("unit_price")) * F.col("sold")).alias("_paid_cents"),
    )
    listed = to_cents(F.col("catalog_price")) * F.col("lines")
    return per.select(
        "product_id",
        "catalog_price",
        "lines",
        "discounted_lines",
        "min_unit_price",
        "max_unit_price",
        exact_ratio(listed - F.col("_paid_cents"), listed, 100, 2).alias("avg_discount_percent"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

PAYMENT_METHOD_MIX_SQL = f"""
WITH s AS (SELECT payment_method, payment_status, CAST(count(*) AS BIGINT) AS payments,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
                  CAST(sum(CAST(payment_amount AS DECIMAL(38,6))) AS DOUBLE) AS amount
           FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY ALL)
SELECT *, {pct('payments', 'sum(payments) OVER ()')} AS share_percent FROM s
ORDER BY payment_method NULLS LAST, payment_status NULLS LAST
"""

REFUND_REASON_BREAKDOWN_SQL = f"""
WITH s AS (SELECT refund_reason, CAST(count(*) AS BIGINT) AS refunds, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
                  CAST(sum(CAST(refund_amount AS DECIMAL(38,6))) AS DOUBLE) AS refund_amount
           FROM ({CLEAN_REFUNDS_SQL}) GROUP BY ALL)
SELECT *, {pct('refunds', 'sum(refunds) OVER ()')} AS share_percent FROM s
ORDER BY refunds DESC, refund_reason NULLS LAST
"""

REFUND_LAG_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT CAST(date_diff('day', o.order_date, r.refund_date) AS INTEGER) AS lag_days, r.refund_amount
           FROM ({CLEAN_REFUNDS_SQL}) r JOIN ({CLEAN_ORDERS_SQL}) o USING (order_id)
           WHERE r.refund_date IS NOT NULL AND o.order_date IS NOT NULL),
s AS (SELECT lag_days, CAST(count(*) AS BIGINT) AS refunds,
             CAST(sum(CAST(refund_amount AS DECIMAL(38,6))) AS DOUBLE) AS refund_amount FROM l GROUP BY lag_days)
SELECT lag_days, refunds, refund_amount,
       {pct('sum(refunds) OVER (ORDER BY lag_days)', 'sum(refunds) OVER ()')} AS cumulative_percent
FROM s ORDER BY lag_days
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH s AS (SELECT strftime(order_date, '%Y-%m') AS month, order_status, CAST(count(*) AS BIGINT) AS orders
           FROM ({CLEAN_ORDERS_SQL}) GROUP BY ALL)
SELECT *, {pct('orders', 'sum(orders) OVER (PARTITION BY month)')} AS share_percent FROM s
ORDER BY month NULLS LAST, order_status NULLS LAST
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
p AS (SELECT order_id, max(CASE WHEN payment_status = 'paid' THEN 1 ELSE 0 END) AS has_paid,
             sum(CASE WHEN payment_status = 'paid' THEN CAST(payment_amount AS DECIMAL(38,6)) END) AS paid
      FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY order_id),
j AS (SELECT o.order_id, t.amount_due, p.has_paid,
             round(COALESCE(p.paid, 0), 2) AS paid_amount
      FROM ({CLEAN_ORDERS_SQL}) o JOIN t USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, amount_due, CAST(paid_amount AS DOUBLE) AS paid_amount,
       CAST(round(paid_amount - CAST(amount_due AS DECIMAL(38,2)), 2) AS DOUBLE) AS difference,
       CASE WHEN COALESCE(has_paid, 0) = 0 THEN 'unpaid'
            WHEN abs(paid_amount - CAST(amount_due AS DECIMAL(38,2))) < 0.005 THEN 'matched'
            WHEN paid_amount - CAST(amount_due AS DECIMAL(38,2)) < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS reconciliation_status
FROM j
"""

PRICE_DEVIATION_REPORT_SQL = f"""
WITH l AS (SELECT i.product_id, i.unit_price, p.catalog_price
           FROM ({CLEAN_ORDER_ITEMS_SQL}) i JOIN ({CLEAN_PRODUCTS_SQL}) p USING (product_id)
           WHERE p.catalog_price > 0 AND i.unit_price IS NOT NULL),
s AS (SELECT product_id, catalog_price, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(CASE WHEN unit_price < catalog_price THEN 1 END) AS BIGINT) AS discounted_lines,
             min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
             sum(CAST(CAST(unit_price AS DECIMAL(38,2)) * 100 AS HUGEINT)) AS paid_cents
      FROM l GROUP BY product_id, catalog_price)
SELECT product_id, catalog_price, lines, discounted_lines, min_unit_price, max_unit_price,
       {pct('lines * CAST(CAST(catalog_price AS DECIMAL(38,2)) * 100 AS HUGEINT) - paid_cents', 'lines * CAST(CAST(catalog_price AS DECIMAL(38,2)) * 100 AS HUGEINT)')}
         AS avg_discount_percent
FROM s
"""


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Orders, lines, paid orders and recognized revenue per payment method of the order.

    The method is the order's (from its payment rollup), so orders without a
    payment form the NULL group; revenue shows which methods actually earn.
    """
    per = fact.groupBy("payment_method").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct(F.when(F.col("is_paid_order"), F.col("order_id"))).cast("bigint").alias("paid_orders"),
        F.sum(F.col("recognized_revenue").cast("decimal(38,2)")).alias("_rev"),
    )
    return per.select(
        "payment_method", "orders", "lines", "paid_orders", to_double(F.col("_rev")).alias("revenue")
    ).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("payment_method"))


def refund_amount_by_month(refunds: DataFrame, fact: DataFrame) -> DataFrame:
    """Refunded money per month of refund date beside that month's recognized revenue.

    Recognized revenue is never reduced by refunds, so this puts the two side
    by side: both are first reduced to one row per month (a bounded table),
    then joined on the month.
    """
    refunded = (
        refunds.where(F.col("refund_date").isNotNull())
        .groupBy(F.date_format("refund_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("refunds"),
            F.count_distinct("order_id").cast("bigint").alias("refunded_orders"),
            F.sum(F.col("refund_amount").cast(FINE)).alias("_ref"),
        )
    )
    earned = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum(F.col("recognized_revenue").cast("decimal(38,2)")).alias("_rev"))
    )
    joined = refunded.join(earned, "month", "left")
    ref = F.round(F.col("_ref"), 2)
    return joined.select(
        "month",
        "refunds",
        "refunded_orders",
        ref.cast("double").alias("refund_amount"),
        to_double(F.col("_rev")).alias("recognized_revenue"),
        F.when(F.col("_rev") != 0, money_percent(ref, F.col("_rev"))).alias("refund_share_percent"),
    ).orderBy("month")


REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT payment_method, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT CASE WHEN is_paid_order THEN order_id END) AS BIGINT) AS paid_orders,
       CAST(round(sum(CAST(recognized_revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue
FROM fact_sales GROUP BY payment_method ORDER BY revenue DESC NULLS LAST, payment_method NULLS LAST
"""

REFUND_AMOUNT_BY_MONTH_SQL = f"""
WITH r AS (SELECT strftime(refund_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS refunds,
                  CAST(count(DISTINCT order_id) AS BIGINT) AS refunded_orders,
                  round(sum(CAST(refund_amount AS DECIMAL(38,6))), 2) AS ref
           FROM ({CLEAN_REFUNDS_SQL}) WHERE refund_date IS NOT NULL GROUP BY ALL),
e AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(CAST(recognized_revenue AS DECIMAL(38,2))) AS rev
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT r.month, refunds, refunded_orders, CAST(ref AS DOUBLE) AS refund_amount,
       CAST(round(rev, 2) AS DOUBLE) AS recognized_revenue,
       CASE WHEN rev <> 0 THEN {pct(cents('ref'), cents('rev'))} END AS refund_share_percent
FROM r LEFT JOIN e USING (month) ORDER BY r.month
"""


def refund_reconciliation(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Money received and given back per order that has a refund or a refunded payment.

    Refunded payments count as received, since the money came in first. Finds
    orders refunded too much, and orders marked refunded without any refund.
    """
    status, nothing = F.col("payment_status"), F.lit(0).cast(FINE)
    received = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(status.isin("paid", "refunded"), F.col("payment_amount").cast(FINE))).alias("_in"),
        F.coalesce(F.bool_or(status == "refunded"), F.lit(False)).alias("_marked"),
    )
    returned = refunds.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("refund_amount").cast(FINE)).alias("_out"), F.lit(True).alias("_refunded")
    )
    both = received.join(returned, "order_id", "full").where(F.col("_marked") | F.col("_refunded")).select(
        "order_id", F.round(F.coalesce("_in", nothing), 2).alias("_in"), F.round(F.coalesce("_out", nothing), 2).alias("_out")
    )
    return both.select(
        "order_id",
        F.col("_in").cast("double").alias("received_amount"),
        F.col("_out").cast("double").alias("refunded_amount"),
        (F.col("_in") - F.col("_out")).cast("double").alias("kept_amount"),
        F.when(F.col("_out") <= 0, "not_refunded")
        .when(F.col("_out") > F.col("_in"), "over_refunded")
        .when(F.col("_out") == F.col("_in"), "full")
        .otherwise("partial")
        .alias("refund_status"),
    )


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """Per method of a failed first attempt: how many orders a later attempt paid, and the money recovered or lost.

    An order's first and first paid attempts are minima over (landed_at,
    payment_id), so they combine before the shuffle and need no window.
    """
    attempt = F.struct("landed_at", "payment_id", "payment_method", "payment_status", "payment_amount")
    failed = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(attempt).alias("first"),
            F.min(F.when(F.col("payment_status") == "paid", attempt)).alias("paid"),
            F.count(F.lit(1)).alias("attempts"),
        )
        .where(F.col("first.payment_status") == "failed")
    )
    recovered = F.col("paid").isNotNull()
    money = lambda c: to_double(F.coalesce(F.sum(c.cast(FINE)), F.lit(0).cast(FINE)))
    per = failed.groupBy(F.col("first.payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("failed_orders"),
        F.count_if(F.col("attempts") > 1).alias("retried_orders"),
        F.count_if(recovered).alias("recovered_orders"),
        money(F.col("paid.payment_amount")).alias("recovered_amount"),
        money(F.when(~recovered, F.col("first.payment_amount"))).alias("lost_amount"),
    )
    return per.select(
        "payment_method", "failed_orders", "retried_orders", "recovered_orders",
        percent(F.col("recovered_orders"), F.col("failed_orders")).alias("recovery_percent"),
        "recovered_amount", "lost_amount",
    ).orderBy(F.asc_nulls_last("payment_method"))


REFUND_RECONCILIATION_SQL = f"""
WITH p AS (SELECT order_id, bool_or(payment_status = 'refunded') AS marked,
                  sum(CASE WHEN payment_status IN ('paid', 'refunded') THEN CAST(payment_amount AS DECIMAL(38,6)) END) AS received
           FROM ({CLEAN_PAYMENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, true AS has_refund, sum(CAST(refund_amount AS DECIMAL(38,6))) AS refunded
      FROM ({CLEAN_REFUNDS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (SELECT order_id, round(COALESCE(received, 0), 2) AS a, round(COALESCE(refunded, 0), 2) AS b
      FROM p FULL JOIN r USING (order_id) WHERE COALESCE(marked, false) OR COALESCE(has_refund, false))
SELECT order_id, CAST(a AS DOUBLE) AS received_amount, CAST(b AS DOUBLE) AS refunded_amount, CAST(a - b AS DOUBLE) AS kept_amount,
       CASE WHEN b <= 0 THEN 'not_refunded' WHEN b > a THEN 'over_refunded' WHEN b = a THEN 'full' ELSE 'partial' END AS refund_status
FROM b
"""

FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, payment_id) AS n
           FROM ({CLEAN_PAYMENTS_SQL}) WHERE order_id IS NOT NULL),
f AS (SELECT order_id, payment_method, payment_amount FROM a WHERE n = 1 AND payment_status = 'failed'),
l AS (SELECT order_id, count(*) AS further, min(CASE WHEN payment_status = 'paid' THEN n END) AS paid_n FROM a WHERE n > 1 GROUP BY order_id),
o AS (SELECT f.*, l.further, l.paid_n, p.payment_amount AS paid_amount
      FROM f LEFT JOIN l USING (order_id) LEFT JOIN a p ON p.order_id = f.order_id AND p.n = l.paid_n)
SELECT payment_method, count(*) AS failed_orders, count(further) AS retried_orders, count(paid_n) AS recovered_orders,
       {pct('count(paid_n)', 'count(*)')} AS recovery_percent,
       CAST(round(COALESCE(sum(CAST(paid_amount AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS recovered_amount,
       CAST(round(COALESCE(sum(CASE WHEN paid_n IS NULL THEN CAST(payment_amount AS DECIMAL(38,6)) END), 0), 2) AS DOUBLE) AS lost_amount
FROM o GROUP BY payment_method ORDER BY payment_method NULLS LAST
"""
