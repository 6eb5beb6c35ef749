"""Month-end close: revenue as it stood when each month closed, beside what it is now.

Building the fact anew for every month would read all tables once per month.
Instead, every raw version gets the time during which it was the current one,
and each order version carries the closing time of its own month. One join over
these intervals then finds the lines and payments that were current at the
close, for all months together. The present is one more closing time, at the
end of all intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import CENTS, money_sum
from ledgerlake.functions.parsing import utc_midnight
from ledgerlake.operators.cleaning import parse_date_sql, type_order_items, type_orders, type_payments
from ledgerlake.operators.fact import with_revenue
from ledgerlake.operators.history import in_force
from ledgerlake.plans.metrics import month_key

#: A closing time after all landings: what is current then is current now.
NOW = "9999-12-31"


def _at_close(closing: F.Column) -> F.Column:
    """Whether a version was current just before the closing time: one landed then is too late."""
    return (F.col("valid_from") < closing) & (F.col("valid_to").isNull() | (F.col("valid_to") >= closing))


def revenue_restatement_by_month(raw_orders: DataFrame, raw_order_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """(month, closed_lines, current_lines, closed_revenue, current_revenue, adjustment) per month of order date.

    A month closes at 00:00 UTC on the first day of the next one.
    """
    versions = in_force(raw_orders, "order_id")
    typed = type_orders(versions.withColumn("landed_at", F.struct("valid_from", "valid_to"))).select(
        "order_id", "order_date", "order_status", "landed_at.valid_from", "landed_at.valid_to"
    )
    midnight = utc_midnight(F.add_months(F.trunc("order_date", "month"), 1))
    closing_time = lambda closed, time: F.struct(F.lit(closed).alias("closed"), time.alias("closing"))
    closings = F.explode(F.array(closing_time(True, midnight), closing_time(False, F.lit(NOW).cast("timestamp"))))
    orders = typed.where(F.col("order_date").isNotNull()).select("*", closings.alias("at")).where(_at_close(F.col("at.closing"))).select(
        "order_id", "at.closed", "at.closing", month_key(F.year("order_date"), F.month("order_date")).alias("month"),
        (F.col("order_status") == "completed").alias("is_completed_order"),
    )
    current = lambda raw, key, typed: typed(in_force(raw, key).withColumn("landed_at", F.struct("valid_from", "valid_to"))).select("*", "landed_at.*").drop("landed_at")
    closing = orders.select("order_id", "closed", "closing")
    paid = (
        current(raw_payments, "payment_id", type_payments).join(closing, "order_id").where(_at_close(F.col("closing")))
        .groupBy("order_id", "closed").agg(F.bool_or(F.coalesce(F.col("payment_status") == "paid", F.lit(False))).alias("is_paid_order"))
    )
    lines = current(raw_order_items, "order_item_id", type_order_items).join(orders, "order_id").where(_at_close(F.col("closing")))
    sold = with_revenue(lines.join(paid, ["order_id", "closed"], "left"))
    of = lambda closed, value: F.when(F.col("closed") == closed, value)
    sums = sold.groupBy("month").agg(
        F.count(of(True, F.lit(1))).alias("closed_lines"), F.count(of(False, F.lit(1))).alias("current_lines"),
        money_sum(of(True, F.col("recognized_revenue"))).alias("closed"), money_sum(of(False, F.col("recognized_revenue"))).alias("current"),
    )
    closed, now = (F.coalesce(c, F.lit(0).cast(CENTS)) for c in ("closed", "current"))
    return sums.select(
        "month", "closed_lines", "current_lines", closed.cast("double").alias("closed_revenue"), now.cast("double").alias("current_revenue"),
        (now - closed).cast("double").alias("adjustment"),
    ).orderBy("month")


# Reference SQL (DuckDB dialect) over the raw tables: for every month, the tables as they stood when it closed.
REVENUE_RESTATEMENT_BY_MONTH_SQL = f"""
WITH closes AS (
  SELECT DISTINCT date_trunc('month', d)::DATE AS m, timezone('UTC', (date_trunc('month', d) + INTERVAL 1 MONTH)::TIMESTAMP) AS close, true AS closed
  FROM (SELECT {parse_date_sql('order_date')} AS d FROM raw_orders) WHERE d IS NOT NULL
  UNION ALL SELECT NULL, TIMESTAMPTZ '9999-12-31 00:00:00+00', false),
o AS (SELECT * FROM (SELECT r.*, m, close, closed, row_number() OVER (PARTITION BY order_id, m ORDER BY landed_at DESC, customer_id NULLS LAST,
        order_date NULLS LAST, order_status NULLS LAST, region NULLS LAST) AS n FROM raw_orders r JOIN closes ON landed_at < close) WHERE n = 1),
i AS (SELECT * FROM (SELECT r.*, m, row_number() OVER (PARTITION BY order_item_id, m ORDER BY landed_at DESC, order_id NULLS LAST,
        product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST) AS n FROM raw_order_items r JOIN closes ON landed_at < close) WHERE n = 1 AND quantity > 0),
p AS (SELECT order_id, m, bool_or(lower(payment_status) = 'paid') AS paid FROM (
        SELECT r.*, m, row_number() OVER (PARTITION BY payment_id, m ORDER BY landed_at DESC, order_id NULLS LAST,
        payment_method NULLS LAST, payment_status NULLS LAST, amount NULLS LAST) AS n FROM raw_payments r JOIN closes ON landed_at < close) WHERE n = 1 GROUP BY ALL),
f AS (SELECT strftime({parse_date_sql('order_date')}, '%Y-%m') AS month, closed,
        CASE WHEN lower(order_status) = 'completed' AND paid THEN round(CAST(quantity * unit_price AS DECIMAL(38,10)), 2) ELSE 0 END AS revenue
      FROM i JOIN o ON i.order_id = o.order_id AND i.m IS NOT DISTINCT FROM o.m
      LEFT JOIN p ON i.order_id = p.order_id AND i.m IS NOT DISTINCT FROM p.m
      WHERE {parse_date_sql('order_date')} IS NOT NULL AND (NOT closed OR date_trunc('month', {parse_date_sql('order_date')}) = o.m)),
s AS (SELECT month, count(*) FILTER (closed) AS closed_lines, count(*) FILTER (NOT closed) AS current_lines,
        coalesce(sum(revenue) FILTER (closed), 0) AS a, coalesce(sum(revenue) FILTER (NOT closed), 0) AS b FROM f GROUP BY month)
SELECT month, closed_lines, current_lines, a::DOUBLE AS closed_revenue, b::DOUBLE AS current_revenue, (b - a)::DOUBLE AS adjustment FROM s ORDER BY month
"""
