"""Order-level rollups of payments, refunds and lines.

Each is a single grouped aggregate on ``order_id``; Spark runs a partial
aggregate before the shuffle, so an order with very many rows costs one row
per map task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import FINE, to_double
from ledgerlake.operators.cleaning import CLEAN_ORDERS_SQL, CLEAN_PAYMENTS_SQL, LATEST_ORDER_ITEMS_SQL


def payments_by_order(payments: DataFrame) -> DataFrame:
    """One row per paid-for order from cleaned payments.

    payment_method and payment_status each take a non-NULL value of the
    order's payments (the smallest, so the choice is repeatable); the amount
    sums every payment whatever its status; the flags say whether some
    payment is ``paid`` or ``refunded``.
    """
    status = F.col("payment_status")
    return payments.groupBy("order_id").agg(
        F.min("payment_method").alias("payment_method"),
        F.min("payment_status").alias("payment_status"),
        to_double(F.sum(F.col("payment_amount").cast(FINE)), None).alias("payment_amount"),
        F.max(F.when(status == "paid", 1).otherwise(0)).alias("has_paid_payment"),
        F.max(F.when(status == "refunded", 1).otherwise(0)).alias("has_refunded_payment"),
    )


def refunds_by_order(refunds: DataFrame) -> DataFrame:
    """One row per refunded order: total amount, a reason and the latest refund date."""
    return refunds.groupBy("order_id").agg(
        to_double(F.sum(F.col("refund_amount").cast(FINE)), None).alias("total_refund_amount"),
        F.min("refund_reason").alias("refund_reason"),
        F.max("refund_date").alias("latest_refund_date"),
    )


def order_totals(latest_lines: DataFrame) -> DataFrame:
    """Amount due per order over all its current lines, invalid quantities included.

    Lines missing a quantity or a price are skipped; the total is floored at 0
    and rounded half up to cents; ``line_count`` counts every line.
    """
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(20,6)")
    due = F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,6)"))
    return latest_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        to_double(F.greatest(due, F.lit(0).cast("decimal(38,6)")), 2).alias("amount_due"),
    ).select("order_id", "line_count", "amount_due")


def refunded_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Refunded payments whose order exists, with the order's date."""
    return (
        payments.where(F.col("payment_status") == "refunded")
        .join(orders.select("order_id", "order_date"), "order_id", "inner")
        .select("payment_id", "order_id", "payment_amount", "order_date")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------

ORDER_TOTALS_SQL = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(round(greatest(COALESCE(sum(CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(38,6))), 0), 0), 2) AS DOUBLE)
         AS amount_due
FROM ({LATEST_ORDER_ITEMS_SQL}) GROUP BY order_id
"""

REFUNDED_PAYMENTS_SQL = f"""
SELECT p.payment_id, p.order_id, p.payment_amount, o.order_date
FROM ({CLEAN_PAYMENTS_SQL}) p JOIN ({CLEAN_ORDERS_SQL}) o USING (order_id)
WHERE p.payment_status = 'refunded'
"""
