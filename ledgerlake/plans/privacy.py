"""Privacy retention: remove personal data of inactive customers from the stored customer table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL

#: Columns that identify a person.
PERSONAL = ("customer_name", "email")


def anonymized_customers(raw_customers: DataFrame, customers: DataFrame, orders: DataFrame, active_since: dt.date) -> DataFrame:
    """All rows of ``raw_customers``; those of inactive customers have no name and no email address.

    A customer is active who signed up or ordered on or after ``active_since``,
    by the cleaned tables ``customers`` and ``orders``. Nothing else changes,
    and older versions and repeated rows stay.
    """
    since = F.lit(active_since)
    active = customers.where(F.col("signup_date") >= since).select("customer_id").unionByName(
        orders.where(F.col("order_date") >= since).select("customer_id")
    )
    marked = raw_customers.join(active.where("customer_id IS NOT NULL").distinct().withColumn("_active", F.lit(True)), "customer_id", "left")
    hidden = {c: F.when(F.col("_active"), F.col(c)) for c in PERSONAL}
    return marked.withColumns(hidden).select(*raw_customers.columns)


# Reference SQL (DuckDB dialect) over the raw tables, for activity since 2026.
ANONYMIZE_INACTIVE_CUSTOMERS_SQL = f"""
WITH active AS (
  SELECT customer_id FROM ({CLEAN_CUSTOMERS_SQL}) WHERE signup_date >= DATE '2026-01-01'
  UNION SELECT customer_id FROM ({CLEAN_ORDERS_SQL}) WHERE order_date >= DATE '2026-01-01'),
r AS (SELECT *, coalesce(customer_id IN (SELECT customer_id FROM active WHERE customer_id IS NOT NULL), false) AS a FROM raw_customers)
SELECT customer_id, CASE WHEN a THEN customer_name END AS customer_name, CASE WHEN a THEN email END AS email, state, signup_date, landed_at FROM r
"""
