"""Clean the six raw tables into typed, one-row-per-key tables.

Each cleaner picks the current version of every key first (on the raw text,
before any typing, so the tie-break sees exactly what landed) and then types
and normalises that one row. Casting failures become NULL, never errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_decimal_id, parse_iso_date
from ledgerlake.operators.dedup import latest_per_key
from ledgerlake.schemas import RAW_TABLES


def type_customers(df: DataFrame) -> DataFrame:
    """Type and rename raw customer rows (no deduplication)."""
    return df.select(
        "customer_id",
        "customer_name",
        "email",
        F.col("state").alias("customer_state"),
        parse_iso_date(F.col("signup_date")).alias("signup_date"),
        "landed_at",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """customer_id, customer_name, email, customer_state, signup_date, landed_at."""
    return type_customers(latest_per_key(raw, "customer_id"))


def type_products(df: DataFrame) -> DataFrame:
    """Rename raw product rows; names and categories are kept exactly."""
    return df.select(
        "product_id",
        "product_name",
        "category",
        F.col("price").alias("catalog_price"),
        "landed_at",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """product_id, product_name, category, catalog_price, landed_at; text kept exactly."""
    return type_products(latest_per_key(raw, "product_id"))


def type_orders(df: DataFrame) -> DataFrame:
    """Type and normalise raw order rows (no deduplication)."""
    return df.select(
        "order_id",
        parse_decimal_id(F.col("customer_id")).alias("customer_id"),
        parse_iso_date(F.col("order_date")).alias("order_date"),
        F.lower("order_status").alias("order_status"),
        F.lower("region").alias("region"),
        "landed_at",
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """One current row per order; status and region lower-cased but not trimmed."""
    return type_orders(latest_per_key(raw, "order_id"))


def latest_order_items(raw: DataFrame) -> DataFrame:
    """The current version of every order line, before the quantity filter."""
    return latest_per_key(raw, "order_item_id")


def filter_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity is zero, negative or missing."""
    return lines.where(F.col("quantity") > 0)


def type_order_items(df: DataFrame) -> DataFrame:
    """Keep current line versions with a positive quantity, columns unchanged."""
    return filter_positive_quantity(df).select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "landed_at"
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Current line versions with a positive quantity; orphans and unknown products kept."""
    return type_order_items(latest_order_items(raw))


def type_payments(df: DataFrame) -> DataFrame:
    """Lower-case method and status and rename the amount of raw payment rows."""
    return df.select(
        "payment_id",
        "order_id",
        F.lower("payment_method").alias("payment_method"),
        F.lower("payment_status").alias("payment_status"),
        F.col("amount").alias("payment_amount"),
        "landed_at",
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per payment; method and status lower-cased, amount renamed."""
    return type_payments(latest_per_key(raw, "payment_id"))


def type_refunds(df: DataFrame) -> DataFrame:
    """Parse the date and lower-case the reason of raw refund rows."""
    return df.select(
        "refund_id",
        "order_id",
        parse_iso_date(F.col("refund_date")).alias("refund_date"),
        "refund_amount",
        F.lower("refund_reason").alias("refund_reason"),
        "landed_at",
    )


def clean_refunds(raw: DataFrame) -> DataFrame:
    """One row per refund; date parsed, reason lower-cased."""
    return type_refunds(latest_per_key(raw, "refund_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables as views) used by the
# tests to check the cleaners independently of Spark.
# ---------------------------------------------------------------------------

_DATE_RE = r"^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$"


def _latest_sql(table: str, key: str, others: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    return (
        f"(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY landed_at DESC, {order}) AS rn_ FROM {table}) WHERE rn_ = 1)"
    )


def parse_date_sql(col: str) -> str:
    return f"try_cast(NULLIF(regexp_extract({col}, '{_DATE_RE}', 1), '') AS DATE)"


def parse_id_sql(col: str) -> str:
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({text}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
        f"THEN try_cast(trunc(try_cast({text} AS DECIMAL(38,10))) AS BIGINT) END"
    )


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, email, state AS customer_state,
       {parse_date_sql('signup_date')} AS signup_date, landed_at
FROM {_latest_sql('raw_customers', 'customer_id', ['customer_name', 'email', 'state', 'signup_date'])}
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, price AS catalog_price, landed_at
FROM {_latest_sql('raw_products', 'product_id', ['product_name', 'category', 'price'])}
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, {parse_id_sql('customer_id')} AS customer_id, {parse_date_sql('order_date')} AS order_date,
       lower(order_status) AS order_status, lower(region) AS region, landed_at
FROM {_latest_sql('raw_orders', 'order_id', ['customer_id', 'order_date', 'order_status', 'region'])}
"""

LATEST_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, landed_at
FROM {_latest_sql('raw_order_items', 'order_item_id', ['order_id', 'product_id', 'quantity', 'unit_price'])}
"""

CLEAN_ORDER_ITEMS_SQL = f"SELECT * FROM ({LATEST_ORDER_ITEMS_SQL}) WHERE quantity > 0"

CLEAN_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, lower(payment_method) AS payment_method,
       lower(payment_status) AS payment_status, amount AS payment_amount, landed_at
FROM {_latest_sql('raw_payments', 'payment_id', ['order_id', 'payment_method', 'payment_status', 'amount'])}
"""

CLEAN_REFUNDS_SQL = f"""
SELECT refund_id, order_id, {parse_date_sql('refund_date')} AS refund_date, refund_amount,
       lower(refund_reason) AS refund_reason, landed_at
FROM {_latest_sql('raw_refunds', 'refund_id', ['order_id', 'refund_date', 'refund_amount', 'refund_reason'])}
"""

#: Opens a query over the raw tables as they stood before ``time`` (UTC); more common table expressions follow.
RAW_CLOCK_SQL = "WITH " + "".join(
    f"{table} AS (SELECT * FROM main.{table} WHERE landed_at < TIMESTAMPTZ '{{time}} 00:00:00+00')," for table in RAW_TABLES
)
