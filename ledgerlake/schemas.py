"""Declared schemas of the raw landing tables, the curated fact and the metric store."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_refunds",
)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, ..."`` with the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw tables exactly as the shop exports them, plus the arrival time.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _struct(
        "customer_id BIGINT, customer_name STRING, email STRING, state STRING, "
        "signup_date STRING, landed_at TIMESTAMP"
    ),
    "raw_products": _struct(
        "product_id BIGINT, product_name STRING, category STRING, price DOUBLE, "
        "landed_at TIMESTAMP"
    ),
    "raw_orders": _struct(
        "order_id BIGINT, customer_id STRING, order_date STRING, order_status STRING, "
        "region STRING, landed_at TIMESTAMP"
    ),
    "raw_order_items": _struct(
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DOUBLE, landed_at TIMESTAMP"
    ),
    "raw_payments": _struct(
        "payment_id BIGINT, order_id BIGINT, payment_method STRING, payment_status STRING, "
        "amount DOUBLE, landed_at TIMESTAMP"
    ),
    "raw_refunds": _struct(
        "refund_id BIGINT, order_id BIGINT, refund_date STRING, refund_amount DOUBLE, "
        "refund_reason STRING, landed_at TIMESTAMP"
    ),
}

# The key of every raw table is its first column.
RAW_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Date columns that land as text and are parsed during cleaning.
RAW_DATE_COLUMNS: dict[str, str] = {
    "raw_customers": "signup_date",
    "raw_orders": "order_date",
    "raw_refunds": "refund_date",
}

FACT_SCHEMA = _struct(
    "order_id BIGINT, order_item_id BIGINT, customer_id BIGINT, customer_state STRING, "
    "region STRING, order_date DATE, order_year INT, order_month INT, order_status STRING, "
    "product_id BIGINT, product_name STRING, category STRING, quantity INT, "
    "unit_price DOUBLE, line_item_revenue DOUBLE, recognized_revenue DOUBLE, "
    "payment_method STRING, payment_status STRING, payment_amount DOUBLE, "
    "is_completed_order BOOLEAN, is_paid_order BOOLEAN, is_refunded BOOLEAN, "
    "total_refund_amount DOUBLE, refund_reason STRING, latest_refund_date DATE"
)
FACT_COLUMNS: list[str] = FACT_SCHEMA.fieldNames()
FACT_PARTITION_COLUMNS = ["order_year", "order_month"]

METRIC_STORE_SCHEMA = _struct(
    "metric_name STRING, metric_key STRING, last_updated TIMESTAMP, payload STRING"
)

# Attributes of each metric group, as restored from the JSON payload.
METRIC_PAYLOAD_SCHEMAS: dict[str, T.StructType] = {
    "summary": _struct(
        "total_revenue DOUBLE, total_orders BIGINT, avg_order_value DOUBLE, "
        "refund_rate_percent DOUBLE"
    ),
    "monthly_revenue": _struct("order_year INT, order_month INT, revenue DOUBLE"),
    "revenue_by_category": _struct("category STRING, revenue DOUBLE"),
    "top_products": _struct(
        "product_name STRING, category STRING, units_sold BIGINT, revenue DOUBLE"
    ),
    "refund_rate_by_category": _struct(
        "category STRING, line_items BIGINT, refunded_line_items BIGINT, "
        "refund_rate_percent DOUBLE"
    ),
    "orders_by_region": _struct("region STRING, total_orders BIGINT, revenue DOUBLE"),
    "pipeline_status": _struct(
        "raw_database STRING, curated_database STRING, curated_table STRING, "
        "metric_table STRING, curated_path STRING, metric_store_path STRING, status STRING"
    ),
}
METRIC_GROUPS = tuple(METRIC_PAYLOAD_SCHEMAS)
NULL_METRIC_KEY = "__null__"
