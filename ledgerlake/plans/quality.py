"""Load validation over the raw tables: profiles, duplicates, orphans, quarantine, lateness.

Duplicate analysis first collapses exact repeats with a grouped count over
(key, row fingerprint): a 128-bit hash of all columns stands in for the row,
so the shuffle carries a few bytes per row instead of the whole row, and
Spark pre-aggregates on the map side, so a row repeated millions of times
becomes one row per task before the shuffle. Only then does it group by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import is_numeric_text, parse_decimal_id, parse_iso_date, utc_date
from ledgerlake.operators.dedup import row_fingerprint
from ledgerlake.operators.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_REFUNDS_SQL,
    parse_date_sql,
    parse_id_sql,
)
from ledgerlake.schemas import RAW_DATE_COLUMNS, RAW_KEYS, RAW_SCHEMAS

VALID_STATUSES = ("completed", "cancelled", "pending")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_date(col: str) -> Column:
    return F.col(col).isNotNull() & parse_iso_date(F.col(col)).isNull()


def _extra_checks(table: str) -> dict[str, Column]:
    checks: dict[str, Column] = {}
    if table in RAW_DATE_COLUMNS:
        c = RAW_DATE_COLUMNS[table]
        checks[f"bad_date_{c}"] = _bad_date(c)
    if table == "raw_orders":
        checks["bad_customer_id"] = F.col("customer_id").isNotNull() & parse_decimal_id(
            F.col("customer_id")
        ).isNull()
    if table == "raw_order_items":
        checks["bad_quantity"] = ~F.coalesce(F.col("quantity") > 0, F.lit(False))
    return checks


def _as_checks(table: str, totals: DataFrame) -> DataFrame:
    """One row per column of the single row ``totals``."""
    named = [x for name in totals.columns for x in (F.lit(name), F.col(name).cast("bigint"))]
    return totals.select(F.lit(table).alias("table_name"), F.stack(F.lit(len(totals.columns)), *named).alias("check_name", "failed_rows"))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) with the number of failing rows; every check present.

    What a row shows by itself is counted in one pass without a shuffle. Only
    the comparison of rows with each other groups them, by key and fingerprint.
    These few numbers are all that a task has to hold of its rows.
    """
    parts = []
    for table, df in tables.items():
        key = RAW_KEYS[table]
        checks = {f"null_{c}": F.col(c).isNull() for c in df.columns}
        checks.update(_extra_checks(table))
        by_row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(failed).alias(name) for name, failed in checks.items()])
        per_key = df.select(key, *row_fingerprint(df)).groupBy(key, "_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_m")).groupBy(key).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_m").alias("_rows")
        )
        by_key = per_key.agg(
            F.coalesce(F.sum(F.col("_rows") - F.col("_versions")), F.lit(0)).alias("repeated_rows"),
            F.coalesce(F.sum(F.when(F.col("_versions") > 1, F.col("_rows"))), F.lit(0)).alias("versioned_key_rows"),
        )
        parts += [_as_checks(table, by_row), _as_checks(table, by_key)]
    return _union_all(parts)


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every raw key seen in more than one row, with its row and version counts and landing span."""
    parts = []
    for table, df in tables.items():
        key = RAW_KEYS[table]
        counted = df.select(key, "landed_at", *row_fingerprint(df)).groupBy(key, "_fp1", "_fp2").agg(
            F.count(F.lit(1)).alias("_m"), F.min("landed_at").alias("landed_at")
        )
        per_key = counted.groupBy(key).agg(
            F.sum("_m").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        parts.append(
            per_key.where(F.col("row_count") > 1).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                "row_count",
                "distinct_versions",
                "first_landed_at",
                "last_landed_at",
            )
        )
    return _union_all(parts)


def quarantine_rules(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """One row per raw row and rule it fails: table_name, row_key, reason, landed_at."""
    status = F.lower(F.col("order_status"))
    order_rules = {
        "bad_order_date": parse_iso_date(F.col("order_date")).isNull(),
        "bad_customer_id": ~F.coalesce(is_numeric_text(F.col("customer_id")), F.lit(False)),
        "bad_status": ~F.coalesce(status.isin(*VALID_STATUSES), F.lit(False)),
    }
    known_orders = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    items = raw_items.join(
        known_orders.withColumn("_known", F.lit(True)), "order_id", "left"
    )
    item_rules = {
        "bad_quantity": ~F.coalesce(F.col("quantity") > 0, F.lit(False)),
        "missing_price": F.col("unit_price").isNull(),
        "orphan_order": F.col("_known").isNull(),
    }

    def flagged(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
        reasons = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
            lambda r: r.isNotNull(),
        )
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("bigint").alias("row_key"),
            F.explode(reasons).alias("reason"),
            "landed_at",
        )

    return flagged(raw_orders, "raw_orders", "order_id", order_rules).unionByName(
        flagged(items, "raw_order_items", "order_item_id", item_rules)
    )


def passing_rows(raw_orders: DataFrame, raw_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw order and line rows that fail no quarantine rule, unchanged."""
    status = F.lower(F.col("order_status"))
    good_orders = raw_orders.where(
        parse_iso_date(F.col("order_date")).isNotNull()
        & F.coalesce(is_numeric_text(F.col("customer_id")), F.lit(False))
        & F.coalesce(status.isin(*VALID_STATUSES), F.lit(False))
    )
    known = raw_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    good_items = raw_items.where(
        F.coalesce(F.col("quantity") > 0, F.lit(False)) & F.col("unit_price").isNotNull()
    ).join(known, "order_id", "left_semi").select(*raw_items.columns)
    return good_orders, good_items


def referential_integrity_report(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
) -> DataFrame:
    """Per relation: non-NULL references, those pointing at nothing, and their distinct values."""

    def check(name: str, child: DataFrame, ref: str, parent: DataFrame, pkey: str) -> DataFrame:
        refs = child.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
        keys = parent.select(F.col(pkey).alias("_ref"), F.lit(True).alias("_hit"))
        # Count per reference value first, so a hot value is one row in the join.
        per_value = refs.groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
        joined = per_value.join(keys, "_ref", "left")
        return joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(
                "orphan_rows"
            ),
            F.count(F.when(F.col("_hit").isNull(), 1)).cast("bigint").alias("orphan_keys"),
        ).select(F.lit(name).alias("relation"), "child_rows", "orphan_rows", "orphan_keys")

    return _union_all(
        [
            check("order_items.order_id", items, "order_id", orders, "order_id"),
            check("order_items.product_id", items, "product_id", products, "product_id"),
            check("orders.customer_id", orders, "customer_id", customers, "customer_id"),
            check("payments.order_id", payments, "order_id", orders, "order_id"),
            check("refunds.order_id", refunds, "order_id", orders, "order_id"),
        ]
    )


def late_arrival_report(raw_orders: DataFrame, raw_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per table and landing day: rows, rows landing over 2 days late, rows without an event date."""
    order_rows = raw_orders.select(
        F.lit("raw_orders").alias("table_name"),
        "landed_at",
        parse_iso_date(F.col("order_date")).alias("_event"),
    )
    item_rows = raw_items.select("order_id", "landed_at").join(
        clean_orders.select("order_id", F.col("order_date").alias("_event")), "order_id", "left"
    ).select(F.lit("raw_order_items").alias("table_name"), "landed_at", "_event")
    rows = order_rows.unionByName(item_rows).withColumn(
        "landed_date", utc_date(F.col("landed_at"))
    ).withColumn("_delay", F.datediff("landed_date", "_event"))
    return rows.groupBy("table_name", "landed_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_delay") > 2, 1)).cast("bigint").alias("late_rows"),
        F.count(F.when(F.col("_event").isNull(), 1)).cast("bigint").alias("unknown_event_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables.
# ---------------------------------------------------------------------------


def _data_quality_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        key = RAW_KEYS[table]
        cols = schema.fieldNames()
        parts.append(f"SELECT '{table}', 'rows', count(*) FROM {table}")
        parts.append(
            f"SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
        )
        parts.append(
            f"SELECT '{table}', 'versioned_key_rows', COALESCE((SELECT sum(n) FROM "
            f"(SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}) a JOIN "
            f"(SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1) b "
            f"USING ({key})), 0)"
        )
        for c in cols:
            parts.append(f"SELECT '{table}', 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {table}")
        if table in RAW_DATE_COLUMNS:
            c = RAW_DATE_COLUMNS[table]
            parts.append(
                f"SELECT '{table}', 'bad_date_{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {parse_date_sql(c)} IS NULL) FROM {table}"
            )
        if table == "raw_orders":
            parts.append(
                f"SELECT '{table}', 'bad_customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL AND "
                f"({parse_id_sql('customer_id')}) IS NULL) FROM {table}"
            )
        if table == "raw_order_items":
            parts.append(
                f"SELECT '{table}', 'bad_quantity', count(*) FILTER (WHERE NOT COALESCE(quantity > 0, false)) FROM {table}"
            )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT col0 AS table_name, col1 AS check_name, CAST(col2 AS BIGINT) AS failed_rows FROM ({body}) AS t(col0, col1, col2)"


DATA_QUALITY_REPORT_SQL = _data_quality_sql()


def _duplicate_key_sql() -> str:
    parts = []
    for table in RAW_SCHEMAS:
        key = RAW_KEYS[table]
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(r.{key} AS BIGINT) AS key_value, r.row_count, "
            f"v.distinct_versions, r.first_landed_at, r.last_landed_at FROM "
            f"(SELECT {key}, CAST(count(*) AS BIGINT) AS row_count, min(landed_at) AS first_landed_at, "
            f"max(landed_at) AS last_landed_at FROM {table} GROUP BY {key} HAVING count(*) > 1) r JOIN "
            f"(SELECT {key}, CAST(count(*) AS BIGINT) AS distinct_versions FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {key}) v USING ({key})"
        )
    return "\nUNION ALL ".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicate_key_sql()

_NUMERIC_RE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_TRIMMED_ID = r"regexp_replace(customer_id, '^\s+|\s+$', '', 'g')"

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'raw_orders' AS table_name, order_id AS row_key, 'bad_order_date' AS reason, landed_at
FROM raw_orders WHERE {parse_date_sql('order_date')} IS NULL
UNION ALL
SELECT 'raw_orders', order_id, 'bad_customer_id', landed_at
FROM raw_orders WHERE NOT COALESCE(regexp_matches({_TRIMMED_ID}, '{_NUMERIC_RE}'), false)
UNION ALL
SELECT 'raw_orders', order_id, 'bad_status', landed_at
FROM raw_orders WHERE NOT COALESCE(lower(order_status) IN ('completed', 'cancelled', 'pending'), false)
UNION ALL
SELECT 'raw_order_items', order_item_id, 'bad_quantity', landed_at
FROM raw_order_items WHERE NOT COALESCE(quantity > 0, false)
UNION ALL
SELECT 'raw_order_items', order_item_id, 'missing_price', landed_at
FROM raw_order_items WHERE unit_price IS NULL
UNION ALL
SELECT 'raw_order_items', order_item_id, 'orphan_order', landed_at
FROM raw_order_items i WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
"""


def _integrity_sql() -> str:
    rels = [
        ("order_items.order_id", CLEAN_ORDER_ITEMS_SQL, "order_id", CLEAN_ORDERS_SQL, "order_id"),
        ("order_items.product_id", CLEAN_ORDER_ITEMS_SQL, "product_id", CLEAN_PRODUCTS_SQL, "product_id"),
        ("orders.customer_id", CLEAN_ORDERS_SQL, "customer_id", CLEAN_CUSTOMERS_SQL, "customer_id"),
        ("payments.order_id", CLEAN_PAYMENTS_SQL, "order_id", CLEAN_ORDERS_SQL, "order_id"),
        ("refunds.order_id", CLEAN_REFUNDS_SQL, "order_id", CLEAN_ORDERS_SQL, "order_id"),
    ]
    parts = []
    for name, child, ref, parent, pkey in rels:
        parts.append(
            f"SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
            f"CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT CASE WHEN p.k IS NULL THEN c.r END) AS BIGINT) AS orphan_keys "
            f"FROM (SELECT {ref} AS r FROM ({child}) WHERE {ref} IS NOT NULL) c "
            f"LEFT JOIN (SELECT {pkey} AS k FROM ({parent})) p ON c.r = p.k"
        )
    return "\nUNION ALL ".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _integrity_sql()

LATE_ARRIVAL_REPORT_SQL = f"""
WITH u AS (
  SELECT 'raw_orders' AS table_name, landed_at, {parse_date_sql('order_date')} AS ev FROM raw_orders
  UNION ALL
  SELECT 'raw_order_items', r.landed_at, c.order_date FROM raw_order_items r LEFT JOIN ({CLEAN_ORDERS_SQL}) c USING (order_id)),
d AS (SELECT table_name, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, ev FROM u)
SELECT table_name, landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', ev, landed_date) > 2) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE ev IS NULL) AS BIGINT) AS unknown_event_rows,
       CAST(max(date_diff('day', ev, landed_date)) AS INTEGER) AS max_delay_days
FROM d GROUP BY table_name, landed_date
"""

RAW_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_SCHEMAS
)
