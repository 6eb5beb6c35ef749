"""Compare snapshots of the fact, so that copies and reports can follow its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import RAW_CLOCK_SQL
from ledgerlake.operators.fact import FACT_SALES_SQL
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sources.versions import VersionedPartitions

#: Columns that show any one of an order's payments or refunds; another choice is no change.
REPRESENTATIVES = ("payment_method", "payment_status", "refund_reason")
COMPARED = [c for c in FACT_COLUMNS if c not in (*REPRESENTATIVES, "order_item_id")]
#: Sums of amounts without exact cents.
ROUNDED = ("payment_amount", "total_refund_amount")


def changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """(order_item_id, order_id, change_type, changed_columns, old_revenue, new_revenue) of the lines that differ.

    ``change_type`` is insert, delete or update; ``changed_columns`` names what
    an update changed, in the fact's column order. NULLs are equal.
    """
    side = lambda fact, name: fact.select("order_item_id", F.struct(*COMPARED).alias(name))
    both = side(old, "old").join(side(new, "new"), "order_item_id", "full_outer")

    def differs(column: str) -> F.Column:
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        if column in ROUNDED:
            a, b = F.round(a, 2), F.round(b, 2)
        return F.when(~a.eqNullSafe(b), column)

    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    none = F.array().cast("array<string>")
    columns = F.when(F.col("old").isNull() | F.col("new").isNull(), none).otherwise(F.array_compact(F.array(*map(differs, COMPARED))))
    found = both.withColumn("change_type", kind).withColumn("changed_columns", columns)
    return found.where((F.col("change_type") != "update") | (F.size("changed_columns") > 0)).select(
        "order_item_id", F.when(F.col("change_type") == "delete", F.col("old.order_id")).otherwise(F.col("new.order_id")).alias("order_id"),
        "change_type", "changed_columns", F.col("old.recognized_revenue").alias("old_revenue"), F.col("new.recognized_revenue").alias("new_revenue"),
    )


def changes_between(table: VersionedPartitions, old: dict[str, str], new: dict[str, str]) -> DataFrame:
    """The lines that differ between two snapshots of a fact; lines that both share are not compared."""
    return changed_lines(*table.difference(old, new))


def fact_before_sql(time: str) -> str:
    """The fact over the raw rows that landed before ``time``."""
    return RAW_CLOCK_SQL.format(time=time) + FACT_SALES_SQL.lstrip().removeprefix("WITH")


def _differs_sql(column: str) -> str:
    a, b = (f"round({s}.{column}, 2)" if column in ROUNDED else f"{s}.{column}" for s in "on")
    return f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{column}' END"


# Reference SQL (DuckDB dialect) over the raw tables: December 2026's changes.
FACT_CHANGE_FEED_SQL = f"""
WITH o AS ({fact_before_sql('2026-12-01')}), n AS ({fact_before_sql('2027-01-01')}),
d AS (
  SELECT coalesce(n.order_item_id, o.order_item_id) AS order_item_id, coalesce(n.order_id, o.order_id) AS order_id,
         CASE WHEN o.order_item_id IS NULL THEN 'insert' WHEN n.order_item_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
         CASE WHEN o.order_item_id IS NULL OR n.order_item_id IS NULL THEN []
              ELSE list_filter([{', '.join(map(_differs_sql, COMPARED))}], lambda c: c IS NOT NULL) END AS changed_columns,
         o.recognized_revenue AS old_revenue, n.recognized_revenue AS new_revenue
  FROM o FULL JOIN n ON o.order_item_id = n.order_item_id)
SELECT * FROM d WHERE change_type <> 'update' OR len(changed_columns) > 0
"""
