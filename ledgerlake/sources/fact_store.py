"""Write and read the curated fact as Parquet partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import FACT_PARTITION_COLUMNS, FACT_SCHEMA


def write_fact_partitioned(fact: DataFrame, target: str) -> str:
    """Replace the whole fact under ``target``, one folder per year and month.

    Rows are rebalanced on the partition columns first, so each month is
    written by few tasks, and adaptive execution splits a large month into
    files of the advisory size instead of funnelling it through one task.
    Lines without a date land in the default (NULL) partition. The overwrite
    is static, so every earlier partition is removed; a rerun after a stop
    rewrites the same fact.
    """
    (
        fact.hint("rebalance", *FACT_PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*FACT_PARTITION_COLUMNS)
        .parquet(target)
    )
    return target


def read_fact_partitioned(spark: SparkSession, target: str, more: str | None = None) -> DataFrame:
    """Read the fact back with partition discovery, in its documented order and types.

    The schema is given, so year and month come back as integers although
    they are folder names, and the default partition reads as NULL. ``more``
    declares columns that a variant of the fact has at its end.
    """
    schema = T.StructType([*FACT_SCHEMA.fields, *(T.StructType.fromDDL(more).fields if more else [])])
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def overwrite_fact_month(fact_month: DataFrame, target: str, year: int, month: int) -> str:
    """Replace exactly one year-month partition, leaving the others untouched.

    The rows are written without their partition columns straight into the
    partition's folder, so no other folder is listed, deleted or rewritten.
    """
    folder = f"{target.rstrip('/')}/order_year={year}/order_month={month}"
    (
        fact_month.where((F.col("order_year") == year) & (F.col("order_month") == month))
        .drop(*FACT_PARTITION_COLUMNS)
        .hint("rebalance")
        .write.mode("overwrite")
        .parquet(folder)
    )
    return folder


# Reference SQL (DuckDB dialect) over ``fact_sales``: the rebuilt month's rows.
REBUILD_FACT_MONTH_SQL = """
SELECT order_id, order_item_id, customer_id, region, order_date, order_status, product_id, category,
       quantity, line_item_revenue, recognized_revenue, is_refunded
FROM fact_sales WHERE order_year = 2026 AND order_month = 3
"""
