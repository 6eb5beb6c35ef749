"""Sketch-based and sampled summaries of the fact.

These trade exactness for fixed memory per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
from per-task partial sketches, so a region or month holding a third of all
rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import CENTS, money_sum, to_double
from ledgerlake.plans.sales import order_values


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative std. error ``rsd``)."""
    return (
        fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
        .orderBy("month")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per region, rank error about 1/accuracy."""
    q = order_values(fact).groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "region",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    ).orderBy(F.asc_nulls_last("region"))


def approx_heavy_hitter_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all fact lines, with their line counts.

    Product ids are a small domain, so the grouped count is pre-combined per
    task into one row per product and costs no more than a frequency sketch;
    its counts are exact, well inside the error a sketch would allow. The
    total is a scalar subquery, and the threshold is applied to each row.
    """
    counts = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("estimated_lines")
    )
    total_lines = fact.agg(F.count(F.lit(1))).scalar()
    return (
        counts.where(F.col("estimated_lines") >= F.lit(share) * total_lines)
        .select("product_id", F.col("estimated_lines").cast("bigint").alias("estimated_lines"))
        .orderBy(F.desc("estimated_lines"), "product_id")
    )


def _uniform(key: str, seed: int) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) per key."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def sampled_order_audit(fact: DataFrame, fraction: float = 0.01, seed: int = 20270101) -> DataFrame:
    """A stratified Bernoulli sample of orders per region, at least one order per region.

    Each order is kept independently with probability ``fraction`` from a
    hash of its id (reproducible across reruns and task retries). A region
    whose draw is empty contributes its order with the smallest draw. The
    per-region fallback is found with a grouped ``min_by``, not a window, so
    no region is ever gathered into one task.
    """
    orders = fact.groupBy("order_id", "region", "order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        to_double(money_sum("recognized_revenue", CENTS)).alias("revenue"),
    ).withColumn("_u", _uniform("order_id", seed))
    picked = orders.where(F.col("_u") < fraction)
    strata = orders.groupBy("region").agg(
        F.count(F.when(F.col("_u") < fraction, 1)).alias("_drawn"),
        F.min_by("order_id", F.struct("_u", "order_id")).alias("_fallback"),
    )
    fallback_ids = strata.where(F.col("_drawn") == 0).select(F.col("_fallback").alias("order_id"))
    fallback = orders.join(fallback_ids, "order_id", "left_semi")
    return picked.unionByName(fallback).select("order_id", "region", "order_date", "lines", "revenue")
