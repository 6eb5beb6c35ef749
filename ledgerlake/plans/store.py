"""The metric store: keyed, time-stamped metric items for dashboard lookup.

The store is a Parquet table ``metric_name, metric_key, last_updated,
payload`` partitioned by ``metric_name``. The payload is a JSON object of the
item's other attributes; each group declares the struct those attributes are
restored into (:data:`ledgerlake.schemas.METRIC_PAYLOAD_SCHEMAS`).

Replacing a group overwrites exactly that group's folder, so its stale keys
vanish, an empty result empties it, and the other groups' folders are never
touched. Lookups filter on ``metric_name`` and read only that folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import percent
from ledgerlake.plans import metrics
from ledgerlake.schemas import METRIC_PAYLOAD_SCHEMAS, METRIC_STORE_SCHEMA, NULL_METRIC_KEY


@dataclass(frozen=True)
class RefreshConfig:
    """Names and places recorded in the ``pipeline_status`` item of a refresh."""

    raw_database: str = "retail_raw"
    curated_database: str = "retail_curated"
    curated_table: str = "fact_sales"
    metric_table: str = "retail_analytics_metrics"
    curated_path: str = "fact_sales/"
    metric_store_path: str = "metric_store/"
    status: str = "metrics_loaded"


def canonical_json(struct_col: Column) -> Column:
    """JSON text of a struct with canonical numbers.

    Doubles are widened to decimals and the text goes through a variant, so
    whole values print as integers (``12``), others with their decimals
    (``12.5``), never in exponent form; NULL fields are omitted.
    """
    return F.to_json(F.parse_json(F.to_json(struct_col)))


def _payload_struct(df: DataFrame, columns: list[str]) -> Column:
    fields = []
    for c in columns:
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = col.cast("decimal(38,10)")
        fields.append(col.alias(c))
    return F.struct(*fields)


def metric_items(df: DataFrame, name: str, refreshed_at: dt.datetime) -> DataFrame:
    """Turn a result with a ``metric_key`` column into store items of group ``name``."""
    others = [c for c in df.columns if c != "metric_key"]
    return df.select(
        F.lit(name).alias("metric_name"),
        F.coalesce(F.col("metric_key").cast("string"), F.lit(NULL_METRIC_KEY)).alias("metric_key"),
        F.lit(refreshed_at).cast("timestamp").alias("last_updated"),
        canonical_json(_payload_struct(df, others)).alias("payload"),
    )


def pipeline_status(spark: SparkSession, config: RefreshConfig) -> DataFrame:
    """The one-row refresh manifest stored as group ``pipeline_status``."""
    values = {
        "metric_key": "latest",
        "raw_database": config.raw_database,
        "curated_database": config.curated_database,
        "curated_table": config.curated_table,
        "metric_table": config.metric_table,
        "curated_path": config.curated_path,
        "metric_store_path": config.metric_store_path,
        "status": config.status,
    }
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def metric_groups(
    fact: DataFrame, config: RefreshConfig | None = None, top_n: int = 10
) -> dict[str, DataFrame]:
    """The seven metric group results, each with a ``metric_key`` column."""
    config = config or RefreshConfig()
    spark = fact.sparkSession
    return {
        "summary": metrics.summary_metrics(fact),
        "monthly_revenue": metrics.monthly_revenue(fact),
        "revenue_by_category": metrics.revenue_by_category(fact),
        "top_products": metrics.top_products(fact, top_n),
        "refund_rate_by_category": metrics.refund_rate_by_category(fact),
        "orders_by_region": metrics.orders_by_region(fact),
        "pipeline_status": pipeline_status(spark, config),
    }


def _group_folder(store_path: str, name: str) -> str:
    return f"{store_path.rstrip('/')}/metric_name={name}"


def refresh_metric_store(
    fact: DataFrame,
    store_path: str,
    refreshed_at: dt.datetime,
    config: RefreshConfig | None = None,
) -> None:
    """Compute all seven groups and replace each group's folder in the store.

    One refresh time stamps every item. Each group is replaced on its own,
    so a group with no rows ends up empty and nothing stale survives.
    """
    groups = metric_groups(fact, config)
    # Each group is an independent job writing its own folder; submitting them
    # from separate driver threads lets their stages share the cluster.
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        pending = [
            pool.submit(replace_metric_group, metric_items(df, name, refreshed_at), store_path, name)
            for name, df in groups.items()
        ]
        for done in pending:
            done.result()


def replace_metric_group(items: DataFrame, store_path: str, name: str) -> None:
    """Overwrite one group's folder with ``items``; other groups are untouched."""
    (
        items.where(F.col("metric_name") == name)
        .select("metric_key", "last_updated", "payload")
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(_group_folder(store_path, name))
    )


def read_metric_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The whole store, ``metric_name`` discovered from the folder names."""
    return spark.read.schema(METRIC_STORE_SCHEMA).parquet(store_path).select(
        *METRIC_STORE_SCHEMA.fieldNames()
    )


def _typed(store: DataFrame, name: str) -> DataFrame:
    schema = METRIC_PAYLOAD_SCHEMAS[name]
    return store.where(F.col("metric_name") == name).withColumn(
        "_p", F.from_json("payload", schema)
    )


def get_metric_item(store: DataFrame, name: str, key: str) -> DataFrame:
    """The item with the full key, attributes restored as typed columns; zero or one row."""
    schema = METRIC_PAYLOAD_SCHEMAS[name]
    return (
        _typed(store, name)
        .where(F.col("metric_key") == key)
        .select("metric_name", "metric_key", "last_updated", *[F.col(f"_p.{f}") for f in schema.fieldNames()])
        .limit(1)
    )


def get_metric_group(store: DataFrame, name: str) -> DataFrame:
    """Every item of a group with typed attributes, ordered by ``metric_key``."""
    schema = METRIC_PAYLOAD_SCHEMAS[name]
    return (
        _typed(store, name)
        .select("metric_key", "last_updated", *[F.col(f"_p.{f}") for f in schema.fieldNames()])
        .orderBy("metric_key")
    )


SINGLE_ITEM_GROUPS = ("summary", "pipeline_status")


def export_metrics_json(store: DataFrame) -> DataFrame:
    """One JSON document per group, as the dashboard API serves it.

    Single-item groups become the item object itself; the others an
    ``{"items": [...]}`` list ordered by key. Item objects hold metric_name,
    metric_key, ISO-8601 UTC ``last_updated`` and the payload's fields.
    Grouping is by ``metric_name``, and each group's items are sorted inside
    the aggregate, so no item passes through the driver.
    """
    ts_text = F.date_format(
        F.to_utc_timestamp(F.col("last_updated"), F.current_timezone()),
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
    )
    head = F.to_json(
        F.struct(
            F.col("metric_name"), F.col("metric_key"), ts_text.alias("last_updated")
        )
    )
    # Splice the key fields and the payload's fields into one object.
    item = F.when(
        F.col("payload") == "{}", head
    ).otherwise(
        F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(","), F.expr("substring(payload, 2)"))
    )
    items = store.withColumn("_head", head).select(
        "metric_name", "metric_key", canonical_json_text(item).alias("item")
    )
    grouped = items.groupBy("metric_name").agg(
        F.sort_array(F.collect_list(F.struct("metric_key", "item"))).alias("items")
    )
    listed = F.concat(
        F.lit('{"items":['),
        F.array_join(F.transform("items", lambda s: s["item"]), ","),
        F.lit("]}"),
    )
    single = F.col("items")[0]["item"]
    return grouped.select(
        "metric_name",
        F.when(F.col("metric_name").isin(*SINGLE_ITEM_GROUPS), single).otherwise(listed).alias(
            "document"
        ),
    ).orderBy("metric_name")


def canonical_json_text(text: Column) -> Column:
    return F.to_json(F.parse_json(text))


def consistency_checks(store: DataFrame) -> DataFrame:
    """Check stored groups against the summary; one row per check with a verdict.

    Every source contributes rows of (check, expected part, actual part,
    items) to one long table, which a single grouped sum folds into the
    checks; no join is needed. NULL values count as 0.
    """
    money = "decimal(38,2)"
    summary = get_metric_item(store, "summary", "latest")
    zero = F.lit(None).cast(money)

    def part(df: DataFrame, check: str, expected=None, actual=None, items=None, lines=None, refunded=None):
        return df.select(
            F.lit(check).alias("check_name"),
            (expected if expected is not None else zero).cast(money).alias("e"),
            (actual if actual is not None else zero).cast(money).alias("a"),
            (items if items is not None else F.lit(0)).cast("bigint").alias("n"),
            (lines if lines is not None else F.lit(0)).cast("bigint").alias("l"),
            (refunded if refunded is not None else F.lit(0)).cast("bigint").alias("r"),
        )

    revenue_checks = [
        ("monthly_revenue_sum", "monthly_revenue"),
        ("category_revenue_sum", "revenue_by_category"),
        ("region_revenue_sum", "orders_by_region"),
    ]
    parts = []
    for check, group in revenue_checks:
        parts.append(part(summary, check, expected=F.col("total_revenue")))
        parts.append(part(get_metric_group(store, group), check, actual=F.col("revenue"), items=F.lit(1)))
    parts.append(part(summary, "region_orders_sum", expected=F.col("total_orders")))
    parts.append(
        part(get_metric_group(store, "orders_by_region"), "region_orders_sum", actual=F.col("total_orders"))
    )
    parts.append(part(summary, "refund_rate_rollup", expected=F.col("refund_rate_percent")))
    parts.append(
        part(
            get_metric_group(store, "refund_rate_by_category"),
            "refund_rate_rollup",
            lines=F.col("line_items"),
            refunded=F.col("refunded_line_items"),
        )
    )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    folded = long.groupBy("check_name").agg(
        F.coalesce(F.sum("e"), F.lit(0).cast(money)).alias("e"),
        F.coalesce(F.sum("a"), F.lit(0).cast(money)).alias("a"),
        F.sum("n").alias("n"),
        F.sum("l").alias("l"),
        F.sum("r").alias("r"),
    )
    is_rate = F.col("check_name") == "refund_rate_rollup"
    actual = F.when(is_rate, F.coalesce(percent(F.col("r"), F.col("l")), F.lit(0.0))).otherwise(
        F.round(F.col("a"), 2).cast("double")
    )
    is_revenue = F.col("check_name").isin(*[c for c, _ in revenue_checks])
    out = folded.select(
        "check_name", F.col("e").cast("double").alias("expected"), actual.alias("actual"), "n"
    )
    diff = F.abs(F.col("expected") - F.col("actual"))
    passed = F.when(is_revenue, diff <= F.lit(0.005) * F.col("n") + F.lit(0.01)).otherwise(
        F.col("expected") == F.col("actual")
    )
    return out.select("check_name", "expected", "actual", passed.alias("passed")).orderBy("check_name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``fact_sales`` for the typed lookups of
# a store refreshed at 2027-01-01T00:00:00Z.
# ---------------------------------------------------------------------------

GET_METRIC_ITEM_SQL = f"""
SELECT 'summary' AS metric_name, metric_key, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS last_updated,
       total_revenue, total_orders, avg_order_value, refund_rate_percent
FROM ({metrics.SUMMARY_METRICS_SQL})
"""

GET_METRIC_GROUP_SQL = f"""
SELECT COALESCE(metric_key, '{NULL_METRIC_KEY}') AS metric_key, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS last_updated,
       order_year, order_month, revenue
FROM ({metrics.MONTHLY_REVENUE_SQL}) ORDER BY metric_key
"""
