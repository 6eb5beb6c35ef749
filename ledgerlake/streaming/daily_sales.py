"""Streamed line units per order date, with lines that landed late kept apart.

Lines are the current versions of raw order lines with a positive quantity,
joined to the current versions of their orders for the order date. A line is
late when the UTC date it landed is more than three days after its order date;
late lines are counted, never dropped.

Lines and orders arrive in one stream, in any order. The result is maintained
by deltas: for the lines that a micro-batch changes, or whose order it gives
another date, what they contributed before is subtracted and what they
contribute now is added. A line whose order has not arrived yet contributes
nothing until it does. The small per-date result is written as a new version
together with the id of the micro-batch it includes; the state of lines and
orders is merged afterwards. A micro-batch replayed after a stop finds its id
recorded, skips the result update and only repeats the (idempotent) merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session
from ledgerlake.functions.parsing import utc_date
from ledgerlake.operators.cleaning import (
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    filter_positive_quantity,
    type_orders,
)
from ledgerlake.operators.dedup import latest_per_key
from ledgerlake.operators.state import CurrentVersions
from ledgerlake.schemas import RAW_SCHEMAS
from ledgerlake.streaming.sources import kept_tables, raw_streams

TABLES = ("raw_order_items", "raw_orders")
LATE_AFTER_DAYS = 3
RESULT_SCHEMA = "order_date DATE, lines BIGINT, units BIGINT, late_lines BIGINT, late_units BIGINT"


class DailySalesStream:
    def __init__(self, spark: SparkSession, source: str, root: str, buckets: int = 16) -> None:
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.lines = CurrentVersions(
            spark, f"{self.root}/state/raw_order_items", "order_item_id", RAW_SCHEMAS["raw_order_items"], buckets
        )
        self.orders = CurrentVersions(
            spark, f"{self.root}/state/raw_orders", "order_id", RAW_SCHEMAS["raw_orders"], buckets
        )
        self.marker = f"{self.root}/_result"

    def _recorded(self) -> tuple[int, str | None]:
        text = session.read_marker(self.spark, self.marker)
        if not text:
            return -1, None
        batch_id, path = text.strip().split("\t")
        return int(batch_id), path

    def result(self) -> DataFrame:
        _, path = self._recorded()
        if path is None:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        return self.spark.read.schema(RESULT_SCHEMA).parquet(path)

    def _contributions(self, lines: DataFrame, orders: DataFrame, sign: int) -> DataFrame:
        dated = filter_positive_quantity(lines).join(
            type_orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id", "inner"
        )
        late = F.datediff(utc_date(F.col("landed_at")), F.col("order_date")) > LATE_AFTER_DAYS
        return dated.select(
            "order_date",
            F.lit(sign).cast("bigint").alias("lines"),
            (F.col("quantity") * sign).cast("bigint").alias("units"),
            F.when(late, sign).otherwise(0).cast("bigint").alias("late_lines"),
            F.when(late, F.col("quantity") * sign).otherwise(0).cast("bigint").alias("late_units"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with kept_tables(batch, TABLES) as tables:
            self.apply(*tables.values(), batch_id)

    def _redated(self, orders: DataFrame) -> DataFrame:
        """Ids of the orders that ``orders`` gives another date than they had, new ones included."""
        before = self.orders.lookup(orders)
        now = type_orders(latest_per_key(before.unionByName(orders), "order_id")).select("order_id", "order_date")
        old = type_orders(before).select("order_id", F.col("order_date").alias("old_date"))
        return now.join(old, "order_id", "left").where(~F.col("order_date").eqNullSafe(F.col("old_date"))).select("order_id")

    def apply(self, lines: DataFrame, orders: DataFrame, batch_id: int) -> None:
        """Count newly landed raw ``lines`` and ``orders``, once for every ``batch_id``."""
        recorded, _ = self._recorded()
        if batch_id > recorded:
            moved = self.lines.read().join(self._redated(orders), "order_id", "left_semi")
            before = self.lines.lookup(lines.select("order_item_id").unionByName(moved.select("order_item_id")))
            after = latest_per_key(before.unionByName(lines), "order_item_id")
            orders_before = self.orders.lookup(before.select("order_id").unionByName(after.select("order_id")))
            orders_after = latest_per_key(orders_before.unionByName(orders), "order_id")
            delta = self._contributions(before, orders_before, -1).unionByName(self._contributions(after, orders_after, 1))
            updated = (
                self.result()
                .unionByName(delta)
                .groupBy("order_date")
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "units", "late_lines", "late_units")])
                .where(F.col("lines") != 0)
            )
            target = f"{self.root}/result/batch={batch_id}"
            updated.coalesce(1).write.mode("overwrite").parquet(target)
            session.write_marker(self.spark, self.marker, f"{batch_id}\t{target}")
        self.lines.merge(lines)
        self.orders.merge(orders)

    def run(self, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        query = (
            raw_streams(self.spark, self.source, TABLES, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


# Reference SQL (DuckDB dialect) over the raw tables: the final per-date result.
DAILY_SALES_LATE_AWARE_SQL = f"""
WITH l AS (SELECT i.quantity, o.order_date,
                  date_diff('day', o.order_date, CAST(timezone('UTC', i.landed_at) AS DATE)) > {LATE_AFTER_DAYS} AS late
           FROM ({CLEAN_ORDER_ITEMS_SQL}) i JOIN ({CLEAN_ORDERS_SQL}) o USING (order_id)
           WHERE o.order_date IS NOT NULL)
SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(COALESCE(sum(quantity) FILTER (WHERE late), 0) AS BIGINT) AS late_units
FROM l GROUP BY order_date
"""
