"""Merge daily landing batches of raw orders into a current-orders table.

The table keeps, per order id, the raw row that is current; its typed view
equals the cleaned orders. A batch is the rows landed on one UTC day; a
merge inserts new orders and replaces an order only when the incoming
version is newer (or equal and first by the remaining columns). Merging is
idempotent, and a progress marker records the last merged day. A rerun takes
that day again and goes on. A backfill may merge several consecutive pending days in
one commit; because the merge keeps the current version of the union, that
gives the same table as merging them one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import session
from ledgerlake.functions.parsing import utc_date
from ledgerlake.operators.cleaning import type_orders
from ledgerlake.operators.state import CurrentVersions
from ledgerlake.schemas import RAW_SCHEMAS


class CurrentOrders:
    """The current-orders table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, range_width: int | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = CurrentVersions(
            spark, f"{self.root}/current_orders", "order_id", RAW_SCHEMAS["raw_orders"], buckets, range_width=range_width
        )
        self.marker = f"{self.root}/_last_day"

    def last_day(self) -> dt.date | None:
        text = session.read_marker(self.spark, self.marker)
        return dt.date.fromisoformat(text.strip()) if text else None

    def merge_days(self, raw_orders: DataFrame, days: list[dt.date]) -> None:
        """Merge the rows landed on ``days`` and record the last of them."""
        if not days:
            return
        # The span of landing times is what a scan can skip files by.
        start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(days), max(days) + dt.timedelta(1)))
        landed = F.col("landed_at")
        batch = raw_orders.where((landed >= F.lit(start)) & (landed < F.lit(end)) & utc_date(landed).isin(days))
        self.table.merge(batch)
        session.write_marker(self.spark, self.marker, max(days).isoformat())

    def catch_up(self, raw_orders: DataFrame, days_per_commit: int = 1) -> None:
        """Merge the last recorded day again, since rows may have landed on it later, and every day after it."""
        last = self.last_day()
        landed = raw_orders.select(utc_date(F.col("landed_at")).alias("d")).distinct()
        if last is not None:
            landed = landed.where(F.col("d") >= F.lit(last))
        pending = sorted(r.d for r in landed.collect())
        for i in range(0, len(pending), days_per_commit):
            self.merge_days(raw_orders, pending[i : i + days_per_commit])

    def read(self) -> DataFrame:
        """The typed current orders."""
        return type_orders(self.table.read())
