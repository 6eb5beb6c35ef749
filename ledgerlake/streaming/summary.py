"""Headline KPIs kept current while the six raw tables stream in.

All six raw tables are read as one tagged stream. Every micro-batch is
applied to an incrementally maintained fact (the same procedure as the
landing-time batch refresh: affected orders recomputed, their old lines
replaced). The KPIs are sums that decompose over orders, so each
micro-batch adds the new contribution of its affected orders and subtracts
their old one into a one-row running-totals table; the KPI row is derived
from those totals without rescanning the fact.
Late rows and later versions of keys change earlier results, so the final
row equals the batch summary over the same rows, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.incremental import IncrementalFact
from ledgerlake.streaming.sources import kept_tables, raw_streams


class SummaryStream:
    def __init__(self, spark: SparkSession, source: str, root: str, buckets: int = 16) -> None:
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.fact = IncrementalFact(spark, f"{self.root}/fact", buckets, track_totals=True)
        self.kpi_path = f"{self.root}/summary"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with kept_tables(batch) as tables:
            self.fact.apply(tables, f"stream-{batch_id:012d}")
        self.fact.summary().coalesce(1).write.mode("overwrite").parquet(self.kpi_path)

    def run(self, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        query = (
            raw_streams(self.spark, self.source, max_files_per_trigger=max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.kpi_path)
