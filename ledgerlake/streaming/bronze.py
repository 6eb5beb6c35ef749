"""Continuous ingest of raw order lines into an append-only bronze table.

Each micro-batch drops its own exact repeats, then drops rows already in the
bronze table (all columns compared, NULLs equal) and appends the rest,
partitioned by the UTC landing date. Exact repeats share their landing time,
so only the bronze partitions of the batch's landing dates are read for the
check. The stream's checkpoint records progress; a micro-batch replayed
after a stop appends nothing it already appended, so the table holds every
distinct raw row exactly once whatever the batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.parsing import utc_date
from ledgerlake.schemas import RAW_SCHEMAS
from ledgerlake.session import path_exists
from ledgerlake.streaming.sources import raw_stream

TABLE = "raw_order_items"
PARTITION = "landed_date"


def _read_partitioned(spark: SparkSession, bronze_path: str) -> DataFrame:
    # The schema is declared, since a table without rows yet has no files to infer it from.
    schema = T.StructType([*RAW_SCHEMAS[TABLE].fields, T.StructField(PARTITION, T.DateType())])
    return spark.read.schema(schema).parquet(bronze_path)


def append_new_rows(batch: DataFrame, bronze_path: str) -> None:
    """Append the batch's distinct rows that the bronze table does not hold yet."""
    spark = batch.sparkSession
    columns = RAW_SCHEMAS[TABLE].fieldNames()
    rows = batch.select(*columns).dropDuplicates().withColumn(PARTITION, utc_date(F.col("landed_at")))
    if path_exists(spark, bronze_path):
        dates = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        if not dates:
            return
        existing = _read_partitioned(spark, bronze_path).where(F.col(PARTITION).isin(dates))
        cond = [rows[c].eqNullSafe(existing[c]) for c in columns + [PARTITION]]
        rows = rows.join(existing, cond, "left_anti")
    rows.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(bronze_path)


def ingest_bronze_order_items(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingest until every available file is processed (restartable)."""
    query = (
        raw_stream(spark, source, TABLE, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, _batch_id: append_new_rows(df, bronze_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The rows ingested so far; none while no batch had any."""
    return _read_partitioned(spark, bronze_path).drop(PARTITION)


# Reference SQL (DuckDB dialect): every distinct raw line row once.
BRONZE_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM raw_order_items"
