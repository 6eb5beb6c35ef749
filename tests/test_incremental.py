"""Incremental maintenance: batch boundaries, replays and restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparing import assert_same_rows, duck_rows

from ledgerlake import jobs, session
from ledgerlake.operators.cleaning import CLEAN_ORDERS_SQL
from ledgerlake.plans import upserts
from ledgerlake.schemas import RAW_SCHEMAS
from ledgerlake.sources.raw import read_raw_table


def t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def test_upserts_give_clean_orders_whatever_the_batching(spark, sf_small):
    raw = read_raw_table(spark, sf_small, "raw_orders")
    expected = duck_rows(sf_small, CLEAN_ORDERS_SQL)
    for days in (60, 400):
        table = upserts.CurrentOrders(spark, session.new_run_dir(spark, "upsert"), buckets=4)
        table.catch_up(raw, days)
        # Replaying the last merged days changes nothing.
        last = table.last_day()
        table.merge_days(raw, [last])
        table.catch_up(raw, days)
        assert_same_rows(table.read().collect(), expected)


def _write_source(spark, root, rows_by_table):
    from ledgerlake.schemas import RAW_TABLES

    for t in RAW_TABLES:
        spark.createDataFrame(rows_by_table.get(t, []), RAW_SCHEMAS[t]).coalesce(1).write.parquet(f"{root}/{t}.parquet")


def d(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, day)


def test_rows_that_land_later_on_the_last_merged_day_are_merged(spark):
    # Made-up rows: a new order and a changed status land in the evening of a day merged at noon.
    at = lambda hour: dt.datetime(2026, 1, 5, hour, tzinfo=dt.timezone.utc)
    rows = [
        (1, "7", "2026-01-05", "pending", "north", at(9)),
        (1, "7", "2026-01-05", "completed", "north", at(20)),
        (2, "8", "2026-01-05", "pending", "south", at(21)),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])
    table = upserts.CurrentOrders(spark, session.new_run_dir(spark, "upsert"), buckets=2)
    table.catch_up(raw.where(F.col("landed_at") < F.lit(at(12))))
    assert [r.order_status for r in table.read().collect()] == ["pending"]
    table.catch_up(raw)
    assert {r.order_id: r.order_status for r in table.read().collect()} == {1: "completed", 2: "pending"}


def test_job_goes_on_where_it_stopped(spark, sf_small):
    root = session.new_run_dir(spark, "bronze")
    first = jobs.stream_bronze_order_items(spark, sf_small, root).count()
    assert jobs.stream_bronze_order_items(spark, sf_small, root).count() == first
