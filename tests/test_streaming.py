"""Streaming jobs over a landing folder that receives files over time, with restarts."""

from __future__ import annotations

import datetime as dt

from comparing import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from ledgerlake import jobs, session
from ledgerlake.plans.metrics import SUMMARY_METRICS_SQL
from ledgerlake.schemas import RAW_SCHEMAS
from ledgerlake.streaming import bronze, daily_sales, summary


def _land(spark, source, landing, tables, cuts, upto):
    """Write the raw rows landed in cut windows [0, upto) as separate files per window."""
    raw = jobs.raw_tables(spark, source).by_name()
    lows = [None] + cuts[:-1]
    for i in range(upto):
        for t in tables:
            df = raw[t].where(F.col("landed_at") <= F.lit(cuts[i]))
            if lows[i] is not None:
                df = df.where(F.col("landed_at") > F.lit(lows[i]))
            df.coalesce(1).write.mode("append").parquet(f"{landing}/{t}.parquet")


def test_daily_sales_replayed_batch_changes_nothing(spark, sf_small):
    run = session.new_run_dir(spark, "test-daily")
    job = daily_sales.DailySalesStream(spark, sf_small, run)
    raw = jobs.raw_tables(spark, sf_small)
    job.apply(raw.order_items, raw.orders, 0)
    first = sorted(job.result().collect())
    assert first
    job.apply(raw.order_items, raw.orders, 0)
    assert sorted(job.result().collect()) == first


def test_daily_sales_count_lines_whose_order_arrives_or_changes_later(spark):
    # Made-up rows: the order lands after its line, and then moves to another date.
    day = lambda d: dt.datetime(2026, 1, d)
    lines = spark.createDataFrame([(100, 1, 50, 2, 10.0, day(5))], RAW_SCHEMAS["raw_order_items"])
    order = lambda date, landed: spark.createDataFrame([(1, "7", date, "paid", "north", day(landed))], RAW_SCHEMAS["raw_orders"])
    run = session.new_run_dir(spark, "test-daily")
    steps = [
        (lines, order("2026-01-05", 5).limit(0), []),
        (lines.limit(0), order("2026-01-05", 6), [(dt.date(2026, 1, 5), 1, 2, 0, 0)]),
        (lines.limit(0), order("2026-01-01", 7), [(dt.date(2026, 1, 1), 1, 2, 1, 2)]),
        (lines, order("2026-01-03", 6), [(dt.date(2026, 1, 1), 1, 2, 1, 2)]),
    ]
    for batch_id, (new_lines, new_orders, expected) in enumerate(steps):
        job = daily_sales.DailySalesStream(spark, "unused", run, buckets=2)
        job.apply(new_lines, new_orders, batch_id)
        assert [tuple(r) for r in job.result().collect()] == expected


def test_bronze_accepts_an_empty_first_batch(spark, sf_small):
    path = f"{session.new_run_dir(spark, 'test-bronze')}/bronze"
    items = jobs.raw_tables(spark, sf_small).order_items
    bronze.append_new_rows(items.limit(0), path)
    assert bronze.read_bronze(spark, path).count() == 0
    bronze.append_new_rows(items, path)
    assert_same_rows(bronze.read_bronze(spark, path).collect(), duck_rows(sf_small, bronze.BRONZE_ORDER_ITEMS_SQL))


def test_a_micro_batch_is_kept_table_by_table(spark, sf_small, monkeypatch):
    job = summary.SummaryStream(spark, sf_small, session.new_run_dir(spark, "test-kept"))
    kept = {}

    def apply(tables, batch_id):
        kept.update({t: (rows.columns, rows.storageLevel.useMemory, rows.count()) for t, rows in tables.items()})

    monkeypatch.setattr(job.fact, "apply", apply)
    job.run(f"{job.root}/_checkpoint")
    raw = jobs.raw_tables(spark, sf_small).by_name()
    assert kept == {t: (rows.columns, True, rows.count()) for t, rows in raw.items()}
