"""The metric store: refresh, group replacement, lookups, JSON export and checks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs, session
from ledgerlake.plans import metrics, store
from ledgerlake.schemas import METRIC_GROUPS

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def fact(spark, sf_small):
    return jobs.curated_fact(spark, sf_small)


def _group_rows(df):
    rows = {}
    for r in df.collect():
        d = r.asDict()
        key = d.pop("metric_key")
        rows[key if key is not None else "__null__"] = {k: v for k, v in d.items() if v is not None}
    return rows


def _store_rows(store_df, name):
    out = {}
    for r in store_df.where(f"metric_name = '{name}'").collect():
        out[r.metric_key] = json.loads(r.payload)
    return out


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        if isinstance(a[k], float) or isinstance(b[k], float):
            assert abs(a[k] - b[k]) < 1e-9, (k, a[k], b[k])
        else:
            assert a[k] == b[k], (k, a[k], b[k])


def test_refresh_stores_every_group_exactly(spark, fact):
    path = session.new_run_dir(spark, "test-store")
    store.refresh_metric_store(fact, path, T1)
    s = store.read_metric_store(spark, path)
    assert s.count() == s.select("metric_name", "metric_key").distinct().count()
    assert {r.metric_name for r in s.select("metric_name").distinct().collect()} == set(METRIC_GROUPS)
    assert {r.last_updated for r in s.select("last_updated").distinct().collect()} == {dt.datetime(2027, 1, 1)}
    for name, df in store.metric_groups(fact).items():
        stored = _store_rows(s, name)
        expected = _group_rows(df)
        assert stored.keys() == expected.keys(), name
        for k in stored:
            _close(stored[k], expected[k])
    # A product named like a number stays text; numbers are JSON numbers.
    for payload in _store_rows(s, "top_products").values():
        assert isinstance(payload["product_name"], str)
        assert isinstance(payload["units_sold"], int)


def test_replace_group_keeps_others_and_drops_stale_keys(spark, fact):
    path = session.new_run_dir(spark, "test-store")
    store.refresh_metric_store(fact, path, T1)
    before = store.read_metric_store(spark, path).where("metric_name <> 'top_products'").collect()
    store.replace_metric_group(store.metric_items(metrics.top_products(fact, 3), "top_products", T2), path, "top_products")
    after = store.read_metric_store(spark, path)
    assert sorted(after.where("metric_name <> 'top_products'").collect()) == sorted(before)
    top = after.where("metric_name = 'top_products'").collect()
    assert sorted(r.metric_key for r in top) == ["001", "002", "003"]
    assert {r.last_updated for r in top} == {dt.datetime(2027, 1, 2)}
    # Replacing with nothing empties the group.
    empty = store.metric_items(metrics.top_products(fact, 3).limit(0), "top_products", T2)
    store.replace_metric_group(empty, path, "top_products")
    assert store.read_metric_store(spark, path).where("metric_name = 'top_products'").count() == 0
    assert store.read_metric_store(spark, path).where("metric_name = 'summary'").count() == 1


def test_lookups_are_typed_and_pruned(spark, sf_small):
    item = jobs.get_metric_item(spark, sf_small).collect()
    summary = jobs.summary_metrics(spark, sf_small).first()
    assert len(item) == 1
    assert item[0].total_revenue == summary.total_revenue
    assert item[0].total_orders == summary.total_orders
    s = jobs.metric_store(spark, sf_small)
    assert store.get_metric_item(s, "summary", "nope").count() == 0
    group = store.get_metric_group(s, "monthly_revenue")
    plan = group._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(metric_name" in plan


def test_export_documents(spark, sf_small):
    docs = {r.metric_name: json.loads(r.document) for r in jobs.export_metrics_json(spark, sf_small).collect()}
    assert set(docs) == set(METRIC_GROUPS)
    assert docs["summary"]["metric_key"] == "latest"
    assert docs["summary"]["last_updated"].startswith("2027-01-01T00:00:00")
    assert docs["pipeline_status"]["status"] == "metrics_loaded"
    months = docs["monthly_revenue"]["items"]
    keys = [m["metric_key"] for m in months]
    assert keys == sorted(keys)
    for m in months:
        if m["metric_key"] != "__null__":
            assert isinstance(m["order_month"], int)
    raw = [r.document for r in jobs.export_metrics_json(spark, sf_small).collect()]
    assert not any(".0," in d or ".0}" in d or "E+" in d or "E7" in d for d in raw)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_consistency_checks_pass(spark, sf_small, odd_dir, which):
    rows = jobs.metric_store_consistency_check(spark, sf_small if which == "small" else odd_dir).collect()
    assert len(rows) == 5 and all(r.passed for r in rows), rows


def test_nightly_refresh_equals_refresh(spark, sf_small):
    a = sorted(jobs.nightly_refresh(spark, sf_small).collect())
    b = sorted(jobs.refresh_metric_store(spark, sf_small).collect())
    assert a == b


def test_preview_rows_come_from_the_table(spark, sf_small):
    rows = jobs.preview_table(spark, sf_small).collect()
    table = jobs.raw_tables(spark, sf_small).orders.collect()
    assert len(rows) == 10
    for r in rows:
        assert r in table


def test_format_report_rules(spark):
    # Made-up product rows for the formatting rules.
    top = spark.createDataFrame(
        [
            ("001", "A very long product name indeed", "Toys", 1234567, 12345.5),
            ("002", None, None, None, None),
            ("003", "Exactly eighteen!!", "Toys", 5, -2.5),
        ],
        "metric_key STRING, product_name STRING, category STRING, units_sold BIGINT, revenue DOUBLE",
    )
    from ledgerlake.plans.reports import format_report

    rows = format_report(top).collect()
    assert rows[0].product_label == "A very long produc..."
    assert rows[0].units_text == "1,234,567"
    assert rows[0].revenue_text == "$12,346"
    assert rows[1].product_label == "" and rows[1].units_text == "0" and rows[1].revenue_text == "$0"
    assert rows[2].product_label == "Exactly eighteen!!"
    assert rows[2].revenue_text == "-$3"
    assert rows[1].share_text == "0%"
    assert rows[0].share_text == "100.02%"


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_landing_round_trips(spark, sf_small, odd_dir, which):
    from ledgerlake.schemas import RAW_TABLES
    from ledgerlake.sources.lake import land_raw_csv, read_landed_raw, read_raw_csv_text

    root = session.new_run_dir(spark, "test-csv")
    tables = jobs.raw_tables(spark, sf_small if which == "small" else odd_dir).by_name()
    report = {r.table_name: r for r in land_raw_csv(tables, root).collect()}
    assert set(report) == set(RAW_TABLES)
    for name, df in tables.items():
        assert report[name].header == ",".join(df.columns)
        assert report[name].row_count == df.count()
        # Typed read-back equals the table, empty text aside (it reads back as NULL).
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        expected = df
        for c in text_cols:
            expected = expected.withColumn(c, F.when(F.col(c) != "", F.col(c)))
        got = sorted(read_landed_raw(spark, root, name).collect(), key=_row_key)
        assert got == sorted(expected.collect(), key=_row_key), name
    # Landing again replaces the earlier content.
    land_raw_csv(tables, root).collect()
    assert read_raw_csv_text(spark, root, "raw_orders").count() == tables["raw_orders"].count()


def test_store_items_from_built_rows(spark):
    # Made-up fact lines with odd values: NULL category and region, a product
    # named like a number, a line without a price and a line without a date.
    from ledgerlake.schemas import FACT_SCHEMA

    def line(item, order, category, region, name, qty, rev, refunded, date):
        row = {f.name: None for f in FACT_SCHEMA.fields}
        row.update(
            order_id=order, order_item_id=item, category=category, region=region, product_name=name,
            quantity=qty, recognized_revenue=rev, line_item_revenue=rev, is_refunded=refunded,
            order_date=date, order_year=date.year if date else None, order_month=date.month if date else None,
        )
        return tuple(row[f.name] for f in FACT_SCHEMA.fields)

    d = dt.date(2026, 3, 1)
    rows = [
        line(1, 10, None, None, "001", 2, 12.0, True, d),
        line(2, 10, "Toys", None, "Kite", 1, 0.0, None, d),
        line(3, 11, "Toys", "west", "Kite", 3, None, None, None),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    path = session.new_run_dir(spark, "test-store-built")
    store.refresh_metric_store(fact, path, T1)
    s = store.read_metric_store(spark, path)
    cats = _store_rows(s, "revenue_by_category")
    assert set(cats) == {"__null__", "Toys"}
    assert cats["__null__"] == {"revenue": 12}
    top = _store_rows(s, "top_products")
    assert top["001"]["product_name"] == "001" and isinstance(top["001"]["product_name"], str)
    months = _store_rows(s, "monthly_revenue")
    # The undated line's group keeps its key and omits the NULL revenue.
    assert months["__null__"] == {}
    assert months["2026-03"] == {"order_year": 2026, "order_month": 3, "revenue": 12}
    summary = _store_rows(s, "summary")["latest"]
    assert summary == {"total_revenue": 12, "total_orders": 2, "avg_order_value": 6, "refund_rate_percent": 33.33}
    # An empty fact empties every metric group but the status item.
    store.refresh_metric_store(fact.limit(0), path, T2)
    s = store.read_metric_store(spark, path)
    assert {r.metric_name for r in s.collect()} == {"summary", "pipeline_status"}
    assert _store_rows(s, "summary")["latest"] == {"total_orders": 0}


def _without_status(df):
    return sorted(df.where("metric_name <> 'pipeline_status'").collect())


def test_command_line_nightly_run(spark, sf_small):
    from ledgerlake.__main__ import main

    run = session.new_run_dir(spark, "test-cli")
    assert main(["nightly", "--source", sf_small, "--target", f"{run}/fact", "--store", f"{run}/store",
                 "--refreshed-at", "2027-01-01T00:00:00+00:00"]) == 0
    s = store.read_metric_store(spark, f"{run}/store")
    expected = jobs.refresh_metric_store(spark, sf_small)
    assert _without_status(s) == _without_status(expected)


def test_display_formats(spark):
    from ledgerlake.functions import formatting as fmt

    df = spark.createDataFrame(
        [(1234.5, 1234567, 12.5, "abcdefghijklmnopqrstu", dt.datetime(2027, 1, 1, 13, 5)),
         (None, None, None, None, None),
         (-0.4, 0, 10.0, "short", dt.datetime(2027, 1, 1, 0, 0))],
        "amount DOUBLE, n BIGINT, pct DOUBLE, name STRING, ts TIMESTAMP",
    )
    rows = df.select(
        fmt.whole_dollars(F.col("amount")).alias("d"),
        fmt.thousands(F.col("n")).alias("t"),
        fmt.percent_text(F.col("pct")).alias("p"),
        fmt.short_label(F.col("name")).alias("l"),
        fmt.medium_datetime(F.col("ts")).alias("m"),
    ).collect()
    assert tuple(rows[0]) == ("$1,235", "1,234,567", "12.5%", "abcdefghijklmnopqr...", "Jan 1, 2027, 1:05 PM")
    assert tuple(rows[1]) == ("$0", "0", "0%", "", "N/A")
    assert tuple(rows[2]) == ("$0", "0", "10%", "short", "Jan 1, 2027, 12:00 AM")
