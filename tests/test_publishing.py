"""A fact is published only if it holds up, and a stop leaves the old or the new one whole."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs

TIME = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def test_customer_master(spark, sf_small):
    master = jobs.build_customer_master(spark, sf_small).collect()
    groups = {r.customer_id: r.person_id for r in jobs.customer_identity_groups(spark, sf_small).collect()}
    assert sorted(r.person_id for r in master) == sorted(set(groups.values()))
    assert sum(r.customer_ids for r in master) == jobs.clean_customers(spark, sf_small).count()
    raw = spark.read.parquet(f"{sf_small}/raw_customers.parquet").collect()
    fact = jobs.curated_fact(spark, sf_small).where("customer_id IS NOT NULL").collect()
    for r in master[::7]:
        for column in ("customer_name", "email", "state"):
            told = [(x.landed_at, x[column]) for x in raw if groups[x.customer_id] == r.person_id and (x[column] or "").strip()]
            assert r[column] == min((v for t, v in told if t == max(told)[0]), default=None)
        lines = [x for x in fact if groups.get(x.customer_id) == r.person_id]
        assert r.orders == len({x.order_id for x in lines})
        assert r.revenue == pytest.approx(sum(x.recognized_revenue or 0 for x in lines), abs=0.005)
        assert r.last_order_date == max((x.order_date for x in lines if x.order_date), default=None)


def test_value_forecast_beats_a_plain_continuation(spark, sf_medium):
    predicted = {r.customer_id: r.predicted_revenue for r in jobs.customer_value_forecast(spark, sf_medium).collect()}
    now, end = dt.date(2026, 7, 1), dt.date(2027, 1, 1)
    known = jobs.fact_before(spark, sf_medium, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)).where("customer_id IS NOT NULL")
    earned = {r[0]: r[1] or 0.0 for r in known.groupBy("customer_id").agg(F.sum("recognized_revenue")).collect()}
    later = jobs.curated_fact(spark, sf_medium).where((F.col("order_date") >= F.lit(now)) & (F.col("order_date") < F.lit(end)))
    actual = {r[0]: r[1] or 0.0 for r in later.groupBy("customer_id").agg(F.sum("recognized_revenue")).collect()}
    assert set(predicted) == set(earned) and min(predicted.values()) >= 0
    error = lambda guess: sum((guess(c) - actual.get(c, 0.0)) ** 2 for c in earned)
    assert error(predicted.get) <= error(lambda c: earned[c] * 184 / 546)
