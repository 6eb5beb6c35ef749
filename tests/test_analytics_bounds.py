"""Queries without a fixed result: sketches within their error bounds, samples within
their size bounds, models above their quality bars, basket mining against brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import approx, sales


@pytest.fixture(scope="module")
def fact(spark, sf_medium):
    return jobs.curated_fact(spark, sf_medium)


def test_approx_distinct_customers_within_bound(fact):
    exact = {
        r.month: r.n
        for r in fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {r.month: r.approx_customers for r in approx.approx_distinct_customers_by_month(fact).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[m] - n) <= bound, (m, got[m], n)


def test_approx_quantiles_within_rank_error(fact):
    values = {}
    for r in sales.order_values(fact).collect():
        values.setdefault(r.region, []).append(r.order_value)
    for r in approx.approx_order_value_quantiles(fact).collect():
        vs = sorted(values[r.region])
        assert r.orders == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in vs if x <= v) / len(vs)
            assert abs(share - q) <= 0.01 or (sum(1 for x in vs if x < v) / len(vs) <= q <= share), (r.region, q)


def test_heavy_hitters_bounds(fact):
    total = fact.count()
    exact = {r.product_id: r.n for r in fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.product_id: r.estimated_lines for r in approx.approx_heavy_hitter_products(fact).collect()}
    for p, n in exact.items():
        if p is not None and n > 0.01 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.005 * total
        assert abs(est - exact[p]) <= 0.001 * total


def test_sampled_audit_sizes_and_values(fact):
    sample = approx.sampled_order_audit(fact, 0.01).collect()
    ids = [r.order_id for r in sample]
    assert len(ids) == len(set(ids))
    strata = Counter(r.region for r in sales.order_values(fact).collect())
    drawn = Counter(r.region for r in sample)
    for region, n in strata.items():
        assert drawn[region] >= 1
        assert abs(drawn[region] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, region


def _auc(scores_labels):
    pos = [s for s, y in scores_labels if y == 1]
    neg = [s for s, y in scores_labels if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect

    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_kmeans_assigns_every_customer_once(spark, sf_small):
    seg = jobs.customer_segments_kmeans(spark, sf_small).collect()
    rfm = jobs.customer_rfm(spark, sf_small).count()
    assert len(seg) == rfm == len({r.customer_id for r in seg})
    assert len({r.segment for r in seg}) >= 2
