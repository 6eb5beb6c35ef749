"""Identity groups against a union-find over all profile rows, and the status of the last refresh."""

from __future__ import annotations

import pytest

from ledgerlake import jobs


def _groups(rows):
    parent, addresses = {}, {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for customer, email in rows:
        parent.setdefault(customer, customer)
        email = (email or "").strip().lower()
        if email:
            a, b = find(customer), find(addresses.setdefault(email, customer))
            parent[max(a, b)] = min(a, b)
    members, emails = {}, {}
    for customer in parent:
        members.setdefault(find(customer), []).append(customer)
    for email, customer in addresses.items():
        emails[find(customer)] = emails.get(find(customer), 0) + 1
    return sorted((c, p, len(own), emails.get(p, 0)) for p, own in members.items() for c in own)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_groups_of_raw_customers(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{source}/raw_customers.parquet").select("customer_id", "email").collect()
    assert sorted(map(tuple, jobs.customer_identity_groups(spark, source).collect())) == _groups(rows)


def test_status_of_last_refresh(spark, sf_small):
    (status,) = jobs.refresh_status(spark, sf_small).collect()
    assert (status.metric_key, status.curated_table, status.status) == ("latest", "fact_sales", "metrics_loaded")
    assert status.curated_path == jobs.written_fact_path(spark, sf_small)
    assert status.metric_store_path == jobs.written_store_path(spark, sf_small)
