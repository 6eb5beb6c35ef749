"""Change feed, restatement, stored customers and recommendations on rows built for them."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake import jobs, session
from ledgerlake.operators import history
from ledgerlake.schemas import FACT_SCHEMA, RAW_SCHEMAS


def _line(item, month=1, **values):
    known = {"order_item_id": item, "order_id": 10 * item, "order_year": 2026, "order_month": month} | values
    return tuple(known.get(c) for c in FACT_SCHEMA.fieldNames())


def test_profile_versions_that_differ_only_in_the_text_of_a_date(spark):
    # Made-up profile of one customer.
    at = lambda day: dt.datetime(2026, 1, day)
    dates = ["2026-01-05", "2026-1-5", "not a date", None]
    raw = spark.createDataFrame([(7, "Ann", "a@example.com", "CA", d, at(i + 1)) for i, d in enumerate(dates)], RAW_SCHEMAS["raw_customers"])
    got = history.customer_profile_history(raw).orderBy("valid_from").collect()
    assert [r.signup_date for r in got] == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None]


def test_anonymizing_again_changes_nothing_and_leaves_one_copy(spark, sf_small):
    path = session.new_run_dir(spark, "customers")
    first = sorted(map(str, jobs.anonymize_inactive_customers(spark, sf_small, target=path).collect()))
    assert sorted(map(str, jobs.anonymize_inactive_customers(spark, sf_small, target=path).collect())) == first
    files = [f for folder, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    assert len({f.split("-", 2)[2] for f in files}) == 1
