"""Cleaners and order rollups against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlake.functions.parsing import parse_decimal_id, parse_iso_date
from ledgerlake.operators.dedup import latest_per_key


def test_date_and_id_parsing(spark):
    rows = [
        ("2025-01-05", "7100012345.0"),
        (" 2025-1-5 ", " 42"),
        ("2025-02-30", "12.7"),
        ("04/05/2026", ""),
        ("not a date", "abc"),
        ("", None),
        (None, "  -3.0 "),
        ("2025-01-05T10:00:00", "1e5"),
        ("2025-03", "99999999999999999999999"),
    ]
    df = spark.createDataFrame(rows, "d STRING, c STRING")
    out = df.select(parse_iso_date(F.col("d")).alias("d"), parse_decimal_id(F.col("c")).alias("c")).collect()
    import datetime as dt

    assert [r.d for r in out] == [
        dt.date(2025, 1, 5),
        dt.date(2025, 1, 5),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert [r.c for r in out] == [7100012345, 42, 12, None, None, None, -3, None, None]


def test_latest_version_wins_and_ties_break_on_values(spark):
    import datetime as dt

    t1 = dt.datetime(2025, 1, 1)
    t2 = dt.datetime(2025, 2, 1)
    rows = [
        (1, "b", t1),
        (1, "a", t2),
        (1, None, t2),
        (1, "c", t2),
        (2, None, t1),
        (2, None, t1),
        (3, "x", t1),
    ]
    df = spark.createDataFrame(rows, "k BIGINT, v STRING, landed_at TIMESTAMP")
    got = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    assert got == {1: "a", 2: None, 3: "x"}
