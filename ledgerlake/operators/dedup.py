"""Keep the current version of every key.

A raw key can land many times: exact repeats, and later versions with changed
values. The current version is the one with the latest ``landed_at``; among
rows tied there, the first by the remaining columns ascending, NULLs last.

This is written as ``row_number() == 1`` over a window partitioned by the
key. Spark plans that filter as a partial ``WindowGroupLimit`` on the map
side, before the shuffle, so a key that holds a third of all rows reaches
the exchange as one row per map task, and no task ever receives a whole hot
key; the final window then picks one row among those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.members import Members


def version_order(df: DataFrame, key: str, ts: str = "landed_at") -> list[Column]:
    """Sort order whose first row is the current version of a key."""
    return [F.col(ts).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in df.columns if c not in (key, ts)
    ]


def latest_per_key(df: DataFrame, key: str, ts: str = "landed_at") -> DataFrame:
    """One row per ``key``: its current version, all columns kept in order."""
    w = Window.partitionBy(key).orderBy(*version_order(df, key, ts))
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def repeated_keys(df: DataFrame, key: str) -> Members:
    """The keys of more than one row. All other rows are current versions, so only these have to meet."""
    repeated = df.groupBy(key).count().where("count > 1").select(key).persist()
    try:
        return Members(repeated, key)
    finally:
        repeated.unpersist()


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Two 64-bit hashes that together identify a row's values (NULLs included).

    Each column is hashed with its NULL flag, so NULLs in different positions
    never look alike; the second hash starts from a different seed value.
    Grouping by (key, fingerprint) instead of by every column lets a shuffle
    carry 16 bytes per row rather than the whole row; two distinct rows of
    one key are confused only if both hashes collide at once.
    """
    cols = columns or df.columns
    parts: list[Column] = []
    for c in cols:
        parts.append(F.col(c))
        parts.append(F.col(c).isNull())
    return [
        F.xxhash64(*parts).alias("_fp1"),
        F.xxhash64(F.lit("ledgerlake-row"), *parts).alias("_fp2"),
    ]
