"""Keys for rows whose doc_id may be missing or repeated, and names for added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of unique whole numbers in the order of ``doc_id``.

    The key is the doc_id where all rows have one of their own. Otherwise rows
    are numbered: rows that share a doc_id follow each other in an order that
    depends on their columns alone, and those without one come last.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").limit(1)
    if unclear.isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("bigint"))
    spark = docs.sparkSession
    # Written once, as another run could number the rows differently.
    path = new_run_dir(spark, "keys")
    others = [F.col(f"`{c}`") for c in docs.columns if c != "doc_id"]
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64(*others), *others)
    ordered.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)
