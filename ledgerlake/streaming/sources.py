"""Structured Streaming sources over the raw landing zone.

A raw table is either a folder of Parquet files (new files land in it over
time) or a single Parquet file. Both are read as a file stream with the
table's declared schema; a single file is matched with an exact glob, since a
file stream source watches a folder pattern.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerlake.sources.raw import raw_table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stream_path(spark: SparkSession, source: str, table: str) -> str:
    path = raw_table_path(source, table)
    if _is_dir(spark, path):
        return path
    # An exact-match glob for a single file: the last character as a class.
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of one raw table with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source, table))


def wide_column(table: str, column: str) -> str:
    return f"{table}__{column}"


def raw_streams(
    spark: SparkSession, source: str, tables: Sequence[str] = RAW_TABLES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Several raw tables as one stream of wide rows tagged with their table name.

    Each row fills only its own table's columns (named ``<table>__<column>``),
    so every value keeps its declared type; :func:`split_wide_batch` turns a
    micro-batch back into one DataFrame per table.
    """
    wide = [(t, f) for t in tables for f in RAW_SCHEMAS[t].fields]
    out = None
    for table in tables:
        s = raw_stream(spark, source, table, max_files_per_trigger)
        cols = [F.lit(table).alias("table_name")]
        for t, f in wide:
            name = wide_column(t, f.name)
            cols.append(F.col(f.name).alias(name) if t == table else F.lit(None).cast(f.dataType).alias(name))
        s = s.select(*cols)
        out = s if out is None else out.unionByName(s)
    return out


def split_wide_batch(batch: DataFrame, tables: Sequence[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """One DataFrame per raw table from a micro-batch of :func:`raw_streams`."""
    return {
        t: batch.where(F.col("table_name") == t).select(
            *[F.col(wide_column(t, f.name)).alias(f.name) for f in RAW_SCHEMAS[t].fields]
        )
        for t in tables
    }


@contextmanager
def kept_tables(batch: DataFrame, tables: Sequence[str] = RAW_TABLES) -> Iterator[dict[str, DataFrame]]:
    """The tables of a micro-batch, kept while several steps read them, so that its files are read only once.

    Each is kept by itself. In a wide row the NULLs of the other tables' columns would take most of the room.
    """
    kept = {table: rows.persist() for table, rows in split_wide_batch(batch, tables).items()}
    try:
        yield kept
    finally:
        for rows in kept.values():
            rows.unpersist()
