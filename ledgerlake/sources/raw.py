"""Readers and writers of the raw landing zone.

The raw tables arrive either as Parquet (one ``<table>.parquet`` per table
under a source folder) or as header-first CSV folders (one folder per table).
Both are read with the declared schemas of :mod:`ledgerlake.schemas`, never
inferred, so a schema drift fails loudly instead of silently retyping columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import RAW_SCHEMAS, RAW_TABLES


def raw_table_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_table_path(source, table))


@dataclass(frozen=True)
class RawTables:
    """The six raw landing tables of one source."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    refunds: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(RAW_TABLES, self.as_tuple()))

    def as_tuple(self) -> tuple[DataFrame, ...]:
        return (
            self.customers,
            self.products,
            self.orders,
            self.order_items,
            self.payments,
            self.refunds,
        )


def read_raw_tables(spark: SparkSession, source: str) -> RawTables:
    """Read all six raw Parquet tables of a source folder."""
    return RawTables(*(read_raw_table(spark, source, t) for t in RAW_TABLES))


# ---------------------------------------------------------------------------
# CSV raw zone
# ---------------------------------------------------------------------------


def write_raw_csv(df: DataFrame, root: str, table: str) -> str:
    """Land a table as header-first CSV in ``root/table``, replacing earlier content.

    NULL and empty text are both written as an empty field (and so read back
    as NULL); text with commas, quotes or line breaks is quoted, and leading
    or trailing spaces are kept. Timestamps keep microseconds and an explicit
    UTC offset.
    """
    path = f"{root.rstrip('/')}/{table}"
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def read_raw_csv(spark: SparkSession, root: str, table: str, typed: bool = True) -> DataFrame:
    """Read a landed CSV folder back.

    With ``typed`` the declared schema is applied (unparseable fields become
    NULL); otherwise every column is read as text, in the header's order.
    """
    path = f"{root.rstrip('/')}/{table}"
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    if typed:
        return reader.schema(RAW_SCHEMAS[table]).option("enforceSchema", False).csv(path)
    text_schema = ", ".join(f"`{f.name}` STRING" for f in RAW_SCHEMAS[table].fields)
    return reader.schema(text_schema).option("enforceSchema", False).csv(path)


def raw_row_counts(tables: RawTables) -> DataFrame:
    """One row per raw table with its number of rows, repeats and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.by_name().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
