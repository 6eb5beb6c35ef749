"""Lake catalog operations: schema discovery, CSV landing and table registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import FACT_PARTITION_COLUMNS, FACT_SCHEMA, RAW_TABLES
from ledgerlake.sources.raw import raw_table_path, read_raw_csv, write_raw_csv


def raw_schema_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Discovered column layout of every raw table: table, position, name, SQL type.

    The schema is read from each table's own files (not the declared one), as
    a crawler registering the tables would see it.
    """
    rows = []
    for table in RAW_TABLES:
        schema = spark.read.parquet(raw_table_path(source, table)).schema
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name STRING, position INT, column_name STRING, data_type STRING"
    )


def land_raw_csv(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Land each table as header-first CSV under ``root/<table>`` and read it back as text.

    One row per table: its name, the header read back and the number of data
    rows read back. Counting runs on the executors; only the header names
    come to the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    out = None
    for name, df in tables.items():
        write_raw_csv(df, root, name)
        back = read_raw_csv_text(spark, root, name)
        part = back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(",".join(back.columns)).alias("header"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_raw_csv_text(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed CSV folder with every column as text, named from the header."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{root.rstrip('/')}/{table}")
    )


def read_landed_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed CSV folder typed with the table's declared schema."""
    return read_raw_csv(spark, root, table, typed=True)


def register_lake_tables(
    spark: SparkSession,
    source: str,
    fact_path: str,
    warehouse: str,
    raw_database: str = "retail_raw",
    curated_database: str = "retail_curated",
) -> DataFrame:
    """Register the raw tables and the partitioned fact in the session catalog.

    Both databases are created if missing, with their folders under
    ``warehouse``. Raw tables are external tables over their Parquet files;
    the fact is an external table partitioned by year and month whose
    partitions are discovered from its folders. Returns one row per table
    with its partition columns and the rows read through its name.
    """
    for db in (raw_database, curated_database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{warehouse.rstrip('/')}/{db}.db'"
        )
    registered: list[tuple[str, str, list[str]]] = []
    for table in RAW_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {raw_database}.{table}")
        spark.catalog.createTable(
            f"{raw_database}.{table}", path=raw_table_path(source, table), source="parquet"
        )
        registered.append((raw_database, table, []))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {curated_database}.fact_sales")
    spark.sql(
        f"CREATE TABLE {curated_database}.fact_sales ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(FACT_PARTITION_COLUMNS)}) LOCATION '{fact_path}'"
    )
    spark.catalog.recoverPartitions(f"{curated_database}.fact_sales")
    registered.append((curated_database, "fact_sales", list(FACT_PARTITION_COLUMNS)))
    out = None
    for db, table, parts in registered:
        part = spark.table(f"{db}.{table}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(db).alias("database_name"),
            F.lit(table).alias("table_name"),
            F.array(*[F.lit(p) for p in parts]).cast("array<string>").alias("partition_columns"),
            "row_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a registered raw or curated table by name (partition filters prune the fact)."""
    return spark.table(f"{database}.{table}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables as views.
# ---------------------------------------------------------------------------

_RAW_LIST = ", ".join(f"'{t}'" for t in RAW_TABLES)

RAW_SCHEMA_CATALOG_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ({_RAW_LIST})
"""

LAND_RAW_CSV_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    f"(SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns "
    f"WHERE table_name = '{t}') AS header, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in RAW_TABLES
)

REGISTER_LAKE_TABLES_SQL = "\nUNION ALL ".join(
    [
        f"SELECT 'retail_raw' AS database_name, '{t}' AS table_name, CAST([] AS VARCHAR[]) AS partition_columns, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {t}"
        for t in RAW_TABLES
    ]
    + [
        "SELECT 'retail_curated', 'fact_sales', ['order_year', 'order_month'], CAST(count(*) AS BIGINT) FROM fact_sales"
    ]
)
