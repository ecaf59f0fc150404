"""Session catalog helpers: layer databases, typed empty tables, named tables.

Tables are external (``LOCATION`` given), so dropping one never deletes data
and every location is chosen by the caller rather than by the warehouse
folder of whichever machine runs the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def create_table_if_missing(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create an empty typed Parquet table unless one of that name exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def create_or_replace_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Discard any table of that name and create it empty (Parquet has no
    CREATE OR REPLACE, so this drops and creates)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def create_table_as_select(spark: SparkSession, name: str, df: DataFrame, location: str) -> DataFrame:
    """Store a query's rows as a named table, replacing any earlier one."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table; returns whether the catalog still lists it afterwards."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.tableExists(name)


def append_to_named_table(df: DataFrame, name: str, location: str) -> None:
    """Append to an external table at ``location``; the first append creates it."""
    df.write.mode("append").format("parquet").option("path", location).saveAsTable(name)
