"""Catalog tables: databases, managed Parquet tables, inserts by column name, overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}{loc}")


def ensure_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create a managed Parquet table with ``schema`` unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(table)} ({schema}) USING parquet")


def recreate_table(spark: SparkSession, table: str, schema: str) -> None:
    """Drop the managed table if it exists, then create it empty."""
    spark.sql(f"DROP TABLE IF EXISTS {_q(table)}")
    spark.sql(f"CREATE TABLE {_q(table)} ({schema}) USING parquet")


def insert_by_name(spark: SparkSession, table: str, df: DataFrame, overwrite: bool = False) -> None:
    """Insert rows matching the table's columns by name, not by position."""
    verb = "INSERT OVERWRITE" if overwrite else "INSERT INTO"
    spark.sql(f"{verb} {_q(table)} BY NAME SELECT * FROM {{rows}}", rows=df)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
