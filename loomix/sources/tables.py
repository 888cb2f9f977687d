"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """The size of a table's files; nothing of what they hold is read."""
    return spark.read.format("binaryFile").load(table_path(folder, name)).agg(F.sum("length")).first()[0] or 0


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every file of the table is picked up once.

    A table stored as one file is matched through a one-file pattern, since a
    file stream watches a folder or a pattern rather than a single file.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if os.path.isdir(path):
        return reader.parquet(path)
    # "x.parquet" -> "x.parque[t]": the same file, expressed as a pattern
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
