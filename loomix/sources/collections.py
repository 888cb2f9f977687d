"""Distributed collections built on the executors rather than shipped from the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def number_range(spark: SparkSession, start: int, end: int, partitions: int | None = None) -> DataFrame:
    """Integers ``start`` .. ``end`` inclusive as column ``n``, generated in parallel by ``spark.range``."""
    return spark.range(start, end + 1, 1, partitions).withColumnRenamed("id", "n")
