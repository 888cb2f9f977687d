"""Idempotent per-batch outputs and their read-back.

Each batch writes into ``<root>/batch_id=<n>``; a retried batch overwrites
its own folder and nothing else, so the folder set is exactly-once even
though the sink is called at least once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that a batch's output is complete (a one-row marker, ignored by readers of ``root``)."""
    marker = spark.createDataFrame([(int(batch_id),)], "committed bigint")
    marker.write.mode("overwrite").parquet(os.path.join(root, "_commits", f"batch_id={batch_id}"))


def parquet_batches(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function: write each (transformed) batch as Parquet into its batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (transform(batch) if transform else batch).write.mode("overwrite").parquet(batch_path(root, batch_id))
        _commit(batch.sparkSession, root, batch_id)
    return write


def text_batches(root: str, line: Callable[[DataFrame], DataFrame]):
    """foreachBatch function: write each batch as text lines (one ``value`` column) into its batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        line(batch).write.mode("overwrite").text(batch_path(root, batch_id))
        _commit(batch.sparkSession, root, batch_id)
    return write


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Committed batch ids, from the markers (one tiny file per batch)."""
    markers = os.path.join(root, "_commits")
    try:
        rows = spark.read.parquet(markers).select("committed").distinct().collect()
    except Exception as exc:  # no batch has committed yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return sorted(r[0] for r in rows)


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """All batch folders with their ``batch_id`` column.

    Without ``schema``, at least one batch must have written a file.
    """
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(root)


def read_last_batch(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The output of the newest batch."""
    ids = batch_ids(spark, root)
    if not ids:
        raise RuntimeError(f"no batch output under {root}")
    return spark.read.format(fmt).load(batch_path(root, ids[-1]))


def compact_changelog(changes: DataFrame, keys: list[str], value: str = "cnt") -> DataFrame:
    """Current value per key from update-mode rows: the value written by the newest batch."""
    newest = F.max_by(F.col(value), F.col("batch_id")).alias(value)
    return changes.groupBy(*keys).agg(newest)


def read_current(spark: SparkSession, root: str, keys: list[str], value: str = "cnt") -> DataFrame:
    """Current value per key of a changelog in ``root``; one batch has each key once, so it is read as it is."""
    changes = read_batches(spark, root)
    return changes.select(*keys, value) if len(batch_ids(spark, root)) == 1 else compact_changelog(changes, keys, value)
