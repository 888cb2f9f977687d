"""Offset bookkeeping for partitioned record logs (topic, partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_bounds(records: DataFrame) -> DataFrame:
    """(topic, partition, earliest, next_offset, n_records) per partition present."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("n_records"))


def start_positions(records: DataFrame, saved: DataFrame, default: str = "latest") -> DataFrame:
    """Where a restarted consumer begins: the saved offset clamped into [earliest, latest].

    ``latest`` is the next offset to be written.  Partitions with no saved
    offset start at ``latest`` (or ``earliest`` with ``default='earliest'``);
    saved rows for partitions without records are ignored.
    """
    if default not in ("latest", "earliest"):
        raise ValueError("default must be 'latest' or 'earliest'")
    bounds = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest"))
    s = saved.groupBy("topic", "partition").agg(F.max("offset").alias("saved"))
    j = bounds.join(s, ["topic", "partition"], "left")
    clamped = F.least(F.greatest(F.col("saved"), F.col("earliest")), F.col("latest"))
    start = F.when(F.col("saved").isNull(), F.col(default)).otherwise(clamped)
    return j.select("topic", "partition", "earliest", "latest", "saved", start.alias("start"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or above their partition's start offset; a partition without one is read from its first record.

    ``starts`` has one row per partition: the join is small on that side and
    adaptive execution broadcasts it once its measured size is known.
    """
    return (records.join(starts.select("topic", "partition", "start"), ["topic", "partition"], "left")
                   .where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start"))
