"""Joins by time: the last row before a moment, and how many moments lie within an interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomix.session import work_dir


def with_last_before(events: DataFrame, log: DataFrame, at: str, moment: str, ties: list[str], out: str) -> DataFrame:
    """``events`` with ``out``: the row of ``log`` with the greatest ``moment`` that isn't after ``at``, as a struct.

    Ties go to the greatest ``ties``.  An event without a time, or before the whole log, has a null ``out``.  Both
    tables are sorted together by time over all tasks.  Each task carries the last log row on within its range, and gets
    the one of the ranges before it from a table with a row for each range.  So neither an empty stretch of
    the log nor a single busy moment gathers rows in one task.
    """
    work_dir(events.sparkSession)
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    none = F.lit(None)
    row = F.struct(*log.columns)
    logged = log.select(F.col(moment).alias("_at"), F.lit(0).alias("_kind"), *[F.col(t).alias(f"_tie{i}") for i, t in enumerate(ties)],
                        F.lit(0).cast("bigint").alias("_turn"), row.alias(out), none.alias("_event"))
    asked = events.where(F.col(at).isNotNull()).select(
        F.col(at).alias("_at"), F.lit(1).alias("_kind"), *[none.alias(f"_tie{i}") for i in range(len(ties))],
        F.xxhash64(*events.columns).alias("_turn"), none.alias(out), F.struct(*events.columns).alias("_event"))
    order = ["_at", "_kind", *[f"_tie{i}" for i in range(len(ties))], "_turn"]
    ranged = logged.unionByName(asked).repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ends = ranged.where(F.col("_kind") == 0).groupBy("_range").agg(F.max_by(out, F.struct(*order)).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row a range
    carried = (ranged.select("_range").distinct().join(ends, "_range", "left")
                     .select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")))
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = (ranged.withColumn(out, F.last(out, ignorenulls=True).over(so_far)).where(F.col("_kind") == 1)
                   .join(F.broadcast(carried), "_range").select("_event.*", F.coalesce(out, "_carried").alias(out)))
    return found.unionByName(events.where(F.col(at).isNull()), allowMissingColumns=True)


def count_within(intervals: DataFrame, moments: DataFrame, start: str, end: str, at: str, name: str, slice_length: int = 600) -> DataFrame:
    """``intervals`` (distinct rows) with the number of ``moments`` from ``start`` to ``end``, and of the different ``name`` among them.

    Times are whole seconds, and both ends count.  Time is cut into slices: an interval has a row in each slice that it
    touches and a moment has one, so they meet by an equal slice and a long interval counts each moment once.
    """
    slice_of: Column = F.floor(F.col(at) / slice_length)
    counted = moments.groupBy(slice_of.alias("_slice"), F.col(at).alias("_at"), F.col(name).alias("_name")).agg(F.count(F.lit(1)).alias("_n"))
    cut = intervals.withColumn("_slice", F.explode(F.sequence(F.floor(F.col(start) / slice_length), F.floor(F.col(end) / slice_length))))
    met = cut.join(counted, "_slice").where(F.col("_at").between(F.col(start), F.col(end)))
    by_name = met.groupBy(*intervals.columns, "_name").agg(F.sum("_n").alias("_n"))
    found = by_name.groupBy(*intervals.columns).agg(F.sum("_n").alias("moments"), F.count("_name").alias("names"))
    return intervals.join(found, intervals.columns, "left").fillna(0, ["moments", "names"])
