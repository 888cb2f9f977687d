"""Top-k operators.

A global top-k with a literal k is planned as ``TakeOrderedAndProject`` (each
task keeps its own k best, the driver merges k rows per task).  A per-group
top-k filters ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomix.session import work_dir


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first k rows in ``order``; optionally numbered 1..k (numbering runs on k rows only)."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank", ties: str = "row_number") -> DataFrame:
    """Rows ranked 1..k within each group.  ``ties='row_number'`` cuts ties, ``'rank'`` keeps them."""
    fn = F.row_number() if ties == "row_number" else F.rank()
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, fn.over(w).cast("int")).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without moving them all through one task.

    Rows are range-partitioned by the order, each partition's row count is
    taken (a table of one row per partition), the counts are turned into
    starting offsets, and rows are numbered inside their own partition.
    The order should be total (end it with a unique column), so the
    numbering is repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_pid")  # one row per partition
                  .withColumn(out, F.col("_off") + local).drop("_pid", "_off"))


def index_by_frequency(df: DataFrame, value_col: str, idx_col: str = "idx", count_col: str = "n") -> DataFrame:
    """(value, n, idx): idx 0 for the most frequent value, ties by value ascending.

    Counting is a partial aggregate; numbering the distinct values is a
    distributed global row number, so even a column with very many distinct
    values is never numbered in a single task.  The counts are computed
    eagerly (checkpointed) when this is called.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias(count_col))
    # the numbering reads the counts twice; checkpointing them (one row per distinct value) into
    # the shared folder keeps the input to a single scan
    work_dir(df.sparkSession)
    counts = counts.checkpoint(eager=True)
    numbered = global_row_number(counts, [F.col(count_col).desc(), F.col(value_col).asc()], "_rn")
    return numbered.withColumn(idx_col, (F.col("_rn") - 1).cast("double")).drop("_rn")
