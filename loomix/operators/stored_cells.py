"""A cell store kept on disk in buckets, to which batches of puts are added one after another.

A bucket holds the cells of some row keys.  A batch writes the buckets that it touches anew, and then a list of where
each bucket now lies.  Readers follow the newest list, so a batch counts from the moment its list
is there, and one that broke off before that is simply added again.  Nothing is overwritten or removed; folders
that the newest list no longer names can be deleted once no reader uses them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.cells import CELL, CELL_COLUMNS, retain_versions

_CELLS = "row_key string, family string, qualifier string, version bigint, value string"
_LIST = "step bigint, batch_no bigint, buckets int, bucket int, folder string"


def _list(spark: SparkSession, root: str) -> list:
    """The newest list: one row a bucket that has cells, and one without a bucket."""
    try:
        lists = spark.read.schema(_LIST).parquet(os.path.join(root, "lists"))
    except Exception as exc:  # a new store
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return []
    newest = lists.agg(F.max("step")).first()[0]
    return lists.where(F.col("step") == newest).collect() if newest is not None else []


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The newest batch in the store at ``root``."""
    return max((r["batch_no"] for r in _list(spark, root)), default=None)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_CELLS).parquet(*folders) if folders else spark.createDataFrame([], _CELLS)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All cell versions of the store at ``root``."""
    return _read(spark, [r["folder"] for r in _list(spark, root) if r["folder"]])


def merged_cells(store: DataFrame, puts: DataFrame, versions: int) -> DataFrame:
    """``store`` with ``puts`` (one value for each cell version) added, and the newest ``versions`` of each cell kept.

    Only cells that the puts name are compared and ranked.  The others are passed on, where the puts are small enough
    to be sent to every task, without a shuffle.
    """
    named = store.join(puts.select(*CELL).distinct(), CELL, "left_semi")
    kept = named.join(puts.select(*CELL, "version"), [*CELL, "version"], "left_anti")
    changed = retain_versions(kept.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)), versions)
    return store.join(puts.select(*CELL), CELL, "left_anti").select(*CELL_COLUMNS).unionByName(changed)


def add_batch(spark: SparkSession, root: str, puts: DataFrame, batch_no: int, versions: int = 3, buckets: int | None = None) -> None:
    """Add a batch of puts (row_key, family, qualifier, version, value) to the store at ``root``, which may be new.

    A put of a version that the cell has replaces its value, and others add versions; of several values for one version in the
    batch, the greatest counts.  Batches come in ascending order; adding the last one again changes nothing.
    ``buckets`` counts for a new store only; by default it has one for each quarter of a million puts, and 16 at least.
    """
    listed = _list(spark, root)
    lies = {r["bucket"]: r["folder"] for r in listed if r["folder"]}
    step = listed[0]["step"] + 1 if listed else 0
    name = f"{batch_no}-{uuid.uuid4().hex[:12]}"
    # written first, so that the size of the batch is known when the joins are planned
    path = os.path.join(root, "puts", name)
    puts.groupBy(*CELL, "version").agg(F.max("value").alias("value")).write.parquet(path)
    puts = spark.read.parquet(path)
    buckets = listed[0]["buckets"] if listed else buckets or max(16, puts.count() // 250_000)
    place = F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int").alias("bucket")
    touched = [r["bucket"] for r in puts.select(place).distinct().collect()]
    old = _read(spark, [lies[b] for b in touched if b in lies])
    target = os.path.join(root, "cells", name)
    merged_cells(old, puts, versions).withColumn("bucket", place).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
    lies |= {b: os.path.join(target, f"bucket={b}") for b in touched}
    rows = [(step, batch_no, buckets, None, None), *[(step, batch_no, buckets, b, folder) for b, folder in sorted(lies.items())]]
    # one file, which is there as a whole or not at all
    spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(os.path.join(root, "lists"))
