"""A log of landed rows, kept in few files by merging small ones while batches come in.

A batch writes its rows by ``day`` into a folder of its own, and then a list of the files that make up the whole log.  When a
day has too many small files, the same batch also writes their rows again as one, and lists that file in their
place.  Readers follow the newest list: they see every row once, also during a merge.  A batch that broke off before
its list was there leaves files that no list names, and is run again.

A batch reads the list of the batch before it, by its name, so its work doesn't grow with the number of
batches.  Nothing is overwritten or removed; files that the newest list no longer names can be deleted once no reader uses them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES = "day date, path string, bytes bigint, records bigint"
FULL = 64 << 20  # bytes from which a file isn't merged again
_SMALL = 8  # small files that a day may have
_ROWS = 2_000_000  # of a batch in one file


def utc_day(ts: str):
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _list_path(root: str, batch_id: int) -> str:
    return os.path.join(root, "lists", f"batch_id={batch_id}")


def _listed(spark: SparkSession, root: str, batch_id: int) -> list | None:
    """The files of the log after ``batch_id``, one row each; None if that batch has no list."""
    try:
        rows = spark.read.schema(_FILES).parquet(_list_path(root, batch_id)).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return [r for r in rows if r["path"]] if rows else None  # a whole list has a row without a path


def live_files(spark: SparkSession, root: str, batch_id: int | None = None) -> list:
    """(day, path, bytes, records): the files that make up the log, now or after ``batch_id``."""
    if batch_id is None:
        batch_id, step = -1, 1
        while _listed(spark, root, batch_id + step) is not None:  # lists have consecutive numbers
            batch_id, step = batch_id + step, step * 2
        while step > 1:
            step //= 2
            if _listed(spark, root, batch_id + step) is not None:
                batch_id += step
    return (_listed(spark, root, batch_id) if batch_id >= 0 else None) or []


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, root: str, schema: str, batch_id: int | None = None, days: set | None = None) -> DataFrame:
    """The rows of the log, now or after ``batch_id``, of all days or some."""
    files = live_files(spark, root, batch_id)
    return _read(spark, [f["path"] for f in files if days is None or f["day"] in days], schema)


def _write(rows: DataFrame, root: str, kind: str, parts: dict) -> list:
    """Write rows by day, each in as many files as ``parts`` says; returns the files."""
    spark = rows.sparkSession
    path = os.path.join(root, "rows", f"{kind}-{uuid.uuid4().hex[:12]}")
    part = F.lit(0)
    for day, n in parts.items():
        if n > 1:
            part = F.when(F.col("day") == F.lit(day), F.pmod(F.xxhash64(*rows.columns), F.lit(n))).otherwise(part)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # named, or small days would all be written by one task
    (rows.withColumns({"_day": F.col("day"), "_part": part}).repartition(tasks, "_day", "_part")
         .write.partitionBy("_day", "_part").parquet(path))
    try:
        written = spark.read.parquet(path)
    except Exception as exc:  # no rows
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return []
    files = written.groupBy("day", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    return files.agg(F.count(F.lit(1)).alias("records")).select("day", "path", "bytes", "records").collect()


def append_batch(rows: DataFrame, root: str, batch_id: int, schema: str, key: list[str] | None = None, full: int = FULL) -> None:
    """Add a batch's rows (``schema``, with a ``day``) to the log, and merge the small files of days that have too many.

    With ``key``, rows that the log has already are left out; rows with equal keys must have equal days.  A batch
    that comes again after its list was written adds nothing.
    """
    spark = rows.sparkSession
    if _listed(spark, root, batch_id) is not None:
        return
    files = live_files(spark, root, batch_id - 1)
    last = F.col((key or ["day"])[-1])
    touched = {r["day"]: r for r in rows.groupBy("day").agg(F.min(last).alias("low"), F.max(last).alias("high"), F.count(F.lit(1)).alias("n")).collect()}
    if key:
        stored = _read(spark, [f["path"] for f in files if f["day"] in touched], schema)
        rows = rows.dropDuplicates(key)
        if touched:
            within = last.between(min(r["low"] for r in touched.values()), max(r["high"] for r in touched.values()))
            rows = rows.join(stored.where(within).select(*key), key, "left_anti")
    files += _write(rows.select(*[c.split(" ")[0] for c in schema.split(", ")]), root, "batch", {day: 1 + r["n"] // _ROWS for day, r in touched.items()})
    small: dict = {}
    for f in files:
        if f["bytes"] < full:
            small.setdefault(f["day"], []).append(f)
    crowded = {day: some for day, some in small.items() if len(some) > _SMALL}
    if crowded:
        merged = {f["path"] for some in crowded.values() for f in some}
        parts = {day: max(1, sum(f["bytes"] for f in some) * 2 // (3 * full)) for day, some in crowded.items()}
        files = [f for f in files if f["path"] not in merged] + _write(_read(spark, sorted(merged), schema), root, "merged", parts)
    # one file, which is there as a whole or not at all
    rows = [(None, None, None, None), *map(tuple, files)]
    spark.createDataFrame(rows, _FILES).coalesce(1).write.mode("append").parquet(_list_path(root, batch_id))
