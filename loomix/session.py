"""Session defaults and the shared work folder used for lineage cuts, outputs and stream state."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; applied only where the session leaves them open.
JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loomix",
                  driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; clusters pass their own session instead."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints changes incrementally)
    unless the session already names a state store; takes effect for queries started afterwards."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")  # one limit for all partitions of an executor


TASK_BYTES = 8 << 20  # of files, for a task that makes many counts of each record


@contextmanager
def tasks_by_size(spark: SparkSession, size: int) -> Iterator[None]:
    """For queries started within: what a task holds in memory doesn't grow with an input of ``size`` bytes.

    Tasks read files in pieces of ``TASK_BYTES`` at most, and shuffles and streaming state have a
    partition for each ``TASK_BYTES``, or as many as the session names if those are more.
    """
    limits = {"spark.sql.files.maxPartitionBytes": lambda now: min(now, TASK_BYTES),
              "spark.sql.shuffle.partitions": lambda now: max(now, -(-size // TASK_BYTES))}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, limit in limits.items():
            spark.conf.set(key, str(limit(_bytes(before[key]))))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _bytes(text: str) -> int:
    """A size as Spark writes it: "134217728b", "16m", "1GB"."""
    number = text.lower().rstrip("bkmgtp")
    unit = text.lower()[len(number):][:1]
    return int(number) << 10 * " kmgtp".index(unit if unit and unit != "b" else " ")


def use_utc(spark: SparkSession) -> None:
    """Day boundaries and event-time windows are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach).  Only a local-mode session without the setting gets a fresh
    folder of its own, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="loomix-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str = "rows") -> DataFrame:
    """The rows, written to the shared work folder and read back: a lineage cut for loops that join a table with what came of it.

    Spark then takes the size of the table from its files.  A checkpoint keeps the estimate made from the inputs, and a
    join multiplies those: in such a loop the number gets twice as long each round, until it fills the driver's memory.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
