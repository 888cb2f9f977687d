"""Readers and writers for files, catalog tables, databases and message brokers.

Database and broker access goes through Spark's own JDBC and Kafka
connectors; the connector jars must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``) of every file under ``path``."""
    return spark.read.text(path)


def text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing in ``folder``; each new file is read once."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a text server at ``host:port`` (column ``value``); for demonstrations, not
    fault-tolerant (the socket source cannot replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", strict: bool = True) -> DataFrame:
    """Delimited text with a known schema; ``strict`` fails on a malformed line."""
    return (spark.read.schema(schema).option("sep", sep).option("ignoreLeadingWhiteSpace", "true")
            .option("ignoreTrailingWhiteSpace", "true").option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred (a distributed pass) unless given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").csv(path)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict | None = None) -> DataFrame:
    """A database table read in parallel: ``partitions`` range queries over ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, connections: int = 3, properties: dict | None = None) -> None:
    """Append rows to a database table (created if missing) over at most ``connections`` connections;
    write errors fail the job."""
    df.coalesce(connections).write.mode("append").jdbc(url, table, properties=properties or {})


def kafka_records(spark: SparkSession, servers: str, topics: str | None = None, assign: str | None = None,
                  starting_offsets: str = "latest") -> DataFrame:
    """A Kafka stream as (topic, partition, offset, key, value, ts) with string key and value.

    ``topics`` subscribes by name; ``assign`` takes a JSON partition
    assignment; ``starting_offsets`` is ``latest``, ``earliest`` or a JSON
    map of per-partition start offsets (for resuming from saved offsets).
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topics)
    raw = reader.option("startingOffsets", starting_offsets).load()
    return raw.selectExpr("topic", "partition", "offset", "CAST(key AS STRING) AS key",
                          "CAST(value AS STRING) AS value", "timestamp AS ts")


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, payload) rows to a Kafka topic."""
    (messages.selectExpr("key", "payload AS value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
