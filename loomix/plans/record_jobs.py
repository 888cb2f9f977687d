"""Batch views of the partitioned record log ``stream_records``
(topic, partition, offset, key, value, ts) and of saved consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.counting import value_counts
from loomix.operators.offsets import offset_bounds, start_positions
from loomix.sources.tables import read_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_records")


def topic_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per topic and producer key; a null key is its own group."""
    return value_counts(records(spark, folder).select("topic", "key"), ["topic", "key"])


TOPIC_KEY_COUNTS_SQL = "SELECT topic, key, count(*)::BIGINT AS n FROM stream_records GROUP BY topic, key"


def stream_offset_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest offset, next offset to be written, and distinct offsets per topic partition."""
    return offset_bounds(records(spark, folder).select("topic", "partition", "offset"))


STREAM_OFFSET_BOUNDS_SQL = """
SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset")::BIGINT AS n_records
FROM stream_records GROUP BY topic, partition
"""


def offset_start_positions(spark: SparkSession, folder: str, default: str = "latest") -> DataFrame:
    """Per partition: bounds, the saved offset, and the clamped start of a restarted consumer."""
    return start_positions(records(spark, folder).select("topic", "partition", "offset"),
                           read_table(spark, folder, "saved_offsets"), default)


OFFSET_START_POSITIONS_SQL = """
WITH b AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest
           FROM stream_records GROUP BY topic, partition),
s AS (SELECT topic, partition, max("offset") AS saved FROM saved_offsets GROUP BY topic, partition)
SELECT b.topic, b.partition, earliest, latest, saved,
       CASE WHEN saved IS NULL THEN latest ELSE least(greatest(saved, earliest), latest) END AS start
FROM b LEFT JOIN s ON b.topic = s.topic AND b.partition = s.partition
"""


def latest_records_page(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n records newest first (ties by topic, partition, offset): a top-k, not a full sort."""
    r = records(spark, folder)
    return r.orderBy(F.col("ts").desc(), "topic", "partition", "offset").limit(n)


LATEST_RECORDS_PAGE_SQL = """
SELECT * FROM stream_records ORDER BY ts DESC, topic, partition, "offset" LIMIT 100
"""


def records_even_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose offset is even: a repeatable half of the log."""
    return records(spark, folder).where(F.col("offset") % 2 == 0)


RECORDS_EVEN_OFFSETS_SQL = 'SELECT * FROM stream_records WHERE "offset" % 2 = 0'


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with the number of copies: an at-least-once delivery audit.

    A record is named by (topic, partition, offset); copies are identical rows.
    """
    r = records(spark, folder).select("topic", "partition", "offset")
    copies = r.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


REDELIVERED_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies FROM stream_records
GROUP BY ALL HAVING count(*) > 1
"""

# Application log values start with ``LEVEL-uN``; the level is the part before the hyphen.
LOG_TOPIC = "app-log"


def hourly_level_counts(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Application log records per UTC hour of producer time and log level (every copy counted).

    Records without a value, or whose first word has no ``LEVEL-`` prefix, count under a null level.
    """
    r = records(spark, folder).where(F.col("topic") == topic).select("ts", "value")
    first = F.split(F.col("value"), " ").getItem(0)
    level = F.when(first.rlike(r"^[A-Z]+-u[0-9]+$"), F.split(first, "-").getItem(0))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * 3600)
    return r.groupBy(hour.alias("hour"), level.alias("level")).agg(F.count(F.lit(1)).alias("n"))


HOURLY_LEVEL_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour,
       CASE WHEN regexp_full_match(split_part(value, ' ', 1), '[A-Z]+-u[0-9]+')
            THEN split_part(split_part(value, ' ', 1), '-', 1) END AS level,
       count(*)::BIGINT AS n
FROM stream_records WHERE topic = 'app-log' GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, folder: str, default: str = "latest") -> DataFrame:
    """Per partition: where a restarted consumer would begin, and how many offsets lie between
    that start and the next offset to be written (the consumer's lag)."""
    starts = offset_start_positions(spark, folder, default)
    return starts.select("topic", "partition", "start", "latest", (F.col("latest") - F.col("start")).alias("lag"))


CONSUMER_LAG_SQL = """
WITH b AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest
           FROM stream_records GROUP BY topic, partition),
s AS (SELECT topic, partition, max("offset") AS saved FROM saved_offsets GROUP BY topic, partition),
st AS (SELECT b.topic, b.partition, latest,
              CASE WHEN saved IS NULL THEN latest ELSE least(greatest(saved, earliest), latest) END AS start
       FROM b LEFT JOIN s ON b.topic = s.topic AND b.partition = s.partition)
SELECT topic, partition, start, latest, latest - start AS lag FROM st
"""
