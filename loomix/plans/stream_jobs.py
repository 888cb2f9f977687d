"""Streaming jobs over the record log, replayed from the ``stream_records`` table.

Each function reads the table as a file stream, runs the job until the
available input is consumed, and returns the job's output read back from
its sink folders.  The job folders (outputs and checkpoints) are created
under the shared work folder; against a live broker the same writers take
a Kafka source instead (``loomix.sources.files.kafka_records``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.functions.text import from_line, space_hyphen_tokens
from loomix.operators.offsets import start_positions
from loomix.session import new_folder, prefer_disk_backed_state, tasks_by_size
from loomix.sources.tables import read_table, stream_table, table_bytes
from loomix.streaming import jobs
from loomix.streaming.landed_log import live_files, read_log
from loomix.streaming.sinks import read_batches, read_current, read_last_batch
from loomix.streaming.transforms import panes_to_windows


def _records(spark: SparkSession, folder: str, batch_bytes: int | None = None) -> DataFrame:
    """The record stream; ``batch_bytes`` bounds what one batch reads of a backlog."""
    prefer_disk_backed_state(spark)
    return stream_table(spark, folder, "stream_records", max_bytes_per_trigger=batch_bytes)


def _job(spark: SparkSession, label: str, root: str | None = None) -> tuple[str, str]:
    """Output and checkpoint folders; a job given the ``root`` of an earlier run resumes it."""
    root = root or new_folder(spark, label)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_running_word_count(spark: SparkSession, folder: str, root: str | None = None, batch_bytes: int | None = None) -> DataFrame:
    """Running word totals over all record values; the final snapshot after the whole log."""
    out, ck = _job(spark, "running-words", root)
    jobs.run(jobs.running_word_count(_records(spark, folder, batch_bytes), out, ck))
    return read_last_batch(spark, out)


def stream_snapshots_to_files(spark: SparkSession, folder: str, root: str | None = None, batch_bytes: int | None = None) -> DataFrame:
    """Running totals written as ``word,cnt`` text snapshots, one folder per batch; the last one parsed back.

    Line breaks and backslashes in a word are written as escapes (``\\n``, ``\\r``, ``\\\\``).
    """
    out, ck = _job(spark, "word-snapshots", root)
    jobs.run(jobs.running_word_count(_records(spark, folder, batch_bytes), out, ck, as_text=True))
    lines = read_last_batch(spark, out, "text")
    pattern = r"^(.*),([0-9]+)$"  # the count follows the last comma; words may hold commas
    return lines.select(from_line(F.regexp_extract("value", pattern, 1)).alias("word"),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias("cnt"))


def _windowed(spark: SparkSession, folder: str, label: str, size: str, slide: str | None = None,
              tokenizer=None, top: bool = False, messages: bool = False, publish=None,
              root: str | None = None, batch_bytes: int | None = None) -> tuple[str, str, str]:
    root = root or new_folder(spark, label)
    changes, top_root, msg_root = (os.path.join(root, n) for n in ("changes", "top", "messages"))
    with tasks_by_size(spark, table_bytes(spark, folder, "stream_records")):
        # dealt out before their words are counted: one task reads a whole row group, however large, and records are few beside their words
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        records = _records(spark, folder, batch_bytes).select("ts", "value").repartition(tasks, "ts", "value")
        jobs.run(jobs.windowed_word_count(records, None if (top or messages) else changes,
                                          os.path.join(root, "checkpoint"), size, slide, tokenizer=tokenizer,
                                          top_root=top_root if top else None, message_root=msg_root if messages else None, publish=publish))
    return changes, top_root, msg_root


def stream_tumbling_word_count(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Token counts per tumbling event-time window, tokens split at spaces and hyphens, late rows included."""
    changes, _, _ = _windowed(spark, folder, "tumbling-words", size, tokenizer=space_hyphen_tokens)
    return read_current(spark, changes, jobs.WINDOW_KEY)


def stream_sliding_word_count(spark: SparkSession, folder: str, size: str = "120 seconds",
                              slide: str = "10 seconds") -> DataFrame:
    """Word counts over 2-minute event-time windows starting every 10 seconds.

    The stream keeps state per 10-second pane only; each 2-minute window is
    the sum of its twelve panes, assembled when the result is read, by tasks
    whose number grows with the table.
    """
    changes, _, _ = _windowed(spark, folder, "sliding-words", slide)
    panes = read_current(spark, changes, jobs.WINDOW_KEY)
    with tasks_by_size(spark, table_bytes(spark, folder, "stream_records")):
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return panes_to_windows(panes, size, slide, tasks=tasks)


def stream_window_top5(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """The five most frequent tokens of each 5-second window, as last published for that window."""
    _, top_root, _ = _windowed(spark, folder, "window-top5", size, tokenizer=space_hyphen_tokens, top=True)
    return jobs.latest_per_window(read_log(spark, top_root, jobs.TOP)).drop("day")


def stream_window_top5_changes(spark: SparkSession, folder: str, size: str = "5 seconds", root: str | None = None,
                               batch_bytes: int | None = None) -> DataFrame:
    """The five most frequent tokens of a 5-second window, published again after each batch that adds to it."""
    _, top_root, _ = _windowed(spark, folder, "window-top5-changes", size, tokenizer=space_hyphen_tokens, top=True,
                               root=root, batch_bytes=batch_bytes)
    return read_log(spark, top_root, jobs.TOP).select("batch_id", "window_start", "window_end", "rank", "word", "cnt")


def stream_window_json_messages(spark: SparkSession, folder: str, size: str = "1 second", publish=None) -> DataFrame:
    """One JSON message (null key) per non-empty 1-second window: its word counts, as last published.

    ``publish`` gets each batch's messages (key, payload) and sends them on.
    """
    _, _, msg_root = _windowed(spark, folder, "window-messages", size, messages=True, publish=publish)
    return jobs.latest_per_window(read_log(spark, msg_root, jobs.MESSAGES)).drop("day")


def stream_window_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the last 10 seconds every 5 seconds: each record in two windows."""
    out, ck = _job(spark, "window-records")
    jobs.run(jobs.windowed_records(_records(spark, folder), out, ck, "10 seconds", "5 seconds"))
    return read_batches(spark, out).drop("batch_id")


def stream_offset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and partition, the offset range the batch consumed."""
    out, ck = _job(spark, "offset-ledger")
    jobs.run(jobs.offset_ledger(_records(spark, folder), out, ck))
    return read_batches(spark, out).select("batch_id", "topic", "partition", "from_offset", "until_offset")


def record_log_landing(spark: SparkSession, folder: str, root: str | None = None, batch_bytes: int | None = None,
                       records: DataFrame | None = None) -> DataFrame:
    """Whole job: land every record of the log exactly once in Parquet files, read back with the UTC day.

    ``records`` takes the place of the table: a stream of a broker's topics, for example (``sources.files.kafka_records``).
    """
    out, ck = _job(spark, "landed-records", root)
    jobs.run(jobs.landed_records(_records(spark, folder, batch_bytes) if records is None else records, out, ck))
    return read_log(spark, out, jobs.LANDED)


def landed_file_report(spark: SparkSession, records: DataFrame, root: str | None = None) -> DataFrame:
    """Whole job: land a stream of records, merging small files on the way; per day, the files that hold its records."""
    out, ck = _job(spark, "landed-files", root)
    jobs.run(jobs.landed_records(records, out, ck))
    files = spark.createDataFrame([tuple(f) for f in live_files(spark, out)], "day date, path string, bytes bigint, records bigint")
    return files.groupBy("day").agg(F.sum("records").alias("records"), F.count("path").alias("files"), F.sum("bytes").alias("bytes"))


def producer_latest_store(spark: SparkSession, folder: str, root: str | None = None, batch_bytes: int | None = None) -> DataFrame:
    """Whole job: each producer's first record time and latest record, kept up to date after every batch."""
    out, ck = _job(spark, "producers", root)
    jobs.run(jobs.latest_by_producer(_records(spark, folder, batch_bytes), out, ck))
    return jobs.newest_by_producer(spark, out)


def stream_producer_sessions(spark: SparkSession, folder: str, gap: str = "1 minute", lateness: str = "31 days", root: str | None = None,
                             batch_bytes: int | None = None) -> DataFrame:
    """Whole job: the bursts in which each producer sends records, over all topics, with start, end and number of records."""
    out, ck = _job(spark, "producer-sessions", root)
    jobs.run(jobs.producer_sessions(_records(spark, folder, batch_bytes), out, ck, gap, lateness))
    return jobs.all_sessions(spark, out, ck)


def stream_silent_producers(spark: SparkSession, folder: str, wait: str = "1 minute", lateness: str = "31 days", root: str | None = None,
                            batch_bytes: int | None = None) -> DataFrame:
    """Whole job: application log records after which the same producer sent nothing to the word feed within ``wait``."""
    out, ck = _job(spark, "silent-producers", root)
    jobs.run(jobs.unanswered_records(_records(spark, folder, batch_bytes), out, ck, "app-log", "word-feed", wait, lateness))
    return jobs.all_unanswered(spark, out, ck)


def _per_batch(spark: SparkSession, folder: str, what: str) -> DataFrame:
    out, ck = _job(spark, f"per-batch-{what}")
    jobs.run(jobs.per_batch(_records(spark, folder), out, ck, what))
    return read_batches(spark, out)


def stream_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of each stream batch on its own (batch_id, word, cnt)."""
    return _per_batch(spark, folder, "words").select("batch_id", "word", "cnt")


def stream_batch_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records in each stream batch (batch_id, n)."""
    return _per_batch(spark, folder, "events").select("batch_id", "n")


def stream_bucket_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream batch, records in each offset-modulo-10 bucket (batch_id, bucket, n)."""
    return _per_batch(spark, folder, "buckets").select("batch_id", "bucket", "n")


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows (offset order) of every stream batch, also printed per batch."""
    return _per_batch(spark, folder, "preview")


def log_consumer_with_offsets(spark: SparkSession, folder: str, default: str = "latest", root: str | None = None,
                              batch_bytes: int | None = None) -> DataFrame:
    """Whole consumer job: resume each partition from its clamped saved offset, window the records,
    and save consumed ranges and next offsets after every batch; returns the consumed records.

    Given the ``root`` of an earlier run, it goes on where that one stopped.
    """
    table = read_table(spark, folder, "stream_records").select("topic", "partition", "offset")
    starts = start_positions(table, read_table(spark, folder, "saved_offsets"), default)
    out, ck = _job(spark, "log-consumer", root)
    jobs.run(jobs.resumed_consumer(_records(spark, folder, batch_bytes), starts, out, ck))
    return read_batches(spark, os.path.join(out, "records")).drop("batch_id")


# DuckDB statements of the final results, over the record table as a whole.
STREAM_WORDS_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM stream_records WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
STREAM_TUMBLING_WORD_COUNT_SQL = """
WITH t AS (SELECT to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS ws, value FROM stream_records WHERE value IS NOT NULL),
w AS (SELECT ws, unnest(regexp_split_to_array(value, '[ -]')) AS word FROM t)
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*)::BIGINT AS cnt
FROM w WHERE word <> '' GROUP BY ws, word
"""
STREAM_SLIDING_WORD_COUNT_SQL = """
WITH t AS (SELECT floor(epoch_us(ts) / 10000000) * 10 AS b, value FROM stream_records WHERE value IS NOT NULL),
w AS (SELECT to_timestamp(b - 10 * k) AS ws, unnest(string_split(value, ' ')) AS word FROM t, range(0, 12) r(k))
SELECT ws AS window_start, ws + INTERVAL 120 SECOND AS window_end, word, count(*)::BIGINT AS cnt
FROM w WHERE word <> '' GROUP BY ws, word
"""
STREAM_WINDOW_TOP5_SQL = """
WITH c AS (""" + STREAM_TUMBLING_WORD_COUNT_SQL + """)
SELECT window_start, window_end, rank::INTEGER AS rank, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word) AS rank FROM c) WHERE rank <= 5
"""
STREAM_WINDOW_RECORDS_SQL = """
WITH t AS (SELECT floor(epoch_us(ts) / 5000000) * 5 AS b, * FROM stream_records)
SELECT to_timestamp(b - 5 * k) AS window_start, to_timestamp(b - 5 * k + 10) AS window_end, topic, partition, "offset", value
FROM t, range(0, 2) r(k)
"""
STREAM_OFFSET_BOUNDS_OF_LEDGER_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset FROM stream_records GROUP BY ALL
"""
LOG_CONSUMER_WITH_OFFSETS_SQL = """
WITH b AS (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS latest
           FROM stream_records GROUP BY topic, partition),
s AS (SELECT topic, partition, max("offset") AS saved FROM saved_offsets GROUP BY topic, partition),
st AS (SELECT b.topic, b.partition,
              CASE WHEN saved IS NULL THEN latest ELSE least(greatest(saved, earliest), latest) END AS start
       FROM b LEFT JOIN s ON b.topic = s.topic AND b.partition = s.partition)
SELECT r.* FROM stream_records r JOIN st ON r.topic = st.topic AND r.partition = st.partition WHERE r."offset" >= st.start
"""
RECORD_LOG_LANDING_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM stream_records
"""
PRODUCER_LATEST_STORE_SQL = """
SELECT topic, key, min(ts) OVER p AS first_ts, ts AS last_ts, partition, "offset", value
FROM (SELECT DISTINCT * FROM stream_records WHERE key IS NOT NULL)
WINDOW p AS (PARTITION BY topic, key)
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY ts DESC, partition DESC, "offset" DESC) = 1
"""
STREAM_PRODUCER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", key, ts FROM stream_records WHERE key IS NOT NULL),
s AS (SELECT key, ts, coalesce(ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) > INTERVAL 1 MINUTE, true)::INT AS opens FROM r),
b AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY ts) AS burst FROM s)
SELECT key, min(ts) AS burst_start, max(ts) AS burst_end, count(*)::BIGINT AS records FROM b GROUP BY key, burst
"""
STREAM_SILENT_PRODUCERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stream_records WHERE key IS NOT NULL)
SELECT partition, "offset", key, value, ts FROM r a WHERE topic = 'app-log' AND NOT EXISTS (
  SELECT 1 FROM r w WHERE w.topic = 'word-feed' AND w.key = a.key AND w.ts >= a.ts AND w.ts <= a.ts + INTERVAL 1 MINUTE)
"""
