"""Streaming jobs: each builds a ``DataStreamWriter`` with its checkpoint and idempotent sinks.

``run`` starts a writer either until the available input is consumed
(``available_now``, for replays and catch-up) or on a processing-time
trigger for a long-running service.  Restarting with the same checkpoint
resumes from the last committed batch.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loomix.functions.text import to_line
from loomix.operators.counting import word_counts
from loomix.operators.offsets import records_from
from loomix.operators.ranking import top_k_per_group
from loomix.streaming.landed_log import FULL, append_batch, read_log, utc_day
from loomix.streaming.sinks import parquet_batches, read_batches, text_batches
from loomix.streaming.transforms import (
    offset_buckets, offset_ranges, running_word_counts, window_records, windowed_word_counts,
)

WINDOW_KEY = ["window_start", "window_end", "word"]


def run(writer: DataStreamWriter, trigger: str = "available_now") -> StreamingQuery:
    """Start a query; with ``available_now`` block until the input seen at start is processed."""
    if trigger == "available_now":
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
        return q
    return writer.trigger(processingTime=trigger).start()


def running_word_count(records: DataFrame, out_root: str, checkpoint: str, as_text: bool = False,
                       text_col: str = "value", changes_only: bool = False) -> DataStreamWriter:
    """Running word totals; every batch writes the complete table of totals into its own folder.

    ``as_text`` writes ``word,cnt`` lines instead of Parquet rows.  With
    ``changes_only`` a batch writes only the words whose totals changed
    (update mode), and readers take the newest total per word
    (``sinks.compact_changelog``): for vocabularies too large to rewrite
    every batch.
    """
    totals = running_word_counts(records, text_col)
    if changes_only:
        return (totals.writeStream.outputMode("update").foreachBatch(parquet_batches(out_root))
                      .option("checkpointLocation", checkpoint))
    if as_text:
        sink = text_batches(out_root, lambda b: b.select(
            F.concat(to_line(F.col("word")), F.lit(","), F.col("cnt").cast("string")).alias("value")))
    else:
        sink = parquet_batches(out_root)
    return (totals.writeStream.outputMode("complete").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def folder_word_count(lines: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    """Running word totals over text lines (column ``value``) of files landing in a folder.

    The file source records which files it has read in the checkpoint, so a
    restart neither rereads nor skips a file.
    """
    return running_word_count(lines, out_root, checkpoint, text_col="value")


def running_word_count_to_jdbc(records: DataFrame, url: str, table: str, checkpoint: str,
                               properties: dict | None = None, connections: int = 3) -> DataStreamWriter:
    """Running word totals; after every batch the full snapshot is appended to a database table
    as (batch_id, word, cnt), words trimmed.  Write errors fail the batch; a retried batch may
    insert twice, so readers take distinct (batch_id, word) rows."""
    from loomix.sources.files import append_jdbc

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.trim("word").alias("word"), "cnt")
        append_jdbc(rows, url, table, connections, properties)

    return (running_word_counts(records).writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint))


TOP = "window_start timestamp, window_end timestamp, rank int, word string, cnt bigint, batch_id bigint, day date"
MESSAGES = "window_start timestamp, window_end timestamp, key string, payload string, batch_id bigint, day date"


def _publish(rows: DataFrame, root: str, batch_id: int, schema: str) -> None:
    append_batch(rows.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "day": utc_day("window_start")}), root, batch_id, schema)


def _previous(root: str, batch: DataFrame, batch_id: int, schema: str) -> DataFrame | None:
    """Rows last published for the windows this batch touches, by batches before this one.

    Only the days of these windows are read, each from a few files.
    """
    if batch_id == 0:
        return None
    windows = batch.select("window_start").distinct()
    days = {r["day"] for r in windows.select(utc_day("window_start").alias("day")).distinct().collect()}
    published = read_log(batch.sparkSession, root, schema, batch_id - 1, days)
    return latest_per_window(published.join(windows, "window_start", "left_semi")).drop("day")


def _merge_counts(batch: DataFrame, previous: DataFrame | None, own: bool = False) -> DataFrame:
    """Current counts of touched windows: previous counts overridden by the batch's new totals.

    With ``own``, the batch has only the counts of its own records, and they are added.
    """
    rows = batch.select(*WINDOW_KEY, "cnt")
    if previous is None:
        return rows
    current = F.sum("cnt") if own else F.max("cnt")
    return rows.unionByName(previous.select(*WINDOW_KEY, "cnt")).groupBy(*WINDOW_KEY).agg(current.alias("cnt"))


def windowed_word_count(records: DataFrame, changes_root: str | None, checkpoint: str, size: str,
                        slide: str | None = None, tokenizer=None, watermark: str | None = None,
                        top_root: str | None = None, top_k: int = 5,
                        message_root: str | None = None,
                        publish: Callable[[DataFrame], None] | None = None) -> DataStreamWriter:
    """Event-time windowed word counts in update mode.

    Each batch appends the rows it changed to a changelog (folder per batch,
    if ``changes_root`` is given); the current counts are the newest row per
    (window, word).  Optionally, for every window the batch touched, it also
    publishes that window's top k words (``top_root``) or its whole count
    table as one JSON message with a null key (``message_root``).

    Counts never decrease, so a window's new top k lies within its previous
    top k plus the words the batch changed, and its new message is its
    previous message updated by those words: both are maintained from their
    own last publication, never from the full changelog.  A message has all counts of its
    window, so a job that only publishes messages (without a watermark) adds each batch's
    counts to them and keeps no state.  ``publish`` gets each batch's
    messages (key, payload), for example to send them to a topic
    (``sources.files.publish_kafka``); a retried batch sends them again.
    """
    kwargs = {"tokenizer": tokenizer} if tokenizer else {}
    stateless = bool(message_root) and not (changes_root or top_root or watermark)
    counts = records if stateless else windowed_word_counts(records, size, slide, watermark=watermark, **kwargs)
    write_changes = parquet_batches(changes_root) if changes_root else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not (top_root or message_root):
            write_changes(batch, batch_id)
            return
        if stateless:
            batch = windowed_word_counts(batch, size, slide, **kwargs)
        batch = batch.persist()  # read for the windows touched and for their new counts
        if write_changes:
            write_changes(batch, batch_id)
        if top_root:
            previous = _previous(top_root, batch, batch_id, TOP)
            top = window_top_k(_merge_counts(batch, previous), top_k).persist()  # read for its days and to be written
            _publish(top, top_root, batch_id, TOP)
            top.unpersist()
        if message_root:
            previous = _previous(message_root, batch, batch_id, MESSAGES)
            if previous is not None:
                previous = (previous.select("window_start", "window_end", F.explode(
                    F.from_json("payload", "array<map<string,bigint>>")).alias("m"))
                    .select("window_start", "window_end", F.explode("m").alias("word", "cnt")))
            messages = window_messages(_merge_counts(batch, previous, own=stateless))
            _publish(messages, message_root, batch_id, MESSAGES)
            if publish:
                sent = read_log(batch.sparkSession, message_root, MESSAGES, batch_id).where(F.col("batch_id") == batch_id)
                publish(sent.select("key", "payload"))
        batch.unpersist()

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def window_top_k(counts: DataFrame, k: int) -> DataFrame:
    """(window_start, window_end, rank, word, cnt): the k most frequent words per window (ties by word)."""
    ranked = top_k_per_group(counts, ["window_start", "window_end"], k, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("window_start", "window_end", "rank", "word", "cnt")


def window_messages(counts: DataFrame) -> DataFrame:
    """(window_start, window_end, key, payload): one JSON array of ``{"word": count}`` objects per window."""
    pairs = F.collect_list(F.create_map(F.col("word"), F.col("cnt")))
    return (counts.groupBy("window_start", "window_end").agg(F.to_json(pairs).alias("payload"))
                  .select("window_start", "window_end", F.lit(None).cast("string").alias("key"), "payload"))


def latest_per_window(published: DataFrame) -> DataFrame:
    """Rows of the newest batch that published each window."""
    newest = published.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return published.join(newest, ["window_start", "batch_id"], "left_semi").drop("batch_id")


def windowed_records(records: DataFrame, out_root: str, checkpoint: str, size: str, slide: str) -> DataStreamWriter:
    """Raw records once per sliding window that contains them; stateless, append mode."""
    return (window_records(records, size, slide).writeStream.outputMode("append")
                  .foreachBatch(parquet_batches(out_root)).option("checkpointLocation", checkpoint))


def offset_ledger(records: DataFrame, ledger_root: str, checkpoint: str) -> DataStreamWriter:
    """Per batch and partition, the offset range consumed; a retried batch replaces its rows."""
    return (records.writeStream.outputMode("append")
                   .foreachBatch(parquet_batches(ledger_root, offset_ranges))
                   .option("checkpointLocation", checkpoint))


RECORD_KEY = ["topic", "partition", "offset"]
LANDED = "topic string, partition int, offset bigint, key string, value string, ts timestamp, day date"


def landed_records(records: DataFrame, out_root: str, checkpoint: str, full: int = FULL) -> DataStreamWriter:
    """Every record once, with its UTC ``day``, however often and in whichever batch it is delivered.

    A batch leaves out what earlier batches have stored.  It looks for it on the days of its own records only, so no
    state grows with the log.  Small files are merged on the way; one of ``full`` bytes stays as it is.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", utc_day("ts")).persist()
        append_batch(batch, out_root, batch_id, LANDED, RECORD_KEY, full)
        batch.unpersist()

    return records.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)


def latest_by_producer(records: DataFrame, out_root: str, checkpoint: str) -> DataStreamWriter:
    """Per topic and key, the first record time and the latest record; a batch writes the rows it changes.

    Smallest and greatest values don't depend on the order of arrival or on repeats.  The state
    has one row for each producer; readers take its newest row (``newest_by_producer``).
    """
    last = F.max(F.struct("ts", "partition", "offset", "value")).alias("last")
    store = records.where("key IS NOT NULL").groupBy("topic", "key").agg(F.min("ts").alias("first_ts"), last)
    return (store.writeStream.outputMode("update").foreachBatch(parquet_batches(out_root))
                 .option("checkpointLocation", checkpoint))


def newest_by_producer(spark: SparkSession, out_root: str) -> DataFrame:
    """The store that ``latest_by_producer`` keeps, as of its last batch."""
    schema = ("topic string, key string, first_ts timestamp, "
              "last struct<ts: timestamp, partition: int, offset: bigint, value: string>, batch_id bigint")
    rows = read_batches(spark, out_root, schema=schema)
    newest = rows.groupBy("topic", "key").agg(F.max_by(F.struct("first_ts", "last"), "batch_id").alias("r"))
    return newest.select("topic", "key", "r.first_ts", F.col("r.last.ts").alias("last_ts"), "r.last.partition",
                         "r.last.offset", "r.last.value")


def _once(records: DataFrame, lateness: str) -> DataFrame:
    """Records of known producers, each once; a copy more than ``lateness`` behind the newest record isn't recognised, nor counted."""
    return records.where("key IS NOT NULL").withWatermark("ts", lateness).dropDuplicates([*RECORD_KEY, "ts"])


def producer_sessions(records: DataFrame, out_root: str, checkpoint: str, gap: str, lateness: str) -> DataStreamWriter:
    """Bursts of each producer's records, written once no late record within ``lateness`` can change them any more.

    Pauses of more than ``gap`` end a burst.  The state holds the open bursts only; ``all_sessions`` reads them, too.
    """
    bursts = _once(records, lateness).groupBy("key", F.session_window("ts", gap).alias("burst")).agg(
        F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("records"))
    return (bursts.drop("burst").writeStream.outputMode("append").foreachBatch(parquet_batches(out_root))
                  .option("checkpointLocation", checkpoint))


def _state(spark: SparkSession, checkpoint: str, name: str, store: str = "default") -> DataFrame:
    """What the operator whose name starts with ``name`` remembers as of the last batch."""
    operators = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName").startswith(name))
    return (spark.read.format("statestore").option("operatorId", operators.select("operatorId").first()[0])
                 .option("storeName", store).load(checkpoint).select("value.*"))


def all_sessions(spark: SparkSession, out_root: str, checkpoint: str) -> DataFrame:
    """(key, burst_start, burst_end, records): closed bursts, and open ones as they stand after the last batch."""
    closed = read_batches(spark, out_root, schema="key string, burst_start timestamp, burst_end timestamp, records bigint, batch_id bigint")
    still = _state(spark, checkpoint, "sessionWindow")
    return closed.drop("batch_id").union(still.select("key", "min", "max", "count"))


def unanswered_records(records: DataFrame, out_root: str, checkpoint: str, asks: str, answers: str, wait: str, lateness: str) -> DataStreamWriter:
    """Records of topic ``asks`` that no record of the same producer in topic ``answers`` follows within ``wait``.

    An outer join of the two topics, written once no late record within ``lateness`` can change the outcome.
    Time is cut into slices as long as ``wait``, and an answer is offered to its own slice and the one before,
    so records meet by producer and slice, and a busy producer's records are spread over many tasks.
    ``all_unanswered`` reads the open ones, too.
    """
    once = _once(records, lateness)
    slice_of = F.floor(F.unix_micros("ts") / F.expr(f"unix_micros(timestamp_seconds(0) + interval {wait})"))
    asked = once.where(F.col("topic") == asks).select("partition", "offset", "key", "value", "ts", slice_of.alias("slice"))
    answered = once.where(F.col("topic") == answers).select(
        F.col("key").alias("answer_key"), F.col("ts").alias("answer_ts"), F.explode(F.array(slice_of, slice_of - 1)).alias("answer_slice"))
    within = F.expr(f"key = answer_key AND slice = answer_slice AND answer_ts >= ts AND answer_ts <= ts + interval {wait}")
    silent = asked.join(answered, within, "left_outer").where("answer_key IS NULL").select(*_ASKED)
    return silent.writeStream.outputMode("append").foreachBatch(parquet_batches(out_root)).option("checkpointLocation", checkpoint)


_ASKED = ["partition", "offset", "key", "value", "ts"]


def all_unanswered(spark: SparkSession, out_root: str, checkpoint: str) -> DataFrame:
    """Records without an answer: those found for good, and those without one so far."""
    found = read_batches(spark, out_root, schema="partition int, offset bigint, key string, value string, ts timestamp, batch_id bigint")
    waiting = _state(spark, checkpoint, "symmetricHashJoin", "left-keyWithIndexToValue").where("NOT matched")
    return found.select(*_ASKED).union(waiting.select(*_ASKED))


def per_batch(records: DataFrame, out_root: str, checkpoint: str, what: str, preview_rows: int = 10) -> DataStreamWriter:
    """Per-batch statistics of a stream, each batch on its own.

    ``what``: ``words`` (word count of the batch), ``events`` (record count),
    ``buckets`` (records per offset-modulo-10 bucket) or ``preview`` (the
    first rows of the batch in offset order, also shown on the console).
    """
    def transform(batch: DataFrame) -> DataFrame:
        if what == "words":
            return word_counts(batch, "value")
        if what == "events":
            return batch.agg(F.count(F.lit(1)).alias("n"))
        if what == "buckets":
            return offset_buckets(batch)
        if what == "preview":
            head = batch.orderBy("topic", "partition", "offset").limit(preview_rows)
            return head
        raise ValueError(what)

    write = parquet_batches(out_root, transform)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if what == "preview":  # shown on stderr; at most preview_rows rows reach the driver
            head = transform(batch).toPandas()
            sys.stderr.write(f"batch {batch_id}\n{head.to_string(max_colwidth=40)}\n")
        write(batch, batch_id)

    return records.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)


def fixed_starts(starts: DataFrame, path: str) -> DataFrame:
    """Start positions as decided at the first start, kept in ``path`` for every restart.

    Recomputing them on a restart would move a partition without a saved
    offset to the new end of the log and skip what arrived in between; after
    the first start, progress belongs to the checkpoint.  A start that broke off
    while writing leaves a folder without positions; they are then added to it.
    """
    spark = starts.sparkSession
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # first start: nothing written yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    starts.select("topic", "partition", "start").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def resumed_consumer(records: DataFrame, starts: DataFrame, out_root: str, checkpoint: str,
                     size: str = "10 seconds", slide: str = "5 seconds") -> DataStreamWriter:
    """Consume each partition from its start offset; per batch write the consumed records, their
    sliding windows, the consumed offset ranges and the next offsets to resume from."""
    consumed = records_from(records, fixed_starts(starts, os.path.join(out_root, "_starts")))
    roots = {name: os.path.join(out_root, name) for name in ("records", "windows", "ledger", "saved_offsets")}

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parquet_batches(roots["records"])(batch, batch_id)
        parquet_batches(roots["windows"], lambda b: window_records(b, size, slide))(batch, batch_id)
        ranges = offset_ranges(batch).persist()
        parquet_batches(roots["ledger"])(ranges, batch_id)
        parquet_batches(roots["saved_offsets"], lambda r: r.select(
            "topic", "partition", F.col("until_offset").alias("offset")))(ranges, batch_id)
        ranges.unpersist()
        batch.unpersist()

    return consumed.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)


def saved_offsets(spark: SparkSession, saved_root: str) -> DataFrame:
    """Next offset to read per partition, as saved after the newest batch that consumed it."""
    s = read_batches(spark, saved_root)
    return s.groupBy("topic", "partition").agg(F.max_by("offset", "batch_id").alias("offset"))
