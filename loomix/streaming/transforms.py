"""Stream transformations (they work on batch DataFrames too)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomix.functions.text import space_tokens


def running_word_counts(records: DataFrame, text_col: str = "value",
                        tokenizer: Callable[[str], Column] = space_tokens) -> DataFrame:
    """(word, cnt) totals since the start of the stream; keyed state, one row per word."""
    return (records.select(F.explode(tokenizer(text_col)).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def windowed_word_counts(records: DataFrame, size: str, slide: str | None = None, text_col: str = "value",
                         tokenizer: Callable[[str], Column] = space_tokens, time_col: str = "ts",
                         watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, word, cnt) over half-open, epoch-aligned event-time windows.

    Without ``watermark`` every record counts however late it is (state is
    kept for all windows); with one, state older than the watermark is
    dropped together with records that arrive after it.
    """
    src = records.withWatermark(time_col, watermark) if watermark else records
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    tokens = src.select(win.alias("w"), F.explode(tokenizer(text_col)).alias("word"))
    counts = tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt")


def window_records(records: DataFrame, size: str, slide: str, time_col: str = "ts",
                   columns: tuple[str, ...] = ("topic", "partition", "offset", "value")) -> DataFrame:
    """Each record once per sliding window containing its time (size / slide copies); no state."""
    w = F.window(time_col, size, slide)
    return records.select(w.alias("w"), *columns).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *columns)


def offset_ranges(batch: DataFrame) -> DataFrame:
    """(topic, partition, from_offset, until_offset) consumed by one batch."""
    return batch.groupBy("topic", "partition").agg(F.min("offset").alias("from_offset"),
                                                   (F.max("offset") + 1).alias("until_offset"))


def offset_buckets(batch: DataFrame, modulus: int = 10) -> DataFrame:
    """(bucket, n): records per ``offset % modulus`` bucket."""
    return batch.groupBy(F.pmod(F.col("offset"), F.lit(modulus)).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(float(amount) * scale)


def panes_to_windows(pane_counts: DataFrame, size: str, slide: str, keys: tuple[str, ...] = ("word",),
                     value: str = "cnt", tasks: int | None = None) -> DataFrame:
    """Sliding-window counts assembled from tumbling pane counts (pane length = slide).

    Each pane belongs to size / slide consecutive windows.  Time is cut into spans of many windows, and a pane
    goes to the one or two spans whose windows hold it, so the rows that are shuffled are the panes, not their copies
    for each window, and a frequent word is spread over many tasks.  There, panes are only sorted: each adds up the
    windows in which it is the last one, from the few panes before it.  ``tasks`` sets how many tasks share the panes.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    k = size_s // slide_s
    span = 16 * k  # windows; the first k - 1 panes of a span go to the one before, too
    pane = F.floor(F.col("window_start").cast("long") / slide_s)
    spans = F.array_distinct(F.array(F.floor((pane - (k - 1)) / span), F.floor(pane / span)))
    placed = pane_counts.select(*keys, pane.alias("_at"), F.col(value).cast("long").alias("_n"), F.explode(spans).alias("_span"))
    if tasks:
        placed = placed.repartition(tasks, "_span", *keys)
    in_time = Window.partitionBy("_span", *keys).orderBy("_at")
    recent = placed.select(
        *keys, F.collect_list(F.struct(F.col("_at").alias("at"), F.col("_n").alias("n"))).over(in_time.rangeBetween(1 - k, 0)).alias("_panes"),
        F.greatest(F.col("_at") - (k - 1), F.col("_span") * span).alias("_first"),
        F.least("_at", F.lead("_at").over(in_time) - k, F.col("_span") * span + (span - 1)).alias("_last"))
    windows = F.expr("""transform(sequence(_first, _last), w -> struct(w AS at,
        aggregate(filter(_panes, p -> p.at >= w), CAST(NULL AS BIGINT), (a, p) -> coalesce(a + p.n, a, p.n)) AS n))""")
    start = F.col("_window.at") * slide_s
    return (recent.where("_first <= _last").select(*keys, F.explode(windows).alias("_window"))
                  .select(F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + size_s).alias("window_end"),
                          *keys, F.col("_window.n").alias(value)))
