"""Web access-log operators over parsed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomix.functions.numbers import parse_long


def daily_report(access: DataFrame) -> DataFrame:
    """Per UTC day of ``timestamp`` (never null): distinct visitors, requests, bytes sent and slowest request.

    The day comes from epoch seconds by integer division, so it does not
    depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return (access.groupBy(day.alias("day"))
                  .agg(F.count_distinct("source_ip").alias("visitors"),
                       F.count(F.lit(1)).alias("requests"),
                       F.coalesce(F.sum(parse_long(F.col("body_bytes_sent"))), F.lit(0)).cast("bigint").alias("bytes"),
                       F.max("time_total").alias("max_time_total")))


def split_request(access: DataFrame) -> DataFrame:
    """Request line ``METHOD target PROTOCOL`` into method, path, query, protocol and a static-file flag."""
    parts = F.split(F.col("request"), " ")
    target = F.get(parts, 1)
    q = F.locate("?", target)
    path = F.substring_index(target, "?", 1)
    query = F.when(q > 0, target.substr(q + 1, F.length(target)))
    protocol = F.when(F.size(parts) >= 3, F.element_at(parts, -1))
    return (access.where(F.col("request").isNotNull())
                  .select("received", F.get(parts, 0).alias("method"), path.alias("path"), query.alias("query"),
                          protocol.alias("protocol"),
                          F.coalesce(path.contains("/static/"), F.lit(False)).alias("is_static")))


def _join_close(visits: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Merge visits (start, end, requests, bytes) of a group that follow one another within ``gap`` seconds."""
    order = Window.partitionBy(*by).orderBy("start")
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) > gap, F.lit(True))
    numbered = visits.withColumn("_opens", opens.cast("int")).withColumn("_visit", F.sum("_opens").over(order))
    return (numbered.groupBy(*by, "_visit")
                    .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                         F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("_visit"))


def visits(requests: DataFrame, gap: int) -> DataFrame:
    """Each visitor's requests grouped into visits: pauses of more than ``gap`` seconds end one.

    ``requests`` has source_ip, timestamp (whole epoch seconds) and body_bytes_sent.
    Requests of one second are added up first, then visits are formed per visitor and
    day, and joined over midnight at the end.  So a busy visitor's log is spread over its days.
    """
    seconds = (requests.groupBy("source_ip", F.col("timestamp").alias("start"))
                       .agg(F.count(F.lit(1)).alias("requests"),
                            F.coalesce(F.sum(parse_long(F.col("body_bytes_sent"))), F.lit(0)).alias("bytes"))
                       .withColumn("end", F.col("start")).withColumn("day", F.floor(F.col("start") / 86400)))
    whole = _join_close(_join_close(seconds, ["source_ip", "day"], gap), ["source_ip"], gap)
    return whole.select("source_ip", F.timestamp_seconds("start").alias("session_start"),
                        F.timestamp_seconds("end").alias("session_end"), "requests", "bytes")


_SERVER_ERROR = r"^5[0-9]{2}\z"


def rollup(requests: DataFrame, by: list[str]) -> DataFrame:
    """Requests, bytes and server errors for every combination of the ``by`` columns, with subtotals and the grand total.

    ``by_<column>`` tells a group whose value is null from a subtotal over all values.  Requests are added up once, and
    subtotals are made from those sums.
    """
    finest = requests.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"), F.sum(parse_long(F.col("body_bytes_sent"))).alias("bytes"),
                                       F.count_if(F.col("status").rlike(_SERVER_ERROR)).alias("server_errors"))
    sums = finest.cube(*by).agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in by], F.sum("requests").alias("requests"),
                                F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.sum("server_errors").alias("server_errors"))
    return sums.select(*[f"by_{c}" for c in by], *by, "requests", "bytes", "server_errors")


def daily_visitors(requests: DataFrame, precision: int = 14) -> DataFrame:
    """(day, visitors): a sketch of each day's distinct source_ip, of 2 ** ``precision`` bytes at most.

    Sketches of several days can be merged.  Counts from them are off by 0.8 % (standard error) at the default precision,
    and practically exact below a thousand.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    return requests.groupBy(day.alias("day")).agg(F.hll_sketch_agg("source_ip", precision).alias("visitors"))


def visitors_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """The number of distinct visitors from one day to another, from the stored sketches."""
    return sketches.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).alias("visitors"))


def reach(sketches: DataFrame, spans: list[int]) -> DataFrame:
    """For each stored day, the distinct visitors of the last ``spans`` days: visitors_<span>."""
    later = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("_back"), F.col("day").alias("_of"), "visitors")
    counted = later.select(F.date_add("_of", F.col("_back")).alias("day"), "_back", "visitors").join(sketches.select("day"), "day", "left_semi")
    return counted.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_back") < n, F.col("visitors")))).alias(f"visitors_{n}") for n in spans])


def path_latency(requests: DataFrame) -> DataFrame:
    """Per UTC day and path: requests, server errors and percentiles of the response time.

    ``requests`` has timestamp (epoch seconds), request, status and time_total.  The percentiles come
    from mergeable summaries whose ranks are off by 1/10,000 at most, so no group is sorted in one task.
    """
    path = F.substring_index(F.get(F.split("request", " "), 1), "?", 1)
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    a = requests.select(day.alias("day"), path.alias("path"), "status", "time_total").where(F.col("path").isNotNull())
    out = a.groupBy("day", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").rlike(_SERVER_ERROR)).alias("server_errors"),
        F.percentile_approx("time_total", [0.5, 0.95, 0.99], 10_000).alias("_p"))
    return out.select("day", "path", "requests", "server_errors", *[F.get("_p", i).alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
