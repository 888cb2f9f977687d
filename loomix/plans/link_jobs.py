"""Service call analysis over ``link_log`` (trace_id, src_host, dst_host, kind, node, time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.as_of import with_last_before
from loomix.operators.links import call_chain, call_chain_with_targets, dependencies, first_seen, link_ends
from loomix.operators.relational import groups_with_any
from loomix.sources.tables import read_table


def links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_log")


def host_call_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace, calling hosts in order of their first call, each as ``host:node``."""
    return call_chain(links(spark, folder))


HOST_CALL_CHAIN_SQL = """
WITH firsts AS (
  SELECT trace_id, src_host,
         min(struct_pack(t := time, nn := node IS NULL, node := node)) AS f
  FROM link_log WHERE time IS NOT NULL GROUP BY trace_id, src_host
)
SELECT trace_id, list(src_host || ':' || coalesce(f.node, '') ORDER BY f.t, src_host) AS chain
FROM firsts GROUP BY trace_id
"""


def host_call_chain_with_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Chain variant listing destination-only hosts first and ordering callers by time text."""
    return call_chain_with_targets(links(spark, folder))


HOST_CALL_CHAIN_WITH_TARGETS_SQL = """
WITH timed AS (SELECT * FROM link_log WHERE time IS NOT NULL),
firsts AS (
  SELECT trace_id, src_host,
         min(struct_pack(t := time::VARCHAR, nn := node IS NULL, node := node)) AS f
  FROM timed GROUP BY trace_id, src_host
),
targets AS (
  SELECT DISTINCT trace_id, dst_host AS host FROM timed t
  WHERE NOT EXISTS (SELECT 1 FROM timed s WHERE s.trace_id = t.trace_id AND s.src_host = t.dst_host)
),
parts AS (
  SELECT trace_id, 0 AS g, '' AS k, host, host || ':' AS e FROM targets
  UNION ALL
  SELECT trace_id, 1, f.t, src_host, src_host || ':' || coalesce(f.node, '') FROM firsts
)
SELECT trace_id, list(e ORDER BY g, k, host) AS chain FROM parts GROUP BY trace_id
"""


def first_seen_node_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Per calling host: the time of its earliest record and that record's node."""
    f = first_seen(links(spark, folder), ["src_host"])
    return f.select("src_host", F.col("k").alias("first_time"), "node")


FIRST_SEEN_NODE_PER_HOST_SQL = """
SELECT src_host, min(time) AS first_time,
       min(node) FILTER (WHERE time = mt) AS node
FROM (SELECT *, min(time) OVER (PARTITION BY src_host) AS mt FROM link_log WHERE time IS NOT NULL)
GROUP BY src_host
"""


def link_ends_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both ends of every link record stacked into one host list."""
    return link_ends(links(spark, folder))


LINK_ENDS_UNION_SQL = """
SELECT trace_id, src_host AS host, 'src' AS role, node, time FROM link_log
UNION ALL
SELECT trace_id, dst_host AS host, 'dst' AS role, node, time FROM link_log
"""


def traces_with_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every trace in which some call timed out."""
    return groups_with_any(links(spark, folder), "trace_id", F.col("kind") == "timeout")


TRACES_WITH_TIMEOUT_SQL = """
SELECT * FROM link_log WHERE trace_id IN (SELECT trace_id FROM link_log WHERE kind = 'timeout')
"""


def service_dependency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, which host calls which: records, traces, retries and timeouts."""
    return dependencies(links(spark, folder))


SERVICE_DEPENDENCY_REPORT_SQL = """
SELECT CAST(to_timestamp(floor(time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day, src_host, dst_host, count(*)::BIGINT AS records,
       count(DISTINCT trace_id)::BIGINT AS traces, count(*) FILTER (WHERE kind = 'retry')::BIGINT AS retries,
       count(*) FILTER (WHERE kind = 'timeout')::BIGINT AS timeouts
FROM (SELECT DISTINCT * FROM link_log) GROUP BY ALL
"""


def timeout_log_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each call that timed out, with the last application log record up to that moment."""
    calls = links(spark, folder).where("kind = 'timeout'").select("trace_id", "src_host", "dst_host", "node", "time")
    micros = F.col("time").cast("decimal(22, 0)") * 1000
    log = (read_table(spark, folder, "stream_records").where("topic = 'app-log'")
           .select(F.unix_micros("ts").cast("decimal(26, 0)").alias("at"), F.col("ts").alias("log_ts"), "partition", "offset", "key", "value"))
    found = with_last_before(calls.withColumn("micros", micros.cast("decimal(26, 0)")), log, "micros", "at", ["partition", "offset"], "last")
    return found.select("trace_id", "src_host", "dst_host", "node", "time", *[F.col("last")[c].alias(c) for c in log.columns[1:]])


TIMEOUT_LOG_CONTEXT_SQL = """
WITH l AS (
  SELECT ts, epoch_us(ts) AS us, max({'p': partition, 'o': "offset", 'k': key, 'v': value}) AS r
  FROM stream_records WHERE topic = 'app-log' GROUP BY ts
), t AS (SELECT *, time * 1000 AS us FROM link_log WHERE kind = 'timeout')
SELECT trace_id, src_host, dst_host, node, time, l.ts AS log_ts, r.p AS partition, r.o AS "offset", r.k AS key, r.v AS value
FROM t ASOF LEFT JOIN l ON t.us >= l.us
"""
