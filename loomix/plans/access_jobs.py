"""Web access-log jobs over ``access_raw`` (received, line): one JSON object per line.

Lines that are not JSON objects (truncated, junk) are left out by every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.access import daily_report, daily_visitors, path_latency, reach, rollup, split_request, visits
from loomix.operators.as_of import count_within
from loomix.operators.ranking import top_k_per_group
from loomix.session import new_folder
from loomix.sources.lines import in_calendar, is_json_object, parse_access, parse_json_records
from loomix.sources.tables import read_table

VALID = "json_valid(line) AND json_type(line) = 'OBJECT'"


def access(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed access records with the collector's ``received`` time."""
    return parse_access(read_table(spark, folder, "access_raw"), keep=["received"])


def access_host_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, and valid lines whose host field is present and not null."""
    a = access(spark, folder)
    return a.agg(F.count(F.lit(1)).alias("n_lines"), F.count("host").alias("n_host"))


ACCESS_HOST_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS n_lines, count(line->>'$.host')::BIGINT AS n_host FROM access_raw WHERE {VALID}
"""


def access_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-level field of the JSON lines with its inferred type.

    Each line is parsed once as a VARIANT, its fields are exploded, and the
    per-field types are merged by ``schema_of_variant_agg``, an aggregate with
    a partial step; only (field, type) pairs are shuffled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a line may repeat a member name
    raw = read_table(spark, folder, "access_raw").select("line").where(is_json_object(F.col("line")))
    parsed = raw.select(F.try_parse_json("line").alias("v")).where(F.col("v").isNotNull())
    # exploding a variant yields keyed entries only for an object (array elements have no key)
    fields = spark.sql("SELECT e.key AS field, e.value AS value FROM {t} AS t, LATERAL variant_explode(t.v) AS e "
                       "WHERE e.key IS NOT NULL", t=parsed)
    merged = fields.groupBy("field").agg(F.schema_of_variant_agg("value").alias("vt"))
    vt = F.col("vt")
    decimal_scale = F.regexp_extract(vt, r"^DECIMAL\(\d+,(\d+)\)$", 1)
    kind = (F.when(vt == "BIGINT", "bigint")
             .when(vt.startswith("DECIMAL") & (decimal_scale == "0"), "bigint")
             .when(vt.startswith("DECIMAL") | vt.isin("DOUBLE", "FLOAT"), "double")
             .when(vt.isin("ARRAY<STRING>", "ARRAY<VOID>"), "array<string>")
             .when(vt == "BOOLEAN", "boolean")
             .otherwise("string"))
    return merged.select("field", kind.alias("type"))


ACCESS_JSON_SCHEMA_SQL = f"""
WITH kv AS (
  SELECT unnest(json_keys(line)) AS field, line FROM access_raw WHERE {VALID}
), typed AS (
  SELECT field, json_type(line, '$."' || field || '"') AS t FROM kv
), agg AS (
  SELECT field,
         count(*) FILTER (WHERE t <> 'NULL') AS nn,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT')) AS ints,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS nums,
         count(*) FILTER (WHERE t = 'BOOLEAN') AS bools,
         count(*) FILTER (WHERE t = 'ARRAY') AS arrs
  FROM typed GROUP BY field
)
SELECT field, CASE WHEN nn = 0 THEN 'string'
                   WHEN ints = nn THEN 'bigint'
                   WHEN nums = nn THEN 'double'
                   WHEN arrs = nn THEN 'array<string>'
                   WHEN bools = nn THEN 'boolean'
                   ELSE 'string' END AS type
FROM agg
"""


def daily_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct visitors, requests, bytes sent and the slowest request time."""
    return daily_report(access(spark, folder).where(in_calendar("timestamp")))


DAILY_ACCESS_REPORT_SQL = f"""
WITH a AS (
  SELECT TRY_CAST(line->>'$.timestamp' AS BIGINT) AS ts, line->>'$.source_ip' AS source_ip,
         line->>'$.body_bytes_sent' AS b, TRY_CAST(line->>'$.time_total' AS BIGINT) AS tt
  FROM access_raw WHERE {VALID} AND json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT')
)
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT source_ip)::BIGINT AS visitors,
       count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END), 0)::BIGINT AS bytes,
       max(tt) AS max_time_total
FROM a GROUP BY 1
"""


def status_code_lookup(spark: SparkSession, folder: str, status: str = "404") -> DataFrame:
    """Entries whose status equals ``status``; the code is a bound parameter, not query text."""
    return spark.sql(
        "SELECT timestamp, host, source_ip, request, status FROM {log} WHERE status = :status",
        args={"status": str(status)}, log=access(spark, folder))


STATUS_CODE_LOOKUP_SQL = f"""
SELECT TRY_CAST(line->>'$.timestamp' AS BIGINT) AS timestamp, line->>'$.host' AS host,
       line->>'$.source_ip' AS source_ip, line->>'$.request' AS request, line->>'$.status' AS status
FROM access_raw WHERE {VALID} AND line->>'$.status' = '404'
"""


def access_request_split(spark: SparkSession, folder: str) -> DataFrame:
    """Request lines split into method, path, query and protocol, with a static-file flag."""
    return split_request(access(spark, folder))


ACCESS_REQUEST_SPLIT_SQL = f"""
WITH r AS (
  SELECT received, string_split(line->>'$.request', ' ') AS p FROM access_raw
  WHERE {VALID} AND line->>'$.request' IS NOT NULL
), t AS (SELECT received, p, p[2] AS target FROM r)
SELECT received, p[1] AS method,
       CASE WHEN strpos(target, '?') > 0 THEN substr(target, 1, strpos(target, '?') - 1) ELSE target END AS path,
       CASE WHEN strpos(target, '?') > 0 THEN substr(target, strpos(target, '?') + 1) END AS query,
       CASE WHEN len(p) >= 3 THEN p[len(p)] END AS protocol,
       coalesce(contains(CASE WHEN strpos(target, '?') > 0 THEN substr(target, 1, strpos(target, '?') - 1)
                              ELSE target END, '/static/'), false) AS is_static
FROM t
"""


def daily_top_paths(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k most requested paths (query strings removed), ties by path.

    Counting is a partial aggregate per (day, path); the per-day top k is a
    group-limited window, so a busy day never ships all its paths to one task.
    """
    a = access(spark, folder).where(in_calendar("timestamp") & F.col("request").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    path = F.substring_index(F.get(F.split(F.col("request"), " "), 1), "?", 1)
    counts = (a.select(day.alias("day"), path.alias("path")).where(F.col("path").isNotNull())
               .groupBy("day", "path").agg(F.count(F.lit(1)).alias("requests")))
    return top_k_per_group(counts, ["day"], k, [F.col("requests").desc(), F.col("path").asc()]).select(
        "day", "rank", "path", "requests")


DAILY_TOP_PATHS_SQL = f"""
WITH a AS (
  SELECT CAST(to_timestamp(TRY_CAST(line->>'$.timestamp' AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
         split_part(string_split(line->>'$.request', ' ')[2], '?', 1) AS path
  FROM access_raw WHERE {VALID} AND TRY_CAST(line->>'$.timestamp' AS BIGINT) IS NOT NULL
    AND line->>'$.request' IS NOT NULL
), c AS (SELECT day, path, count(*)::BIGINT AS requests FROM a WHERE path IS NOT NULL GROUP BY ALL)
SELECT day, rank::INTEGER AS rank, path, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, path) AS rank FROM c) WHERE rank <= 10
"""


def _timed(spark: SparkSession, folder: str, fields: str) -> DataFrame:
    """The named fields of log records whose timestamp is a number within the years 1 to 9999."""
    a = parse_json_records(read_table(spark, folder, "access_raw").select("line"), f"timestamp double, {fields}")
    return a.where(in_calendar("timestamp")).withColumn("timestamp", F.floor("timestamp"))


def visitor_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Each visitor's requests as visits, which end where nothing follows within ``gap`` seconds."""
    return visits(_timed(spark, folder, "source_ip string, body_bytes_sent string").where("source_ip IS NOT NULL"), gap)


VISITOR_SESSIONS_SQL = f"""
WITH a AS (
  SELECT line->>'$.source_ip' AS ip, floor(CAST(line->>'$.timestamp' AS DOUBLE))::BIGINT AS ts, line->>'$.body_bytes_sent' AS b
  FROM access_raw WHERE {VALID} AND json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), s AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) > 1800, true)::INT AS opens FROM a WHERE ip IS NOT NULL
), v AS (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts) AS visit FROM s)
SELECT ip AS source_ip, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts)) AS session_end, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END), 0)::BIGINT AS bytes
FROM v GROUP BY ip, visit
"""


def path_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and requested path: requests, server errors and response-time percentiles."""
    a = _timed(spark, folder, "request string, status string, time_total double")
    finite = ~F.isnan("time_total") & (F.abs("time_total") != float("inf"))  # quoted "NaN" and "Infinity" aren't numbers
    return path_latency(a.withColumn("time_total", F.when(finite, F.col("time_total"))))


def access_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and server errors by day, host and status, with all subtotals and the grand total."""
    lines = read_table(spark, folder, "access_raw").select("line")
    a = parse_json_records(lines, "timestamp double, host string, status string, body_bytes_sent string")
    day = F.when(in_calendar("timestamp"), F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    return rollup(a.withColumn("day", day), ["day", "host", "status"])


ACCESS_ROLLUP_SQL = f"""
WITH a AS (
  SELECT CASE WHEN json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(to_timestamp(floor(CAST(line->>'$.timestamp' AS DOUBLE))) AT TIME ZONE 'UTC' AS DATE) END AS day,
         line->>'$.host' AS host, line->>'$.status' AS status, line->>'$.body_bytes_sent' AS b
  FROM access_raw WHERE {VALID}
)
SELECT grouping(day) = 0 AS by_day, grouping(host) = 0 AS by_host, grouping(status) = 0 AS by_status, day, host, status, count(*)::BIGINT AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE regexp_full_match(status, '5[0-9][0-9]'))::BIGINT AS server_errors
FROM a GROUP BY CUBE (day, host, status) HAVING count(*) > 0
"""


def store_daily_visitors(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Add a row of distinct visitors for each day of the log that ``store`` doesn't have yet; returns all stored rows.

    A stored day isn't read again, so run this on days that are over.
    """
    schema = "day date, visitors binary"
    requests = _timed(spark, folder, "source_ip string").where("source_ip IS NOT NULL")
    try:
        known = [r["day"] for r in spark.read.schema(schema).parquet(store).select("day").collect()]  # a row a day
    except Exception as exc:  # a new store
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        known = []
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    fresh = requests.where(~day.isin(known)) if known else requests
    daily_visitors(fresh).coalesce(1).write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store)


def visitor_reach(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Distinct visitors of the last day, week and 30 days for each day of the log, from one stored row a day."""
    return reach(store_daily_visitors(spark, folder, store or new_folder(spark, "daily-visitors")), [1, 7, 30])


def visit_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """For each visit, how many calls between hosts timed out while it lasted, and in how many traces."""
    calls = read_table(spark, folder, "link_log").where("kind = 'timeout' AND time IS NOT NULL").distinct()
    timeouts = calls.select(F.expr("time div 1000 - CAST(time % 1000 < 0 AS INT)").alias("at"), "trace_id")  # rounded down
    visits = visitor_sessions(spark, folder).select(
        "source_ip", F.unix_seconds("session_start").alias("start"), F.unix_seconds("session_end").alias("end"))
    return count_within(visits, timeouts, "start", "end", "at", "trace_id").select(
        "source_ip", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"),
        F.col("moments").alias("timeouts"), F.col("names").alias("traces"))


VISIT_TIMEOUTS_SQL = "WITH visits AS (" + VISITOR_SESSIONS_SQL + """),
t AS (SELECT DISTINCT * FROM link_log WHERE kind = 'timeout' AND time IS NOT NULL)
SELECT source_ip, session_start, session_end, count(trace_id)::BIGINT AS timeouts, count(DISTINCT trace_id)::BIGINT AS traces
FROM visits LEFT JOIN t ON time >= epoch_ms(session_start) AND time < epoch_ms(session_end) + 1000
GROUP BY ALL
"""
