"""Jobs whose point is where their rows land: files, folders and catalog tables.

Every job writes below a folder it is given (by default a fresh folder under
the shared work folder) and returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.functions.numbers import parse_int
from loomix.functions.text import ws_fields
from loomix.functions.udfs import count_and_length
from loomix.operators.catalog import ensure_database, ensure_table, insert_by_name, recreate_table, schema_ddl
from loomix.operators.ranking import top_k_per_group
from loomix.operators.sinks import append_parquet, read_csv, write_csv, write_parquet_files
from loomix.session import new_folder
from loomix.sources.lines import ACCESS_TEXT_FIELDS, PERSON_SCHEMA, parse_access, parse_people
from loomix.sources.tables import read_table

ACCESS_TABLE_COLUMNS = [f for f in ACCESS_TEXT_FIELDS if f != "host_ip_type"] + ["time_total", "timestamp", "tags"]


def text_lines_compact(spark: SparkSession, folder: str, n_files: int = 1, target: str | None = None) -> DataFrame:
    """Rewrite the text-line table as exactly ``n_files`` Parquet files in a new folder; read it back."""
    target = target or new_folder(spark, "text-lines-compact")
    write_parquet_files(read_table(spark, folder, "text_lines"), target, n_files, shuffle=n_files > 1)
    return spark.read.parquet(target)


TEXT_LINES_COMPACT_SQL = "SELECT path, line_no, line FROM text_lines"


def person_csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """People as headerless CSV in a new folder (the job fails if it exists); read back with the schema."""
    target = target or new_folder(spark, "people-csv")
    people = parse_people(read_table(spark, folder, "person_json").select("line"))
    write_csv(people, target, header=False, mode="errorifexists")
    return read_csv(spark, target, PERSON_SCHEMA, header=False)


PEOPLE_SQL = """
SELECT TRY_CAST(line->>'$.id' AS BIGINT) AS id, line->>'$.name' AS name,
       TRY_CAST(line->>'$.age' AS BIGINT) AS age, line->>'$.city' AS city
FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""


def person_csv_append(spark: SparkSession, folder: str, target: str | None = None, runs: int = 2) -> DataFrame:
    """Append people as CSV files with a header row, ``runs`` times; read the folder back."""
    target = target or new_folder(spark, "people-csv-append")
    people = parse_people(read_table(spark, folder, "person_json").select("line"))
    for _ in range(runs):
        write_csv(people, target, header=True, mode="append")
    return read_csv(spark, target, PERSON_SCHEMA, header=True)


PERSON_CSV_APPEND_SQL = PEOPLE_SQL + " UNION ALL " + PEOPLE_SQL


def access_log_parquet_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land parsed access-log lines in a Parquet folder (appending on every run); read the folder back."""
    target = target or new_folder(spark, "access-parquet")
    parsed = parse_access(read_table(spark, folder, "access_raw"), keep=["received"])
    append_parquet(parsed, target)
    return spark.read.parquet(target)


ACCESS_COLUMNS_SQL = ",\n       ".join(
    [f"line->>'$.{f}' AS {f}" for f in ACCESS_TEXT_FIELDS]
    + ["TRY_CAST(line->>'$.time_total' AS BIGINT) AS time_total", "TRY_CAST(line->>'$.timestamp' AS BIGINT) AS timestamp",
       "CAST(line->'$.tags' AS VARCHAR[]) AS tags"])
ACCESS_LOG_PARQUET_INGEST_SQL = (
    "SELECT received,\n       " + ACCESS_COLUMNS_SQL
    + "\nFROM access_raw WHERE json_valid(line) AND json_type(line) = 'OBJECT'")


def access_log_table_ingest(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append 33 parsed access-log fields to a catalog table (created if missing) by column name."""
    if table is None:
        db = "loomix_" + os.path.basename(new_folder(spark, "logs")).replace("-", "_")
        ensure_database(spark, db, new_folder(spark, "logs-db"))
        table = f"{db}.access_log"
    parsed = parse_access(read_table(spark, folder, "access_raw")).select(*ACCESS_TABLE_COLUMNS)
    ensure_table(spark, table, schema_ddl(parsed))
    insert_by_name(spark, table, parsed)
    return spark.table(table)


ACCESS_LOG_TABLE_INGEST_SQL = (
    "SELECT " + ", ".join(ACCESS_TABLE_COLUMNS)
    + " FROM (" + ACCESS_LOG_PARQUET_INGEST_SQL + ")")


def link_table_refresh(spark: SparkSession, folder: str, db: str | None = None, table: str = "link_log") -> DataFrame:
    """Drop and recreate a Parquet catalog table of link records, fill it by name, read it back by qualified name."""
    if db is None:
        db = "loomix_" + os.path.basename(new_folder(spark, "links")).replace("-", "_")
        ensure_database(spark, db, new_folder(spark, "links-db"))
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(db)
    try:
        links = read_table(spark, folder, "link_log")
        recreate_table(spark, table, schema_ddl(links))
        insert_by_name(spark, table, links)
    finally:
        spark.catalog.setCurrentDatabase(previous)  # the caller's session keeps its own current database
    return spark.table(f"{db}.{table}")


LINK_TABLE_REFRESH_SQL = "SELECT * FROM link_log"


def score_top4_table(spark: SparkSession, folder: str, db: str | None = None, k: int = 4) -> DataFrame:
    """Load score lines into a table, then replace a result table with each name's k highest scores."""
    if db is None:
        db = "loomix_" + os.path.basename(new_folder(spark, "scores")).replace("-", "_")
        ensure_database(spark, db, new_folder(spark, "scores-db"))
    f = ws_fields(F.col("line"))
    loaded = (read_table(spark, folder, "score_lines")
              .select(F.get(f, 0).alias("name"), parse_int(F.get(f, 1)).alias("score")))
    scores, best = f"{db}.scores", f"{db}.top_scores"
    ensure_table(spark, scores, "name string, score int")
    insert_by_name(spark, scores, loaded)
    ensure_table(spark, best, "name string, score int")
    table = spark.table(scores).where(F.col("score").isNotNull())
    top = top_k_per_group(table, ["name"], k, [F.col("score").desc()]).select("name", "score")
    insert_by_name(spark, best, top, overwrite=True)
    return spark.table(best)


SCORE_TOP4_TABLE_SQL = """
WITH s AS (
  SELECT f[1] AS name, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS score
  FROM (SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '\\s+') END AS f
        FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM score_lines))
)
SELECT name, score FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS r FROM s WHERE score IS NOT NULL)
WHERE r <= 4
"""


def word_length_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per name of the score lines: rows (registered aggregate) and name length (registered function), from SQL."""
    f = ws_fields(F.col("line"))
    names = read_table(spark, folder, "score_lines").select(F.get(f, 0).alias("name"))
    return count_and_length(spark, names, "name")


WORD_LENGTH_COUNT_SQL = """
WITH s AS (
  SELECT CASE WHEN s = '' THEN NULL ELSE regexp_split_to_array(s, '\\s+')[1] END AS name
  FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM score_lines)
)
SELECT name, count(*)::BIGINT AS n, length(name)::INTEGER AS len FROM s GROUP BY name
"""
