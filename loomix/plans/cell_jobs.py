"""Versioned cell store jobs over ``cell_puts`` and ``cell_requests``, and cells built from ``person_json``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.cells import (
    apply_deletes, apply_puts, cells_from_records, history_of, lookup, newest_puts, retain_versions, rows_of,
)
from loomix.operators.ranking import index_by_frequency
from loomix.operators.stored_cells import add_batch, last_batch, read_store
from loomix.session import new_folder
from loomix.sources.lines import parse_people
from loomix.sources.tables import read_table

STORE_CTE = """
store AS (
  SELECT row_key, family, qualifier, version, max({'b': batch_no, 'v': value}).v AS value
  FROM cell_puts GROUP BY row_key, family, qualifier, version
)"""


def cells_from_people(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """Bulk write: one ``base_info`` cell per non-null name, age and city of each person."""
    p = parse_people(read_table(spark, folder, "person_json").select("line"))
    return cells_from_records(p, "id", "base_info", ["name", "age", "city"], version)


CELLS_FROM_PEOPLE_SQL = """
WITH p AS (
  SELECT TRY_CAST(line->>'$.id' AS BIGINT) AS id, line->>'$.name' AS name,
         CAST(TRY_CAST(line->>'$.age' AS BIGINT) AS VARCHAR) AS age, line->>'$.city' AS city
  FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), c AS (
  SELECT id::VARCHAR AS row_key, 'name' AS qualifier, name AS value FROM p WHERE id IS NOT NULL
  UNION ALL SELECT id::VARCHAR, 'age', age FROM p WHERE id IS NOT NULL
  UNION ALL SELECT id::VARCHAR, 'city', city FROM p WHERE id IS NOT NULL
)
SELECT row_key, 'base_info' AS family, qualifier, 1::BIGINT AS version, max(value) AS value
FROM c WHERE value IS NOT NULL GROUP BY row_key, qualifier
"""


def cell_store(spark: SparkSession, folder: str, max_versions: int = 3) -> DataFrame:
    """All put batches applied and the newest ``max_versions`` versions of each cell kept."""
    return retain_versions(apply_puts(read_table(spark, folder, "cell_puts")), max_versions)


def cell_store_sync(spark: SparkSession, folder: str, max_versions: int = 3, target: str | None = None) -> DataFrame:
    """Whole job: apply put batches, keep three versions per cell, answer get requests, then apply delete requests.

    Writes the answers to ``target``/answers and the final store to ``target``/cells
    (by default in a new folder under the shared work folder) and returns the store.
    """
    target = target or new_folder(spark, "cell-store")
    requests = read_table(spark, folder, "cell_requests")
    cells_lookup(spark, folder).write.parquet(os.path.join(target, "answers"))
    kept = retain_versions(apply_puts(read_table(spark, folder, "cell_puts")), max_versions, rank_col="_rank")
    apply_deletes(kept, requests).write.parquet(os.path.join(target, "cells"))
    return spark.read.parquet(os.path.join(target, "cells"))


def cell_store_merge(spark: SparkSession, folder: str, max_versions: int = 3, root: str | None = None) -> DataFrame:
    """Whole job: add the put batches one after another to a cell store on disk, and read it back.

    Given the ``root`` of an earlier run, it goes on after the last batch that the store has.
    """
    root = root or new_folder(spark, "stored-cells")
    puts = read_table(spark, folder, "cell_puts")
    done = last_batch(spark, root)
    ahead = puts if done is None else puts.where(F.col("batch_no") > done)
    for row in ahead.select("batch_no").distinct().orderBy("batch_no").collect():  # one small row a batch
        add_batch(spark, root, puts.where(F.col("batch_no") == row["batch_no"]), row["batch_no"], max_versions)
    return read_store(spark, root)


CELL_STORE_MERGE_SQL = "WITH" + STORE_CTE + """
SELECT * FROM store QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 3
"""


CELL_STORE_SYNC_SQL = "WITH" + STORE_CTE + """,
kept AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r FROM store
  QUALIFY r <= 3
),
d AS (SELECT * FROM cell_requests WHERE op = 'delete'),
cols AS (SELECT row_key, family, qualifier, count(*) AS k FROM d
         WHERE family IS NOT NULL AND qualifier IS NOT NULL GROUP BY ALL)
SELECT s.row_key, s.family, s.qualifier, s.version, s.value FROM kept s
LEFT JOIN cols c ON s.row_key = c.row_key AND s.family = c.family AND s.qualifier = c.qualifier
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.family IS NULL AND d.row_key = s.row_key)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.family = s.family AND d.qualifier IS NULL AND d.row_key = s.row_key)
  AND (c.k IS NULL OR s.r > c.k)
"""


def cells_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer get requests with the newest version of every matching cell."""
    requests = read_table(spark, folder, "cell_requests")
    asked = requests.where("op = 'get'").select("row_key").distinct()
    return lookup(newest_puts(read_table(spark, folder, "cell_puts").join(asked, "row_key", "left_semi")), requests)


CELLS_LOOKUP_SQL = "WITH" + STORE_CTE + """,
latest AS (
  SELECT row_key, family, qualifier, max({'v': version, 'x': value}) AS w FROM store GROUP BY ALL
)
SELECT g.request_id, l.row_key, l.family, l.qualifier, l.w.v AS version, l.w.x AS value
FROM cell_requests g JOIN latest l ON g.row_key = l.row_key
  AND (g.family IS NULL OR (g.family = l.family AND (g.qualifier IS NULL OR g.qualifier = l.qualifier)))
WHERE g.op = 'get'
"""


def cells_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk scan: per row key the newest name, age (as an integer) and city."""
    return rows_of(read_table(spark, folder, "cell_puts"), "base_info", ["name", "city"], ["age"]).select("row_key", "name", "age", "city")


CELLS_LATEST_ROWS_SQL = "WITH" + STORE_CTE + """
SELECT row_key,
       max({'v': version, 'x': value}) FILTER (WHERE qualifier = 'name').x AS name,
       CASE WHEN regexp_full_match(regexp_replace(max({'v': version, 'x': value}) FILTER (WHERE qualifier = 'age').x,
                                                  '^\\s+|\\s+$', '', 'g'), '-?[0-9]+')
            THEN TRY_CAST(regexp_replace(max({'v': version, 'x': value}) FILTER (WHERE qualifier = 'age').x,
                                         '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS age,
       max({'v': version, 'x': value}) FILTER (WHERE qualifier = 'city').x AS city
FROM store WHERE family = 'base_info' GROUP BY row_key
"""


def city_index_skip_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Index cities by frequency among people records; apply it to city cells, dropping unseen cities."""
    people = parse_people(read_table(spark, folder, "person_json").select("line"))
    index = index_by_frequency(people.select("city"), "city")
    cities = (read_table(spark, folder, "cell_puts")
              .where((F.col("family") == "base_info") & (F.col("qualifier") == "city"))
              .select("row_key", "version", F.col("value").alias("city")))
    return cities.join(index.select("city", "idx"), "city", "inner").select("row_key", "version", "city", "idx")


CITY_INDEX_SKIP_UNSEEN_SQL = """
WITH p AS (SELECT line->>'$.city' AS city FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
idx AS (SELECT city, (row_number() OVER (ORDER BY count(*) DESC, city) - 1)::DOUBLE AS idx
        FROM p WHERE city IS NOT NULL GROUP BY city)
SELECT c.row_key, c.version, c.value AS city, idx.idx FROM cell_puts c JOIN idx ON c.value = idx.city
WHERE c.family = 'base_info' AND c.qualifier = 'city'
"""


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """The name, age and city that each row key had, and from which version to which."""
    history = history_of(read_table(spark, folder, "cell_puts"), "base_info", ["name", "city"], ["age"])
    return history.select("row_key", "valid_from", "valid_to", "name", "age", "city")


PROFILE_HISTORY_SQL = "WITH" + STORE_CTE + """,
v AS (
  SELECT row_key, version, max(value) FILTER (WHERE qualifier = 'name') AS n, max(value) FILTER (WHERE qualifier = 'age') AS a,
         max(value) FILTER (WHERE qualifier = 'city') AS c
  FROM store WHERE family = 'base_info' AND qualifier IN ('name', 'age', 'city') GROUP BY ALL
), f AS (
  SELECT row_key, version, last_value(n IGNORE NULLS) OVER w AS name, last_value(c IGNORE NULLS) OVER w AS city,
         regexp_replace(last_value(a IGNORE NULLS) OVER w, '^\\s+|\\s+$', '', 'g') AS a
  FROM v WINDOW w AS (PARTITION BY row_key ORDER BY version)
), p AS (
  SELECT row_key, version, name, CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age, city FROM f
), d AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
            OR city IS DISTINCT FROM lag(city) OVER w AS changed
  FROM p WINDOW w AS (PARTITION BY row_key ORDER BY version)
)
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to, name, age, city
FROM d WHERE changed
"""
