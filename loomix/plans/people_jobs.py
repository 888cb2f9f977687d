"""People records (``person_json``: one JSON object per line) and ``name score`` lines (``score_lines``).

Covers typed loading with a rejected set, filters, projections, list and
threshold lookups, inner, semi and cogroup joins by name, per-name top
scores, and SQL over registered functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.functions.numbers import DECIMAL_TEXT
from loomix.operators.ranking import top_k_per_group
from loomix.operators.relational import cogroup_lists, keep_matching
from loomix.sources.lines import parse_people, parse_scores, score_fields
from loomix.sources.tables import read_table

# Shared DuckDB building blocks: people rows of valid JSON objects, and white-space split score lines.
PEOPLE_CTE = """
people AS (
  SELECT TRY_CAST(line->>'$.id' AS BIGINT) AS id, line->>'$.name' AS name,
         TRY_CAST(line->>'$.age' AS BIGINT) AS age, line->>'$.city' AS city
  FROM person_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""
SCORES_CTE = """
sl AS (
  SELECT line, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '\\s+') END AS f
  FROM (SELECT line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM score_lines)
),
scores AS (
  SELECT line, len(f) AS nf, f[1] AS name, f[2] AS score_text,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS score
  FROM sl
)"""


def people(spark: SparkSession, folder: str) -> DataFrame:
    return parse_people(read_table(spark, folder, "person_json").select("line"))


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """(line, nf, name, score_text, score) for every score line."""
    return score_fields(read_table(spark, folder, "score_lines").select("line"))


def valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(name, score) of lines with exactly two fields and an integer score."""
    return parse_scores(read_table(spark, folder, "score_lines").select("line"))[0]


def person_age_filter(spark: SparkSession, folder: str, min_age: int = 10) -> DataFrame:
    """People older than ``min_age``; unknown ages never pass."""
    return people(spark, folder).where(F.col("age") > min_age).select("id", "name", "age")


PERSON_AGE_FILTER_SQL = "WITH" + PEOPLE_CTE + "\nSELECT id, name, age FROM people WHERE age > 10"


def person_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People records per age; unknown ages form one group."""
    return people(spark, folder).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


PERSON_AGE_COUNTS_SQL = "WITH" + PEOPLE_CTE + "\nSELECT age, count(*)::BIGINT AS n FROM people GROUP BY age"


def person_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed and derived columns, oldest first (unknown ages last), then name, then id."""
    p = people(spark, folder)
    return (p.select("id", F.col("name").alias("username"), "age", (F.col("age") + 10).alias("age_plus_10"))
             .orderBy(F.col("age").desc_nulls_last(), F.col("username").asc_nulls_last(), F.col("id").asc()))


PERSON_PROJECTION_SQL = "WITH" + PEOPLE_CTE + """
SELECT id, name AS username, age, age + 10 AS age_plus_10 FROM people
ORDER BY age DESC NULLS LAST, username ASC NULLS LAST, id ASC"""

DEFAULT_NAMES = ["zansaku", "renmipa", "istbel", "o'brien \"the\" name"]


def scores_for_names(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Score lines whose name is one of ``names`` (exact, case-sensitive).

    The names are bound as literal values (an IN set), never spliced into
    query text, so quotes and symbols in names are harmless.
    """
    names = DEFAULT_NAMES if names is None else names
    s = scores(spark, folder)
    return s.where(F.col("name").isin(list(names))).select("name", "score")


SCORES_FOR_NAMES_SQL = "WITH" + SCORES_CTE + """
SELECT name, score FROM scores WHERE name IN ('zansaku', 'renmipa', 'istbel', 'o''brien "the" name')"""


def score_lines_typed_load(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed (name, score) rows of well-formed score lines (see ``score_lines_rejected`` for the rest)."""
    return parse_scores(read_table(spark, folder, "score_lines").select("line"), strict=strict)[0]


def score_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The score lines that ``score_lines_typed_load`` sets aside, unchanged."""
    return parse_scores(read_table(spark, folder, "score_lines").select("line"))[1]


SCORE_LINES_TYPED_LOAD_SQL = "WITH" + SCORES_CTE + """
SELECT name, score FROM scores WHERE nf = 2 AND score IS NOT NULL"""


def score_text_over_threshold(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    """Lines whose score text reads as a number above ``threshold``; non-numbers never pass."""
    s = scores(spark, folder)
    number = F.when(F.col("score_text").rlike(DECIMAL_TEXT), F.col("score_text").try_cast("double"))
    return s.where(number > threshold).select("line", "name", "score_text")


SCORE_TEXT_OVER_THRESHOLD_SQL = "WITH" + SCORES_CTE + """
SELECT line, name, score_text FROM scores
WHERE regexp_full_match(score_text, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST(score_text AS DOUBLE) > 100"""


def high_score_with_age(spark: SparkSession, folder: str, min_score: int = 90) -> DataFrame:
    """(name, age, score) for every score above ``min_score`` and every person of that name."""
    high = valid_scores(spark, folder).where(F.col("score") > min_score)
    p = people(spark, folder).where(F.col("name").isNotNull()).select("name", "age")
    return high.join(p, "name", "inner").select("name", "age", "score")


HIGH_SCORE_WITH_AGE_SQL = "WITH" + PEOPLE_CTE + "," + SCORES_CTE + """
SELECT s.name, p.age, s.score FROM scores s JOIN people p ON s.name = p.name
WHERE s.nf = 2 AND s.score IS NOT NULL AND s.score > 90"""


def person_score_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every (person line, score line) pair with equal non-null names."""
    s = scores(spark, folder).where(F.col("nf") == 2).select("name", "score")
    p = people(spark, folder).select("name", "id", "age")
    return p.join(s, "name", "inner").select("name", "id", "age", "score")


PERSON_SCORE_JOIN_SQL = "WITH" + PEOPLE_CTE + "," + SCORES_CTE + """
SELECT p.name, p.id, p.age, s.score FROM people p JOIN scores s ON p.name = s.name WHERE s.nf = 2"""


def name_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per name on either side: all ages of people and all scores, each list sorted, nulls first."""
    s = scores(spark, folder).where(F.col("nf") == 2).select("name", "score")
    p = people(spark, folder).select("name", "age")
    return cogroup_lists(p, s, "name", "age", "score", "ages", "scores")


NAME_COGROUP_SQL = "WITH" + PEOPLE_CTE + "," + SCORES_CTE + """,
a AS (SELECT name, list(age ORDER BY age ASC NULLS FIRST) AS ages FROM people WHERE name IS NOT NULL GROUP BY name),
b AS (SELECT name, list(score ORDER BY score ASC NULLS FIRST) AS scores FROM scores WHERE nf = 2 AND name IS NOT NULL GROUP BY name)
SELECT coalesce(a.name, b.name) AS name, coalesce(a.ages, []::BIGINT[]) AS ages, coalesce(b.scores, []::BIGINT[]) AS scores
FROM a FULL OUTER JOIN b ON a.name = b.name"""


def high_scorers_semi(spark: SparkSession, folder: str, min_score: int = 90) -> DataFrame:
    """Person lines whose name has a score above ``min_score``; each line once."""
    high = valid_scores(spark, folder).where(F.col("score") > min_score).select("name")
    return keep_matching(people(spark, folder), high, "name").select("id", "name", "age", "city")


HIGH_SCORERS_SEMI_SQL = "WITH" + PEOPLE_CTE + "," + SCORES_CTE + """
SELECT id, name, age, city FROM people p
WHERE EXISTS (SELECT 1 FROM scores s WHERE s.name = p.name AND s.nf = 2 AND s.score IS NOT NULL AND s.score > 90)"""


def group_top10_scores(spark: SparkSession, folder: str, n_names: int = 10, k: int = 10) -> DataFrame:
    """For the ``n_names`` smallest names, each name's k largest score texts, compared as text."""
    s = scores(spark, folder).where(F.col("nf") == 2).select("name", "score_text")
    first_names = s.select("name").distinct().orderBy("name").limit(n_names)
    chosen = s.join(F.broadcast(first_names), "name", "left_semi")  # at most n_names rows
    best = top_k_per_group(chosen, ["name"], k, [F.col("score_text").desc()])
    return best.groupBy("name").agg(F.sort_array(F.collect_list("score_text"), asc=False).alias("scores"))


GROUP_TOP10_SCORES_SQL = "WITH" + SCORES_CTE + """,
two AS (SELECT name, score_text FROM scores WHERE nf = 2),
names AS (SELECT DISTINCT name FROM two ORDER BY name LIMIT 10),
ranked AS (SELECT name, score_text, row_number() OVER (PARTITION BY name ORDER BY score_text DESC) AS r
           FROM two WHERE name IN (SELECT name FROM names))
SELECT name, list(score_text ORDER BY score_text DESC) AS scores FROM ranked WHERE r <= 10 GROUP BY name"""
