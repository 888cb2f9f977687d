"""Rating lines ``user::movie::rating::epoch_seconds`` (``rating_lines``): parsing with a
rejected set, run-time column names, numeric sort, per-user lists, a keyed
train/test split, a per-movie baseline and matrix-factorisation models."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.ml.metrics import rmse
from loomix.ml.models import als_test_rmse, recommend_unrated, recommender, report
from loomix.operators.relational import sorted_value_list
from loomix.session import new_folder
from loomix.sources.lines import integer_prefix_fields, parse_ratings, split_delimited
from loomix.sources.tables import read_table

RATINGS_CTE = """
rl AS (SELECT line, string_split(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '::') AS p FROM rating_lines),
ratings AS (
  SELECT CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(p[3], '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(p[3] AS FLOAT) END AS rating,
         CASE WHEN regexp_full_match(p[4], '-?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS ts,
         len(p) AS nf
  FROM rl
),
valid AS (SELECT user_id, movie_id, rating, ts FROM ratings
          WHERE nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL)"""


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ratings(read_table(spark, folder, "rating_lines").select("line"))[0]


def rating_lines_parse(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed ratings from well-formed lines; ``strict`` fails on the first malformed line."""
    return parse_ratings(read_table(spark, folder, "rating_lines").select("line"), strict=strict)[0]


def rating_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The rating lines that ``rating_lines_parse`` sets aside, unchanged."""
    return parse_ratings(read_table(spark, folder, "rating_lines").select("line"))[1]


RATING_LINES_PARSE_SQL = "WITH" + RATINGS_CTE + "\nSELECT * FROM valid"


def delimited_dynamic_load(spark: SparkSession, folder: str, names: list[str] | None = None,
                           delimiter: str = "::") -> DataFrame:
    """Delimited lines to string columns named at run time; other field counts are set aside."""
    names = names or ["user", "movie", "rating", "time"]
    return split_delimited(read_table(spark, folder, "rating_lines").select("line"), names, delimiter)[0]


def delimited_dynamic_rejected(spark: SparkSession, folder: str, names: list[str] | None = None,
                               delimiter: str = "::") -> DataFrame:
    """The lines that ``delimited_dynamic_load`` sets aside, unchanged."""
    names = names or ["user", "movie", "rating", "time"]
    return split_delimited(read_table(spark, folder, "rating_lines").select("line"), names, delimiter)[1]


DELIMITED_DYNAMIC_LOAD_SQL = """
WITH p AS (SELECT string_split(line, '::') AS p FROM rating_lines)
SELECT trim(p[1], ' ') AS "user", trim(p[2], ' ') AS movie, trim(p[3], ' ') AS rating, trim(p[4], ' ') AS time
FROM p WHERE len(p) = 4
"""


def secondary_sort_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sorted by their first two integer fields, both descending (a range-partitioned sort)."""
    f = integer_prefix_fields(read_table(spark, folder, "rating_lines").select("line"), 2)
    kept = f.where(F.col("_f0").isNotNull() & F.col("_f1").isNotNull())
    # A row id as last sort key lets the range partitioner split a very frequent (first, second)
    # pair over several partitions; equal pairs may come out in any order anyway.
    return (kept.select("line", F.col("_f0").alias("first"), F.col("_f1").alias("second"),
                        F.monotonically_increasing_id().alias("_id"))
                .orderBy(F.col("first").desc(), F.col("second").desc(), "_id").drop("_id"))


SECONDARY_SORT_RATINGS_SQL = """
WITH p AS (SELECT line, string_split(trim(line, ' '), '::') AS p FROM rating_lines),
t AS (SELECT line, CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS first,
             CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS second FROM p)
SELECT * FROM t WHERE first IS NOT NULL AND second IS NOT NULL ORDER BY first DESC, second DESC
"""


def user_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: every rated movie, sorted, repeats kept, and the list length."""
    lists = sorted_value_list(ratings(spark, folder), "user_id", "movie_id", "movies")
    return lists.select("user_id", "movies", F.size("movies").cast("bigint").alias("n"))


USER_RATED_MOVIES_SQL = "WITH" + RATINGS_CTE + """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movies, count(*)::BIGINT AS n FROM valid GROUP BY user_id"""


def with_split(df: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark each row 'train' or 'test' by a seeded hash of its content.

    The assignment depends only on the row and the seed, never on how the
    input is partitioned or ordered, so reruns and retried tasks agree.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def ratings_train_test_split(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Valid ratings, each marked 'train' or 'test' (about 80/20), repeatable by seed."""
    return with_split(ratings(spark, folder), test_share, seed)


def movie_mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of predicting each rating by its movie's mean rating.

    Per movie, the sum of squared deviations from the mean is n * var_pop, so
    one partial aggregate by movie and one global sum give the answer without
    joining the mean back to every rating.
    """
    r = ratings(spark, folder).select("movie_id", F.col("rating").cast("double").alias("r"))
    per_movie = r.groupBy("movie_id").agg((F.var_pop("r") * F.count(F.lit(1))).alias("sse"),
                                          F.count(F.lit(1)).alias("n"))
    return per_movie.agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"), F.sum("n").cast("bigint").alias("n"))


MOVIE_MEAN_BASELINE_RMSE_SQL = "WITH" + RATINGS_CTE + """
SELECT sqrt(avg(power(rating - m, 2))) AS rmse, count(*)::BIGINT AS n
FROM (SELECT rating::DOUBLE AS rating, avg(rating::DOUBLE) OVER (PARTITION BY movie_id) AS m FROM valid)"""


def movie_ratings_als(spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 42,
                      keep: str | None = None) -> DataFrame:
    """Whole job: split ratings, fit explicit and implicit factorisation models, report test RMSE of each.

    Both models are saved below ``keep``, a new folder under the shared work folder by default.
    """
    keep = keep or new_folder(spark, "recommenders")
    split = with_split(ratings(spark, folder), test_share, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        # the two-row result is checkpointed to the shared folder so the cached input can be released
        return als_test_rmse(spark, train, test, keep, seed=seed).checkpoint(eager=True)
    finally:
        split.unpersist()


def movie_recommendations(spark: SparkSession, folder: str, k: int = 10, seed: int = 42, keep: str | None = None) -> DataFrame:
    """Whole job: fit the explicit recommender on all valid ratings; each user's k best movies not yet rated.

    The model is saved as ``keep``, a new folder under the shared work folder by default, so
    that later runs can recommend without fitting.  No ratings, no recommendations.
    """
    known = ratings(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if known.isEmpty():
            return spark.createDataFrame([], "user_id int, rank int, movie_id int, score float")
        model = recommender(spark, seed=seed).fit(known)
        model.save(keep or new_folder(spark, "recommender"))
        report(f"recommender: rmse over the fitted ratings {rmse(model.transform(known), 'rating', 'prediction').first()['rmse']:.4f}")
        return recommend_unrated(model, known, k)
    finally:
        known.unpersist()
