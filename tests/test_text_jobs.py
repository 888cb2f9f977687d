from pyspark.sql import functions as F

from loomix.operators.counting import word_counts
from loomix.plans import text_jobs
from tests.oracle import assert_same, duck, rows


def test_ranked_word_count_matches_sql(spark, sf001):
    got = rows(text_jobs.ranked_word_count(spark, sf001))
    assert_same(got, duck(sf001, text_jobs.RANKED_WORD_COUNT_SQL), ordered=True)


def test_word_count_law_on_odd_rows(spark, odd):
    df = text_jobs.ranked_word_count(spark, odd)
    total = df.agg(F.sum("cnt")).first()[0]
    lines = spark.read.parquet(f"{odd}/text_lines.parquet")
    n_tokens = lines.select(F.explode(F.split("line", " ")).alias("t")).where("t != ''").count()
    assert total == n_tokens
    assert df.where(F.col("word").contains(" ") | (F.col("cnt") < 1)).count() == 0


def test_tokens_keep_case_tabs_and_punctuation(spark):
    df = spark.createDataFrame([("Word word  word. ",), ("a\tb  a",), ("",), ("   ",), (None,)], "line string")
    got = dict(word_counts(df).collect())
    assert got == {"Word": 1, "word": 1, "word.": 1, "a\tb": 1, "a": 1}


def test_line_frequency_matches_sql(spark, sf001):
    assert_same(rows(text_jobs.line_frequency(spark, sf001)), duck(sf001, text_jobs.LINE_FREQUENCY_SQL))


def test_top_words_matches_sql(spark, sf001):
    assert_same(rows(text_jobs.top_words(spark, sf001)), duck(sf001, text_jobs.TOP_WORDS_SQL), ordered=True)


def test_total_text_length_counts_code_points(spark, sf001):
    assert_same(rows(text_jobs.total_text_length(spark, sf001)), duck(sf001, text_jobs.TOTAL_TEXT_LENGTH_SQL))


def test_token_rows_matches_sql(spark, odd):
    assert_same(rows(text_jobs.token_rows(spark, odd)), duck(odd, text_jobs.TOKEN_ROWS_SQL))


def test_word_count_text_export_round_trip(spark, sf001):
    got = rows(text_jobs.word_count_text_export(spark, sf001))
    assert_same(got, duck(sf001, text_jobs.WORD_COUNT_TEXT_EXPORT_SQL))
