"""Word and line statistics over the ``text_lines`` table (path, line_no, line).

Tokens are the pieces between single spaces; empty pieces are dropped and
nothing else is changed, so case, tabs and punctuation stay in the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.operators.counting import ranked, token_positions, value_counts, word_counts
from loomix.operators.ranking import top_k
from loomix.operators.sinks import write_pairs_as_text
from loomix.session import new_folder
from loomix.sources.tables import read_table


def ranked_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its count, most frequent first, ties by word."""
    lines = read_table(spark, folder, "text_lines").select("line")
    return ranked(word_counts(lines, "line"))


RANKED_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY cnt DESC, word
"""


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each distinct line occurs over all files."""
    return value_counts(read_table(spark, folder, "text_lines").select("line"), ["line"])


LINE_FREQUENCY_SQL = """
SELECT line, count(*)::BIGINT AS n FROM text_lines GROUP BY line
"""


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent words, numbered from 1."""
    counts = word_counts(read_table(spark, folder, "text_lines").select("line"), "line")
    return top_k(counts, k, [F.col("cnt").desc(), F.col("word").asc()]).select("rank", "word", "cnt")


TOP_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS rank, word, cnt
FROM (
  SELECT word, count(*)::BIGINT AS cnt
  FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
)
ORDER BY cnt DESC, word LIMIT 10
"""


def total_text_length(spark: SparkSession, folder: str) -> DataFrame:
    """Characters (code points) over all lines, line ends excluded, and the number of lines."""
    lines = read_table(spark, folder, "text_lines").select("line")
    return lines.agg(F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("total_chars"),
                     F.count(F.lit(1)).alias("n_lines"))


TOTAL_TEXT_LENGTH_SQL = """
SELECT coalesce(sum(length(line)), 0)::BIGINT AS total_chars, count(*)::BIGINT AS n_lines FROM text_lines
"""


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with the path, line number and 1-based position of the token."""
    lines = read_table(spark, folder, "text_lines")
    return token_positions(lines, ["path", "line_no"], "line")


TOKEN_ROWS_SQL = """
SELECT path, line_no, (row_number() OVER (PARTITION BY path, line_no ORDER BY i))::INTEGER AS pos, token
FROM (
  SELECT path, line_no, generate_subscripts(string_split(line, ' '), 1) AS i,
         unnest(string_split(line, ' ')) AS token
  FROM text_lines
)
WHERE token <> ''
"""


def word_count_text_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one ``(word,count)`` text line per word into a new folder and read the lines back."""
    counts = word_counts(read_table(spark, folder, "text_lines").select("line"), "line")
    target = target or new_folder(spark, "word-counts")
    write_pairs_as_text(counts, "word", "cnt", target)
    return spark.read.text(target, lineSep="\n")  # a word may hold a carriage return


WORD_COUNT_TEXT_EXPORT_SQL = """
SELECT '(' || word || ',' || count(*)::BIGINT || ')' AS value
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""
