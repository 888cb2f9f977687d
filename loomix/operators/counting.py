"""Counting operators.  Every count is a hash aggregate with a map-side partial
step, so a hot key is reduced inside each task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomix.functions.text import space_tokens


def explode_tokens(df: DataFrame, text_col: str = "line", tokenizer: Callable[[str], Column] = space_tokens,
                   out: str = "word") -> DataFrame:
    """One row per token of ``text_col``."""
    return df.select(F.explode(tokenizer(text_col)).alias(out))


def word_counts(df: DataFrame, text_col: str = "line", tokenizer: Callable[[str], Column] = space_tokens) -> DataFrame:
    """(word, cnt): occurrences of each token over all rows."""
    return explode_tokens(df, text_col, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def ranked(df: DataFrame, count_col: str = "cnt", key_col: str = "word") -> DataFrame:
    """Most frequent first, ties by key in code-point order (binary string order)."""
    return df.orderBy(F.col(count_col).desc(), F.col(key_col).asc())


def value_counts(df: DataFrame, cols: list[str], out: str = "n") -> DataFrame:
    """Rows per distinct value of ``cols``; nulls form their own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def token_positions(df: DataFrame, keys: list[str], text_col: str = "line",
                    tokenizer: Callable[[str], Column] = space_tokens) -> DataFrame:
    """One row per token with its 1-based position among the non-empty tokens of its row."""
    return (df.select(*keys, F.posexplode(tokenizer(text_col)).alias("pos0", "token"))
              .select(*keys, (F.col("pos0") + 1).cast("int").alias("pos"), "token"))
