"""Tokenising and line-splitting expressions.

All of these are built-in Spark SQL functions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as understood by the tokenisers: the ASCII white-space class.
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_nonempty(c: Column | str, pattern: str) -> Column:
    """Split at every match of ``pattern`` and drop empty pieces; null input gives an empty list.

    ``array_remove`` is code-generated, unlike a lambda filter.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), pattern)
    return F.array_remove(parts, "")


def space_tokens(c: Column | str) -> Column:
    """Tokens between single spaces (U+0020); case, tabs and punctuation stay in the token."""
    return split_nonempty(c, " ")


def space_hyphen_tokens(c: Column | str) -> Column:
    """Tokens between spaces or hyphens."""
    return split_nonempty(c, "[ -]")


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (``trim`` alone removes only spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ws_fields(c: Column | str) -> Column:
    """Fields of a line split at runs of white space after stripping; a blank line has no fields."""
    s = strip_ws(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, WHITESPACE_RUN))


def lower_ws_tokens(c: Column | str) -> Column:
    """Lower-case text, split into maximal runs of non-white-space characters."""
    return split_nonempty(F.lower(_col(c)), WHITESPACE_RUN)


def to_line(c: Column) -> Column:
    """The text on one line: backslashes and line breaks become escapes."""
    return F.replace(F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def from_line(c: Column) -> Column:
    """Undo ``to_line``; an escaped backslash is never taken for the start of another escape."""
    parts = F.transform(F.split(c, r"\\\\"), lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")
