"""Parsers for line-oriented inputs: JSON records, delimited records, rating,
measurement and score lines.

Every parser is a projection of built-in expressions, so it runs inside the
scan's code-generated stage.  Parsers that validate return ``(valid, rejected)``:
two lazy DataFrames over the same input, rejected rows keeping their text.
A ``strict`` parse fails the job on the first invalid line instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomix.functions.numbers import DECIMAL_TEXT, parse_double, parse_int, parse_long
from loomix.functions.text import strip_ws, ws_fields

PERSON_SCHEMA = "id bigint, name string, age bigint, city string"

# Fields of one access-log JSON record: the two epoch numbers, the tag list, and 31 text fields.
ACCESS_TEXT_FIELDS = [
    "host_ip_type", "method", "request", "request_p", "request_q", "status", "body_bytes_sent",
    "http_referrer", "http_user_agent", "host", "host_name", "source_ip", "remote_user",
    "remote_addr_ip_type", "upstream_addr", "browser_name", "browser_type", "browser_version",
    "engine_name", "engine_version", "device_name", "device_version", "system_name", "system_version",
    "app_id", "app_name", "frontend_name", "log_type", "collect_type", "message", "msg_md5",
]
ACCESS_SCHEMA = ", ".join([f"{f} string" for f in ACCESS_TEXT_FIELDS]
                          + ["time_total bigint", "timestamp double", "tags array<string>"])


def is_json_object(c: Column) -> Column:
    """True when the text is one valid JSON object and nothing else (truncated or non-object text gives false)."""
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1  # text after the object makes it invalid
    return F.json_object_keys(c).isNotNull() & F.coalesce(alone, F.lit(False))


def _split(valid: Column, df: DataFrame, parsed: list[Column], line_col: str, strict: bool) -> tuple[DataFrame, DataFrame]:
    if strict:
        checked = df.withColumn("_ok", F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid line: "), F.coalesce(F.col(line_col), F.lit("<null>"))))))
        return checked.where("_ok").select(*parsed), df.limit(0).select(line_col)
    return df.where(valid).select(*parsed), df.where(~valid | valid.isNull()).select(line_col)


def parse_json_records(df: DataFrame, schema: str, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lines that are JSON objects, as typed columns by field name; missing fields are null."""
    rec = F.from_json(F.col(line_col), schema)
    fields = [f.split(" ")[0] for f in schema.split(", ")]
    return (df.where(is_json_object(F.col(line_col)))
              .select(*(keep or []), rec.alias("_r"))
              .select(*(keep or []), *[F.col(f"_r.{f}").alias(f) for f in fields]))


def parse_people(df: DataFrame, line_col: str = "line") -> DataFrame:
    """People records (id, name, age, city) from JSON lines; invalid lines are left out."""
    return parse_json_records(df, PERSON_SCHEMA, line_col)


def parse_access(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Access-log records: 34 fields by name (missing ones null) plus the ``keep`` columns.

    ``timestamp`` may have a fraction in the log; the result has whole seconds.  A quoted "NaN" or
    "Infinity" isn't a number.
    """
    finite = F.abs("timestamp") < float("inf")  # not true of NaN either, which sorts above infinity
    return parse_json_records(df, ACCESS_SCHEMA, line_col, keep).withColumn("timestamp", F.when(finite, F.floor("timestamp").cast("bigint")))


def in_calendar(timestamp: str) -> Column:
    """Whether epoch seconds lie in the years 1 to 9999, the dates that a day can be told for."""
    return F.col(timestamp).between(-62135596800, 253402300799.999)


def score_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """(line, nf, name, score_text, score) of ``name score`` lines split at runs of white space.

    ``name`` is null for a blank line; ``score`` is the second field as a
    64-bit integer, null when absent or malformed.
    """
    f = ws_fields(F.col(line_col))
    return (df.select(F.col(line_col).alias("line"), f.alias("_f"))
              .select("line", F.size("_f").alias("nf"), F.get("_f", 0).alias("name"),
                      F.get("_f", 1).alias("score_text"))
              .withColumn("score", parse_long(F.col("score_text"))))


def parse_scores(df: DataFrame, line_col: str = "line", strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed (name, score) from lines of exactly two fields whose second is a 64-bit integer."""
    s = score_fields(df, line_col)
    valid = (F.col("nf") == 2) & F.col("score").isNotNull()
    return _split(valid, s, [F.col("name"), F.col("score")], "line", strict)


def parse_ratings(df: DataFrame, line_col: str = "line", strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``user::movie::rating::time`` lines to (user_id int, movie_id int, rating float, ts bigint).

    Valid: after stripping white space, exactly four fields; user and movie
    32-bit integers, rating a decimal number, time an integer.
    """
    parts = F.split(strip_ws(F.col(line_col)), "::")
    p = df.select(F.col(line_col), parts.alias("_p"))
    user, movie = parse_int(F.get("_p", 0)), parse_int(F.get("_p", 1))
    rating, ts = parse_double(F.get("_p", 2)), parse_long(F.get("_p", 3))
    valid = (F.size("_p") == 4) & user.isNotNull() & movie.isNotNull() & rating.isNotNull() & ts.isNotNull()
    parsed = [user.alias("user_id"), movie.alias("movie_id"), rating.cast("float").alias("rating"), ts.alias("ts")]
    return _split(valid, p, parsed, line_col, strict)


def parse_points(df: DataFrame, line_col: str = "line", strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``f1,f2,f3,f4,label`` lines to (features array<double>, label).

    Valid: exactly five comma fields, the first four decimal numbers after
    stripping white space, the fifth non-empty after stripping.
    """
    parts = F.transform(F.split(F.col(line_col), ","), lambda x: strip_ws(x))
    p = df.select(F.col(line_col), parts.alias("_p"))
    nums = [F.get("_p", i) for i in range(4)]
    valid = (F.size("_p") == 5) & (F.get("_p", 4) != "")
    for n in nums:
        valid = valid & n.rlike(DECIMAL_TEXT)
    # Never null, even on rows the validity filter drops: the optimizer may push predicates that
    # evaluate model functions of ``features`` ahead of that filter.
    safe = [F.coalesce(n.try_cast("double"), F.lit(float("nan"))) for n in nums]
    parsed = [F.array(*safe).alias("features"), F.get("_p", 4).alias("label")]
    return _split(valid, p, parsed, line_col, strict)


def numeric_fields(c: Column) -> Column:
    """The comma fields of a line that read as decimal numbers, in order, as doubles."""
    fields = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: strip_ws(x))
    return F.transform(F.filter(fields, lambda x: x.rlike(DECIMAL_TEXT)), lambda x: x.cast("double"))


def split_delimited(df: DataFrame, names: list[str], delimiter: str = "::", line_col: str = "line",
                    trim_fields: bool = True) -> tuple[DataFrame, DataFrame]:
    """Delimited lines to string columns named at run time; wrong field counts go to the rejected set."""
    parts = F.split(F.col(line_col), re.escape(delimiter) if delimiter else delimiter)
    p = df.select(F.col(line_col), parts.alias("_p"))
    field = (lambda i: F.trim(F.get("_p", i))) if trim_fields else (lambda i: F.get("_p", i))
    parsed = [field(i).alias(n) for i, n in enumerate(names)]
    return _split(F.size("_p") == len(names), p, parsed, line_col, strict=False)


def integer_prefix_fields(df: DataFrame, n: int, delimiter: str = "::", line_col: str = "line") -> DataFrame:
    """The first n delimited fields as 64-bit integers (null when malformed), next to the line."""
    parts = F.split(F.trim(F.col(line_col)), re.escape(delimiter))
    return df.select(F.col(line_col).alias("line"),
                     *[parse_long(F.get(parts, i)).alias(f"_f{i}") for i in range(n)])

