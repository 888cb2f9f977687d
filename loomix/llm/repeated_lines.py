"""Removal of repeated lines, judged in windows of three consecutive lines.

A single line may repeat by chance; three in a row seldom do.  A window that
also starts earlier in the corpus covers its lines, and covered lines go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a window looks like to the join: two independent 64-bit hashes of its lines.
_WINDOWS = """
    transform(sequence(0, size(lines) - {k}), i -> struct(
        xxhash64(slice(lines, i + 1, {k})) AS a, xxhash64('second', slice(lines, i + 1, {k})) AS b, i AS line,
        exists(slice(lines, i + 1, {k}), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]') AS printed))
"""

# The lines that no window covers; ``starts`` are the first lines of windows, in any order.
_KEPT = """
    transform(array_except(sequence(0, size(lines) - 1), flatten(transform(starts, s -> sequence(s, s + {k} - 1)))), i -> lines[i])
"""


def remove_repeated_lines(docs: DataFrame, lines: int = 3, carry: bool = False) -> DataFrame:
    """Remove every line covered by a window of ``lines`` lines that also starts earlier.

    Earlier means a smaller doc_id (null last), or the same document and an
    earlier line.  ``docs`` needs doc_id and text; other columns are ignored.
    Lines end at line feeds and are compared exactly; windows of nothing but
    white space never count as repeated, and a text of fewer lines than a window keeps
    them all.  Windows are judged on the input, not on what is left.

    Returns one row per input row: doc_id, n_lines, n_removed and text (the kept
    lines), with ``carry`` also row, a struct of all columns of ``docs``.  A null text stays null with 0 lines; an empty text is one empty
    line.  Rows with equal doc_id and text are one document; rows with equal
    doc_id and other texts are told apart by a hash of the text.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "uid", "line")
    windows = (rows.select("doc_id", "uid", F.split("text", "\n").alias("lines"))
                   .where(F.size("lines") >= lines)
                   .select("doc_id", "uid", F.explode(F.expr(_WINDOWS.format(k=lines))).alias("w"))
                   .select("doc_id", "uid", "w.*").where("printed")
                   .select("a", "b", "uid", "line", place.alias("place")))
    first = (windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                    .where("first < last").select("a", "b", "first"))
    starts = (windows.join(first, ["a", "b"]).where("place > first")
                     .groupBy("uid").agg(F.collect_set("line").alias("starts")))
    whole = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid"), F.struct(*docs.columns).alias("row")) if carry else rows
    found = whole.join(starts, "uid", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.when(F.col("starts").isNull(), F.col("lines")).otherwise(F.expr(_KEPT.format(k=lines)))
    n = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines"))
    return (found.withColumn("kept", kept)
                 .select("doc_id", n.cast("long").alias("n_lines"),
                         (n - F.when(F.col("text").isNull(), 0).otherwise(F.size("kept"))).cast("long").alias("n_removed"),
                         F.array_join("kept", "\n").alias("text"), *(["row"] if carry else [])))
