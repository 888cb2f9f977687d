"""Joins and grouped lists.

Per-key lists are built from pre-aggregated (key, value, count) rows: the
shuffle carries one row per distinct value instead of one per occurrence, so
a hot key is reduced map-side before it reaches its reducer.  The full list
is only expanded in the final projection, because it is the result itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_value_list(df: DataFrame, key: str, value: str, out: str, descending: bool = False) -> DataFrame:
    """(key, out): every value of the key, repeats and nulls kept, sorted (nulls first when ascending)."""
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    packed = counted.groupBy(key).agg(
        F.collect_list(F.struct(F.col(value).isNotNull().alias("_nn"), F.col(value).alias("_v"),
                                F.col("_n"))).alias("_l"))
    ordered = F.sort_array(F.col("_l"), asc=not descending)
    expanded = F.flatten(F.transform(ordered, lambda s: F.array_repeat(s["_v"], s["_n"].cast("int"))))
    return packed.select(key, expanded.alias(out))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """For each non-null key on either side, both sorted value lists; a missing side is an empty list."""
    lk = sorted_value_list(left.where(F.col(key).isNotNull()), key, left_value, left_out)
    rk = sorted_value_list(right.where(F.col(key).isNotNull()), key, right_value, right_out)
    joined = lk.join(rk, key, "full_outer")
    return joined.select(
        key,
        F.coalesce(F.col(left_out), F.array().cast(lk.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(rk.schema[right_out].dataType)).alias(right_out))


def keep_matching(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``: each row once, however many keys match."""
    return df.join(keys, on, "left_semi")


def groups_with_any(df: DataFrame, group: str, predicate: Column) -> DataFrame:
    """All rows of every group in which at least one row satisfies ``predicate``.

    The qualifying group keys are found by a distinct aggregate (partial per
    task) and applied as a semi join, instead of a window that would sort
    every row of a hot group in one task.
    """
    hits = df.where(predicate).select(group).distinct()
    return df.join(hits, group, "left_semi")
