"""Conversions between ML vectors and plain SQL columns."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

_VECTOR_STRUCT = "v struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def to_vector(c: Column | str) -> Column:
    """array<double> -> dense ML vector."""
    return array_to_vector(c)


def to_array(c: Column | str) -> Column:
    """ML vector -> array<double>."""
    return vector_to_array(c)


def sparse_entries(c: Column | str) -> Column:
    """Non-zero entries of a sparse ML vector as array<struct<index:int, value:double>>.

    The vector's own struct form (type, size, indices, values) is read back
    through JSON, so the cost is proportional to the non-zero entries, not to
    the vector size.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.from_json(F.to_json(F.struct(col.alias("v"))), _VECTOR_STRUCT)["v"]
    return F.arrays_zip(s["indices"].alias("index"), s["values"].alias("value"))
