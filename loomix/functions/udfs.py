"""Functions registered for SQL: a name-length function and a row-counting aggregate.

Both are vectorised pandas UDFs (Arrow batches, not rows).  The built-in
``char_length`` and ``count(*)`` do the same work inside the JVM; these
exist so SQL users can call registered functions by name, and they show how
an aggregate without a partial step is applied in two levels so that no
single task receives all rows of a hot group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType


@F.pandas_udf(IntegerType())
def name_length(s: pd.Series) -> pd.Series:
    """Length in Unicode code points; null for null."""
    return s.str.len().astype("Int32")


@F.pandas_udf(LongType())
def row_count(s: pd.Series) -> int:
    """Rows in the group, nulls included (the values themselves are ignored)."""
    return len(s)


def register(spark: SparkSession) -> None:
    spark.udf.register("name_length", name_length)
    spark.udf.register("row_count", row_count)


def count_and_length(spark: SparkSession, df: DataFrame, col: str) -> DataFrame:
    """(col, n, len): rows per value (null is a group) and the value's length, through the registered functions.

    The aggregate runs per value and input partition, and the partial counts are summed
    per value, which is the aggregate's merge step.
    """
    register(spark)
    salted = df.select(F.col(col).alias("name"), F.spark_partition_id().alias("salt"))
    return spark.sql(
        """
        SELECT name, n, name_length(name) AS len FROM (
          SELECT name, CAST(sum(n) AS BIGINT) AS n FROM (
            SELECT name, salt, row_count(name) AS n FROM {t} GROUP BY name, salt)
          GROUP BY name)
        """, t=salted)
