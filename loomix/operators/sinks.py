"""Writers.  Each takes the target folder (or table) as an argument and never
deletes anything it did not create in the same call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_pairs_as_text(df: DataFrame, key_col: str, value_col: str, target: str, mode: str = "errorifexists") -> None:
    """One text line ``(key,value)`` per row; keys are written unchanged."""
    line = F.concat(F.lit("("), F.col(key_col), F.lit(","), F.col(value_col).cast("string"), F.lit(")"))
    df.select(line.alias("value")).write.mode(mode).text(target)


def write_csv(df: DataFrame, target: str, header: bool, mode: str) -> None:
    """CSV files that ``read_csv`` gives back unchanged; nulls are empty fields, empty texts are quoted.

    One task reads a whole file back, as fields may hold line breaks, so large results
    are split into files of a million rows.
    """
    (df.write.mode(mode).option("header", str(header).lower()).option("nullValue", "")
       .option("emptyValue", '""').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false").option("maxRecordsPerFile", "1000000").csv(target))


def read_csv(spark: SparkSession, path: str, schema: str, header: bool) -> DataFrame:
    """Read what ``write_csv`` wrote."""
    return (spark.read.schema(schema).option("header", str(header).lower()).option("escape", '"').option("multiLine", "true").option("lineSep", "\n")
                 .option("nullValue", "\u0000").csv(path))


def write_parquet_files(df: DataFrame, target: str, n_files: int, mode: str = "errorifexists", shuffle: bool = True) -> None:
    """Exactly ``n_files`` Parquet data files (for a non-empty input): a final shuffle into n partitions.

    The upstream work keeps its full parallelism and only the last write runs in n tasks.  One file
    can be written without ``shuffle``: its task then also does the upstream work, which suits a
    table that is only copied, as its compressed columns are smaller than shuffled rows.
    """
    if not shuffle and n_files != 1:
        raise ValueError("several files need a shuffle")
    (df.repartition(n_files) if shuffle else df.coalesce(1)).write.mode(mode).parquet(target)


def append_parquet(df: DataFrame, target: str) -> None:
    """Add new Parquet files to a folder; existing files are never touched."""
    df.write.mode("append").parquet(target)
