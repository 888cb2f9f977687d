"""loomix: text, log, record-stream, versioned-cell and model jobs as Spark DataFrame plans.

Every job is a function from DataFrames (or a SparkSession plus a folder of
Parquet tables) to a DataFrame.  Nothing is collected to the driver: joins,
aggregates, windows and streaming state are all declared through the
DataFrame API so that Catalyst and adaptive execution plan the work.
"""

__all__ = ["session"]
