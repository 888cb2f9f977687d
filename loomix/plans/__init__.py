"""Whole jobs over a folder of Parquet tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily.  Where plain SQL can
state the result, the job's module holds that SQL as a constant (DuckDB
dialect, tables as views under their own names); the tests compare the two.
"""
