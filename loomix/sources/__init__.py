"""Readers: Parquet tables, text, delimited lines, JSON lines, catalog and JDBC tables, record streams."""
