"""Readers: text, delimited, JSON, CSV, Parquet, partitioned tables, catalog tables, JDBC and literal lists."""
