"""Writers: text, JSON, partitioned Parquet with day replacement, and JDBC with atomic replacement."""
