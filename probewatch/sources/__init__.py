"""Data sources and sinks: topics, Parquet and JDBC tables, and scratch storage."""
