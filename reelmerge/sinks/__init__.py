"""Sinks: written Parquet tables and JDBC export."""
