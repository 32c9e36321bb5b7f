"""Readers and writers: raw Parquet tables, catalog tables and JDBC."""
