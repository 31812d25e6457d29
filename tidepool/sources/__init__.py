"""Readers and writers: Parquet tables, CSV, JSON, text, JDBC and message topics."""
