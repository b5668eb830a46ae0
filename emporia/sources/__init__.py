"""Readers for the raw inputs: parquet tables, message streams, change feeds and JDBC."""
