"""Readers and writers: Parquet tables, text and JSON Lines folders, JDBC."""
