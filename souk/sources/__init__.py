"""Readers and writers: raw Parquet extracts, CSV, JSON, JDBC."""

from souk.sources.tables import read_raw, read_raw_tables, read_clean_tables

__all__ = ["read_raw", "read_raw_tables", "read_clean_tables"]
