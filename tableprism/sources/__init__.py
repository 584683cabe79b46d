"""Readers and writers: Parquet tables, CSV text, JSON reports and file listings."""
