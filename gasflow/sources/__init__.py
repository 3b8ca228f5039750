"""Readers and writers: raw logs, parquet stores and text product files."""
