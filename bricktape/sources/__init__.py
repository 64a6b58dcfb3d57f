"""Readers for source data in raw files or Parquet tables."""
