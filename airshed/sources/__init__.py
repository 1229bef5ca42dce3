"""Readers and writers: stored Parquet tables, raw JSON exports, CSV and text layouts."""
