"""Readers and writers: Parquet tables, text logs and line streams."""
