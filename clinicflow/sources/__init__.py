"""Readers and writers: parquet tables, CSV folders, catalog tables and append sinks."""
