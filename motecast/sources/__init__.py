"""Readers and writers for declared Parquet tables, landed files, CSV, and the jobs' output store."""
