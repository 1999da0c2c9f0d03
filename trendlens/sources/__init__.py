"""Readers and writers for snapshot CSV directories, category files, Parquet tables and JSON report documents."""
