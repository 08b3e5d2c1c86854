"""Readers and writers for CSV files, message payloads, Parquet tables and databases."""
