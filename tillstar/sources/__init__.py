"""Readers and writers for Parquet, catalog tables, CSV, JSON responses, HTTP endpoints and databases."""
