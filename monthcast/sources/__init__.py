"""Readers and writers for Parquet, CSV and database tables."""
