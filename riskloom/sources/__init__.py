"""Data sources: Parquet input tables, CSV files and JSON requests."""
