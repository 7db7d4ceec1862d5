"""Data sources: Parquet tables and the message topic."""
