"""Sinks that overwrite, append to or upsert into Parquet tables registered in the catalog."""
