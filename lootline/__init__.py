"""Lootline: ingestion and analytics for a game's event stream, on Apache Spark."""

__version__ = "0.1.0"
