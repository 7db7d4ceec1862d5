"""Ingestion of topic messages into tables: parsing, routing, quarantine, batch loads and inspection."""
