"""Maintenance of landed tables: catalog registration, file inventory, compaction and consistency audits."""
