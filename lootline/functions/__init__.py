"""Column expressions: UTC time, JSON text and request routes."""
