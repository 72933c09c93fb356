"""Relational building blocks: filters, dimensions, interval joins, windows and aggregates."""
