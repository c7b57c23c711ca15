"""Queries on the hourly table that joins all sources, and its statistics."""
