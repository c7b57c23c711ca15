"""Queries on the polled APIs and on overall ingestion."""
