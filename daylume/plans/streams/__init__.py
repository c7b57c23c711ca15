"""Queries that read the archive as a stream and return the resulting table."""
