"""Queries on the station network."""
