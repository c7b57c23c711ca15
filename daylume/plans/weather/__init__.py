"""Queries on per-minute weather, broadband UV and sky cover."""
