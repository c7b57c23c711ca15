"""Queries on confirmed and realtime air quality."""
