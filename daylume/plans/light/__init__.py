"""Queries on natural light time series and comparisons with the other sources."""
