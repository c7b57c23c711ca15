"""Queries on the almanac pages."""
