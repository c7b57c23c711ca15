"""Queries on measurement records: attributes, documents and the minute store."""
