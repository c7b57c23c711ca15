"""Streaming jobs that process API replies and files as they arrive.

Input can arrive weeks late and must still be included, so an event-time watermark cannot bound a state store.
Long-lived state is kept in tables partitioned by period instead, and each micro-batch reads and rewrites only the
partitions it affects. Every batch step is idempotent, so restarting from the stream's checkpoint neither loses nor
duplicates data.
"""
