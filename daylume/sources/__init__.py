"""Readers for the archive's tables, and parsers that convert raw files, responses and pages into typed rows.

Parsers process each input row independently and never shuffle, so the same code works for batch and streaming.
"""
