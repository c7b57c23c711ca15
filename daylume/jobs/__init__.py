"""Batch job entry points. Each job reads from paths and writes its result; jobs that write a table also return it.

Jobs that report invalid input write it, with the rejection reason, to the ``OUTPUT.rejects`` table.
"""
