"""Generic DataFrame operators, independent of any data source.

All operators assume that keys may be heavily skewed: they aggregate before shuffling, and each documents an upper
bound on the size of its window partitions and collected groups.
"""
