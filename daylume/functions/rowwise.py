"""Row-wise statistics across one or more columns. Except in ``row_count``, any null input makes the result null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_min, isnotnull, when


def row_count(first: Column | str, *others: Column | str) -> Column:
    """Count the non-null values in each row."""
    return reduce(
        operator.add, (isnotnull(value).cast("int") for value in (first, *others))
    )


def row_sum(first: Column, *others: Column) -> Column:
    """Return the row-wise sum as a double, adding from left to right."""
    return reduce(operator.add, others, first.cast("double"))


def row_mean(first: Column, *others: Column) -> Column:
    """Return the row-wise mean."""
    return row_sum(first, *others) / (1 + len(others))


def row_max(first: Column, *others: Column) -> Column:
    """Return the row-wise maximum as a double."""
    return array_max(_complete_values(first, *others))


def row_min(first: Column, *others: Column) -> Column:
    """Return the row-wise minimum as a double."""
    return array_min(_complete_values(first, *others))


def _complete_values(*values: Column) -> Column:
    return when(row_count(*values) == len(values), array(*values).cast("array<double>"))
