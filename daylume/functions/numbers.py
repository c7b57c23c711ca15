"""Strict string and numeric conversions that return null where a plain cast would fail or coerce invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    contains,
    isnotnull,
    lit,
    octet_length,
    try_divide,
    when,
)

from daylume.functions.text import SPACES, matches

# Characters allowed in a decimal. Java matches an explicit set faster than ranges; the cast validates their order.
DECIMAL_CHARACTERS = "[-+.0123456789eE]+"

# Fast path: unpadded strings this short, with at most two exponent digits, cannot overflow and are parsed only once.
_SHORT_LENGTH = 200
_SMALL_DECIMAL = r"[-+.0123456789]+(?:[eE][-+]?\d\d?)?+"
_PLAIN_NOTATION = "0.0" + "#" * 339


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(value) < math.inf


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding as a double.

    Returns null for ``NaN``, ``1.5d``, ``0x1p3`` and ``1e999``, which Spark's cast accepts.
    """
    value = text.try_cast("double")
    is_fast_path = (octet_length(text) < _SHORT_LENGTH) & matches(text, _SMALL_DECIMAL)
    return when(
        is_fast_path
        | (matches(text, SPACES + DECIMAL_CHARACTERS + SPACES) & is_finite(value)),
        value,
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer. Returns null if it has a fractional part or overflows ``data_type``."""
    return when(matches(text, rf"{SPACES}[-+]?+\d++{SPACES}"), text.try_cast(data_type))


def is_number(text: Column) -> Column:
    """Return whether :func:`to_number` can parse the string. Returns false for null."""
    return isnotnull(to_number(text))


def whole_part(value: Column) -> Column:
    """Truncate a number towards zero. Returns null if the result overflows an int."""
    return value.try_cast("int")


def non_negative(value: Column) -> Column:
    """Return the value if finite and non-negative, else null. Sensors use negative sentinels for missing readings."""
    return when((value >= 0) & (value < math.inf), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def to_text(value: Column) -> Column:
    """Cast a value to string."""
    return value.cast("string")


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest string with at least one decimal place and no exponent, such as ``280.0``."""
    text = to_text(value)
    fixed_point = call_function("format_number", value, lit(_PLAIN_NOTATION))
    return when(contains(text, lit("E")), fixed_point).otherwise(text)


def joules_per_minute(watts: Column) -> Column:
    """Convert a constant power in watts to the energy in joules delivered in one minute."""
    return watts * 60.0
