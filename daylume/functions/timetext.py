"""Split and concatenate date and time strings without calendar validation.

These functions build the string join keys for exports. For validated times, see :mod:`daylume.functions.clock`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from daylume.functions.clock import round_down, two_digits
from daylume.functions.numbers import to_integer
from daylume.functions.text import drop_last, piece


def date_part(datetime: Column) -> Column:
    """Extract the date part: the substring before the first space."""
    return piece(datetime, " ", 0)


def time_part(datetime: Column) -> Column:
    """Extract the time part: the second space-separated field."""
    return piece(datetime, " ", 1)


def year(date: Column) -> Column:
    """Extract the year from ``yyyy-MM-dd`` as an integer."""
    return to_integer(piece(date, "-", 0))


def month_text(date: Column) -> Column:
    """Extract the month from ``yyyy-MM-dd`` as a string, keeping any leading zero."""
    return piece(date, "-", 1)


def month(date: Column) -> Column:
    """Extract the month from ``yyyy-MM-dd`` as an integer."""
    return to_integer(month_text(date))


def day(date: Column) -> Column:
    """Extract the day from ``yyyy-MM-dd`` as an integer."""
    return to_integer(piece(date, "-", 2))


def hour(time: Column) -> Column:
    """Extract the hour from ``HH`` or ``HH:mm`` as an integer."""
    return to_integer(piece(time, ":", 0))


def minute(time: Column) -> Column:
    """Extract the minute from ``HH:mm`` as an integer."""
    return to_integer(piece(time, ":", 1))


def hour_of_datetime(datetime: Column) -> Column:
    """Extract the hour from ``yyyy-MM-dd HH`` or ``yyyy-MM-dd HH:mm`` as an integer."""
    return hour(time_part(datetime))


def minute_of_day(time: Column) -> Column:
    """Convert ``HH:mm`` to minutes since midnight."""
    return hour(time).cast("bigint") * 60 + minute(time)


def year_month(date: Column) -> Column:
    """Truncate ``yyyy-MM-dd`` to ``yyyy-MM``."""
    return drop_last(date, 3)


def drop_seconds(datetime: Column) -> Column:
    """Truncate ``yyyy-MM-dd HH:mm:ss`` to ``yyyy-MM-dd HH:mm``."""
    return drop_last(datetime, 3)


def join_datetime(date: Column, time: Column) -> Column:
    """Concatenate the date and time with a space. Returns null if either is null."""
    return concat(date, lit(" "), time)


def join_datehour(date: Column, time: Column) -> Column:
    """Concatenate the date and the hour of ``HH:mm`` with a space."""
    return join_datetime(date, piece(time, ":", 0))


def clock_slot(time: Column, width: int) -> Column:
    """Round ``HH:mm`` down to a multiple of ``width`` minutes within its hour."""
    minutes = minute(time)
    slot = concat(piece(time, ":", 0), lit(":"), two_digits(round_down(minutes, width)))
    return when(minutes.between(0, 59), slot)
