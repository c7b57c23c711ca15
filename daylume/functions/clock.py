"""Local time (UTC+9 all year) as integer seconds, minutes, hours or days since 1970-01-01 00:00.

Sources store local times as strings. As integers (``second_no``, ``minute_no``, ``hour_no``, ``day_no``) they make
compact join keys, subtract exactly and are unaffected by the session time zone and daylight saving time.
Parsers are strict: they accept only valid dates and times in the exact format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    unix_date,
    unix_seconds,
    when,
)

from daylume.functions.text import matches

UTC_OFFSET_SECONDS = 9 * 3600
MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400

# Forecasts are issued every three hours starting at 02:00, and requested half an hour later.
FIRST_ISSUE_HOUR = 2
ISSUE_INTERVAL_HOURS = 3
REQUEST_DELAY_MINUTES = 30

HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
MINUTE_PATTERN = r"[0-5]\d"
_HOUR_TO_24 = r"(?:[01]\d|2[0-4])"
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TWELVE_HOUR_TIME = rf"(\d\d?)/(\d\d?)/({_YEAR}) (0?[1-9]|1[0-2]):({MINUTE_PATTERN}:{MINUTE_PATTERN}) [AP]M"


def floor_div(number: Column, width: int) -> Column:
    """Divide ``number`` by ``width`` and round down. For example, ``floor_div(minute_no, 60)`` is the hour number."""
    return floor(number / width)


def round_down(number: Column, width: Column | int) -> Column:
    """Round ``number`` down to a multiple of ``width``."""
    return number - pmod(number, width)


def day_of_minute(minute_no: Column) -> Column:
    """Convert a minute number to its day number."""
    return floor_div(minute_no, MINUTES_PER_DAY)


def local_second(instant: Column) -> Column:
    """Convert a timestamp to a local second number, truncating fractional seconds."""
    return unix_seconds(instant) + UTC_OFFSET_SECONDS


def local_minute(instant: Column) -> Column:
    """Convert a timestamp to a local minute number, truncating seconds."""
    return floor_div(local_second(instant), 60)


def local_day(instant: Column) -> Column:
    """Convert a timestamp to a local day number."""
    return floor_div(local_second(instant), SECONDS_PER_DAY)


def utc_minute(instant: Column) -> Column:
    """Convert a timestamp to a UTC minute number, truncating seconds."""
    return floor_div(unix_seconds(instant), 60)


def calendar_date(day_no: Column) -> Column:
    """Convert a day number to a date."""
    return date_from_unix_date(day_no.cast("int"))


def last_issue_hour(hour_no: Column) -> Column:
    """Return the latest forecast issue hour (02:00, 05:00, ..., 23:00) at or before ``hour_no``."""
    return hour_no - pmod(hour_no - FIRST_ISSUE_HOUR, ISSUE_INTERVAL_HOURS)


def parse_datehour(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH`` into an hour number."""
    return when(matches(text, f"{_DATE} {HOUR_PATTERN}"), _parse_hour(text))


def parse_hour_ending(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` into an hour number, treating hour 24 as 00 of the next day."""
    return when(
        matches(text, f"{_DATE} {_HOUR_TO_24}:{MINUTE_PATTERN}"), _parse_hour(text)
    )


def parse_minute(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` into a minute number."""
    return when(
        matches(text, rf"{_DATE} \d\d:\d\d"), floor_div(_parse_second(text), 60)
    )


def parse_second(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a second number."""
    return when(matches(text, rf"{_DATE} \d\d:\d\d:\d\d"), _parse_second(text))


def parse_compact_hour(digits: Column, allow_24: bool = False) -> Column:
    """Parse ``yyyyMMddHH`` into an hour number. With ``allow_24``, hour 24 is 00 of the next day."""
    is_well_formed = matches(
        digits, rf"{_YEAR}\d{{4}}{_HOUR_TO_24 if allow_24 else HOUR_PATTERN}"
    )
    return when(is_well_formed, _parse_compact_hour(digits))


def parse_compact_minute(digits: Column) -> Column:
    """Parse ``yyyyMMddHHmm`` into a minute number."""
    is_well_formed = matches(digits, rf"{_YEAR}\d{{4}}{HOUR_PATTERN}{MINUTE_PATTERN}")
    return when(
        is_well_formed, _parse_compact_hour(digits) * 60 + _two_digits_at(digits, 11)
    )


def parse_twelve_hour_time(text: Column) -> Column:
    """Parse ``month/day/yyyy hour:mm:ss AM`` or ``PM`` into a second number; month, day and hour may be zero-padded."""
    unadjusted_second = _parse_second(
        regexp_replace(text, _TWELVE_HOUR_TIME, "$3-$1-$2 $4:$5")
    )
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return when(
        matches(text, _TWELVE_HOUR_TIME),
        unadjusted_second + half_day_offset * (SECONDS_PER_DAY // 2),
    )


def format_date(day_no: Column) -> Column:
    """Format a day number as ``yyyy-MM-dd``."""
    return calendar_date(day_no).cast("string")


def format_datehour(hour_no: Column) -> Column:
    """Format an hour number as ``yyyy-MM-dd HH``."""
    return concat(
        format_date(floor_div(hour_no, 24)), lit(" "), two_digits(pmod(hour_no, 24))
    )


def format_clock(minute_no: Column) -> Column:
    """Format the time of day of a minute number as ``HH:mm``."""
    return concat(
        two_digits(pmod(floor_div(minute_no, 60), 24)),
        lit(":"),
        two_digits(pmod(minute_no, 60)),
    )


def format_minute(minute_no: Column) -> Column:
    """Format a minute number as ``yyyy-MM-dd HH:mm``."""
    return concat(
        format_date(day_of_minute(minute_no)), lit(" "), format_clock(minute_no)
    )


def format_rowkey(minute_no: Column) -> Column:
    """Format a minute number as ``yyyy-MM-dd HHmm``, the row key of the minute store."""
    return replace(format_minute(minute_no), lit(":"))


def format_second(second_no: Column) -> Column:
    """Format a second number as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_add("SECOND", second_no, _epoch()).cast("string")


def format_compact_date(hour_no: Column) -> Column:
    """Format the date of an hour number as ``yyyyMMdd``."""
    return replace(format_date(floor_div(hour_no, 24)), lit("-"))


def format_full_hour(hour_no: Column) -> Column:
    """Format the time of day of an hour number as ``HH00``."""
    return concat(two_digits(pmod(hour_no, 24)), lit("00"))


def date_column() -> Column:
    """Format the ``day_no`` column as the output column ``date``."""
    return format_date(col("day_no")).alias("date")


def datehour_column() -> Column:
    """Format the ``hour_no`` column as the output column ``datehour``."""
    return format_datehour(col("hour_no")).alias("datehour")


def minute_column() -> Column:
    """Format the ``minute_no`` column as the output column ``minute``."""
    return format_minute(col("minute_no")).alias("minute")


def two_digits(number: Column) -> Column:
    """Zero-pad a number from 0 to 99 to two digits."""
    return lpad(number.cast("string"), 2, "0")


def punctuate_date(digits: Column) -> Column:
    """Reformat a ``yyyyMMdd`` prefix as ``yyyy-MM-dd``, without validation."""
    dash = lit("-")
    return concat(
        substring(digits, 1, 4),
        dash,
        substring(digits, 5, 2),
        dash,
        substring(digits, 7, 2),
    )


def punctuate_datehour(digits: Column) -> Column:
    """Reformat a ``yyyyMMddHH`` prefix as ``yyyy-MM-dd HH``, without validation."""
    return concat(punctuate_date(digits), lit(" "), substring(digits, 9, 2))


def format_compact_time(digits: Column) -> Column:
    """Extract the time of day from ``yyyyMMddHHmm`` as ``HH:mm``, without validation."""
    return concat(substring(digits, 9, 2), lit(":"), substring(digits, 11, 2))


def korean_clock(text: Column) -> Column:
    """Reformat a valid Korean time of day, such as ``06시 41분``, as ``HH:mm``."""
    pattern = f"({HOUR_PATTERN})시 ({MINUTE_PATTERN})분"
    return when(matches(text, pattern), regexp_replace(text, pattern, "$1:$2"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _parse_second(text: Column) -> Column:
    return (text.try_cast("timestamp_ntz") - _epoch()).cast("bigint")


def _parse_day(text: Column) -> Column:
    return unix_date(text.try_cast("date")).cast("bigint")


def _parse_hour(text: Column) -> Column:
    return _parse_day(substring(text, 1, 10)) * 24 + _two_digits_at(text, 12)


def _parse_compact_hour(digits: Column) -> Column:
    return _parse_day(punctuate_date(digits)) * 24 + _two_digits_at(digits, 9)


def _two_digits_at(text: Column, position: int) -> Column:
    return substring(text, position, 2).try_cast("int")
