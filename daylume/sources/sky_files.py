"""Parse hourly sky cover CSV files, in which a ``Start`` header precedes each month of ``day,hhmm,value`` lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    get,
    isnull,
    lit,
    regexp_extract,
    split,
    substring_index,
    when,
)

from daylume.functions.arrays import array_tail
from daylume.functions.clock import (
    floor_div,
    format_datehour,
    parse_compact_hour,
    two_digits,
)
from daylume.functions.numbers import to_integer, to_number, whole_part
from daylume.functions.text import LINE_END, decode_utf8, lines
from daylume.operators.evaluation import compute_once
from daylume.sources.screening import ValidationResult

SKY_SCHEMA = "file_path string, station_code bigint, datehour string, sky int"

_CLOSING_LINE = rf"\n[, \t\r]*+{LINE_END}"
_BEFORE_START_LINE = r"\n(?=[^\n]*Start)"


def parse_sky_files(files: DataFrame) -> ValidationResult:
    """Parse each data line into ``hour_no``, ``datehour`` and ``sky`` (1 clear to 4 overcast, -1 unknown).

    Parsing stops at the first line containing only commas and whitespace. Files are split into monthly sections before
    lines, so each line gets its month without a window function and a month never carries over into another file.
    """
    text = get(
        split(concat(lit("\n"), decode_utf8(col("content"))), _CLOSING_LINE, 2), 0
    )
    sections = F.filter(
        split(text, _BEFORE_START_LINE), lambda section: section.contains("\n")
    )
    month = regexp_extract(substring_index("section", "\n", 1), r"Start : (\d{6})", 1)
    fields_df = (
        compute_once(files.withColumn("section", explode_outer(sections)), month=month)
        .withColumn("line", explode_outer(array_tail(lines(col("section")))))
        .withColumn("fields", split("line", ","))
        .withColumns(
            {
                "day": to_integer(get("fields", 0)),
                "hour": floor_div(to_integer(get("fields", 1)), 100),
            }
        )
    )
    day, hour = col("day"), col("hour")
    compact_hour = when(
        day.between(1, 31) & hour.between(0, 23),
        concat("month", two_digits(day), two_digits(hour)),
    )
    parsed_df = compute_once(
        fields_df.withColumn("digits", compact_hour),
        hour_no=parse_compact_hour(col("digits")),
        sky=whole_part(to_number(get("fields", 2))),
    ).drop("content", "section", "fields", "day", "hour", "digits")
    reject_rules = {
        "no lines": isnull("line"),
        "no month": col("month") == "",
        "unreadable day or hour": isnull("hour_no"),
        "unreadable value": isnull("sky"),
    }
    return ValidationResult.by(
        parsed_df.withColumn("datehour", format_datehour(col("hour_no"))),
        reject_rules,
        ["file_path", "line"],
    )
