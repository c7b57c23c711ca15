"""Parse files from the main spectrometer: sections of ``key [unit]=value`` lines, followed by the spectrum.

:func:`split_sections` splits each file once. The column functions then parse only what a query selects, so a query
that needs the timestamp and one attribute never builds the attribute maps or parses the spectrum points.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    equal_null,
    isnotnull,
    lit,
    map_from_entries,
    regexp_extract_all,
    rlike,
    startswith,
    substring_index,
    try_element_at,
    when,
)

from daylume.functions.arrays import non_null_entries, last_wins
from daylume.functions.clock import format_second, parse_twelve_hour_time
from daylume.functions.numbers import DECIMAL_CHARACTERS
from daylume.functions.spectra import (
    SPECTRUM_TYPE,
    points_from_lines,
    spectrum_from_lines,
)
from daylume.functions.text import BLANKS, LINE_END, trim
from daylume.operators.evaluation import compute_once
from daylume.operators.reshape import conform_to_schema

MEASUREMENT_HEADER = "[Curve Information]"
# Header line of each section.
SECTION_TITLES = {
    "measurement_conditions": "[Measurement Conditions]",
    "results": "[Results]",
    "general_information": "[General Information]",
    "data": "Data",
}
ATTRIBUTE_SECTIONS = ("measurement_conditions", "results", "general_information")
# Column families of a stored measurement: its attribute sections, spectrum and derived UV values.
COLUMN_FAMILIES = (*ATTRIBUTE_SECTIONS, "sp_ird", "uv")

MEASUREMENT_SCHEMA = (
    "file_path string, station_code bigint, valid boolean, timed boolean, datetime string, "
    "measurement_conditions map<string,string>, results map<string,string>, general_information map<string,string>, "
    f"spectrum {SPECTRUM_TYPE}"
)

_TITLE_LINE = (
    f"(?:{'|'.join(map(re.escape, SECTION_TITLES.values()))}){BLANKS}{LINE_END}"
)
_SECTION = rf"\n{BLANKS}({_TITLE_LINE}(?:\n(?!{BLANKS}{_TITLE_LINE})[^\n]*)*+)"
_KEY = r"((?:[^=\[\n]*[^=\[\n \t\r])?)"
_UNIT_AND_VALUE = rf"{BLANKS}(?:\[[^=\n]*+)?+={BLANKS}((?:[^\n]*[^ \t\r\n])?)"
_POINT_LINE = rf"\n{BLANKS}({DECIMAL_CHARACTERS}[ \r]*+\t[ \r]*+{DECIMAL_CHARACTERS}){BLANKS}{LINE_END}"
_ORDINARY_POINT_LINE = rf"\n\d{{1,9}}\.\d++\t-?\d\.\d++E[-+]\d\d{BLANKS}{LINE_END}"


def is_measurement() -> Column:
    """Return whether the first line of ``content`` is the main spectrometer's file header."""
    return equal_null(
        trim(substring_index("content", "\n", 1)), lit(MEASUREMENT_HEADER)
    )


def split_sections(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a text column per section, and add ``valid``, ``timed``, ``second_no`` and ``datetime``.

    ``datetime`` is ``yyyy-MM-dd HH:mm:ss`` if the file's timestamp can be parsed (``timed``), otherwise the raw string.
    For non-measurement files, all added columns except ``valid`` are null.
    """
    split_df = files.withColumn("valid", is_measurement()).withColumn(
        "content", when(col("valid"), regexp_extract_all("content", lit(_SECTION)))
    )
    section_columns = {
        f"{section}_text": _extract_section_text(title)
        for section, title in SECTION_TITLES.items()
    }
    raw_datetime = concat(
        attribute("general_information", "Date"),
        lit(" "),
        attribute("general_information", "Time"),
    )
    sections_df = (
        split_df.withColumns(section_columns)
        .drop("content")
        .withColumn("datetime", raw_datetime)
    )
    return compute_once(
        sections_df,
        second_no=parse_twelve_hour_time(col("datetime")),
        keep=["data_text"],
    ).withColumns(
        {
            "timed": when(col("valid"), isnotnull("second_no")),
            "datetime": coalesce(format_second(col("second_no")), "datetime"),
        }
    )


def measurements(files: DataFrame) -> DataFrame:
    """Filter to valid measurement files and split them into sections."""
    return split_sections(files.filter(is_measurement()))


def get_timed_spectra(files: DataFrame) -> DataFrame:
    """Return the measurements usable for light analyses: those with a valid timestamp and at least one point."""
    return measurements(files).filter(isnotnull("second_no") & has_points())


def parse_measurements(files: DataFrame) -> DataFrame:
    """Build the measurement table: one row per file, with its attribute maps and spectrum."""
    attribute_columns = {
        section: parse_attributes(section) for section in ATTRIBUTE_SECTIONS
    }
    return conform_to_schema(
        split_sections(files).withColumns(
            {**attribute_columns, "spectrum": spectrum()}
        ),
        MEASUREMENT_SCHEMA,
    )


def attribute(section: str, key: str) -> Column:
    """Return the last value of ``key`` in a section, as a string."""
    values = regexp_extract_all(
        f"{section}_text", lit(rf"\n{BLANKS}{re.escape(key)}{_UNIT_AND_VALUE}")
    )
    return try_element_at(values, lit(-1))


def parse_attributes(
    section: str,
    overrides: Mapping[str, Column] | None = None,
    include_keys: Sequence[str] | None = None,
) -> Column:
    """Parse a section into a string map, stripping units from the keys. Duplicate keys keep their last value.

    Non-null ``overrides`` are appended after the section's entries. ``include_keys`` restricts which keys are parsed.
    """
    key_pattern = (
        _KEY if include_keys is None else f"({'|'.join(map(re.escape, include_keys))})"
    )
    pattern = lit(rf"\n{BLANKS}{key_pattern}{_UNIT_AND_VALUE}")
    keys, values = (
        regexp_extract_all(f"{section}_text", pattern, group) for group in (1, 2)
    )
    entries = arrays_zip(keys.alias("key"), values.alias("value"))
    return map_from_entries(
        last_wins(
            concat(entries, non_null_entries(overrides)) if overrides else entries,
            "key",
        )
    )


def spectrum() -> Column:
    """Parse the data section's lines of exactly two tab-separated numbers into points, in file order."""
    return spectrum_from_lines(_extract_point_lines())


def has_points() -> Column:
    """Return whether the spectrum has any points. Skips parsing if a line matches the instrument's standard format."""
    return rlike("data_text", lit(_ORDINARY_POINT_LINE)) | (
        array_size(points_from_lines(_extract_point_lines())) > 0
    )


def _extract_point_lines() -> Column:
    return regexp_extract_all("data_text", lit(_POINT_LINE))


def _extract_section_text(title: str) -> Column:
    """Concatenate all sections that start with ``title``, since a section can appear more than once in a file."""
    return array_join(
        F.filter("content", lambda section: startswith(section, lit(title))), "\n"
    )
