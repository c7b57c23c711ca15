"""Parse finalized hourly air quality data from quarterly workbook rows or their CSV exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    col,
    concat,
    equal_null,
    explode_outer,
    get,
    isnull,
    lit,
    nanvl,
    regexp_replace,
    transform,
    when,
)

from daylume.functions.arrays import array_tail
from daylume.functions.clock import format_datehour, parse_compact_hour
from daylume.functions.delimited import csv_fields, csv_value
from daylume.functions.numbers import to_integer, to_number, to_text
from daylume.functions.text import BYTE_ORDER_MARK, decode_utf8, lines
from daylume.operators.evaluation import compute_once
from daylume.sources.screening import ValidationResult

AIR_MEASURES = ("so2", "co", "o3", "no2", "pm10", "pm25")
AIR_FINAL_SCHEMA = (
    "location string, station_code bigint, datetime string, so2 double, co double, o3 double, no2 double, "
    "pm10 double, pm25 double, address string"
)

# Column order of a CSV export, excluding the optional network column.
EXPORT_COLUMNS = (
    "location",
    "station_code",
    "station_name",
    "datetime",
    *AIR_MEASURES,
    "address",
)
NETWORK_HEADER = "망"


def parse_workbook_hour() -> Column:
    """Parse a workbook's ``datetime``, which uses hour-ending notation (01 to 24), into an hour number."""
    return parse_compact_hour(to_text(col("datetime")), allow_24=True)


def validate_workbook_rows(df: DataFrame) -> ValidationResult:
    """Add ``hour_no`` to workbook rows, rejecting those whose hour cannot be parsed."""
    with_hour_df = compute_once(df, hour_no=parse_workbook_hour())
    return ValidationResult.by(
        with_hour_df, {"unreadable hour": isnull("hour_no")}, df.columns
    )


def parse_air_exports(files: DataFrame) -> ValidationResult:
    """Parse CSV exports into typed workbook rows with ``hour_no``. Each file's header determines its column layout."""
    lines_df = compute_once(files, content=lines(decode_utf8(col("content"))))
    header = csv_fields(regexp_replace(get("content", 0), rf"\A{BYTE_ORDER_MARK}", ""))
    positions = array_compact(
        transform(header, lambda name, i: when(name != NETWORK_HEADER, i))
    )
    has_expected_columns = equal_null(array_size("positions"), lit(len(EXPORT_COLUMNS)))
    data_lines = when(
        has_expected_columns, array_remove(array_tail(col("content")), "")
    )
    fields_df = (
        compute_once(
            lines_df,
            width=array_size(header),
            positions=positions,
            is_empty=col("content") == lit([""]),
        )
        .withColumn("line", explode_outer(data_lines))
        .drop("content")
        .withColumn("fields", csv_fields(col("line")))
    )
    extracted_df = compute_once(
        fields_df,
        field_count=array_size("fields"),
        **{
            name: csv_value(col("fields"), get("positions", i))
            for i, name in enumerate(EXPORT_COLUMNS)
        },
    )
    typed_df = compute_once(
        extracted_df,
        hour_no=parse_workbook_hour(),
        station_code=to_integer(col("station_code"), "bigint"),
        **{name: to_number(col(name)) for name in AIR_MEASURES},
    )
    reject_rules = {
        "unreadable file": isnull("width"),
        "empty file": col("is_empty"),
        "unexpected columns": ~has_expected_columns,
        "no lines": isnull("line"),
        "wrong number of fields": col("field_count") != col("width"),
        "unreadable hour": isnull("hour_no"),
    }
    return ValidationResult.by(typed_df, reject_rules, ["file_path", "line"])


def in_stored_form(workbook_rows: DataFrame) -> DataFrame:
    """Normalise validated workbook rows for storage.

    Formats ``datetime`` as a calendar hour, appends the station name to ``location`` and replaces NaN with null.
    """
    return workbook_rows.withColumns(
        {
            "location": concat("location", lit(" "), "station_name"),
            "datetime": format_datehour(col("hour_no")),
            **{name: nanvl(name, lit(None)) for name in AIR_MEASURES},
        }
    )
