"""Parse captured almanac pages: daily sunrise, culmination and sunset times, and solar position tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode_outer,
    get,
    isnull,
    transform,
)

from daylume.functions import clock
from daylume.functions.angles import dms_to_degrees, solar_zenith
from daylume.functions.arrays import array_tail
from daylume.functions.markup import (
    row_cells,
    span_text,
    table_body,
    table_rows,
    strip_hidden_markup,
)
from daylume.functions.numbers import to_text
from daylume.functions.timetext import join_datetime
from daylume.operators.evaluation import compute_once
from daylume.sources.screening import ValidationResult

# CSS class of the span holding each time, and the id of the element containing the position table.
TIME_SPAN_NAMES = {"rise": "sunrise", "culmination": "culmination", "set": "sunset"}
POSITION_TABLE_ID = "sun-height-table"
# Angle columns of a position row, in order. ``left_asc`` is the stored column name for declination.
ANGLES = ("azimuth", "altitude", "right_asc", "left_asc")

RISESET_SCHEMA = "page_id bigint, station_code bigint, date string, rise string, culmination string, set string"
POSITION_SCHEMA = (
    "page_id bigint, station_code bigint, datetime string, azimuth double, altitude double, solar_zenith double, "
    "right_asc double, left_asc double, signed_altitude double"
)

_PAGE_ORIGIN_COLUMNS = ("page_id", "station_code", "page_date")


def parse_riseset_pages(pages: DataFrame) -> ValidationResult:
    """Parse each page into ``date``, ``rise``, ``culmination`` and ``set``, using the first span of each class."""
    cleaned_df = pages.withColumns(
        {"html": strip_hidden_markup(col("html")), "date": to_text(col("page_date"))}
    )
    spans_df = cleaned_df.withColumns(
        {name: span_text(col("html"), span) for name, span in TIME_SPAN_NAMES.items()}
    )
    times_df = compute_once(
        spans_df.drop("html"),
        **{name: clock.korean_clock(col(name)) for name in TIME_SPAN_NAMES},
    )
    return ValidationResult.by(
        times_df,
        {f"no {span} time": isnull(name) for name, span in TIME_SPAN_NAMES.items()},
        _PAGE_ORIGIN_COLUMNS,
    )


def parse_hourly_pages(pages: DataFrame) -> ValidationResult:
    """Parse each table row into ``datetime``, ``hour_no`` and the angles. Malformed rows are rejected individually."""
    df = pages.withColumn("row", explode_outer(_extract_position_rows())).withColumn(
        "cells", row_cells(col("row"))
    )
    df = df.withColumns(
        {
            "datetime": _combine_with_page_date(get("cells", 0)),
            "cells": array_tail(col("cells")),
        }
    )
    return _validate_positions(df, "hour_no", clock.parse_datehour(col("datetime")))


def parse_minutely_pages(pages: DataFrame) -> ValidationResult:
    """Return one row per page with ``datetime``, ``minute_no`` and the angles from its first table row."""
    df = pages.withColumns(
        {"row": get(_extract_position_rows(), 0), "datetime": requested_minute()}
    )
    df = df.withColumn("cells", row_cells(col("row")))
    return _validate_positions(df, "minute_no", clock.parse_minute(col("datetime")))


def requested_minute() -> Column:
    """Return the minute for which a minutely page was requested, as an unvalidated string."""
    return _combine_with_page_date(col("page_time"))


def _combine_with_page_date(time: Column) -> Column:
    return join_datetime(to_text(col("page_date")), time)


def _extract_position_rows() -> Column:
    return table_rows(table_body(strip_hidden_markup(col("html")), POSITION_TABLE_ID))


def _validate_positions(
    df: DataFrame, time_col: str, parsed_time: Column
) -> ValidationResult:
    parsed_df = compute_once(
        df.drop("html"),
        keep=["row"],
        degrees=transform("cells", lambda cell: dms_to_degrees(cell)),
        signed_altitude=dms_to_degrees(
            get("cells", ANGLES.index("altitude")), signed=True
        ),
        **{time_col: parsed_time},
    )
    positions_df = parsed_df.withColumns(
        {name: get("degrees", i) for i, name in enumerate(ANGLES)}
    )
    reject_rules = {
        "no position table": isnull("row"),
        "wrong number of cells": array_size("degrees") != len(ANGLES),
        "unreadable time": isnull(time_col),
        "unreadable angle": exists("degrees", isnull),
    }
    with_zenith_df = positions_df.withColumn(
        "solar_zenith", solar_zenith(col("altitude"))
    )
    return ValidationResult.by(
        with_zenith_df, reject_rules, [*_PAGE_ORIGIN_COLUMNS, "row"]
    )
