"""Hourly UVA and UVB readings from the broadband sensors, stored as one file per station, band and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    overlay,
    posexplode_outer,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from daylume.functions.clock import punctuate_datehour
from daylume.functions.numbers import DECIMAL_CHARACTERS, is_finite
from daylume.functions.text import BLANKS, decode_utf8, piece
from daylume.operators.evaluation import compute_once
from daylume.operators.timeline import explode_tick_range
from daylume.sources.screening import ValidationResult

BANDS = ("UVA", "UVB")
UV_SCHEMA = "station_code string, datehour string, sum_uva double, max_uva double, sum_uvb double, max_uvb double"

_NUMBER_FIELD = f",{BLANKS}{DECIMAL_CHARACTERS}{BLANKS}"
_READING = rf"\n(\d{{10}}{_NUMBER_FIELD}{_NUMBER_FIELD})(?![^,\n])"


def filter_by_year_folders(files: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the files located in the folders of the given years."""
    return files.filter(
        piece(col("file_path"), "/", 2).isin([str(year) for year in years])
    )


def parse_uv_files(files: DataFrame) -> ValidationResult:
    """Parse ``yyyyMMddHH, sum, max`` lines into ``station_code``, ``band``, ``datehour``, ``sum`` and ``max``.

    Station and band come from the path ``uv/STATION/YEAR/STATION_BAND_NAME``. The sensors mislabel the last line of
    a day, so it is always assigned hour 23 of its own date.
    """

    def parse_reading(line: Column) -> Column:
        return struct(
            substring(line, 1, 10).alias("digits"),
            substring_index(substring_index(line, ",", 2), ",", -1)
            .try_cast("double")
            .alias("sum"),
            substring_index(line, ",", -1).try_cast("double").alias("max"),
        )

    path = col("file_path")
    has_station_and_band = isnotnull("station_code") & coalesce(
        col("band").isin(*BANDS), lit(False)
    )
    text = concat(lit("\n"), decode_utf8(col("content"), drop_undecodable=True))
    readings = F.filter(
        transform(regexp_extract_all(text, lit(_READING)), parse_reading),
        lambda reading: is_finite(reading["sum"]) & is_finite(reading["max"]),
    )
    files_df = files.withColumns(
        {"station_code": piece(path, "/", 1), "band": piece(path, "_", 1)}
    )
    is_last = col("at") == array_size("readings") - 1
    digits = col("reading.digits")
    parsed_df = (
        compute_once(files_df, readings=when(has_station_and_band, readings))
        .select("*", posexplode_outer("readings").alias("at", "reading"))
        .withColumn(
            "digits", when(is_last, overlay(digits, lit("23"), 9)).otherwise(digits)
        )
        .select(
            "*",
            "reading.sum",
            "reading.max",
            punctuate_datehour(col("digits")).alias("datehour"),
        )
        .drop("content", "readings", "reading", "digits")
    )
    return ValidationResult.by(
        parsed_df,
        {
            "no station or band in path": ~has_station_and_band,
            "no readings": isnull("at"),
        },
        ["file_path"],
    )


def count_readings(readings_df: DataFrame) -> DataFrame:
    """Return each distinct reading with its number of occurrences in ``count``."""
    return readings_df.groupBy("station_code", "datehour", "band", "sum", "max").count()


def merge_bands(counts_df: DataFrame) -> DataFrame:
    """Full outer join the counted UVA and UVB readings on station and hour, sorted by those keys.

    Duplicate lines fan out, as in any outer join. They are aggregated to counts before the join and exploded after
    it, the UVB side only once the sort has repartitioned the rows, so a heavily duplicated day does not skew one task.
    """
    join_keys = ["station_code", "datehour"]
    uva_df, uvb_df = (
        counts_df.filter(col("band") == band.upper())
        .drop("band")
        .withColumnsRenamed({"sum": f"sum_{band}", "max": f"max_{band}", "count": band})
        for band in ("uva", "uvb")
    )
    output_columns = [*join_keys, "sum_uva", "max_uva", "sum_uvb", "max_uvb"]
    return (
        uva_df.join(uvb_df, join_keys, "full")
        .withColumn("uva", explode_tick_range(lit(1), coalesce("uva", lit(1))))
        .orderBy(*output_columns, "uva")
        .withColumn("uvb", explode_tick_range(lit(1), coalesce("uvb", lit(1))))
        .select(*output_columns)
    )
