"""Jobs for weather station exports: per-minute weather, hourly UV and sky cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import weather
from daylume.functions.clock import minute_column
from daylume.jobs.intake import record_rejected_files
from daylume.operators.reshape import conform_to_schema
from daylume.sinks.tables import (
    WriteMode,
    read_log,
    rejects_path,
    write_rejects,
    write_validated,
    write_table,
)
from daylume.sources.files import Source, read_export_files
from daylume.sources.sky_files import SKY_SCHEMA, parse_sky_files
from daylume.sources.tables import read_with_raw_schema
from daylume.sources.uv_files import (
    UV_SCHEMA,
    count_readings,
    filter_by_year_folders,
    merge_bands,
    parse_uv_files,
)
from daylume.sources.weather_csv import (
    WEATHER_MEASURES,
    WEATHER_TEXT_SCHEMA,
    parse_weather_exports,
)
from daylume.workspace import materialize

WEATHER_SERIES_SCHEMA = "station_code bigint, minute string, " + ", ".join(
    f"{name} double" for name in WEATHER_MEASURES
)


def read_weather_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Read EUC-KR weather CSV files as one all-string table with English column names, dropping malformed lines."""
    return conform_to_schema(
        parse_weather_exports(read_export_files(spark, source, "weather")).accepted,
        WEATHER_TEXT_SCHEMA,
    )


def load_weather_exports(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Load EUC-KR weather CSV files into one all-string table with English column names."""
    files_df = read_export_files(spark, source, "weather")
    validated = parse_weather_exports(files_df).narrowed(WEATHER_TEXT_SCHEMA)
    return write_validated(
        validated,
        lambda df: write_table(df, output, WEATHER_TEXT_SCHEMA),
        rejects_path(output),
    )


def build_weather_series(
    spark: SparkSession, archive_rows: str, output: str
) -> DataFrame:
    """Write one typed, range-checked row per station and minute from the all-string weather archive."""
    series_df = validate_weather_minutes(spark, archive_rows, rejects_path(output))
    return write_table(series_df, output, WEATHER_SERIES_SCHEMA)


def validate_weather_minutes(
    spark: SparkSession, archive_rows: str, rejects: str
) -> DataFrame:
    """Write weather rows with invalid keys to ``rejects`` and return the minute series of the valid rows."""
    archive_df = read_with_raw_schema(spark, archive_rows, "weather_minutes")
    write_rejects(weather.validate_keys(archive_df), rejects)
    return conform_to_schema(
        weather.minute_series(archive_df).select("*", minute_column()),
        WEATHER_SERIES_SCHEMA,
    )


def load_uv_years(
    spark: SparkSession,
    source: Source,
    output: str,
    years: Sequence[int] | None = None,
    mode: WriteMode = "append",
) -> DataFrame:
    """Merge the hourly UVA and UVB files for ``years`` (default: all) into one table. Skip the write if empty."""
    files_df = read_export_files(
        spark,
        source,
        "uv",
        lambda df: df if years is None else filter_by_year_folders(df, years),
    )
    reading_counts_df = materialize(
        count_readings(
            parse_uv_files(record_rejected_files(files_df, source, output)).accepted
        ),
        "uv-readings",
    )
    if reading_counts_df.isEmpty():
        return read_log(spark, output, UV_SCHEMA)
    return write_table(merge_bands(reading_counts_df), output, UV_SCHEMA, mode)


def load_sky_cover(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Parse sky-cover files, which have one section per month, into an hourly table sorted by hour."""

    def write_sorted(df: DataFrame) -> DataFrame:
        return write_table(
            conform_to_schema(df, SKY_SCHEMA).orderBy("datehour", "file_path"),
            output,
            SKY_SCHEMA,
        )

    files_df = read_export_files(spark, source, "sky")
    return write_validated(
        parse_sky_files(files_df).narrowed(SKY_SCHEMA),
        write_sorted,
        rejects_path(output),
    )
