"""Jobs for scraped almanac pages. The SQL loads insert only missing rows, so an interrupted load is safe to rerun."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis.sun import get_daily_times
from daylume.operators.evaluation import cached
from daylume.operators.reshape import conform_to_schema
from daylume.sinks.csv_files import write_csv
from daylume.sinks.sql import SqlTable
from daylume.sinks.tables import (
    append_new_rejects,
    rejects_path,
    write_validated,
    write_table,
)
from daylume.sources import sun_pages
from daylume.sources.screening import ValidationResult
from daylume.sources.sun_times import (
    PLAIN_TIMES_SCHEMA,
    read_exported_times,
    read_plain_times,
)
from daylume.sources.tables import read_pages

SUN_TIMES_SCHEMA = f"station_code bigint, {PLAIN_TIMES_SCHEMA}"


def load_sun_times(
    spark: SparkSession,
    pages: str,
    sql_table: SqlTable,
    rejects: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Append sunrise, culmination and sunset to a SQL table, optionally for dates from ``first`` to ``last``."""
    pages_df = _filter_range(
        read_pages(spark, pages, "riseset"), col("page_date"), first, last
    )
    return _append_validated_rows(
        sun_pages.parse_riseset_pages(pages_df),
        sun_pages.RISESET_SCHEMA,
        sql_table,
        rejects,
    )


def load_hourly_sun_positions(
    spark: SparkSession, pages: str, sql_table: SqlTable, rejects: str
) -> DataFrame:
    """Append each day's hourly sun positions to a SQL table."""
    validated = sun_pages.parse_hourly_pages(read_pages(spark, pages, "hourly"))
    return _append_validated_rows(
        validated, sun_pages.POSITION_SCHEMA, sql_table, rejects
    )


def load_minutely_sun_positions(
    spark: SparkSession,
    pages: str,
    sql_table: SqlTable,
    rejects: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Append per-minute sun positions to a SQL table, optionally for minutes from ``first`` to ``last``."""
    pages_df = _filter_range(
        read_pages(spark, pages, "minutely"), sun_pages.requested_minute(), first, last
    )
    return _append_validated_rows(
        sun_pages.parse_minutely_pages(pages_df),
        sun_pages.POSITION_SCHEMA,
        sql_table,
        rejects,
    )


def export_sun_times(spark: SparkSession, pages: str, output: str) -> None:
    """Export each station's daily sun times as headerless CSV, overwriting any previous export."""
    times_df = get_daily_times(read_pages(spark, pages, "riseset"))
    write_csv(times_df, output, header=False, file_per="station_code", order=["date"])


def convert_sun_times(
    spark: SparkSession, export: str, output: str, station_code: int | None = None
) -> DataFrame:
    """Convert sun-time CSV files to Parquet. The station comes from the folder, falling back to ``station_code``."""
    return _write_validated_lines(
        read_exported_times(spark, export, station_code), output, SUN_TIMES_SCHEMA
    )


def import_sun_times(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Convert a plain four-column sun-time CSV file, or a folder of them, to a Parquet table of string columns."""
    return _write_validated_lines(
        read_plain_times(spark, files), output, PLAIN_TIMES_SCHEMA
    )


def _write_validated_lines(
    validated: ValidationResult, output: str, schema: str
) -> DataFrame:
    return write_validated(
        validated, lambda df: write_table(df, output, schema), rejects_path(output)
    )


def _filter_range(
    pages_df: DataFrame, range_col: Column, first: str | None, last: str | None
) -> DataFrame:
    if first is not None:
        pages_df = pages_df.filter(range_col >= first)
    return pages_df if last is None else pages_df.filter(range_col <= last)


def _append_validated_rows(
    validated: ValidationResult, schema: str, sql_table: SqlTable, rejects: str
) -> DataFrame:
    projected = validated.narrowed(schema)
    with cached(projected.rows):
        append_new_rejects(projected, rejects, "page_id")
        sql_table.append_missing(
            conform_to_schema(projected.accepted, schema), "page_id"
        )
    return sql_table.read(projected.rows.sparkSession, split_by="page_id")
