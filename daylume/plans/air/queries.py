"""Queries that load, validate and analyse air quality data."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis import air, stations
from daylume.analysis.dust_events import cluster_dust_events
from daylume.archive import Archive
from daylume.functions.clock import format_date
from daylume.functions.grades import (
    PARTICULATE_LIMITS,
    particulate_grade,
    particulate_level,
)
from daylume.jobs import air as jobs
from daylume.sinks.sql import SqlTable, TableExistsError, create_scratch_table
from daylume.sources.replies import air_items
from daylume.workspace import materialize, new_scratch_path


def air_final_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all confirmed workbook rows into one table, handling midnight rollover and adding full station locations."""
    return jobs.load_air_workbooks(
        spark,
        Archive(spark, folder).path("air_hourly"),
        new_scratch_path(spark, "air-final"),
    )


def air_final_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV exports of confirmed air quality into one typed table."""
    return jobs.load_air_exports(
        spark,
        Archive(spark, folder).path("export_files"),
        new_scratch_path(spark, "air-exports"),
    )


def air_realtime_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the realtime log with every hour of every captured air API response and return the log."""
    return jobs.backfill_air_log(
        spark,
        Archive(spark, folder).path("api_replies"),
        new_scratch_path(spark, "air-backfill"),
    )


def air_sql_table_publish(
    spark: SparkSession, folder: str, sql_table: SqlTable | None = None
) -> DataFrame:
    """Overwrite a SQL table with realtime air history, append the hourly responses and return the table.

    A second publish of the hourly responses in ``fail`` mode is rejected and leaves the table unchanged.
    """
    responses_path = Archive(spark, folder).path("api_replies")
    table = sql_table or create_scratch_table(spark, "air_realtime", prefer_jdbc=True)
    jobs.publish_air_history(spark, responses_path, table, "replace")
    jobs.publish_air_hours(spark, responses_path, table, "append")
    with suppress(TableExistsError):
        jobs.publish_air_hours(spark, responses_path, table, "fail")
    return table.read(spark, split_by="datehour")


def air_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Classify hourly PM10 and PM2.5 readings on the national scale, as stored grade codes and as ordinal levels."""
    classifiers = {"grade": particulate_grade, "level": particulate_level}
    grade_cols = (
        classify(col(name), limits).alias(f"{name}_{suffix}")
        for suffix, classify in classifiers.items()
        for name, limits in PARTICULATE_LIMITS.items()
    )
    return (
        Archive(spark, folder)
        .table("air_hourly")
        .select("station_code", "datetime", *grade_cols)
    )


def air_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return one validated row per station and hour, keeping the latest revision."""
    input_path = Archive(spark, folder).path("air_hourly")
    return jobs.validate_air_hours(
        spark, input_path, new_scratch_path(spark, "air-rejects")
    )


def air_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily PM10 and PM2.5 means, peaks and levels per station."""
    daily_df = air.compute_daily_summary(
        Archive(spark, folder).air_hours(air.PARTICULATES)
    )
    return daily_df.withColumn("day_no", format_date(col("day_no"))).withColumnRenamed(
        "day_no", "date"
    )


def air_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 24-hour particulate and 8-hour ozone means used by air quality limits."""
    return air.compute_rolling_means(
        Archive(spark, folder).air_hours(list(air.ROLLING_WINDOW_HOURS))
    )


def air_pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of consecutive hours with high PM10 at each station."""
    return air.detect_pollution_episodes(Archive(spark, folder).air_hours(["pm10"]))


def air_location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up PM10 by location and month, with totals per location and for the whole network."""
    return air.rollup_by_location(
        Archive(spark, folder).air_hours(["location", "pm10"])
    )


def air_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate gaps of up to three hours in each hourly PM10 series and flag the filled values."""
    return air.interpolate_gaps(Archive(spark, folder).air_hours(["pm10"]))


def air_best_known_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the best-known air table by writing the provisional rows and upserting the confirmed ones."""
    archive = Archive(spark, folder)
    source_tables = ("api_replies", "air_hourly")
    table_path = new_scratch_path(spark, "best-known-air")
    return jobs.merge_best_known_air(
        spark, table_path, *map(archive.path, source_tables)
    )


def air_realtime_vs_final(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's error between provisional and confirmed particulate values."""
    archive = Archive(spark, folder)
    provisional_df = air.build_provisional_series(
        air_items(archive.replies("air")).accepted, air.PARTICULATES
    )
    return air.compute_provisional_errors(
        provisional_df, archive.air_hours(air.PARTICULATES)
    )


def air_neighbour_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's hourly PM10 alongside an estimate from its three nearest neighbours."""
    archive = Archive(spark, folder)
    # Materialize the neighbours so Spark knows their size and can broadcast them instead of shuffling the series.
    neighbours_df = materialize(
        stations.nearest(archive.located_stations()), "neighbours"
    )
    return air.compute_neighbour_estimates(archive.air_hours(["pm10"]), neighbours_df)


def air_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate yearly median, 90th and 98th percentiles of hourly particulates per location."""
    return air.compute_yearly_percentiles(
        Archive(spark, folder).air_hours(["location", *air.PARTICULATES])
    )


def air_background_level(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each station's seasonal background PM10 by iteratively removing pollution peaks."""
    return air.compute_background_levels(Archive(spark, folder).air_hours(["pm10"]))


def pollution_event_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster polluted station-days that are adjacent in space or time into regional dust events."""
    archive = Archive(spark, folder)
    return cluster_dust_events(
        air.compute_daily_summary(archive.air_hours(["pm10"]), ["pm10"]),
        archive.located_stations(),
    )
