"""Queries that run each streaming job until it has processed all available archive data."""

from pyspark.sql import DataFrame, SparkSession

from daylume.archive import Archive
from daylume.streaming import live_tables, loggers
from daylume.streaming.landing import StreamRun
from daylume.workspace import new_scratch_path


def air_realtime_logger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly air log from the latest hour of each hourly API response."""
    landing_path = Archive(spark, folder).path("api_replies")
    return loggers.log_air_hours(
        spark,
        landing_path,
        new_scratch_path(spark, "air-log"),
        _one_shot_stream_run(spark),
    )


def stream_air_retry_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly air log, dropping duplicate rows from retried and stale responses."""
    landing_path = Archive(spark, folder).path("api_replies")
    return live_tables.log_air_hours_without_retries(
        spark,
        landing_path,
        new_scratch_path(spark, "air-log"),
        _one_shot_stream_run(spark),
    )


def uvi_slot_logger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ten-minute UV index log from each response's reading for the slot in which it was fetched."""
    landing_path = Archive(spark, folder).path("api_replies")
    return loggers.log_uvi_slots(
        spark,
        landing_path,
        new_scratch_path(spark, "uvi-log"),
        _one_shot_stream_run(spark),
    )


def forecast_logger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecast log from each response's forecast for four hours after the latest issue time."""
    landing_path = Archive(spark, folder).path("api_replies")
    return loggers.log_forecasts(
        spark,
        landing_path,
        new_scratch_path(spark, "forecast-log"),
        _one_shot_stream_run(spark),
    )


def stream_air_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Build the realtime air log, deduplicating overlapping and retried responses as they arrive."""
    landing_path = Archive(spark, folder).path("api_replies")
    return live_tables.keep_distinct_air_log(
        spark,
        landing_path,
        new_scratch_path(spark, "air-log"),
        _one_shot_stream_run(spark),
    )


def stream_uvi_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all readings into the ten-minute UV index table, including late and revised slots."""
    landing_path = Archive(spark, folder).path("api_replies")
    return live_tables.keep_current_uvi(
        spark, landing_path, new_scratch_path(spark, "uvi"), _one_shot_stream_run(spark)
    )


def stream_spectral_half_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Update half-hourly light and UV aggregates per station as spectrometer files arrive."""
    landing_path = Archive(spark, folder).path("spectro_files")
    table_path = new_scratch_path(spark, "half-hours")
    return live_tables.keep_spectral_half_hours(
        spark, landing_path, table_path, _one_shot_stream_run(spark)
    )


def stream_air_grade_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect every change in a station's PM10 level."""
    landing_path = Archive(spark, folder).path("api_replies")
    return live_tables.keep_air_level_changes(
        spark,
        landing_path,
        new_scratch_path(spark, "changes"),
        _one_shot_stream_run(spark),
    )


def stream_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outages, periods in which a feed returned no responses for a station."""
    landing_path = Archive(spark, folder).path("api_replies")
    return live_tables.keep_feed_outages(
        spark,
        landing_path,
        new_scratch_path(spark, "outages"),
        _one_shot_stream_run(spark),
    )


def stream_uvi_with_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Join each logged UV index reading with its forecast sky condition and precipitation probability."""
    landing_path = Archive(spark, folder).path("api_replies")
    table_path = new_scratch_path(spark, "uvi-with-forecast")
    return live_tables.keep_uvi_with_forecast(
        spark, landing_path, landing_path, table_path, _one_shot_stream_run(spark)
    )


def _one_shot_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_scratch_path(spark, "checkpoint"), once=True)
