"""Batch queries on the polled API responses, and the ingestion audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis import calendar, feeds, monitoring
from daylume.analysis.monitoring import LoaderSpec
from daylume.archive import Archive
from daylume.jobs import feeds as jobs
from daylume.sinks.tables import write_table
from daylume.sources import (
    air_final,
    replies,
    sky_files,
    sun_pages,
    uv_files,
    weather_csv,
)
from daylume.streaming.loggers import AIR_LOGGER, FORECAST_LOGGER, UVI_LOGGER
from daylume.workspace import new_scratch_path


def uvi_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every captured UV index response into the ten-minute log and return the log."""
    return jobs.load_uvi_days(
        spark,
        Archive(spark, folder).path("api_replies"),
        new_scratch_path(spark, "uvi-log"),
    )


def last_logged_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Log all captured responses, then return the last hour in each of the three logs, overall and per station."""
    archive = Archive(spark, folder)
    log_paths = []
    for logger in (AIR_LOGGER, UVI_LOGGER, FORECAST_LOGGER):
        log_paths.append(new_scratch_path(spark, f"{logger.feed}-log"))
        write_table(
            logger.parse(logger.select(archive.replies(logger.feed))).accepted,
            log_paths[-1],
            logger.schema,
        )
    return jobs.find_last_logged_hours(spark, archive.path("api_replies"), *log_paths)


def local_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive local time keys, slots and the position in the forecast issue cycle from each response's fetch time."""
    responses_df = Archive(spark, folder).table("api_replies")
    return responses_df.select("reply_id", *calendar.local_time_keys(col("fetched_at")))


def forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per forecast issue and lead time, with the change since the previous issue."""
    return feeds.forecast_history(Archive(spark, folder).replies("forecast"))


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Score temperature, humidity and wind forecasts against observations, by season and lead time."""
    archive = Archive(spark, folder)
    return feeds.compute_forecast_scores(
        archive.replies("forecast"),
        archive.weather_minutes(list(feeds.VERIFIED_CATEGORIES)),
    )


def uvi_report_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's UV index publishing delay and how many slots the ten-minute logger misses as a result."""
    return feeds.compute_publishing_delays(
        UVI_LOGGER.select(Archive(spark, folder).replies("uvi"))
    )


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input files, responses or pages and the rows parsed from them, per loader and month."""
    archive = Archive(spark, folder)
    file_cols = ("file_path", "landed_at", "content")
    response_cols = ("reply_id", "fetched_at", "payload")
    page_cols = ("page_id", "fetched_at", "html")
    return monitoring.ingest_audit(
        {
            "weather_csv_load": LoaderSpec(
                archive.exports("weather"),
                weather_csv.parse_weather_exports,
                *file_cols,
            ),
            "air_final_files_load": LoaderSpec(
                archive.exports("air"), air_final.parse_air_exports, *file_cols
            ),
            "uv_yearly_load": LoaderSpec(
                archive.exports("uv"), uv_files.parse_uv_files, *file_cols
            ),
            "sky_cover_load": LoaderSpec(
                archive.exports("sky"), sky_files.parse_sky_files, *file_cols
            ),
            "air_realtime_backfill": LoaderSpec(
                archive.replies("air"), replies.air_items, *response_cols
            ),
            "uvi_daily_load": LoaderSpec(
                archive.replies("uvi"), replies.uvi_items, *response_cols
            ),
            "forecast_logger": LoaderSpec(
                archive.replies("forecast"), replies.current_forecast, *response_cols
            ),
            "sun_riseset_load": LoaderSpec(
                archive.pages("riseset"), sun_pages.parse_riseset_pages, *page_cols
            ),
            "sun_angle_hourly_load": LoaderSpec(
                archive.pages("hourly"), sun_pages.parse_hourly_pages, *page_cols
            ),
            "sun_angle_minutely_load": LoaderSpec(
                archive.pages("minutely"), sun_pages.parse_minutely_pages, *page_cols
            ),
        }
    )
