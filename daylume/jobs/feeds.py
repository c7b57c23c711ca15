"""Jobs that load and migrate the UV index log and compute watermarks for the feed logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis.feeds import compute_log_watermarks
from daylume.functions.grades import on_listed_day
from daylume.functions.timetext import join_datehour
from daylume.operators.reshape import merge_renamed_column
from daylume.sinks.tables import WriteMode, read_log, write_log, write_table
from daylume.sources.replies import (
    AIR_LOG_SCHEMA,
    FORECAST_LOG_SCHEMA,
    UVI_LOG_SCHEMA,
    uvi_items,
)
from daylume.sources.stations import ALL_STATIONS, StationSelector, filter_by_stations
from daylume.sources.tables import read_with_raw_schema, read_replies
from daylume.storage import StoragePath

MIGRATED_UVI_SCHEMA = "date string, time string, station_code string, tuvi string"


def load_uvi_days(
    spark: SparkSession,
    replies: str,
    log: str,
    stations: StationSelector = ALL_STATIONS,
    station_list: str | None = None,
    dates: Sequence[str] | None = None,
    mode: WriteMode = "append",
) -> DataFrame:
    """Load captured UV index replies into the ten-minute log, optionally filtered by ``dates``."""
    readings_df = uvi_items(
        filter_by_stations(read_replies(spark, replies, "uvi"), stations, station_list)
    ).accepted
    if dates is not None:
        readings_df = readings_df.filter(on_listed_day(col("date"), dates) == 1)
    return write_log(readings_df, log, UVI_LOG_SCHEMA, mode)


def migrate_uvi_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Copy a UV index log to a new table, merging the legacy ``site_code`` column into ``station_code``."""
    if StoragePath(spark, log).overlaps(StoragePath(spark, output)):
        raise ValueError("the migrated log must lie apart from the old one")
    # Declare both columns to read either schema version without scanning every Parquet footer for a schema merge.
    log_df = spark.read.schema(f"{MIGRATED_UVI_SCHEMA}, site_code string").parquet(log)
    return write_table(
        merge_renamed_column(log_df, "site_code", "station_code"),
        output,
        MIGRATED_UVI_SCHEMA,
    )


def find_last_logged_hours(
    spark: SparkSession, replies: str, air_log: str, uvi_log: str, forecast_log: str
) -> DataFrame:
    """Return each log's watermark (last logged hour), overall and per station. Logs may be empty or not exist yet."""
    uvi_hour = join_datehour(col("date"), col("time"))
    logs = {
        "air": read_log(spark, air_log, AIR_LOG_SCHEMA),
        "uvi": read_log(spark, uvi_log, UVI_LOG_SCHEMA).withColumn(
            "datehour", uvi_hour
        ),
        "forecast": read_log(spark, forecast_log, FORECAST_LOG_SCHEMA),
    }
    return compute_log_watermarks(
        read_with_raw_schema(spark, replies, "api_replies"), logs
    )
