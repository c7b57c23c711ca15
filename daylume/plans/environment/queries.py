"""Queries that join air quality, weather, UV and cloud cover by station and hour."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis.hourly import correlations
from daylume.archive import STATION_HOUR_TABLES, Archive
from daylume.jobs.light import build_station_hours
from daylume.workspace import materialize, new_scratch_path


def station_hour_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the station-hour table of air quality, weather, UV energy, published UV index and sky cover."""
    return build_station_hours(spark, folder, new_scratch_path(spark, "station-hours"))


def environment_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate particulates, ozone, weather, cloud cover and UV, controlling for season and hour of day."""
    archive = Archive(spark, folder)
    station_hours_df = archive.station_hours()
    with archive.sized_for(STATION_HOUR_TABLES):
        return materialize(correlations(station_hours_df), "correlations")
