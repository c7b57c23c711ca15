"""Jobs that build the natural light and environment tables from a full archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from daylume.analysis import air, hourly, light, spectra, weather
from daylume.archive import STATION_HOUR_TABLES, Archive
from daylume.functions.clock import datehour_column, minute_column, parse_datehour
from daylume.operators.sizing import num_partitions_for_rows
from daylume.sinks.tables import write_table
from daylume.sources.air_final import parse_workbook_hour
from daylume.workspace import materialize

LIGHT_SERIES_SCHEMA = (
    "station_code bigint, minute string, file_path string, "
    + ", ".join(f"{name} double" for name in spectra.SERIES_QUANTITIES)
)


def build_light_series(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write one light measurement per station and minute, so downstream analyses can skip parsing the raw files."""
    minutes_df = Archive(spark, folder).light_minutes(spectra.SERIES_QUANTITIES)
    return write_table(
        minutes_df.select("*", minute_column()), output, LIGHT_SERIES_SCHEMA
    )


def build_light_environment(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write each light measurement enriched with sun position, weather, particulate, sky and calendar data."""
    archive = Archive(spark, folder)
    minutes_df = materialize(
        archive.sunlit_minutes(light.ENVIRONMENT_QUANTITIES), "sunlit-minutes"
    )
    weather_hour = parse_datehour(substring("datetime", 1, len("yyyy-MM-dd HH")))
    all_weather_df = archive.table("weather_minutes")
    weather_df = light.filter_to_measured_hours(
        all_weather_df, weather_hour, minutes_df
    )
    air_df = light.filter_to_measured_hours(
        archive.table("air_hourly"), parse_workbook_hour() - 1, minutes_df
    )
    enriched_df = light.join_environment(
        minutes_df,
        weather.minute_series(
            weather_df,
            ["temperature", "humidity"],
            num_partitions_for_rows(all_weather_df),
        ),
        air.build_hourly_series(air_df, ["pm10", "pm25"], by_start=True),
        archive.sky_hours(),
        archive.table("clear_days"),
    )
    return write_table(enriched_df, output, light.ENVIRONMENT_SCHEMA)


def build_station_hours(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write air quality, weather, UV energy, the published UV index and sky cover as one row per station and hour."""
    archive = Archive(spark, folder)
    hours_df = archive.station_hours()
    with archive.sized_for(STATION_HOUR_TABLES):
        return write_table(
            hours_df.select("*", datehour_column()), output, hourly.STATION_HOUR_SCHEMA
        )
