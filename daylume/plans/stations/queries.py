"""Queries on station coordinates, neighbours, forecast grid cells and latest readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by

from daylume.analysis import stations
from daylume.archive import Archive
from daylume.jobs.stations import geocode_stations
from daylume.sources.replies import latest_air_item
from daylume.sources.stations import ALL_STATIONS, StationSelector
from daylume.workspace import new_scratch_path


def station_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Add latitude and longitude to every station from the captured geocoder responses."""
    get_path = Archive(spark, folder).path
    return geocode_stations(
        spark,
        get_path("stations"),
        get_path("geocode_replies"),
        new_scratch_path(spark, "geocoded"),
    )


def forecast_grid_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each station's forecast grid cell, falling back to a default if its address has no match."""
    archive = Archive(spark, folder)
    return stations.resolve_grid_cells(
        archive.table("stations"), archive.table("grid_codes")
    )


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's three nearest neighbours, which can be used to impute its missing readings."""
    return stations.nearest(Archive(spark, folder).located_stations())


def station_group_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest realtime air readings for the home station's name, for its group, and for all stations.

    The home station is the one with the lowest station code.
    """
    archive = Archive(spark, folder)
    stations_df = archive.table("stations")
    name, location = stations_df.agg(
        min_by("station_name", "station_code"), min_by("location", "station_code")
    ).first()
    selectors = {
        "name": StationSelector.named([name]),
        "group": StationSelector.group(location),
        "all": ALL_STATIONS,
    }
    return stations.get_latest_readings(
        stations_df, selectors, latest_air_item(archive.replies("air")).accepted
    )
