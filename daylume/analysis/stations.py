"""Station locations: coordinates, nearest neighbours and forecast grid cells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    isnotnull,
    lit,
    when,
)

from daylume.functions.clock import datehour_column
from daylume.functions.numbers import to_integer
from daylume.functions.text import words
from daylume.operators.latest import get_latest_per_key
from daylume.operators.proximity import find_nearest_neighbours
from daylume.sources.stations import StationSelector, parse_geocode_replies
from daylume.workspace import materialize

GEOCODED_SCHEMA = "location string, station_code bigint, address string, lat double, lon double, source string"

# The forecast service's place hierarchy, from province to neighbourhood, and the fallback cell for unmatched addresses.
PLACE_TIERS = ("top", "mdl", "leaf")
DEFAULT_GRID_CELL = (63, 111)


def geocode(stations: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and ``source`` from the latest valid response that exactly matches the station's address."""
    latest = get_latest_per_key(
        parse_geocode_replies(geocode_responses),
        ["address"],
        ["fetched_at", "geocode_id"],
    )
    return stations.join(
        latest.drop("fetched_at", "geocode_id"), "address", "left"
    ).fillna({"source": "none"})


def has_coordinates() -> Column:
    """Return whether a geocoded station's address resolved to actual coordinates."""
    return col("source").isin("road", "lot")


def located(stations: DataFrame, geocode_responses: DataFrame) -> DataFrame:
    """Return ``station_code``, ``lat`` and ``lon`` for the stations that were successfully geocoded."""
    return (
        geocode(stations, geocode_responses)
        .filter(has_coordinates())
        .select("station_code", "lat", "lon")
    )


def nearest(located_stations: DataFrame, num_neighbours: int = 3) -> DataFrame:
    """Return each station's nearest neighbours, with ``place``, ``neighbour_code`` and ``km``."""
    neighbours = find_nearest_neighbours(
        materialize(located_stations, "located"), "station_code", num_neighbours
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_code")


def resolve_grid_cells(stations: DataFrame, grid_codes: DataFrame) -> DataFrame:
    """Resolve the forecast cell ``nx``, ``ny`` by looking up each address's first three words in the place hierarchy.

    Entries are deduplicated to the last one per tier, parent and name, so the joins cannot duplicate a station.
    """
    root_code = lit("")
    places = grid_codes.withColumn(
        "parent_code",
        when(col("tier") == PLACE_TIERS[0], root_code).otherwise(col("parent_code")),
    )
    latest_places = get_latest_per_key(
        places, ["tier", "parent_code", "place_name"], ["entry_id"]
    )
    resolved = stations.select(
        "station_code", words(col("address")).alias("words"), root_code.alias("code")
    )
    for depth, tier in enumerate(PLACE_TIERS):
        lookup_keys = resolved.select(
            "station_code",
            "words",
            col("code").alias("parent_code"),
            get("words", depth).alias("place_name"),
        )
        resolved = lookup_keys.join(
            latest_places.filter(col("tier") == tier),
            ["parent_code", "place_name"],
            "left",
        )

    x = to_integer(col("x"))
    y = to_integer(col("y"))
    is_matched = isnotnull(x) & isnotnull(y)
    return resolved.select(
        "station_code",
        when(is_matched, x).otherwise(DEFAULT_GRID_CELL[0]).alias("nx"),
        when(is_matched, y).otherwise(DEFAULT_GRID_CELL[1]).alias("ny"),
        is_matched.alias("matched"),
    )


def get_latest_readings(
    stations: DataFrame, selectors: Mapping[str, StationSelector], readings: DataFrame
) -> DataFrame:
    """Return the latest realtime particulate reading for each labelled selector and each station it matches.

    ``readings`` holds the latest hour of each response, so it necessarily includes each station's latest reading.
    """
    labels = array(
        *(when(selector.condition(), label) for label, selector in selectors.items())
    )
    versions = readings.select(
        "station_code", "hour_no", "fetched_at", "reply_id", "pm10", "pm25"
    )
    latest = get_latest_per_key(
        versions, ["station_code"], ["hour_no", "fetched_at", "reply_id"]
    )
    return (
        stations.withColumn("selector", explode(array_compact(labels)))
        .join(latest, "station_code", "left")
        .select(
            "selector",
            "station_code",
            "station_name",
            datehour_column(),
            "pm10",
            "pm25",
        )
    )
