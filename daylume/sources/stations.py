"""Read the station list, select stations for a job, and parse geocoder replies for station addresses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from daylume.functions.numbers import to_integer, to_number
from daylume.functions.payloads import parse_json
from daylume.functions.text import BYTE_ORDER_MARK
from daylume.operators.evaluation import compute_once
from daylume.operators.reshape import conform_to_schema, create_empty_df
from daylume.sources.tables import SCHEMAS, read_with_raw_schema

_POINT_SCHEMA = "struct<x string, y string>"
_GEOCODE_PAYLOAD_SCHEMA = f"struct<documents array<struct<road_address {_POINT_SCHEMA}, address {_POINT_SCHEMA}>>>"


@dataclass(frozen=True)
class StationSelector:
    """Selects all stations, stations by name, or the group at one location. Null values match nothing."""

    kind: Literal["all", "name", "group"] = "all"
    values: tuple[str | None, ...] = ()

    @classmethod
    def named(cls, names: str | Sequence[str | None]) -> StationSelector:
        return cls("name", (names,) if isinstance(names, str) else tuple(names))

    @classmethod
    def group(cls, location: str | None) -> StationSelector:
        return cls("group", (location,))

    def condition(self) -> Column:
        """Return the filter predicate to apply to the station list."""
        return lit(True) if self.kind == "all" else col(self._column).isin(*self.values)

    def codes(self, stations_df: DataFrame) -> DataFrame:
        """Return the selected station codes. Raises ``ValueError`` for an unknown name or group, a likely typo."""
        selected_df = stations_df.filter(self.condition())
        if self.kind != "all":
            known_values = {
                row[0]
                for row in selected_df.select(self._column)
                .distinct()
                .take(len(self.values))
            }
            if unknown_values := [
                value for value in self.values if value not in known_values
            ]:
                raise ValueError(f"unknown station {self.kind}: {unknown_values}")
        return selected_df.select("station_code")

    @property
    def _column(self) -> str:
        return "station_name" if self.kind == "name" else "location"


ALL_STATIONS = StationSelector()


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the station list from Parquet, or from a UTF-8 ``.csv`` with a header and an optional byte-order mark.

    Missing columns, such as the station name, are filled with null.
    """
    if not path.endswith(".csv"):
        return read_with_raw_schema(spark, path, "stations")
    raw_df = spark.read.csv(path, header=True, escape='"', encoding="UTF-8")
    raw_df = raw_df.toDF(
        *(name.removeprefix(BYTE_ORDER_MARK) for name in raw_df.columns)
    )
    typed_df = raw_df.withColumn(
        "station_code", to_integer(col("station_code"), "bigint")
    )
    schema = SCHEMAS["stations"]
    return conform_to_schema(
        typed_df.unionByName(create_empty_df(spark, schema), allowMissingColumns=True),
        schema,
    )


def filter_by_stations(
    df: DataFrame, selector: StationSelector, stations_path: str | None
) -> DataFrame:
    """Filter a batch or streaming DataFrame by ``station_code`` to the stations selected from ``stations_path``."""
    if selector.kind == "all":
        return df
    if stations_path is None:
        raise ValueError("choosing stations by name or group needs the station list")
    return df.join(
        selector.codes(read_stations(df.sparkSession, stations_path)),
        "station_code",
        "left_semi",
    )


def parse_geocode_replies(replies: DataFrame) -> DataFrame:
    """Extract ``lat``, ``lon`` and ``source`` from each reply's first document, dropping replies with no document list.

    ``source`` is ``road``, or ``lot`` if there is no road address. An empty list yields ``not_found`` at (0, 0).
    A document missing either coordinate yields ``none``.
    """
    parsed_df = compute_once(
        replies,
        documents=parse_json(col("payload"), _GEOCODE_PAYLOAD_SCHEMA)["documents"],
    )
    road_address = get("documents.road_address", 0)
    lot_address = get("documents.address", 0)
    point = coalesce(road_address, lot_address)
    source = (
        when(array_size("documents") == 0, "not_found")
        .when(isnull("lat") | isnull("lon"), "none")
        .when(isnull(road_address), "lot")
        .otherwise("road")
    )
    coordinates = {
        name: when(col("source") == "not_found", 0.0).when(
            col("source") != "none", col(name)
        )
        for name in ("lat", "lon")
    }
    return (
        parsed_df.filter(isnotnull("documents"))
        .withColumns({"lat": to_number(point["y"]), "lon": to_number(point["x"])})
        .withColumn("source", source)
        .withColumns(coordinates)
        .drop("payload", "documents")
    )
