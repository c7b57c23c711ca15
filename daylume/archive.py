"""An archive is a folder with one Parquet table, ``NAME.parquet``, for each kind of raw data."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import air, feeds, hourly, spectra, stations, sun, uv, weather
from daylume.functions.weights import PUBLISHED_CURVES, ActionCurves
from daylume.operators.sizing import use_small_partitions
from daylume.sources.files import read_export_files, read_spectro_files
from daylume.sources.replies import air_items
from daylume.sources.spectrometer import get_timed_spectra
from daylume.sources.tables import (
    read_action_curves,
    read_with_raw_schema,
    read_pages,
    read_replies,
)
from daylume.storage import StoragePath

STATION_HOUR_TABLES = ("air_hourly", "api_replies", "weather_minutes", "export_files")


@dataclass(frozen=True)
class Archive:
    """Reader for the raw tables in ``folder`` and their base series. Only requested columns are parsed and kept."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_with_raw_schema(self.spark, self.path(name), name)

    def sized_for(self, tables: Sequence[str]) -> AbstractContextManager[None]:
        """Return a context manager that runs actions on small partitions, scaled in number to the size of ``tables``."""
        paths = (
            path
            for name in tables
            for path in StoragePath(self.spark, self.path(name)).matches()
        )
        return use_small_partitions(
            self.spark, sum(StoragePath(self.spark, path).size() for path in paths)
        )

    def spectro_files(self) -> DataFrame:
        return read_spectro_files(self.spark, self.path("spectro_files"))

    def exports(self, kind: str) -> DataFrame:
        return read_export_files(self.spark, self.path("export_files"), kind)

    def replies(self, feed: str) -> DataFrame:
        return read_replies(self.spark, self.path("api_replies"), feed)

    def pages(self, kind: str) -> DataFrame:
        return read_pages(self.spark, self.path("sun_pages"), kind)

    def curves(self) -> ActionCurves:
        return read_action_curves(self.spark, self.path("action_curves"))

    def light_minutes(self, quantities: Sequence[str] = ()) -> DataFrame:
        """Return one light measurement per station and minute."""
        curves = self.curves() if spectra.needs_curves(quantities) else PUBLISHED_CURVES
        return spectra.build_minute_series(
            get_timed_spectra(self.spectro_files()), quantities, curves
        )

    def sunlit_minutes(self, quantities: Sequence[str] = ()) -> DataFrame:
        """Return the per-minute light measurements with the sun's position added."""
        return self.with_sun(self.light_minutes(quantities))

    def with_sun(self, df: DataFrame) -> DataFrame:
        """Add the sun's position to any DataFrame with ``station_code`` and ``minute_no`` columns."""
        return sun.with_sun_position(df, self.pages("minutely"), self.pages("hourly"))

    def weather_minutes(self, measures: Sequence[str]) -> DataFrame:
        """Return one validated weather row per station and minute."""
        return weather.minute_series(self.table("weather_minutes"), measures)

    def air_hours(self, columns: Sequence[str]) -> DataFrame:
        """Return one confirmed air quality row per station and hour, keyed by the end of the hour."""
        return air.build_hourly_series(self.table("air_hourly"), columns).drop(
            "issued_at"
        )

    def air_by_start_hour(self, columns: Sequence[str]) -> DataFrame:
        """Return one confirmed air quality row per station and hour, keyed by the start of the hour."""
        return air.build_hourly_series(
            self.table("air_hourly"), columns, by_start=True
        ).drop("issued_at")

    def uv_hours(self) -> DataFrame:
        """Return the UV energy from the broadband sensors per station and hour."""
        return uv.compute_hourly_energy(self.exports("uv"))

    def sky_hours(self) -> DataFrame:
        """Return the sky cover per station and hour."""
        return uv.compute_hourly_sky(self.exports("sky"))

    def station_hours(self) -> DataFrame:
        """Return air quality, weather, UV and sky cover per station and hour, keyed by the start of the hour.

        On a large archive, evaluate it within ``sized_for(STATION_HOUR_TABLES)``: Spark otherwise divides the cores
        among the six series, and leaves each with a few very large tasks.
        """
        return hourly.station_hours(
            self.air_hours(hourly.AIR_COLUMNS),
            air.build_provisional_series(
                air_items(self.replies("air")).accepted, hourly.AIR_COLUMNS
            ),
            self.weather_minutes(hourly.WEATHER_COLUMNS),
            self.uv_hours(),
            feeds.get_published_uv_index(self.replies("uvi")),
            self.sky_hours(),
        )

    def located_stations(self) -> DataFrame:
        """Return the stations that have coordinates."""
        return stations.located(self.table("stations"), self.table("geocode_replies"))
