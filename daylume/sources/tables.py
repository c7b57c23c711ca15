"""Schemas and readers for the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.functions.clock import parse_datehour, parse_minute
from daylume.functions.weights import PUBLISHED_CURVES, ActionCurve, ActionCurves
from daylume.operators.evaluation import ensure_parallelism
from daylume.session import configure_for_large_rows

SCHEMAS = {
    "stations": "station_code bigint, station_name string, location string, address string",
    "geocode_replies": "geocode_id bigint, address string, fetched_at timestamp, payload string",
    "grid_codes": "entry_id bigint, tier string, parent_code string, code string, place_name string, "
    "x string, y string",
    "action_curves": "curve string, wl double, weight double",
    "clear_days": "clear_date date",
    "spectro_files": "file_path string, station_code bigint, landed_at timestamp, content string",
    "minute_cells": "station_code bigint, rowkey string, family string, qualifier string, cell_value string, "
    "written_at timestamp",
    "weather_minutes": "station_code bigint, datetime string, temperature string, accum_precipitation string, "
    "wind_dir string, wind_speed string, local_air_pressure string, sea_air_pressure string, humidity string, "
    "solar_radiation string, solar_rad_time string",
    "air_hourly": "source_file string, issued_at timestamp, location string, network string, station_code bigint, "
    "station_name string, datetime bigint, so2 double, co double, o3 double, no2 double, pm10 double, pm25 double, "
    "address string",
    "export_files": "file_path string, kind string, station_code bigint, landed_at timestamp, content binary",
    "api_replies": "reply_id bigint, feed string, term string, station_code bigint, fetched_at timestamp, "
    "payload string",
    "sun_pages": "page_id bigint, kind string, station_code bigint, page_date date, page_time string, "
    "fetched_at timestamp, html string",
}

# Knots are inlined as literals in the query plan, so their count is limited. Published curves have under 100 each.
MAX_CURVE_KNOTS = 100_000


def read_with_raw_schema(
    spark: SparkSession, path: str | Sequence[str], table_name: str
) -> DataFrame:
    """Read Parquet files or directories using the declared schema of the raw table ``table_name``."""
    configure_for_large_rows(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        *([path] if isinstance(path, str) else path)
    )


def read_replies(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read captured replies for the ``air``, ``uvi`` or ``forecast`` feed, partitioned for parallel parsing."""
    return ensure_parallelism(
        read_with_raw_schema(spark, path, "api_replies").filter(col("feed") == feed),
        "reply_id",
    )


def read_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read captured ``riseset``, ``hourly`` or ``minutely`` pages, partitioned for parallel parsing."""
    return ensure_parallelism(
        read_with_raw_schema(spark, path, "sun_pages").filter(col("kind") == kind),
        "page_id",
    )


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored light, weather or air series, parsing its time column into ``minute_no`` or ``hour_no``."""
    series_df = spark.read.parquet(path)
    if "minute" in series_df.columns:
        return series_df.withColumn("minute_no", parse_minute(col("minute"))).drop(
            "minute"
        )
    return series_df.withColumn("hour_no", parse_datehour(col("datehour"))).drop(
        "datehour"
    )


def read_action_curves(spark: SparkSession, path: str | None) -> ActionCurves:
    """Read weighting curves from a table of ``curve``, ``wl`` and ``weight``, or the published ones if no path is set."""
    if path is None:
        return PUBLISHED_CURVES
    curve_names = ("vitd", "actinic_uv")
    knots = (
        read_with_raw_schema(spark, path, "action_curves")
        .filter(col("curve").isin(*curve_names))
        .take(MAX_CURVE_KNOTS + 1)
    )
    if len(knots) > MAX_CURVE_KNOTS:
        raise ValueError(f"{path} has more than {MAX_CURVE_KNOTS} knots")
    return ActionCurves(
        *(
            ActionCurve({k.wl: k.weight for k in knots if k.curve == name})
            for name in curve_names
        )
    )
