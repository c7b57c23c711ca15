"""Queries that load, validate and analyse minute-level weather, broadband UV and sky cover data."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import uv, weather
from daylume.analysis.calendar import with_datetime_parts
from daylume.archive import Archive
from daylume.jobs import weather as jobs
from daylume.operators.sizing import TASK_ROWS
from daylume.sinks.compaction import compact_log
from daylume.sources.tables import read_with_raw_schema
from daylume.workspace import new_scratch_path


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all EUC-KR weather exports into one table with English column names, dropping malformed lines."""
    return jobs.read_weather_exports(
        spark, Archive(spark, data_dir).path("export_files")
    )


def uv_yearly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly UVA and UVB files into one table, repairing the last hour of each file."""
    return jobs.load_uv_years(
        spark,
        Archive(spark, data_dir).path("export_files"),
        new_scratch_path(spark, "uv"),
    )


def sky_cover_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sky cover files, which have one section per month, into one hourly table."""
    return jobs.load_sky_cover(
        spark,
        Archive(spark, data_dir).path("export_files"),
        new_scratch_path(spark, "sky"),
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the weather log in place, deduplicating it and sorting by station and time."""
    log_path = new_scratch_path(spark, "weather-log")
    Archive(spark, data_dir).table("weather_minutes").write.option(
        "maxRecordsPerFile", TASK_ROWS
    ).parquet(log_path)
    compact_log(spark, log_path, ["station_code", "datetime"])
    return read_with_raw_schema(spark, log_path, "weather_minutes")


def date_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each weather row's datetime string into the parts used as join and grouping keys."""
    return with_datetime_parts(
        Archive(spark, data_dir)
        .table("weather_minutes")
        .select("station_code", "datetime")
    )


def safe_number_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A typed view of the all-text weather archive, in which unreadable values are null."""
    return weather.cast_measures(Archive(spark, data_dir).table("weather_minutes"))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day in the weather archive with its season and a flag for listed clear days."""
    archive = Archive(spark, data_dir)
    return weather.station_days(
        archive.table("weather_minutes"), archive.table("clear_days")
    )


def weather_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, range-checked weather row per station and minute."""
    input_path = Archive(spark, data_dir).path("weather_minutes")
    return jobs.validate_weather_minutes(
        spark, input_path, new_scratch_path(spark, "weather-rejects")
    )


def weather_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute weather into 10- and 30-minute buckets to match the UV and light series."""
    return weather.aggregate_time_buckets(
        Archive(spark, data_dir).weather_minutes(
            ["temperature", "humidity", "wind_speed"]
        )
    )


def weather_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals missing from the weather archive for each station-day."""
    return weather.find_minute_gaps(Archive(spark, data_dir).table("weather_minutes"))


def solar_irradiance_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-minute solar irradiance from each station's cumulative daily energy totals."""
    return weather.compute_solar_irradiance(
        Archive(spark, data_dir).weather_minutes(["solar_radiation"])
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature range, humidity, wind, rain, solar energy and sunshine per station and day."""
    measures = [
        "temperature",
        "humidity",
        "wind_speed",
        "accum_precipitation",
        "solar_radiation",
        "solar_rad_time",
    ]
    return weather.compute_daily_summary(
        Archive(spark, data_dir).weather_minutes(measures)
    )


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each station's particulate pollution by wind direction."""
    archive = Archive(spark, data_dir)
    return weather.compute_wind_rose(
        archive.weather_minutes(["wind_dir", "wind_speed"]),
        archive.air_by_start_hour(["pm10"]),
    )


def weather_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station-minutes and station-days per month and year, to help decide when to compact."""
    return weather.estimate_coverage(Archive(spark, data_dir).table("weather_minutes"))


def uv_by_sky_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attenuation of hourly UVA and UVB by cloud cover, per season and hour of day."""
    archive = Archive(spark, data_dir)
    return uv.compute_cloud_factors(archive.uv_hours(), archive.sky_hours())
