"""Queries on per-minute natural light: doses, profiles, environmental conditions and cross-checks."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import feeds, light, spectra, sun
from daylume.archive import Archive
from daylume.functions.clock import minute_column
from daylume.jobs.light import build_light_environment
from daylume.sources.spectrometer import get_timed_spectra
from daylume.workspace import new_scratch_path


def spectral_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate measurements by station and minute, keeping the most recently delivered one."""
    minutes_df = Archive(spark, folder).light_minutes(spectra.SERIES_QUANTITIES)
    return minutes_df.select(
        "station_code", minute_column(), "file_path", *spectra.SERIES_QUANTITIES
    )


def daily_uv_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily UV, erythemal, vitamin-D and hazard doses per station."""
    return light.compute_daily_doses(
        Archive(spark, folder).light_minutes([*light.DOSE_QUANTITIES, "uvi"])
    )


def uv_exposure_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute when exposure starting at each measured minute would reach one standard erythemal dose."""
    return light.compute_exposure_limits(Archive(spark, folder).light_minutes(["euv"]))


def seasonal_mean_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean daylight spectrum and its spread per season, for clear and non-clear days."""
    archive = Archive(spark, folder)
    return light.compute_seasonal_spectra(
        archive.spectro_files(), archive.table("clear_days")
    )


def measurement_sun_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the solar altitude and zenith angle for every measured minute."""
    minutes_df = Archive(spark, folder).sunlit_minutes()
    return minutes_df.select(
        "station_code", minute_column(), "source", "altitude", "solar_zenith"
    )


def light_environment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the research table of light measurements joined with sun, weather, particulate, sky and calendar data."""
    return build_light_environment(
        spark, folder, new_scratch_path(spark, "light-environment")
    )


def clear_day_light_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each season's diurnal profile of natural light on clear days."""
    archive = Archive(spark, folder)
    clear_spectra_df = light.filter_clear_days(
        get_timed_spectra(archive.spectro_files()), archive.table("clear_days")
    )
    return light.compute_daily_profile(
        spectra.build_minute_series(clear_spectra_df, light.ENVIRONMENT_QUANTITIES)
    )


def uv_by_zenith_and_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Compare UV and colour temperature by particulate level at equal solar altitude, for clear and non-clear days."""
    archive = Archive(spark, folder)
    return light.compute_dust_effect(
        archive.sunlit_minutes(["uvi", "cct"]),
        archive.air_by_start_hour(["pm10"]),
        archive.table("clear_days"),
    )


def daylight_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spectrometer's measurement coverage between sunrise and sunset for each day."""
    archive = Archive(spark, folder)
    return light.compute_daylight_coverage(
        archive.spectro_files(), sun.get_daily_times(archive.pages("riseset"))
    )


def uvi_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the UV index computed from spectra with the published one, per station and day."""
    archive = Archive(spark, folder)
    return light.compare_uv_index(
        archive.light_minutes(["uvi"]),
        feeds.get_published_uv_index(archive.replies("uvi")),
    )


def uv_band_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare hourly UVA and UVB energy computed from spectra with the stations' broadband sensor readings."""
    archive = Archive(spark, folder)
    return light.compare_uv_bands(
        archive.light_minutes(["uva", "uvb"]), archive.uv_hours()
    )
