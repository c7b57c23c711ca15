"""Curve fitting, prediction, clustering and anomaly detection on the archive."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis.spectra import build_visible_vectors
from daylume.archive import Archive
from daylume.jobs import learning as jobs
from daylume.models.daylight_shapes import compute_principal_components
from daylume.models.uv_index import fit_clear_sky_curves
from daylume.sources.spectrometer import measurements
from daylume.workspace import new_scratch_path


def clear_sky_uvi_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a clear-sky curve of UV index against solar altitude for each season."""
    return fit_clear_sky_curves(Archive(spark, folder).sunlit_minutes(["uvi"]))


def uvi_from_visible_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each minute's UV index from illuminance, colour temperature and solar altitude."""
    return jobs.train_uvi_model(spark, folder, new_scratch_path(spark, "uvi-model"))


def spectral_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster measurements into daylight types by the shape of their visible spectrum."""
    return jobs.train_daylight_types(
        spark, folder, new_scratch_path(spark, "daylight-types")
    )


def spectral_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three principal components that explain the most variance in daylight spectra."""
    return compute_principal_components(
        build_visible_vectors(measurements(Archive(spark, folder).spectro_files()))
    )


def clear_day_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each station-day was clear, training on the manually labelled clear days."""
    return jobs.train_clear_day_classifier(
        spark, folder, new_scratch_path(spark, "clear-day-model")
    )


def pm25_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict hourly PM2.5 from the other pollutants."""
    return jobs.train_pm25_imputation(
        spark, folder, new_scratch_path(spark, "pm25-model")
    )


def spectral_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each timestamped spectrum against the baseline for its solar altitude and flag likely faults."""
    return jobs.train_anomaly_norms(
        spark, folder, new_scratch_path(spark, "spectrum-norms")
    )
