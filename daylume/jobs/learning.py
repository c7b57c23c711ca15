"""Training and scoring jobs. ``folder`` is the path of the archive and ``model`` is the path of the saved model."""

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis.spectra import build_visible_vectors
from daylume.archive import Archive
from daylume.functions import clock
from daylume.models import anomalies, clear_days, daylight_shapes, pm25, uv_index
from daylume.sources.air_final import AIR_MEASURES
from daylume.sources.spectrometer import measurements, get_timed_spectra


def train_uvi_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Train a model that predicts the UV index from illuminance, colour temperature and solar elevation."""
    return uv_index.train_visible_model(
        Archive(spark, folder).sunlit_minutes(["illum", "cct", "uvi"]), model
    )


def score_uvi(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Predict the UV index of every measured minute without using its spectrum."""
    predictions_df = uv_index.predict_uvi(
        Archive(spark, folder).sunlit_minutes(["illum", "cct"]), model
    )
    return predictions_df.select("station_code", clock.minute_column(), "predicted_uvi")


def train_daylight_types(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Cluster visible spectra by shape into six daylight types."""
    return daylight_shapes.cluster_shapes(
        build_visible_vectors(measurements(Archive(spark, folder).spectro_files())),
        model,
    )


def score_daylight_types(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Assign each measurement to the nearest daylight type cluster."""
    return daylight_shapes.assign_clusters(
        build_visible_vectors(measurements(Archive(spark, folder).spectro_files())),
        model,
    )


def train_clear_day_classifier(
    spark: SparkSession, folder: str, model: str
) -> DataFrame:
    """Train a clear-day classifier on per-minute weather, using the ``clear_days`` table as labels."""
    archive = Archive(spark, folder)
    weather_df = archive.weather_minutes(clear_days.MEASURES)
    return clear_days.train_clear_day_model(
        weather_df, archive.table("clear_days"), model
    )


def score_clear_days(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Score each station-day with the clear-day classifier."""
    features_df = clear_days.day_features(
        Archive(spark, folder).weather_minutes(clear_days.MEASURES)
    )
    return clear_days.score_days(features_df, model).select(
        "station_code", clock.date_column(), "score"
    )


def train_pm25_imputation(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Train a model that imputes PM2.5 from the other pollutants."""
    return pm25.train_pm25_model(Archive(spark, folder).air_hours(AIR_MEASURES), model)


def score_pm25(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Predict PM2.5 for every confirmed hour."""
    predictions_df = pm25.predict_pm25(
        Archive(spark, folder).air_hours(AIR_MEASURES), model
    )
    return predictions_df.select(
        "station_code", clock.datehour_column(), "pm25", "predicted_pm25"
    )


def train_anomaly_norms(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Fit spectral baselines by solar elevation and flag the spectra that deviate from them."""
    return anomalies.detect_anomalies(
        _build_features_with_sun(Archive(spark, folder)), model
    )


def score_anomalies(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Flag the spectra that deviate from the saved baselines."""
    return anomalies.flag_anomalies(
        _build_features_with_sun(Archive(spark, folder)), model
    )


def _build_features_with_sun(archive: Archive) -> DataFrame:
    return archive.with_sun(
        anomalies.spectrum_features(get_timed_spectra(archive.spectro_files()))
    )
