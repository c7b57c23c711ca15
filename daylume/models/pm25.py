"""Regression model that imputes missing hourly PM2.5 readings from the other pollutants."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofmonth,
    dayofyear,
    isnotnull,
    isnull,
    lit,
    sin,
    sqrt,
    try_divide,
    when,
)

from daylume.functions import clock
from daylume.models.linear import linear_score, named_coefficients
from daylume.models.reports import load_json, report_metrics, save_json
from daylume.workspace import materialize

GASES = ("so2", "co", "o3", "no2")

# Minimal regularisation to handle constant predictors, such as the missing indicator of a gas that is never null.
_RIDGE_PENALTY = 1e-3


def train_pm25_model(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model on rows whose ``role`` is train, and return ``predicted_pm25`` for every hour that has PM10.

    Days of the month divisible by 4 form the test set. The test error is reported alongside that of a baseline that
    predicts PM2.5 as a fixed fraction of PM10.
    """
    is_test_day = dayofmonth(_date()) % 4 == 0
    role = when(isnull("pm25"), "fill").when(is_test_day, "test").otherwise("train")
    dataset_df = materialize(
        hourly_df.filter(isnotnull("pm10")).withColumn("role", role), "pm25-hours"
    )
    spark = dataset_df.sparkSession
    train_df = dataset_df.filter(col("role") == "train")

    train_count, baseline_ratio = train_df.agg(
        count("*"), try_divide(F.sum("pm25"), F.sum("pm10"))
    ).first()
    coefficients = None
    if train_count:
        predictors = _build_predictors()
        features_df = train_df.select(
            array_to_vector(array(*predictors.values())).alias("features"), "pm25"
        )
        model = LinearRegression(
            labelCol="pm25", regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(features_df)
        coefficients = named_coefficients(
            predictors, model.intercept, model.coefficients.toArray()
        )
    save_json(spark, model_dir, "coefficients", coefficients)

    predictions_df = predict_pm25(dataset_df, model_dir)
    metrics_df = predictions_df.filter(col("role") == "test").agg(
        count("*").alias("rows"),
        _rmse(col("predicted_pm25")).alias("rmse"),
        _rmse(col("pm10") * lit(baseline_ratio)).alias("fixed_share_rmse"),
    )
    report_metrics(spark, model_dir, metrics_df.first().asDict())
    return predictions_df.select(
        "station_code", clock.datehour_column(), "role", "pm25", "predicted_pm25"
    )


def predict_pm25(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_pm25`` to hourly rows with PM10, using a saved model. Any of the gas readings may be null."""
    estimate = linear_score(
        _build_predictors(),
        load_json(hourly_df.sparkSession, model_dir, "coefficients"),
    )
    prediction = col("predicted_pm25")
    return hourly_df.withColumn("predicted_pm25", estimate).withColumn(
        "predicted_pm25", when(prediction < 0, 0.0).otherwise(prediction)
    )


def _build_predictors() -> dict[str, Column]:
    """Build the predictors, including interactions of PM10 with the gases and the time of year.

    Combustion gases distinguish fine smoke from coarse dust, so they and the season adjust the PM2.5/PM10 ratio.
    """
    pm10 = col("pm10")
    year_angle = dayofyear(_date()) * (2 * math.pi / 365.25)
    gas_features = {
        **{gas: coalesce(gas, lit(0.0)) for gas in GASES},
        **{f"no_{gas}": isnull(gas).cast("double") for gas in GASES},
    }
    factors = {**gas_features, "year_sin": sin(year_angle), "year_cos": cos(year_angle)}
    return {
        "pm10": pm10,
        **gas_features,
        **{f"pm10_by_{name}": pm10 * factor for name, factor in factors.items()},
    }


def _date() -> Column:
    return clock.calendar_date(clock.floor_div(col("hour_no"), 24))


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("pm25"), 2)))
