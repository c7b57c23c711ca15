"""Clear-day classification from per-minute weather data, used to extend the manually maintained list."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofmonth,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    radians,
    sin,
    try_divide,
    when,
)

from daylume.analysis.calendar import with_calendar
from daylume.functions import clock
from daylume.models.linear import Coefficients, linear_score, named_coefficients
from daylume.models.reports import load_json, report_metrics, save_json
from daylume.workspace import materialize

MEASURES = ("solar_radiation", "solar_rad_time", "humidity")
# A day is scored on its readings from 09:00 to 14:59, provided enough of them have a cumulative radiation value.
MIDDAY_MINUTES = (9 * 60, 15 * 60 - 1)
MIN_READINGS = 120

# Center of the station network, where solar noon is at about 12:30. The model only needs approximate solar altitude.
_LATITUDE = math.radians(36)
_SOLAR_NOON_MINUTE = 750
_SOLAR_CONSTANT_MJ_PER_MINUTE = 1361 * 60 / 1e6
_FEATURES = ("clearness", "sunshine", "unbroken_sun", "humidity", "sun_height")
_SCORE_BINS = 10_000


def day_features(weather_df: DataFrame) -> DataFrame:
    """Compute features per station and day, including the clearness index, sunshine fraction and humidity."""
    minute_of_day = pmod("minute_no", clock.MINUTES_PER_DAY)

    def rate_per_minute(cumulative_col: str) -> Column:
        reading_minute = when(isnotnull(cumulative_col), col("minute_no"))
        return try_divide(
            max_by(cumulative_col, reading_minute)
            - min_by(cumulative_col, reading_minute),
            F.max(reading_minute) - F.min(reading_minute),
        )

    daily_df = (
        weather_df.filter(
            minute_of_day.between(*MIDDAY_MINUTES) & isnotnull("solar_radiation")
        )
        .withColumn("day_no", clock.day_of_minute(col("minute_no")))
        .groupBy("station_code", "day_no")
        .agg(
            count("*").alias("readings"),
            rate_per_minute("solar_radiation").alias("energy"),
            _clamp_fraction(rate_per_minute("solar_rad_time") / 60).alias("sunshine"),
            _clamp_fraction(avg("humidity") / 100).alias("humidity"),
            avg(
                _sin_solar_altitude(
                    F.month(clock.calendar_date(col("day_no"))), minute_of_day
                )
            ).alias("sun_height"),
        )
        .filter(col("readings") >= MIN_READINGS)
    )
    clearness = _clamp_fraction(
        col("energy") / (_SOLAR_CONSTANT_MJ_PER_MINUTE * col("sun_height"))
    )
    features_df = daily_df.withColumns(
        {"clearness": clearness, "unbroken_sun": F.pow("sunshine", 20)}
    )
    return features_df.select("station_code", "day_no", *_FEATURES)


def train_clear_day_model(
    weather_df: DataFrame, clear_days_df: DataFrame, model_dir: str
) -> DataFrame:
    """Fit a logistic regression to the clear-day list and score all days. Every fourth day of a month is ``held_out``."""
    held_out = dayofmonth(clock.calendar_date(col("day_no"))) % 4 == 0
    labeled_df = with_calendar(
        day_features(weather_df), col("day_no"), clear_days_df
    ).withColumn("held_out", held_out)
    daily_df = materialize(labeled_df, "day-features")
    save_json(
        daily_df.sparkSession,
        model_dir,
        "coefficients",
        _fit_logistic_regression(daily_df.filter(~col("held_out"))),
    )
    scored_df = score_days(daily_df, model_dir)
    report_metrics(
        daily_df.sparkSession,
        model_dir,
        _compute_auc_metrics(scored_df.filter("held_out")),
    )
    return scored_df.select(
        "station_code", clock.date_column(), "clean_day", "held_out", "score"
    )


def score_days(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability that each day from :func:`day_features` was clear."""
    coefficients = load_json(features_df.sparkSession, model_dir, "coefficients")
    log_odds = linear_score({name: col(name) for name in _FEATURES}, coefficients)
    return features_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def _fit_logistic_regression(train_df: DataFrame) -> Coefficients:
    num_positive, num_negative = train_df.agg(
        *(count_if(col("clean_day") == label) for label in (1, 0))
    ).first()
    if not num_positive or not num_negative:
        return named_coefficients(
            _FEATURES,
            math.log((num_positive + 1) / (num_negative + 1)),
            [0.0] * len(_FEATURES),
        )
    examples_df = train_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"), "clean_day"
    )
    model = LogisticRegression(
        labelCol="clean_day", regParam=0.01, maxIter=15, tol=1e-4
    ).fit(examples_df)
    return named_coefficients(_FEATURES, model.intercept, model.coefficients.toArray())


def _compute_auc_metrics(scored_df: DataFrame) -> dict:
    """Compute class counts and ROC AUC (how often a clear day outscores a non-clear day) from a score histogram."""
    histogram_df = scored_df.groupBy(floor(col("score") * _SCORE_BINS)).agg(
        F.sum("clean_day"), count("*")
    )
    num_positive = num_negative = concordant_pairs = 0
    for _, bin_positives, bin_count in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (
            num_negative + (bin_count - bin_positives) / 2
        )
        num_positive = num_positive + bin_positives
        num_negative = num_negative + bin_count - bin_positives
    total_pairs = num_positive * num_negative
    return {
        "clear_days": num_positive,
        "other_days": num_negative,
        "auc": concordant_pairs / total_pairs if total_pairs else None,
    }


def _clamp_fraction(value: Column) -> Column:
    """Clamp a value to [0, 1], replacing null with 0.5."""
    return least(greatest(coalesce(value, lit(0.5)), lit(0.0)), lit(1.0))


def _sin_solar_altitude(month: Column, minute_of_day: Column) -> Column:
    """Return the sine of the solar altitude, using the mid-month declination."""
    declination = math.radians(-23.44) * cos((month - 0.17) * (math.pi / 6))
    hour_angle = radians((minute_of_day - _SOLAR_NOON_MINUTE) / 4)
    return math.sin(_LATITUDE) * sin(declination) + math.cos(_LATITUDE) * cos(
        declination
    ) * cos(hour_angle)
