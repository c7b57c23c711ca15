"""Models that estimate the UV index from the solar zenith angle and from low-cost visible-light sensor readings."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    dayofmonth,
    exists,
    exp,
    get,
    log,
    pmod,
    radians,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from daylume.functions import clock
from daylume.functions.arrays import array_literal
from daylume.functions.grades import season_of_day
from daylume.models.linear import fit_least_squares, linear_score
from daylume.models.reports import load_json, report_metrics, save_json
from daylume.operators.evaluation import cached
from daylume.operators.reshape import create_literal_df
from daylume.workspace import materialize

# Both the cosine law and the instruments are unreliable near the horizon.
MAX_ZENITH = 80

CURVE_SCHEMA = "season int, points bigint, kept bigint, rounds int, overhead_uvi double, exponent double"

_SEASONS = range(4)
_POINTS_PER_TASK = 50_000


def fit_clear_sky_curves(
    sunlit_minutes_df: DataFrame, margin: float = 0.15
) -> DataFrame:
    """Fit ``uvi = overhead_uvi * cos(zenith) ^ exponent`` to each season's clear-sky measurements.

    Fits a line in log-log space, drops points more than ``margin`` below it as cloudy, and repeats until none are
    dropped. Each iteration is one aggregation for all seasons over the same cached points, filtered by the previous
    fits, so the query plan does not grow and only a few values per season are collected to the driver.
    """
    season = season_of_day(clock.day_of_minute(col("minute_no")))
    valid_df = sunlit_minutes_df.filter((col("uvi") > 0) & _is_zenith_in_range())
    points_df = materialize(
        valid_df.select(
            season.alias("season"), _log_cos_zenith().alias("x"), log("uvi").alias("y")
        ),
        "uvi-points",
    )
    with cached(
        points_df.coalesce(1 + points_df.count() // _POINTS_PER_TASK)
    ) as cached_df:
        history = _fit_until_converged(cached_df, margin)
    curves = [
        (
            fits[0].season,
            fits[0].kept,
            fits[-1].kept,
            len(fits) - 1,
            fits[-1].overhead_uvi,
            fits[-1].slope,
        )
        for fits in history
        if fits
    ]
    return create_literal_df(points_df.sparkSession, curves, CURVE_SCHEMA)


def train_visible_model(sunlit_minutes_df: DataFrame, model_dir: str) -> DataFrame:
    """Regress ln(uvi) on the logarithms of illuminance, colour temperature and cos(zenith), and predict each minute.

    A quarter of the station-days are flagged ``held_out`` and used only for evaluation. Predictions are null if the
    training data has no unique solution.
    """
    day_of_month = dayofmonth(
        clock.calendar_date(clock.day_of_minute(col("minute_no")))
    )
    valid_df = sunlit_minutes_df.filter(
        (col("uvi") > 0) & (col("illum") > 0) & (col("cct") > 0) & _is_zenith_in_range()
    )
    held_out = pmod(pmod("station_code", 4) + day_of_month, 4) == 0
    dataset_df = materialize(
        valid_df.select(
            "station_code",
            "minute_no",
            held_out.alias("held_out"),
            "uvi",
            "illum",
            "cct",
            "solar_zenith",
        ),
        "visible-light",
    )
    spark = dataset_df.sparkSession
    coefficients = fit_least_squares(
        dataset_df.filter(~col("held_out")), _visible_predictors(), log("uvi")
    )
    save_json(spark, model_dir, "coefficients", coefficients)

    predictions_df = predict_uvi(dataset_df, model_dir)
    error = col("predicted_uvi") - col("uvi")
    metrics_df = predictions_df.filter("held_out").agg(
        count("*").alias("rows"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
    )
    report_metrics(spark, model_dir, metrics_df.first().asDict())
    return predictions_df.select(
        "station_code", clock.minute_column(), "held_out", "uvi", "predicted_uvi"
    )


def predict_uvi(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_uvi`` using a saved model. Requires the columns ``illum``, ``cct`` and ``solar_zenith``."""
    coefficients = load_json(df.sparkSession, model_dir, "coefficients")
    return df.withColumn(
        "predicted_uvi", exp(linear_score(_visible_predictors(), coefficients))
    )


def _is_zenith_in_range() -> Column:
    return (col("solar_zenith") >= 0) & (col("solar_zenith") < MAX_ZENITH)


def _log_cos_zenith() -> Column:
    return log(cos(radians("solar_zenith")))


def _visible_predictors() -> dict[str, Column]:
    return {
        "ln_illum": log("illum"),
        "ln_cct": log("cct"),
        "ln_cos_zenith": _log_cos_zenith(),
    }


def _fit_until_converged(points_df: DataFrame, margin: float) -> list[list[Row]]:
    """Refit until no more outliers are dropped, and return each season's history of fits."""
    has_distinct_x = F.min("x") < F.max("x")
    intercept = when(has_distinct_x, regr_intercept("y", "x"))
    fit_aggs = [
        count("*").alias("kept"),
        intercept.alias("intercept"),
        exp(intercept).alias("overhead_uvi"),
        when(has_distinct_x, regr_slope("y", "x")).alias("slope"),
    ]
    is_outlier = exists(
        "lines", lambda line: col("y") - (line[0] + line[1] * col("x")) < -margin
    )

    history = [[] for _ in _SEASONS]
    unconverged_seasons = _SEASONS
    while unconverged_seasons:
        lines = [[(fit.intercept, fit.slope) for fit in fits] for fits in history]
        inliers_df = (
            points_df.filter(col("season").isin(*unconverged_seasons))
            .withColumn(
                "lines",
                get(array_literal(lines, "array<array<array<double>>>"), "season"),
            )
            .filter(~is_outlier)
        )
        unconverged_seasons = []
        for fit in inliers_df.groupBy("season").agg(*fit_aggs).collect():
            season_fits = history[fit.season]
            if not season_fits or fit.kept < season_fits[-1].kept:
                season_fits.append(fit)
                if fit.slope is not None:
                    unconverged_seasons.append(fit.season)
    return history
