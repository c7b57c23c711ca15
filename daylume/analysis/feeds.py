"""Analyses of the polled feeds: forecast history and accuracy, publishing delays, and log watermarks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    sqrt,
    struct,
    when,
)

from daylume.functions import clock
from daylume.functions.grades import season_of_day
from daylume.functions.numbers import to_number
from daylume.operators.evaluation import compute_once, disable_broadcast
from daylume.operators.latest import get_latest_per_key
from daylume.operators.median import exact_median
from daylume.operators.reshape import stack_variants, union_all
from daylume.sources.replies import (
    FORECAST_CATEGORIES,
    extract_forecast_items,
    is_current_slot,
    uvi_items,
)
from daylume.workspace import materialize

# Sort columns that order the versions of a record from oldest to newest.
ITEM_ORDER = ("fetched_at", "reply_id", "position")
# Maps each observed weather measure to the forecast category that predicts it.
VERIFIED_CATEGORIES = {"temperature": "T3H", "humidity": "REH", "wind_speed": "WSD"}


def get_published_uv_index(uvi_replies_df: DataFrame) -> DataFrame:
    """Return the latest valid ``uvi`` per station and ``minute_no``. Missing-value sentinels never replace a reading."""
    readings_df = compute_once(
        uvi_items(uvi_replies_df).accepted, uvi=to_number(col("tuvi"))
    ).filter(col("uvi") >= 0)
    keys = ["station_code", "minute_no"]
    return get_latest_per_key(
        readings_df.select(*keys, "uvi", *ITEM_ORDER), keys, ITEM_ORDER
    )


def compute_publishing_delays(uvi_replies_df: DataFrame) -> DataFrame:
    """Compute publishing delay statistics and the number of missed slots per station.

    The delay is the number of seconds from a slot to the first reply containing it. A slot is missed if no reply
    contained it while it was current.
    """
    slots_df = (
        uvi_items(uvi_replies_df)
        .accepted.groupBy("station_code", "minute_no")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            bool_or(is_current_slot()).alias("logged"),
        )
    )
    delay_seconds = clock.local_second(col("first_seen")) - col("minute_no") * 60
    delays_df = materialize(
        slots_df.select("station_code", "logged", delay_seconds.alias("delay")),
        "delays",
    )
    stats_df = delays_df.groupBy("station_code").agg(
        count("*").alias("slots"),
        count_if(~col("logged")).alias("missed"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )
    return stats_df.join(
        exact_median(delays_df, ["station_code"], "delay", "median_delay"),
        "station_code",
    )


def get_forecast_issues(
    forecast_replies_df: DataFrame, categories: Sequence[str] = FORECAST_CATEGORIES
) -> DataFrame:
    """Pivot each category's latest value into one row per station, issue (``base_hour_no``) and forecast ``hour_no``."""

    def get_latest_value(category: str) -> Column:
        return max_by(
            "value", when(col("category") == category, struct(*ITEM_ORDER))
        ).alias(category.lower())

    pivoted_df = (
        extract_forecast_items(forecast_replies_df, categories)
        .groupBy("station_code", "base_hour_no", "hour_no")
        .agg(*map(get_latest_value, categories))
    )
    numeric_cols = {name: to_number(col(name)) for name in map(str.lower, categories)}
    return pivoted_df.withColumns(
        {
            **numeric_cols,
            "lead_hours": (col("hour_no") - col("base_hour_no")).cast("int"),
        }
    )


def forecast_history(forecast_replies_df: DataFrame) -> DataFrame:
    """Return all forecasts by issue and lead time, with the temperature change since the prior issue for that hour."""
    issue_window = Window.partitionBy("station_code", "hour_no").orderBy("base_hour_no")
    return get_forecast_issues(forecast_replies_df).select(
        "station_code",
        clock.format_datehour(col("base_hour_no")).alias("base_datehour"),
        clock.datehour_column(),
        "lead_hours",
        *map(str.lower, FORECAST_CATEGORIES),
        (col("t3h") - lag("t3h").over(issue_window)).alias("t3h_change"),
    )


def compute_forecast_scores(
    forecast_replies_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compute forecast bias, MAE and RMSE against on-the-hour observations, by variable, season and lead time."""
    observed_df = weather_df.filter(pmod("minute_no", 60) == 0).withColumn(
        "hour_no", clock.floor_div(col("minute_no"), 60)
    )
    errors = {
        measure: {"error": col(category.lower()) - col(measure)}
        for measure, category in VERIFIED_CATEGORIES.items()
    }
    season = season_of_day(clock.floor_div(col("hour_no"), 24))
    return (
        get_forecast_issues(forecast_replies_df, list(VERIFIED_CATEGORIES.values()))
        .join(disable_broadcast(observed_df), ["station_code", "hour_no"])
        .select(
            season.alias("season"), "lead_hours", stack_variants("variable", errors)
        )
        .filter(isnotnull("error"))
        .groupBy("variable", "season", "lead_hours")
        .agg(
            count("*").alias("pairs"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(F.pow("error", 2))).alias("rmse"),
        )
    )


def compute_log_watermarks(
    replies_df: DataFrame, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the last logged hour per feed and polled station, and its lag behind the feed's overall watermark.

    ``logs`` maps feed names to DataFrames with ``station_code`` and ``datehour`` columns.
    """
    polled_df = replies_df.filter(col("feed").isin(*logs)).select(
        "feed", "station_code", lit(None).alias("datehour")
    )
    log_dfs = [
        log_df.select(lit(feed).alias("feed"), "station_code", "datehour")
        for feed, log_df in logs.items()
    ]
    station_watermark, feed_watermark = (
        clock.parse_datehour(col(name))
        for name in ("last_datehour", "feed_last_datehour")
    )
    return (
        union_all([*log_dfs, polled_df])
        .groupBy("feed", "station_code")
        .agg(F.max("datehour").alias("last_datehour"))
        .withColumn(
            "feed_last_datehour",
            F.max("last_datehour").over(Window.partitionBy("feed")),
        )
        .withColumn("hours_behind", feed_watermark - station_watermark)
    )
