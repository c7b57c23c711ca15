"""Per-minute weather: builds a validated series from the string-typed archive and derives aggregates from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    substring,
    when,
    xxhash64,
)

from daylume.analysis.calendar import with_calendar
from daylume.functions import clock
from daylume.functions.arrays import find_missing_ranges
from daylume.functions.grades import BAD_PM10_THRESHOLD, wind_sector
from daylume.functions.numbers import to_integer, to_number, to_text, whole_part
from daylume.functions.rowwise import row_count
from daylume.operators.evaluation import compute_once, disable_broadcast
from daylume.operators.sizing import num_partitions_for_rows
from daylume.sources.screening import ValidationResult
from daylume.sources.weather_csv import WEATHER_MEASURES

# Inclusive range of values that a working sensor can report.
VALID_RANGES = {name: (0, 100_000) for name in WEATHER_MEASURES} | {
    "temperature": (-60, 60),
    "humidity": (0, 100),
    "wind_dir": (0, 360),
}

# 2^14 registers give a standard error of 0.8 percent in 8 KB.
_SKETCH_BITS = 14


def cast_measures(raw_df: DataFrame) -> DataFrame:
    """Cast the measures to numbers, without range checks, and count the non-numeric values in each row."""
    numeric_df = raw_df.select(
        to_text(col("station_code")).alias("station_text"),
        "datetime",
        *(to_number(col(name)).alias(name) for name in WEATHER_MEASURES),
        to_integer(col("solar_rad_time")).alias("whole_seconds"),
        row_count(*WEATHER_MEASURES).alias("filled"),
    )
    return numeric_df.withColumns(
        {
            "solar_rad_time": col("whole_seconds"),
            "whole_degrees": whole_part(col("temperature")),
            "non_numbers": col("filled") - row_count(*WEATHER_MEASURES),
        }
    ).drop("whole_seconds", "filled")


def validate_keys(raw_df: DataFrame) -> ValidationResult:
    """Add ``minute_no``, rejecting the rows that have no station or no valid minute."""
    parsed_df = compute_once(raw_df, minute_no=clock.parse_minute(col("datetime")))
    reject_rules = {
        "no station": isnull("station_code"),
        "unreadable minute": isnull("minute_no"),
    }
    return ValidationResult.by(parsed_df, reject_rules, raw_df.columns)


def minute_series(
    raw_df: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per ``station_code`` and ``minute_no``, with the maximum valid value of each selected measure.

    Duplicate minutes are rare, so the aggregation holds nearly every row. The data is therefore first repartitioned
    by station-day into ``num_partitions`` partitions, by default derived from the row count. Downstream operations
    keyed by station-day need no further shuffle.
    """
    numeric_df = compute_once(
        validate_keys(raw_df).accepted,
        **{name: to_number(col(name)) for name in measures},
    )
    return (
        numeric_df.repartition(
            num_partitions or num_partitions_for_rows(raw_df), "station_code", _day_no()
        )
        .groupBy("station_code", _day_no(), "minute_no")
        .agg(
            *(
                F.max(when(col(name).between(*VALID_RANGES[name]), col(name))).alias(
                    name
                )
                for name in measures
            )
        )
        .drop("day_no")
    )


def station_days(raw_df: DataFrame, clear_days: DataFrame) -> DataFrame:
    """Return each station-day in the archive with its row count, its season and whether it is a listed clear day."""
    daily_counts = (
        validate_keys(raw_df)
        .accepted.groupBy("station_code", _day_no())
        .agg(count("*").alias("readings"))
    )
    return with_calendar(daily_counts, col("day_no"), clear_days).select(
        "station_code", clock.date_column(), "readings", "season", "clean_day"
    )


def aggregate_time_buckets(
    series: DataFrame, widths: Sequence[int] = (10, 30)
) -> DataFrame:
    """Aggregate temperature, humidity and wind speed into time buckets of each width, in minutes.

    If no bucket crosses midnight, the day is added to the grouping key to reuse the partitioning of ``minute_series``.
    """
    exploded = series.withColumn("width", explode(lit(list(widths))))
    day_key = (
        [_day_no()]
        if all(clock.MINUTES_PER_DAY % width == 0 for width in widths)
        else []
    )
    return (
        exploded.groupBy(
            "station_code",
            *day_key,
            "width",
            clock.round_down(col("minute_no"), col("width")).alias("slot"),
        )
        .agg(
            count("*").alias("minutes"),
            avg("temperature").alias("mean_temperature"),
            avg("humidity").alias("mean_humidity"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        .drop("day_no")
        .withColumn("slot", clock.format_minute(col("slot")))
    )


def find_minute_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the missing minute ranges of each recorded station-day. Each collected set has at most 1,440 values."""
    midnight = col("day_no") * clock.MINUTES_PER_DAY
    return (
        validate_keys(raw_df)
        .accepted.groupBy("station_code", _day_no())
        .agg(collect_set("minute_no").alias("present"))
        .filter(array_size("present") < clock.MINUTES_PER_DAY)
        .select(
            "station_code",
            inline(
                find_missing_ranges(
                    col("present"), midnight, midnight + clock.MINUTES_PER_DAY - 1
                )
            ),
        )
        .select(
            "station_code",
            clock.format_minute(col("first")).alias("first_minute"),
            clock.format_minute(col("last")).alias("last_minute"),
            col("length").cast("int").alias("minutes"),
        )
    )


def compute_solar_irradiance(series: DataFrame, max_span: int = 10) -> DataFrame:
    """Compute mean irradiance in W/m² between consecutive readings of the daily running total in MJ/m².

    The result is null where the total decreased or the readings are more than ``max_span`` minutes apart.
    """
    day_window = Window.partitionBy("station_code", "day_no").orderBy("minute_no")
    span, energy_delta = col("span"), col("rise")
    return (
        series.filter(isnotnull("solar_radiation"))
        .select("*", _day_no())
        .withColumns(
            {
                "span": (col("minute_no") - lag("minute_no").over(day_window)).cast(
                    "int"
                ),
                "rise": col("solar_radiation")
                - lag("solar_radiation").over(day_window),
            }
        )
        .filter(isnotnull(span))
        .select(
            "station_code",
            clock.minute_column(),
            span,
            when(
                (energy_delta >= 0) & (span <= max_span),
                energy_delta * 1_000_000 / (60 * span),
            ).alias("irradiance"),
        )
    )


def compute_daily_summary(series: DataFrame) -> DataFrame:
    """Build the daily climate table. Rain, solar energy and sunshine are cumulative, so their last reading is used."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("minute_no")))

    temperature_sort_key = when(
        isnotnull("temperature"), struct("temperature", -col("minute_no"))
    )
    return (
        series.groupBy("station_code", _day_no().alias("date"))
        .agg(
            count("*").alias("minutes"),
            F.min("temperature").alias("min_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
            clock.format_minute(max_by("minute_no", temperature_sort_key)).alias(
                "warmest_minute"
            ),
            avg("humidity").alias("mean_humidity"),
            F.max("wind_speed").alias("max_wind_speed"),
            last_non_null("accum_precipitation").alias("rain_mm"),
            last_non_null("solar_radiation").alias("solar_mj"),
            (last_non_null("solar_rad_time") / 3600).alias("sunshine_hours"),
        )
        .withColumn("date", clock.format_date(col("date")))
    )


def compute_wind_rose(series: DataFrame, air_by_start_hour: DataFrame) -> DataFrame:
    """Compute wind frequency and PM10 statistics for each station and wind sector.

    Minutes are pre-aggregated by hour and sector, which shrinks the join with the hourly PM10 up to 60-fold.
    """
    minutes = col("minutes")
    hourly_counts = (
        series.dropna(subset=["wind_dir", "wind_speed"])
        .groupBy(
            "station_code",
            clock.floor_div(col("minute_no"), 60).alias("hour_no"),
            wind_sector(col("wind_dir"), col("wind_speed")).alias("sector"),
        )
        .agg(count("*").alias("minutes"))
    )
    return (
        hourly_counts.join(
            disable_broadcast(air_by_start_hour.filter(isnotnull("pm10"))),
            ["station_code", "hour_no"],
        )
        .groupBy("station_code", "sector")
        .agg(
            F.sum(minutes).alias("minutes"),
            (
                F.sum(minutes)
                / F.sum(F.sum(minutes)).over(Window.partitionBy("station_code"))
            ).alias("share"),
            (F.sum(minutes * col("pm10")) / F.sum(minutes)).alias("mean_pm10"),
            F.sum(when(col("pm10") > BAD_PM10_THRESHOLD, minutes).otherwise(0)).alias(
                "bad_minutes"
            ),
        )
    )


def estimate_coverage(raw_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct station-minutes and station-days for each month, each year and ``all``.

    The archive is scanned once into fixed-size HyperLogLog sketches per month, which are merged for the years and
    the overall total.
    """
    month = substring("datetime", 1, 7)
    time_keys = {
        "station_minutes": col("datetime"),
        "station_days": substring("datetime", 1, 10),
    }
    sketches = (
        hll_sketch_agg(xxhash64("station_code", key), _SKETCH_BITS).alias(name)
        for name, key in time_keys.items()
    )
    monthly_df = (
        validate_keys(raw_df)
        .accepted.groupBy(month.alias("month"))
        .agg(count("*").alias("rows"), *sketches)
    )
    period_df = (
        monthly_df.withColumn(
            "period", explode(array("month", substring("month", 1, 4), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("rows").alias("readings"),
            *(hll_union_agg(name).alias(name) for name in time_keys),
        )
    )
    # An unmerged sketch's estimate depends on row order. A union with itself makes the estimate deterministic.
    return period_df.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in time_keys}
    )


def _day_no() -> Column:
    return clock.day_of_minute(col("minute_no")).alias("day_no")
