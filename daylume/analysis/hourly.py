"""Align all sources to an hourly grain and compute correlations between their measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    isnotnull,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    stddev_pop,
    when,
)

from daylume.analysis.air import HOUR_KEY, rekey_by_start_hour
from daylume.functions import clock
from daylume.functions.arrays import array_literal
from daylume.functions.grades import season_of_day
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.reshape import union_all

AIR_COLUMNS = ("pm10", "pm25", "o3")
WEATHER_COLUMNS = ("temperature", "humidity", "wind_speed")
MEASURES = (*AIR_COLUMNS, *WEATHER_COLUMNS, "sum_uva", "sum_uvb", "uvi", "sky")
STATION_HOUR_SCHEMA = (
    "station_code bigint, datehour string, pm10 double, pm25 double, o3 double, air_source string, "
    "temperature double, humidity double, wind_speed double, weather_rows bigint, sum_uva double, sum_uvb double, "
    "uvi double, sky int"
)

# Minimum sample size and per-measure standard deviation required to report a correlation.
MIN_PAIRS = 3
MIN_DEVIATION = 1e-6


def station_hours(
    confirmed_air: DataFrame,
    provisional_air: DataFrame,
    weather_minutes: DataFrame,
    uv_energy: DataFrame,
    uv_index: DataFrame,
    sky: DataFrame,
) -> DataFrame:
    """Return one row per station and ``hour_no`` (start of the hour) for which any source has a value.

    A confirmed air row overrides the entire provisional row. Confirmed air is the largest hourly series, so its
    existing partitioning is preserved. The other sources are unioned and aggregated on its end-of-hour key, which
    co-partitions them with it. Both sides of the full outer join then have one row per station and hour, so no hours
    are dropped or duplicated.
    """
    hour_no = clock.floor_div(col("minute_no"), 60).alias("hour_no")

    def group_by_hour(df: DataFrame) -> GroupedData:
        return df.filter(isnotnull("station_code")).groupBy(*HOUR_KEY)

    def build_max_aggs(source: str) -> list[Column]:
        return [F.max(name).alias(f"{source}_{name}") for name in AIR_COLUMNS]

    def prefer_confirmed(confirmed_value: Column, realtime_value: Column) -> Column:
        return when(isnotnull("source"), confirmed_value).when(
            col("realtime"), realtime_value
        )

    start_keyed_dfs = [
        weather_minutes.select(
            "station_code", hour_no, lit(True).alias("weather"), *WEATHER_COLUMNS
        ),
        uv_energy.select(*HOUR_KEY, "uva", "uvb"),
        uv_index.select("station_code", hour_no, "uvi"),
        sky.select(*HOUR_KEY, "sky"),
    ]
    end_keyed_dfs = [
        provisional_air.select(*HOUR_KEY, lit(True).alias("realtime"), *AIR_COLUMNS),
        union_all(start_keyed_dfs).withColumn("hour_no", col("hour_no") + 1),
    ]
    other_sources_df = group_by_hour(union_all(end_keyed_dfs)).agg(
        F.max("realtime").alias("realtime"),
        *build_max_aggs("realtime"),
        *(avg(name).alias(name) for name in (*WEATHER_COLUMNS, "uvi")),
        count("weather").alias("weather_rows"),
        F.max("uva").alias("sum_uva"),
        F.max("uvb").alias("sum_uvb"),
        F.max("sky").alias("sky"),
    )
    confirmed_df = group_by_hour(confirmed_air.withColumn("source", lit("final"))).agg(
        F.max("source").alias("source"), *build_max_aggs("final")
    )
    joined_df = rekey_by_start_hour(
        confirmed_df.join(disable_broadcast(other_sources_df), HOUR_KEY, "full")
    )
    return joined_df.select(
        *HOUR_KEY,
        *(
            prefer_confirmed(col(f"final_{name}"), col(f"realtime_{name}")).alias(name)
            for name in AIR_COLUMNS
        ),
        prefer_confirmed(col("source"), lit("realtime")).alias("air_source"),
        *WEATHER_COLUMNS,
        "uvi",
        coalesce("weather_rows", lit(0)).alias("weather_rows"),
        "sum_uva",
        "sum_uvb",
        "sky",
    ).filter(isnotnull(coalesce(*MEASURES)))


def correlations(hourly_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute pairwise Pearson correlations by season and hour of day, over rows where both measures are non-null."""
    measure_pairs = list(combinations(sorted(measures), 2))
    value_pairs = array(*(array(a, b).cast("array<double>") for a, b in measure_pairs))
    season = season_of_day(clock.floor_div(col("hour_no"), 24)).alias("season")
    pairs_df = hourly_df.select(
        season, pmod("hour_no", 24).cast("int").alias("hour"), posexplode(value_pairs)
    )

    a, b = col("col")[0], col("col")[1]
    is_computable = (count("*") >= MIN_PAIRS) & (
        least(stddev_pop(a), stddev_pop(b)) >= MIN_DEVIATION
    )
    coefficient = nanvl(
        when(is_computable, covar_pop(a, b) / stddev_pop(a) / stddev_pop(b)), lit(None)
    )
    pair_names = get(array_literal(measure_pairs, "array<array<string>>"), "pos")
    return (
        pairs_df.filter(isnotnull(a) & isnotnull(b))
        .groupBy("season", "hour", "pos")
        .agg(count("*").alias("pairs"), coefficient.alias("correlation"))
        .select(
            "season",
            "hour",
            pair_names[0].alias("measure_a"),
            pair_names[1].alias("measure_b"),
            "pairs",
            "correlation",
        )
    )
