"""Daily sun times and per-minute solar altitude, derived from the crawled almanac pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from daylume.functions import clock
from daylume.functions.angles import solar_zenith
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.latest import get_latest_per_key
from daylume.operators.timeline import explode_day_range, explode_tick_range
from daylume.sources.sun_pages import (
    TIME_SPAN_NAMES,
    parse_hourly_pages,
    parse_minutely_pages,
    parse_riseset_pages,
)


def get_daily_times(riseset_pages: DataFrame) -> DataFrame:
    """Return one row per station and ``date``, taken from the latest valid page."""
    valid_pages = parse_riseset_pages(riseset_pages).accepted
    versions = valid_pages.select(
        "station_code", "date", *TIME_SPAN_NAMES, "fetched_at", "page_id"
    )
    return get_latest_per_key(
        versions, ["station_code", "date"], ["fetched_at", "page_id"]
    ).drop("fetched_at", "page_id")


def find_missing_days(
    riseset_pages: DataFrame, first_date: str, last_date: str
) -> DataFrame:
    """Return the days in a range for which a crawled station has no valid page, with the ``attempts`` so far."""
    fetch_status = (
        parse_riseset_pages(riseset_pages)
        .rows.groupBy(
            "station_code", unix_date("page_date").cast("bigint").alias("day_no")
        )
        .agg(count("*").alias("attempts"), bool_or(isnull("reason")).alias("loaded"))
    )
    stations = riseset_pages.select("station_code").distinct()
    return (
        stations.withColumn("day_no", explode_day_range(first_date, last_date))
        .join(disable_broadcast(fetch_status), ["station_code", "day_no"], "left")
        .fillna({"attempts": 0, "loaded": False})
        .filter(~col("loaded"))
        .select("station_code", clock.date_column(), "attempts")
    )


def find_missing_minutes(minutely_pages: DataFrame) -> DataFrame:
    """Return the minutes with no valid page between the first and last requested minute of each station-day."""
    fetch_status = (
        parse_minutely_pages(minutely_pages)
        .rows.filter(isnotnull("minute_no"))
        .groupBy("station_code", "minute_no")
        .agg(count("*").alias("attempts"), bool_or(isnull("reason")).alias("loaded"))
        .withColumnRenamed("minute_no", "asked")
    )
    requested_minute = col("asked")
    day_window = Window.partitionBy(
        "station_code", clock.day_of_minute(requested_minute)
    ).orderBy(requested_minute)
    is_requested = col("minute_no") == requested_minute
    return (
        fetch_status.withColumn(
            "until",
            coalesce(lead(requested_minute).over(day_window) - 1, requested_minute),
        )
        .withColumn("minute_no", explode_tick_range(requested_minute, col("until")))
        .filter(~(is_requested & col("loaded")))
        .select(
            "station_code",
            clock.minute_column(),
            (col("attempts") * is_requested.cast("int")).alias("attempts"),
        )
    )


def with_sun_position(
    df: DataFrame, minutely_pages: DataFrame, hourly_pages: DataFrame
) -> DataFrame:
    """Add the sun's ``altitude`` and ``solar_zenith`` at each row's station and ``minute_no``, and their ``source``.

    Uses the minutely page if there is one, and otherwise interpolates linearly between the adjacent hourly positions.
    If several pages cover the same time, the most recently captured one is used.
    """
    versioned_altitude = struct("page_id", "signed_altitude")
    minutely_altitudes = (
        parse_minutely_pages(minutely_pages)
        .accepted.groupBy("station_code", "minute_no")
        .agg(F.max(versioned_altitude)["signed_altitude"].alias("exact"))
    )
    # Each hourly position is the start of its own hour and the end of the previous one, so one join gets both bounds.
    hours_back = col("hours_back")
    hourly_bounds = (
        parse_hourly_pages(hourly_pages)
        .accepted.withColumn("hours_back", explode(lit([0, 1])))
        .groupBy("station_code", (col("hour_no") - hours_back).alias("sun_hour"))
        .agg(
            F.max(when(hours_back == 0, versioned_altitude))["signed_altitude"].alias(
                "opening"
            ),
            F.max(when(hours_back == 1, versioned_altitude))["signed_altitude"].alias(
                "closing"
            ),
        )
    )
    minute = pmod("minute_no", 60)
    start_alt = col("opening")
    interpolated = when(minute == 0, start_alt).otherwise(
        start_alt + (col("closing") - start_alt) * minute / 60
    )
    source = (
        when(isnotnull("exact"), "minutely")
        .when(isnotnull(interpolated), "hourly")
        .otherwise("none")
    )
    return (
        df.join(
            disable_broadcast(minutely_altitudes), ["station_code", "minute_no"], "left"
        )
        .withColumn("sun_hour", clock.floor_div(col("minute_no"), 60))
        .join(disable_broadcast(hourly_bounds), ["station_code", "sun_hour"], "left")
        .select(
            *df.columns,
            source.alias("source"),
            coalesce("exact", interpolated).alias("altitude")
        )
        .withColumn("solar_zenith", solar_zenith(col("altitude")))
    )
