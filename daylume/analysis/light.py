"""Natural light trends and environmental context, based on the series of one measurement per station and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    substring,
    unix_date,
    when,
    zeroifnull,
)

from daylume.analysis.calendar import with_calendar
from daylume.analysis.spectra import COMMON_GRID, get_latest_per_minute
from daylume.analysis.uv import ratio_to_baseline
from daylume.functions import clock
from daylume.functions.arrays import find_missing_ranges
from daylume.functions.grades import PM10_LIMITS, particulate_level, season_of_day
from daylume.functions.numbers import joules_per_minute, ratio
from daylume.functions.spectra import resample
from daylume.functions.timetext import minute_of_day
from daylume.operators.evaluation import disable_broadcast
from daylume.operators.key_filter import split_by_key_filter
from daylume.operators.median import exact_median
from daylume.operators.reshape import stack_variants
from daylume.operators.timeline import explode_tick_range, join_as_of
from daylume.sources.spectrometer import spectrum, get_timed_spectra
from daylume.workspace import materialize

DOSE_QUANTITIES = ("tuv", "uva", "uvb", "euv", "duv", "auv")
# One standard erythemal dose, in J/m^2.
STANDARD_DOSE = 100.0
# Convert mean power in W/m^2 to hourly energy in the sensors' units: MJ/m^2 for UVA, kJ/m^2 for UVB.
HOURLY_ENERGY_FACTORS = {"uva": 0.0036, "uvb": 3.6}

ENVIRONMENT_QUANTITIES = ("illum", "cct", "swr", "uvi")
ENVIRONMENT_SCHEMA = (
    "station_code bigint, minute string, illum double, cct double, swr double, uvi double, solar_zenith double, "
    "weather_minute string, temperature double, humidity double, pm10 double, pm25 double, sky int, season int, "
    "clean_day int"
)
MAX_WEATHER_AGE_MINUTES = 10


def compute_daily_doses(minutes: DataFrame) -> DataFrame:
    """Compute UV doses in J/m^2 and the peak UV index per station and day. Each measurement counts as one minute."""
    peak_minute = max_by("minute_no", struct("uvi", -col("minute_no")))
    return (
        minutes.groupBy("station_code", _day_no().alias("date"))
        .agg(
            count("*").alias("minutes"),
            *(
                joules_per_minute(F.sum(name)).alias(f"{name}_dose")
                for name in DOSE_QUANTITIES
            ),
            F.max("uvi").alias("peak_uvi"),
            clock.format_minute(peak_minute).alias("peak_minute"),
        )
        .withColumn("date", clock.format_date(col("date")))
    )


def compute_exposure_limits(
    minutes: DataFrame, limit: float = STANDARD_DOSE
) -> DataFrame:
    """Compute each minute's cumulative daily erythemal dose and when an exposure starting then reaches ``limit``.

    Each minute is expanded into two rows: one with the cumulative dose it reached, and one with the cumulative dose at
    which its exposure must end. A running minimum of the minute, in descending dose order, gives the end of each
    exposure, so a day needs one sort rather than a self-join of all its minutes.
    """
    day_window = Window.partitionBy("station_code", "day_no")
    running_window = day_window.orderBy("minute_no")
    dose = joules_per_minute(greatest("euv", lit(0.0)))
    # Capping a minute's dose at the limit changes no end time, and stops an outlier from swamping later doses in the sum.
    capped_dose = least(dose, lit(limit))
    cumulative = minutes.withColumn("day_no", _day_no()).withColumns(
        {
            "dose_so_far": F.sum(dose).over(running_window),
            "after": F.sum(capped_dose).over(running_window),
            "before": zeroifnull(
                F.sum(capped_dose).over(
                    running_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
        }
    )
    dose_levels = {
        False: {"level": col("after")},
        True: {"level": col("before") + limit},
    }
    limit_minute = F.min(when(~col("is_stay"), col("minute_no"))).over(
        day_window.orderBy(desc("level"))
    )
    return (
        cumulative.select("*", stack_variants("is_stay", dose_levels))
        .withColumn("reached", limit_minute)
        .filter("is_stay")
        .withColumn(
            "reached", when(isnotnull("reached"), greatest("reached", "minute_no"))
        )
        .select(
            "station_code",
            clock.minute_column(),
            "dose_so_far",
            clock.format_minute(col("reached")).alias("limit_minute"),
        )
    )


def compute_seasonal_spectra(files: DataFrame, clear_days: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and maximum of irradiance by season, clear-day flag and grid wavelength."""
    resampled = get_timed_spectra(files).select(
        "file_path",
        "station_code",
        "second_no",
        "landed_at",
        resample(spectrum(), COMMON_GRID).alias("points"),
    )
    return (
        with_calendar(get_latest_per_minute(resampled), _day_no(), clear_days)
        .select("season", "clean_day", inline("points"))
        .groupBy("season", "clean_day", "wl")
        .agg(
            count("*").alias("spectra"),
            avg("ird").alias("mean_ird"),
            stddev_samp("ird").alias("sd_ird"),
            F.max("ird").alias("max_ird"),
        )
    )


def filter_clear_days(timestamped: DataFrame, clear_days: DataFrame) -> DataFrame:
    """Keep timestamped measurements from the listed clear days. Apply this first to avoid parsing other spectra."""
    day_no = clock.floor_div(col("second_no"), clock.SECONDS_PER_DAY)
    return timestamped.join(clear_days, day_no == unix_date("clear_date"), "left_semi")


def compute_daily_profile(minutes: DataFrame, slot_minutes: int = 10) -> DataFrame:
    """Aggregate illuminance, colour temperature, short-wavelength ratio and UV index by season and time-of-day slot."""
    keys = ["season", "slot"]
    slot = clock.format_clock(clock.round_down(col("minute_no"), slot_minutes))
    binned = minutes.select(
        season_of_day(_day_no()).alias("season"),
        slot.alias("slot"),
        _day_no().alias("day_no"),
        *ENVIRONMENT_QUANTITIES,
    )
    binned = materialize(binned, "profile")
    means = binned.groupBy(*keys).agg(
        count("*").alias("minutes"),
        count_distinct("day_no").alias("days"),
        *(avg(name).alias(f"mean_{name}") for name in ("illum", "swr", "uvi")),
    )
    return means.join(
        exact_median(binned, keys, "cct", "median_cct"), keys, "left"
    ).select(
        *keys, "minutes", "days", "mean_illum", "median_cct", "mean_swr", "mean_uvi"
    )


def filter_to_measured_hours(
    df: DataFrame, hour_no: Column, minutes: DataFrame
) -> DataFrame:
    """Prefilter ``df`` to the station-hours ``join_environment`` needs for ``minutes``, allowing a few false positives.

    Light is measured at few stations and only by day, so this avoids parsing and shuffling most of a source.
    """
    earliest_hour = clock.floor_div(col("minute_no") - MAX_WEATHER_AGE_MINUTES, 60)
    station_hours = minutes.select(
        "station_code", explode_tick_range(earliest_hour, _hour_no()).alias("hour_no")
    )
    return split_by_key_filter(
        df, ["station_code", hour_no.cast("bigint")], station_hours
    )[0]


def join_environment(
    sunlit_minutes: DataFrame,
    weather: DataFrame,
    air_by_start_hour: DataFrame,
    sky: DataFrame,
    clear_days: DataFrame,
) -> DataFrame:
    """Enrich each measured minute with the matching weather, particulate, sky cover and calendar data.

    Every source is left-joined and has at most one row per join key, so no measurements are dropped or duplicated.
    """
    with_weather = join_as_of(
        sunlit_minutes.select(
            "station_code", "minute_no", *ENVIRONMENT_QUANTITIES, "solar_zenith"
        ),
        weather,
        ["station_code"],
        "minute_no",
        MAX_WEATHER_AGE_MINUTES,
        "weather_minute",
        block=60,
    )
    enriched = (
        with_weather.withColumnRenamed("block", "hour_no")
        .join(disable_broadcast(air_by_start_hour), ["station_code", "hour_no"], "left")
        .join(disable_broadcast(sky), ["station_code", "hour_no"], "left")
    )
    return with_calendar(enriched, _day_no(), clear_days).withColumns(
        {
            "minute": clock.minute_column(),
            "weather_minute": clock.format_minute(col("weather_minute")),
        }
    )


def compute_dust_effect(
    sunlit_minutes: DataFrame, air_by_start_hour: DataFrame, clear_days: DataFrame
) -> DataFrame:
    """Compute mean UV index and colour temperature by PM10 level and solar zenith bin, and UV relative to clean air."""
    zenith = F.round("solar_zenith", 6)
    daytime = (
        sunlit_minutes.filter((zenith >= 0) & (zenith < 90))
        .withColumn("hour_no", _hour_no())
        .join(
            disable_broadcast(air_by_start_hour.filter(isnotnull("pm10"))),
            ["station_code", "hour_no"],
        )
    )
    return (
        with_calendar(daytime, _day_no(), clear_days)
        .groupBy(
            "clean_day",
            (clock.floor_div(zenith, 10) * 10).cast("int").alias("zenith_bin"),
            particulate_level(col("pm10"), PM10_LIMITS).alias("pm10_level"),
        )
        .agg(
            count("*").alias("minutes"),
            avg("uvi").alias("mean_uvi"),
            avg("cct").alias("mean_cct"),
        )
        .withColumn(
            "uvi_factor",
            ratio_to_baseline(
                col("pm10_level") == 1, "mean_uvi", ["clean_day", "zenith_bin"]
            ),
        )
    )


def compute_daylight_coverage(files: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Compute sunrise-to-sunset coverage per station and day. Each collected set holds at most 1,440 minutes."""
    second_no = col("second_no")
    measured_minutes = (
        get_timed_spectra(files)
        .groupBy("station_code", substring("datetime", 1, 10).alias("date"))
        .agg(
            collect_set(
                pmod(clock.floor_div(second_no, 60), clock.MINUTES_PER_DAY)
            ).alias("measured")
        )
    )
    sunrise, sunset = col("rise"), col("set")
    daylight_minutes = (sunset - sunrise + 1).cast("int")
    return (
        sun_times.withColumns(
            {"rise": minute_of_day(sunrise), "set": minute_of_day(sunset)}
        )
        .filter(sunrise <= sunset)
        .join(disable_broadcast(measured_minutes), ["station_code", "date"], "left")
        .withColumn("measured", coalesce("measured", array()))
        .withColumn(
            "lit", F.filter("measured", lambda minute: minute.between(sunrise, sunset))
        )
        .select(
            "station_code",
            "date",
            daylight_minutes.alias("daylight_minutes"),
            array_size("lit").alias("measured_minutes"),
            (array_size("lit") / daylight_minutes).alias("coverage"),
            zeroifnull(
                array_max(find_missing_ranges(col("lit"), sunrise, sunset)["length"])
            )
            .cast("int")
            .alias("longest_gap"),
            (array_size("measured") - array_size("lit")).alias("dark_minutes"),
        )
    )


def compare_uv_index(minutes: DataFrame, published: DataFrame) -> DataFrame:
    """Compare the computed and published UV index per station and day, over the ten-minute slots present in both."""
    slot = clock.round_down(col("minute_no"), 10).alias("minute_no")
    computed_uvi = minutes.groupBy("station_code", slot).agg(avg("uvi").alias("own"))
    return (
        computed_uvi.join(disable_broadcast(published), ["station_code", "minute_no"])
        .groupBy("station_code", _day_no().alias("date"))
        .agg(
            count("*").alias("pairs"),
            avg("own").alias("mean_own"),
            avg("uvi").alias("mean_published"),
            sqrt(avg(F.pow(col("own") - col("uvi"), 2))).alias("rmse"),
            ratio(F.sum("uvi"), F.sum("own")).alias("gain"),
        )
        .withColumn("date", clock.format_date(col("date")))
    )


def compare_uv_bands(minutes: DataFrame, sensor_energy: DataFrame) -> DataFrame:
    """Compare UVA and UVB energy computed from spectra with broadband sensor values, per station and measured hour."""
    computed_energy = minutes.groupBy("station_code", _hour_no().alias("hour_no")).agg(
        count("*").alias("minutes"),
        *(
            (avg(band) * factor).alias(f"own_{band}")
            for band, factor in HOURLY_ENERGY_FACTORS.items()
        ),
    )
    comparison_cols = []
    for band in HOURLY_ENERGY_FACTORS:
        computed = col(f"own_{band}")
        sensor = col(band)
        comparison_cols += [
            computed,
            sensor.alias(f"sensor_{band}"),
            ratio(computed, sensor).alias(f"{band}_ratio"),
        ]
    return computed_energy.join(
        disable_broadcast(sensor_energy), ["station_code", "hour_no"], "left"
    ).select("station_code", clock.datehour_column(), "minutes", *comparison_cols)


def _day_no() -> Column:
    return clock.day_of_minute(col("minute_no"))


def _hour_no() -> Column:
    return clock.floor_div(col("minute_no"), 60)
