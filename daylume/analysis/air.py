"""Hourly air quality: the validated series of confirmed values and the metrics derived from it.

``hour_no`` marks the end of the measured hour, as in the workbooks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    substring,
    trunc,
    when,
)

from daylume.functions import clock
from daylume.functions.grades import (
    BAD_PM10_THRESHOLD,
    PARTICULATE_LIMITS,
    PM10_LIMITS,
    particulate_level,
    season_of_day,
)
from daylume.functions.numbers import non_negative, ratio, to_number
from daylume.operators.evaluation import compute_once, disable_broadcast
from daylume.operators.latest import get_latest_per_key
from daylume.operators.reshape import stack_variants
from daylume.operators.timeline import (
    find_consecutive_runs,
    explode_tick_range,
    with_trailing_window,
)
from daylume.sources.air_final import AIR_MEASURES, parse_workbook_hour
from daylume.sources.screening import ValidationResult

HOUR_KEY = ["station_code", "hour_no"]
PARTICULATES = tuple(PARTICULATE_LIMITS)
LEVEL_NAMES = ("good", "moderate", "bad", "very_bad")

# Minimum fraction of hours in a window that must have a value for its mean to be reported.
MIN_COVERAGE = 0.75
# Averaging period, in hours, over which each pollutant's limits are defined.
ROLLING_WINDOW_HOURS = {"pm10": 24, "pm25": 24, "o3": 8}

_PERCENTILE_ACCURACY = 2000


def validate_keys(workbook_df: DataFrame) -> ValidationResult:
    """Add ``hour_no`` and reject rows with a missing station or an invalid hour."""
    rejection_rules = {
        "no station": isnull("station_code"),
        "unreadable hour": isnull("hour_no"),
    }
    return ValidationResult.by(
        compute_once(workbook_df, hour_no=parse_workbook_hour()),
        rejection_rules,
        workbook_df.columns,
    )


def build_hourly_series(
    workbook_df: DataFrame,
    columns: Sequence[str] = ("location", *AIR_MEASURES),
    by_start: bool = False,
) -> DataFrame:
    """Deduplicate to one row per station and hour, taking each column's maximum valid value at the latest ``issued_at``.

    A revision overrides earlier issues even where its value is null. If ``by_start`` is set, the result is keyed and
    partitioned by start hour (see ``rekey_by_start_hour``).
    """

    def get_latest_value(name: str) -> Column:
        value = non_negative(col(name)) if name in AIR_MEASURES else col(name)
        return F.max(struct("issued_at", value.alias("value")))["value"].alias(name)

    valid_df = validate_keys(workbook_df).accepted
    valid_df = rekey_by_start_hour(valid_df) if by_start else valid_df
    return valid_df.groupBy(*HOUR_KEY).agg(
        F.max("issued_at").alias("issued_at"), *map(get_latest_value, columns)
    )


def rekey_by_start_hour(series_df: DataFrame) -> DataFrame:
    """Shift ``hour_no`` to the start of the measured hour, which is the join key for minute-level data."""
    return series_df.withColumn("hour_no", col("hour_no") - 1)


def build_provisional_series(
    realtime_df: DataFrame, measures: Sequence[str] = AIR_MEASURES
) -> DataFrame:
    """Return the latest realtime record for each station and hour, with the measures parsed as numbers."""
    versions_df = realtime_df.select(
        *HOUR_KEY, "fetched_at", "reply_id", "position", *measures
    )
    latest_df = get_latest_per_key(
        versions_df, HOUR_KEY, ["fetched_at", "reply_id", -col("position")]
    ).drop("position")
    parsed_df = compute_once(
        latest_df, **{name: to_number(col(name)) for name in measures}
    )
    return parsed_df.withColumns({name: non_negative(col(name)) for name in measures})


def compute_daily_summary(
    series_df: DataFrame, pollutants: Sequence[str] = PARTICULATES
) -> DataFrame:
    """Compute each pollutant's measured hours, maximum, mean and level per station and ``day_no``.

    The mean and level are null for days below ``MIN_COVERAGE``.
    """
    grouped_by_day = rekey_by_start_hour(series_df).groupBy(
        "station_code", clock.floor_div(col("hour_no"), 24).alias("day_no")
    )
    return grouped_by_day.agg(
        *(count(name).cast("int").alias(f"{name}_hours") for name in pollutants),
        *(
            when(count(name) >= MIN_COVERAGE * 24, avg(name)).alias(f"{name}_mean")
            for name in pollutants
        ),
        *(F.max(name).alias(f"{name}_max") for name in pollutants),
    ).withColumns(
        {
            f"{name}_level": particulate_level(
                col(f"{name}_mean"), PARTICULATE_LIMITS[name]
            )
            for name in pollutants
        }
    )


def compute_rolling_means(series_df: DataFrame) -> DataFrame:
    """Compute trailing means over ``ROLLING_WINDOW_HOURS``.

    Window frames are time-based, so missing hours never pull in older values.
    """
    output_names = {
        measure: f"{measure}_{hours}h"
        for measure, hours in ROLLING_WINDOW_HOURS.items()
    }

    def build_mean_columns(window: WindowSpec) -> dict[str, Column]:
        def rolling_mean(measure: str, hours: int) -> Column:
            frame = window.rangeBetween(1 - hours, 0)
            return when(
                count(measure).over(frame) >= MIN_COVERAGE * hours,
                avg(measure).over(frame),
            )

        return {
            output_names[measure]: rolling_mean(measure, hours)
            for measure, hours in ROLLING_WINDOW_HOURS.items()
        }

    rolling_df = with_trailing_window(
        series_df,
        ["station_code"],
        "hour_no",
        max(ROLLING_WINDOW_HOURS.values()) - 1,
        build_mean_columns,
    )
    return rolling_df.select(
        "station_code", clock.datehour_column(), *output_names.values()
    )


def detect_pollution_episodes(
    series_df: DataFrame, threshold: float = BAD_PM10_THRESHOLD, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a station's PM10 exceeded ``threshold``."""
    exceedances_df = series_df.filter(col("pm10") > threshold).select(
        *HOUR_KEY,
        "pm10",
        struct("pm10", (-col("hour_no")).alias("earliness")).alias("peak"),
    )
    runs_df = find_consecutive_runs(
        exceedances_df, ["station_code"], "hour_no", {"pm10": F.sum, "peak": F.max}
    )
    return runs_df.filter(col("length") >= min_hours).select(
        "station_code",
        clock.format_datehour(col("first")).alias("first_datehour"),
        clock.format_datehour(col("last")).alias("last_datehour"),
        col("length").alias("hours"),
        (col("pm10") / col("length")).alias("mean_pm10"),
        col("peak.pm10").alias("peak_pm10"),
        clock.format_datehour(-col("peak.earliness")).alias("peak_datehour"),
    )


def rollup_by_location(series_df: DataFrame) -> DataFrame:
    """Aggregate PM10 by location and month, by location, and overall.

    The data is pre-aggregated to station-months so that the rollup expands only those rows.
    """
    level = particulate_level(col("pm10"), PM10_LIMITS)
    level_hour_cols = [f"{name}_hours" for name in LEVEL_NAMES]
    month = trunc(clock.calendar_date(clock.floor_div(col("hour_no"), 24)), "month")
    station_months_df = (
        series_df.filter(isnotnull("pm10"))
        .fillna({"location": ""})
        .groupBy("location", month.alias("month"), "station_code")
        .agg(
            count("*").alias("hours"),
            F.sum("pm10").alias("total"),
            *(
                count_if(level == level_no).alias(name)
                for level_no, name in enumerate(level_hour_cols, start=1)
            ),
        )
    )
    totals_df = station_months_df.rollup("location", "month").agg(
        count_distinct("station_code").alias("stations"),
        *(F.sum(name).alias(name) for name in ("hours", "total", *level_hour_cols)),
    )
    return totals_df.select(
        when(isnull("location"), "all")
        .when(isnull("month"), "location")
        .otherwise("month")
        .alias("scope"),
        coalesce("location", lit("*")).alias("location"),
        coalesce(substring(col("month").cast("string"), 1, 7), lit("*")).alias(
            "year_month"
        ),
        "stations",
        "hours",
        (col("total") / col("hours")).alias("mean_pm10"),
        *level_hour_cols,
    )


def interpolate_gaps(
    series_df: DataFrame, measure: str = "pm10", max_gap: int = 3
) -> DataFrame:
    """Return observed values plus linear interpolations, flagged ``filled``, for gaps of up to ``max_gap`` hours."""
    hour, value = col("hour_no"), col(measure)
    observed_df = with_trailing_window(
        series_df.filter(isnotnull(measure)).select(*HOUR_KEY, measure),
        ["station_code"],
        "hour_no",
        max_gap + 1,
        lambda window: {
            "span": hour - lag(hour).over(window),
            "before": lag(value).over(window),
        },
    )
    span = col("span")
    prev_value = col("before")
    offset = col("back")
    hours_to_fill = when(span <= max_gap + 1, span - 1).otherwise(0)
    return observed_df.withColumn(
        "back", explode_tick_range(lit(0), hours_to_fill)
    ).select(
        "station_code",
        clock.format_datehour(hour - offset).alias("datehour"),
        when(offset == 0, value)
        .otherwise(prev_value + (value - prev_value) * (span - offset) / span)
        .alias(measure),
        (offset > 0).alias("filled"),
    )


def compute_provisional_errors(
    provisional_df: DataFrame, confirmed_df: DataFrame
) -> DataFrame:
    """Compute error metrics of realtime values against confirmed values, per station and particulate."""
    realtime_df = provisional_df.select(*HOUR_KEY, struct(*PARTICULATES).alias("early"))
    errors = {
        name: {"error": col(f"early.{name}") - col(name)} for name in PARTICULATES
    }
    return (
        confirmed_df.join(disable_broadcast(realtime_df), HOUR_KEY)
        .select("station_code", stack_variants("pollutant", errors))
        .filter(isnotnull("error"))
        .groupBy("station_code", "pollutant")
        .agg(
            count("*").alias("pairs"),
            count_if(col("error") != 0).alias("changed"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            F.max(F.abs("error")).alias("max_error"),
        )
    )


def compute_neighbour_estimates(
    series_df: DataFrame, neighbours_df: DataFrame, min_km: float = 0.1
) -> DataFrame:
    """Compare each station-hour's PM10 with the inverse-square-distance weighted mean of its neighbours for that hour.

    Each reading is fanned out to its own station and to every station that lists it as a neighbour, then combined in
    a single aggregation. This scans the series once and avoids a self-join.
    """
    weight = F.pow(greatest("km", lit(min_km)), -2)
    targets_df = neighbours_df.groupBy(col("neighbour_code").alias("lender")).agg(
        collect_list(struct("station_code", weight.alias("weight"))).alias("borrowers")
    )
    self_target = array(
        struct("station_code", lit(None).cast("double").alias("weight"))
    )
    is_own_reading = isnull("weight")
    neighbour_weight = when(isnotnull("pm10"), col("weight"))
    return (
        series_df.join(targets_df, col("station_code") == col("lender"), "left")
        .select(
            "hour_no",
            "pm10",
            inline(coalesce(concat(self_target, "borrowers"), self_target)),
        )
        .groupBy(*HOUR_KEY)
        .agg(
            bool_or(is_own_reading).alias("measured"),
            F.max(when(is_own_reading, col("pm10"))).alias("own"),
            count(neighbour_weight).cast("int").alias("neighbours"),
            (F.sum(neighbour_weight * col("pm10")) / F.sum(neighbour_weight)).alias(
                "estimate"
            ),
        )
        .filter("measured")
        .select(
            "station_code",
            clock.datehour_column(),
            col("own").alias("pm10"),
            "neighbours",
            "estimate",
        )
        .withColumn("ratio", ratio(col("pm10"), col("estimate")))
    )


def compute_yearly_percentiles(
    series_df: DataFrame, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Approximate each particulate's percentiles by location and year using mergeable sketches (rank error <= 0.05%)."""
    year = F.year(clock.calendar_date(clock.floor_div(col("hour_no"), 24)))
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    unpivoted_values = stack_variants(
        "pollutant", {name: {"value": col(name)} for name in PARTICULATES}
    )
    return (
        series_df.fillna({"location": ""})
        .select("location", year.alias("year"), unpivoted_values)
        .filter(isnotnull("value"))
        .groupBy("location", "year", "pollutant")
        .agg(count("*").alias("hours"), estimates.alias("estimates"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("location", "year", "pollutant", "percent", "hours", "estimate")
    )


def compute_background_levels(
    series_df: DataFrame, num_stddevs: float = 2.0, tolerance: float = 1e-6
) -> DataFrame:
    """Estimate background PM10 per station and season by iterative sigma clipping of high outliers.

    Only the upper tail is clipped, so the remaining set is always all values up to some ceiling. Cumulative sums over
    the distinct values give the mean and cutoff for every candidate ceiling, and a single descending fold over the
    candidates reproduces all clipping iterations. The data is scanned once regardless of the iteration count. The
    candidate array has one entry per distinct value for a station and season, at most 2,208 per year of data.
    """
    group_keys = ["station_code", "season"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("ceiling")
    # Compute moments around the group minimum to avoid precision loss in the variance of near-constant series.
    shifted_value = col("ceiling") - col("least")
    hours = col("hours")
    mean = col("mean")
    mean_square = col("mean_square")
    cutoff = (
        col("least")
        + mean
        + num_stddevs * sqrt(greatest(mean_square - mean * mean, lit(0.0)))
        + tolerance
    )
    candidate = struct(
        "ceiling",
        "kept",
        (col("least") + mean).alias("background"),
        cutoff.alias("cutoff"),
    )
    candidates_df = (
        series_df.filter(isnotnull("pm10"))
        .withColumn("season", season_of_day(clock.floor_div(col("hour_no"), 24)))
        .groupBy(*group_keys, col("pm10").alias("ceiling"))
        .agg(count("*").alias("hours"))
        .withColumns(
            {
                "least": F.min("ceiling").over(cumulative_window),
                "kept": F.sum(hours).over(cumulative_window),
            }
        )
        .withColumns(
            {
                "mean": F.sum(hours * shifted_value).over(cumulative_window)
                / col("kept"),
                "mean_square": F.sum(hours * shifted_value * shifted_value).over(
                    cumulative_window
                )
                / col("kept"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(hours).alias("hours"),
            sort_array(collect_list(candidate), asc=False).alias("candidates"),
        )
    )

    def apply_clip_step(acc: Column, entry: Column) -> Column:
        is_next_ceiling = (acc["ceiling"] > acc["cutoff"]) & (
            entry["ceiling"] <= acc["cutoff"]
        )
        return when(
            is_next_ceiling, entry.withField("rounds", acc["rounds"] + 1)
        ).otherwise(acc)

    converged = aggregate(
        "candidates", get("candidates", 0).withField("rounds", lit(0)), apply_clip_step
    )
    return candidates_df.withColumn("settled", converged).select(
        *group_keys,
        "hours",
        "settled.kept",
        "settled.rounds",
        "settled.background",
        "settled.ceiling",
    )
