"""Hourly UV from the broadband sensors and its attenuation by cloud cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, when

from daylume.functions import clock
from daylume.functions.grades import season_of_day
from daylume.functions.numbers import non_negative, ratio, to_integer
from daylume.operators.evaluation import compute_once, disable_broadcast
from daylume.sources.sky_files import parse_sky_files
from daylume.sources.uv_files import BANDS, parse_uv_files

CLEAR_SKY = 1
OVERCAST_SKY = 4


def compute_hourly_energy(uv_files: DataFrame) -> DataFrame:
    """Return the maximum valid sums per station and ``hour_no``: ``uva`` in MJ/m², ``uvb`` in kJ/m².

    Aggregating the lines directly, instead of joining the bands first, avoids join fan-out from duplicate files.
    """
    keyed_df = compute_once(
        parse_uv_files(uv_files).accepted,
        station_code=to_integer(col("station_code"), "bigint"),
        hour_no=clock.parse_datehour(col("datehour")),
    )
    energy = non_negative(col("sum"))
    return (
        keyed_df.dropna(subset=["station_code", "hour_no"])
        .groupBy("station_code", "hour_no")
        .agg(
            *(
                F.max(when(col("band") == band, energy)).alias(band.lower())
                for band in BANDS
            )
        )
    )


def compute_hourly_sky(sky_files: DataFrame) -> DataFrame:
    """Return the maximum valid ``sky`` cover code per station and ``hour_no``."""
    valid_df = parse_sky_files(sky_files).accepted.filter(
        col("sky").between(CLEAR_SKY, OVERCAST_SKY)
    )
    return valid_df.groupBy("station_code", "hour_no").agg(F.max("sky").alias("sky"))


def compute_cloud_factors(energy_df: DataFrame, sky_df: DataFrame) -> DataFrame:
    """Compute mean UVA and UVB by season, hour of day and sky cover, and their ratios to the clear-sky means."""
    means = (
        energy_df.dropna(subset=["uva", "uvb"])
        .join(disable_broadcast(sky_df), ["station_code", "hour_no"])
        .groupBy(
            season_of_day(clock.floor_div(col("hour_no"), 24)).alias("season"),
            pmod("hour_no", 24).cast("int").alias("hour"),
            "sky",
        )
        .agg(
            count("*").alias("hours"),
            avg("uva").alias("mean_uva"),
            avg("uvb").alias("mean_uvb"),
        )
    )
    is_clear = col("sky") == CLEAR_SKY
    return means.withColumns(
        {
            f"{band}_factor": ratio_to_baseline(
                is_clear, f"mean_{band}", ["season", "hour"]
            )
            for band in ("uva", "uvb")
        }
    )


def ratio_to_baseline(
    is_baseline: Column, value_col: str, group_cols: Sequence[str]
) -> Column:
    """Divide ``value_col`` by its value in the baseline row of each group. Intended for small summary tables."""
    return ratio(
        col(value_col),
        F.max(when(is_baseline, col(value_col))).over(Window.partitionBy(*group_cols)),
    )
