"""Functions on a spectrum: an array of points with wavelength ``wl`` (nm) and irradiance ``ird`` (W/m²/nm)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from daylume.functions.arrays import last_wins, let, array_tail
from daylume.functions.numbers import is_finite
from daylume.functions.weights import PUBLISHED_CURVES, ActionCurves

SPECTRUM_TYPE = "array<struct<wl:double,ird:double>>"


def points_from_lines(point_lines: Column) -> Column:
    """Parse tab-separated lines into points.

    The first field is the wavelength and the last is the irradiance. Lines are dropped unless both are finite numbers.
    """

    def parse_point(line: Column) -> Column:
        wl, ird = (
            substring_index(line, "\t", side).try_cast("double") for side in (1, -1)
        )
        return struct(wl.alias("wl"), ird.alias("ird"))

    return F.filter(
        transform(point_lines, parse_point),
        lambda p: is_finite(p["wl"]) & is_finite(p["ird"]),
    )


def spectrum_from_lines(point_lines: Column) -> Column:
    """Parse lines into a spectrum, deduplicating by wavelength and keeping the first position and last irradiance."""
    return last_wins(points_from_lines(point_lines), "wl")


def weighted_spectrum(
    spectrum: Column, weighting: str, curves: ActionCurves = PUBLISHED_CURVES
) -> Column:
    """Multiply each irradiance by the weight at its wavelength. Negative values are kept."""

    def apply_weight(point: Column) -> Column:
        return struct(
            point["wl"].alias("wl"),
            (point["ird"] * curves.weight(weighting, point["wl"])).alias("ird"),
        )

    return transform(spectrum, apply_weight)


def resample(spectrum: Column, grid: range) -> Column:
    """Linearly interpolate the spectrum at the ``grid`` wavelengths that lie within its range.

    Points are sorted by wavelength and negative irradiance is clamped to 0.
    """

    def grid_position(point: Column) -> Column:
        return greatest((point["wl"] - grid.start) / grid.step, lit(-1.0))

    def build_segment(lower: Column, upper: Column) -> Column:
        # The last point has no upper neighbour and covers only its own wavelength.
        last = when(isnull(upper), floor(grid_position(lower))).otherwise(
            ceil(grid_position(upper)) - 1
        )
        return struct(
            greatest(ceil(grid_position(lower)), lit(0)).alias("first"),
            least(last, lit(len(grid) - 1)).alias("last"),
            lower.alias("lower"),
            upper.alias("upper"),
        )

    def resample_segment(segment: Column) -> Column:
        lower, upper = segment["lower"], segment["upper"]
        lower_ird, upper_ird = (
            greatest(point["ird"], lit(0.0)) for point in (lower, upper)
        )

        def interpolate_point(index: Column) -> Column:
            wl = grid.start + index * grid.step
            ird = lower_ird + (upper_ird - lower_ird) * (
                (wl - lower["wl"]) / (upper["wl"] - lower["wl"])
            )
            return struct(
                wl.cast("int").alias("wl"),
                when(wl <= lower["wl"], lower_ird).otherwise(ird).alias("ird"),
            )

        return transform(sequence(segment["first"], segment["last"]), interpolate_point)

    segments = let(
        sort_array(spectrum),
        lambda points: zip_with(points, array_tail(points), build_segment),
    )
    return flatten(
        transform(
            F.filter(segments, lambda s: s["first"] <= s["last"]), resample_segment
        )
    )
