"""Irradiance integrated over wavelength bands."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from daylume.functions.arrays import array_literal, let
from daylume.functions.weights import PUBLISHED_CURVES, WEIGHTINGS, ActionCurves

INTEGRATION_RULES = ("rect", "trapezoid")


@dataclass(frozen=True)
class Band:
    """An integral of weighted irradiance from ``left`` to ``right`` nm.

    The integral is a sum over steps, the intervals between adjacent points. A step belongs to the band in which it
    starts and is not clipped at the band's edges, so adjacent bands add up exactly.
    """

    left: float
    right: float
    weighting: str = "none"
    rule: str = "trapezoid"

    def __post_init__(self):
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"unknown weighting {self.weighting!r}; choose from {WEIGHTINGS}"
            )
        if self.rule not in INTEGRATION_RULES:
            raise ValueError(
                f"unknown rule {self.rule!r}; choose from {INTEGRATION_RULES}"
            )

    def holds(self, wl: Column) -> Column:
        """Return whether a step that starts at ``wl`` belongs to the band."""
        return (wl >= self.left) & (wl < self.right)

    def covers(self, other: Band) -> bool:
        """Return whether ``other`` lies within this band and uses the same weighting and integration rule."""
        same_method = (self.weighting, self.rule) == (other.weighting, other.rule)
        return same_method and self.left <= other.left and other.right <= self.right

    def area(self, width: Column, start_height: Column, end_height: Column) -> Column:
        """Compute the area under one step using the band's integration rule."""
        return (
            width * start_height
            if self.rule == "rect"
            else width * (start_height + end_height) / 2
        )


def step_count(spectrum: Column, include_last: bool = False) -> Column:
    """Return the number of steps to integrate. The last is excluded by default, to match existing tables."""
    return greatest(array_size(spectrum) - (1 if include_last else 2), lit(0))


def band_integrals(
    spectrum: Column,
    bands: Mapping[str, Band],
    curves: ActionCurves = PUBLISHED_CURVES,
    include_last: bool = False,
) -> Column:
    """Return a struct with the integral over each named band, in W/m², or null for an empty spectrum.

    Steps with a negative irradiance at either end are skipped as detector noise. The integrals are computed within
    each row, which suits queries that keep the spectrum column. If only the integrals are needed,
    :func:`daylume.operators.integration.integrate_bands` is faster.
    """
    sub_bands = _split_disjoint_bands(bands.values())

    def sum_band(band: Band, areas: Column) -> Column:
        return sum(
            (areas[i] for i, sub_band in enumerate(sub_bands) if band.covers(sub_band)),
            lit(0.0),
        )

    sub_areas = let(
        _sorted_steps(spectrum, include_last),
        lambda steps: _integrate_disjoint_bands(steps, sub_bands, curves),
    )
    totals = let(
        sub_areas,
        lambda areas: struct(
            *(sum_band(band, areas).alias(name) for name, band in bands.items())
        ),
    )
    return when(array_size(spectrum) > 0, totals)


def _split_disjoint_bands(bands: Collection[Band]) -> list[Band]:
    """Split overlapping bands into disjoint sub-bands, so each step is integrated once per weighting and rule."""
    sub_bands = []
    for method in dict.fromkeys((band.weighting, band.rule) for band in bands):
        edges = {
            edge
            for band in bands
            if (band.weighting, band.rule) == method
            for edge in (band.left, band.right)
        }
        sub_bands += [
            Band(left, right, *method) for left, right in pairwise(sorted(edges))
        ]
    return [
        sub_band
        for sub_band in sub_bands
        if any(band.covers(sub_band) for band in bands)
    ]


def _sorted_steps(spectrum: Column, include_last: bool) -> Column:
    """Return the steps with non-negative irradiance at both ends, sorted by start wavelength."""

    def build_step(start: Column, end: Column) -> Column:
        fields = {
            "wl": start["wl"],
            "ird": start["ird"],
            "end_wl": end["wl"],
            "end_ird": end["ird"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    num_steps = step_count(spectrum, include_last)
    steps = zip_with(
        F.slice(spectrum, 1, num_steps), F.slice(spectrum, 2, num_steps), build_step
    )
    return sort_array(
        F.filter(steps, lambda step: (step["ird"] >= 0) & (step["end_ird"] >= 0))
    )


def _integrate_disjoint_bands(
    steps: Column, bands: Sequence[Band], curves: ActionCurves
) -> Column:
    """Return an array with the integral over each band.

    Each band maps to a contiguous slice of the sorted steps. The slice bounds are found by sorting the band edges
    together with the steps' start wavelengths.
    """
    edges = sorted({float(edge) for band in bands for edge in (band.left, band.right)})

    def integrate_slices(merged: Column) -> Column:
        starts = {
            edge: (array_position(merged, edge) - i).cast("int")
            for i, edge in enumerate(edges)
        }
        slices = {
            band: F.slice(
                steps, starts[band.left], starts[band.right] - starts[band.left]
            )
            for band in bands
        }
        return array(
            *(
                _total_area(band_steps, band, curves)
                for band, band_steps in slices.items()
            )
        )

    return let(sort_array(concat(steps["wl"], array_literal(edges))), integrate_slices)


def _total_area(steps: Column, band: Band, curves: ActionCurves) -> Column:
    def add_step_area(acc: Column, step: Column) -> Column:
        start_height = step["ird"] * curves.weight(band.weighting, step["wl"])
        end_height = step["end_ird"] * curves.weight(band.weighting, step["end_wl"])
        return acc + band.area(step["end_wl"] - step["wl"], start_height, end_height)

    return aggregate(steps, lit(0.0), add_step_area)
