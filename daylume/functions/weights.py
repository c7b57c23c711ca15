"""Action spectra: per-wavelength weights for erythema (sunburn), vitamin D synthesis and the actinic UV hazard."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    floor,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from daylume.functions.arrays import array_literal

WEIGHTINGS = ("none", "ery", "vitd", "actinic_uv")

_MAX_LOOKUP_CELLS = 4096


def erythemal(wl: Column) -> Column:
    """Return the CIE erythemal weight. ``floor(wl)`` selects the branch, which is evaluated at the exact wavelength."""
    return (
        when((wl < 250) | (wl >= 401), 0.0)
        .when(wl < 299, 1.0)
        .otherwise(
            F.pow(
                10.0, when(wl < 329, 0.094 * (298 - wl)).otherwise(0.015 * (140 - wl))
            )
        )
    )


@dataclass(frozen=True)
class ActionCurve:
    """A weighting function defined by ``knots``, a mapping from wavelength in nm to weight.

    Knots are embedded in the query plan as array literals, so weighting a point is an index lookup and needs no join.
    """

    knots: Mapping[float, float]

    def interpolated(self, wl: Column) -> Column:
        """Interpolate linearly between knots with lower <= wl < upper. Returns 0 elsewhere, including the last knot."""
        if len(self.knots) < 2:
            return _zero(wl)
        wavelengths, weights = zip(*sorted(self.knots.items()))
        slopes = (
            (weights[i + 1] - weights[i]) / (wavelengths[i + 1] - wavelengths[i])
            for i in range(len(weights) - 1)
        )
        lower_index = self._knot_at_or_below(wl)
        delta = get(array_literal(slopes), lower_index) * (
            wl - get(array_literal(wavelengths), lower_index)
        )
        in_range = (wl >= wavelengths[0]) & (wl < wavelengths[-1])
        return when(
            in_range, get(array_literal(weights), lower_index) + delta
        ).otherwise(_zero(wl))

    def stepped(self, wl: Column) -> Column:
        """Return the weight of the knot at exactly ``floor(wl)``, or 0 if there is none."""
        if not self.knots:
            return _zero(wl)
        weight_map = map_from_arrays(
            array_literal(self.knots), array_literal(self.knots.values())
        )
        return coalesce(try_element_at(weight_map, floor(wl).cast("double")), _zero(wl))

    def _knot_at_or_below(self, wl: Column) -> Column:
        """Return the index of the last knot at or below ``wl``.

        A lookup table of fixed-width cells gives the last knot at or before the start of the cell containing ``wl``.
        The index is then advanced by the number of knots inside that cell that do not exceed ``wl``.
        """
        wavelengths = sorted(self.knots)
        width = math.ceil((wavelengths[-1] - wavelengths[0]) / _MAX_LOOKUP_CELLS)
        cells = range(
            math.floor(wavelengths[0] / width), math.floor(wavelengths[-1] / width) + 1
        )
        index_by_cell = array_literal(
            (bisect_right(wavelengths, cell * width) - 1 for cell in cells),
            "array<int>",
        )
        start_index = get(index_by_cell, (floor(wl / width) - cells[0]).cast("int"))
        inner_knot_counts = Counter(
            knot // width for knot in wavelengths if knot % width
        )
        if not inner_knot_counts:
            return start_index
        next_knots = F.slice(
            array_literal(wavelengths), start_index + 2, max(inner_knot_counts.values())
        )
        return start_index + array_size(F.filter(next_knots, lambda knot: knot <= wl))


@dataclass(frozen=True)
class ActionCurves:
    """The two tabulated weightings. The erythemal weighting is a formula and needs no lookup table."""

    vitd: ActionCurve
    actinic_uv: ActionCurve

    def weight(self, weighting: str, wl: Column) -> Column:
        """Return the weight at ``wl`` for ``weighting``, which must be one of ``WEIGHTINGS``."""
        match weighting:
            case "none":
                return lit(1.0)
            case "ery":
                return erythemal(wl)
            case "vitd":
                return self.vitd.interpolated(wl)
            case "actinic_uv":
                return self.actinic_uv.interpolated(wl)
        raise ValueError(f"unknown weighting {weighting!r}; choose from {WEIGHTINGS}")


def _zero(wl: Column) -> Column:
    return when(isnotnull(wl), 0.0)


# The action spectrum for previtamin D3 in human skin (CIE 174:2006): one weight for each nm from 252 to 330.
_VITAMIN_D_WEIGHTS = (
    0.036,
    0.039,
    0.043,
    0.047,
    0.051,
    0.056,
    0.061,
    0.066,
    0.075,
    0.084,
    0.093,
    0.102,
    0.112,
    0.122,
    0.133,
    0.146,
    0.160,
    0.177,
    0.195,
    0.216,
    0.238,
    0.263,
    0.289,
    0.317,
    0.346,
    0.376,
    0.408,
    0.440,
    0.474,
    0.543,
    0.583,
    0.617,
    0.652,
    0.689,
    0.725,
    0.763,
    0.805,
    0.842,
    0.878,
    0.903,
    0.928,
    0.952,
    0.976,
    0.983,
    0.990,
    0.996,
    1.000,
    0.977,
    0.951,
    0.917,
    0.878,
    0.771,
    0.701,
    0.634,
    0.566,
    0.488,
    0.395,
    0.306,
    0.220,
    0.156,
    0.119,
    0.083,
    0.049,
    0.034,
    0.020,
    0.0141,
    0.00976,
    0.00652,
    0.00436,
    0.00292,
    0.00195,
    0.00131,
    0.000873,
    0.000584,
    0.000390,
    0.000261,
    0.000175,
    0.000117,
    0.000078,
)

# The actinic UV hazard function (IEC 62471): wavelengths in nm and their corresponding weights.
_ACTINIC_WAVELENGTHS = (
    200,
    205,
    210,
    215,
    220,
    225,
    230,
    235,
    240,
    245,
    250,
    254,
    255,
    260,
    265,
    270,
    275,
    280,
    285,
    290,
    295,
    297,
    300,
    303,
    305,
    308,
    310,
    313,
    315,
    316,
    317,
    318,
    319,
    320,
    322,
    323,
    325,
    328,
    330,
    333,
    335,
    340,
    345,
    350,
    355,
    360,
    365,
    370,
    375,
    380,
    385,
    390,
    395,
    400,
)
_ACTINIC_WEIGHTS = (
    0.030,
    0.051,
    0.075,
    0.095,
    0.120,
    0.150,
    0.190,
    0.240,
    0.300,
    0.360,
    0.430,
    0.500,
    0.520,
    0.650,
    0.810,
    1.000,
    0.960,
    0.880,
    0.770,
    0.640,
    0.540,
    0.460,
    0.300,
    0.120,
    0.060,
    0.026,
    0.015,
    0.006,
    0.003,
    0.0024,
    0.002,
    0.0016,
    0.0012,
    0.001,
    0.00067,
    0.00054,
    0.0005,
    0.00044,
    0.00041,
    0.00037,
    0.00034,
    0.00028,
    0.00024,
    0.0002,
    0.00016,
    0.00013,
    0.00011,
    0.000093,
    0.000077,
    0.000064,
    0.000053,
    0.000044,
    0.000036,
    0.000030,
)

PUBLISHED_CURVES = ActionCurves(
    vitd=ActionCurve(dict(zip(range(252, 331), _VITAMIN_D_WEIGHTS, strict=True))),
    actinic_uv=ActionCurve(
        dict(zip(_ACTINIC_WAVELENGTHS, _ACTINIC_WEIGHTS, strict=True))
    ),
)
