"""Test spectral weighting, integration and resampling against reference calculations, and measurement parsing."""

import json
import random
from collections import defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col
from daylume.analysis.records import look_up_attributes
from daylume.functions.integrals import INTEGRATION_RULES, Band, band_integrals
from daylume.functions.spectra import SPECTRUM_TYPE, resample, weighted_spectrum
from daylume.functions.weights import (
    PUBLISHED_CURVES,
    WEIGHTINGS,
    ActionCurve,
    erythemal,
)
from daylume.operators.integration import integrate_bands
from daylume.plans.records import queries
from daylume.sources.spectrometer import parse_measurements
from tests.support import (
    assert_maps,
    assert_same_rows,
    run_reference_sql,
    evaluate_column_function,
    measurement_text,
    table,
)


def random_spectra() -> list[list[tuple[float, float]]]:
    rng = random.Random(3)
    wavelengths = [half_nm / 2 for half_nm in range(380, 1600, 5)]
    grids = [rng.sample(wavelengths, size) for size in (0, 1, 2, 3, 30, 120, 200)]
    return [
        [(wl, rng.uniform(-0.2, 1)) for wl in order(grid)]
        for grid in grids
        for order in (sorted, list)
    ]


def test_erythemal_selects_branch_by_truncated_wavelength(spark):
    expected = {
        249.9: 0,
        250: 1,
        298.5: 1,
        299: 10**-0.094,
        328.9: 10**-2.9046,
        329: 10**-2.835,
        400.5: 10**-3.9075,
    }
    weights = evaluate_column_function(
        spark, erythemal, [*expected, 401, None], "double"
    )
    assert weights == pytest.approx([*expected.values(), 0, None])


def test_published_curves_boundary_values(spark):
    vitd = PUBLISHED_CURVES.vitd
    actinic = PUBLISHED_CURVES.actinic_uv
    assert_maps(
        spark,
        vitd.stepped,
        {251.9: 0, 252.9: 0.036, 298: 1, 330.5: 0.000078, 331: 0, None: None},
        "double",
    )
    assert evaluate_column_function(
        spark, vitd.interpolated, [252, 298.5, 330], "double"
    ) == pytest.approx([0.036, 0.9885, 0])
    assert evaluate_column_function(
        spark, actinic.interpolated, [199, 270, 272.5, 400], "double"
    ) == pytest.approx([0, 1, 0.98, 0])


@pytest.mark.parametrize("span", [0.5, 30, 1e6])
def test_interpolation_supports_arbitrary_knot_spacing(spark, span):
    rng = random.Random(span)
    knots = dict(sorted((rng.uniform(-span, span), rng.random()) for _ in range(40)))
    sample_points = [*list(knots)[:-1], *(rng.uniform(-span, span) for _ in range(200))]
    expected = np.interp(
        sample_points, list(knots), list(knots.values()), left=0, right=0
    )
    assert evaluate_column_function(
        spark, ActionCurve(knots).interpolated, sample_points, "double"
    ) == pytest.approx(expected)


@pytest.mark.parametrize("include_last", [False, True])
def test_dataframe_and_column_integrals_match_reference(spark, include_last):
    spectra = random_spectra()
    wavelengths = sorted({wl for spectrum in spectra for wl, _ in spectrum})
    weights = {
        name: dict(
            zip(
                wavelengths,
                evaluate_column_function(
                    spark, partial(PUBLISHED_CURVES.weight, name), wavelengths, "double"
                ),
            )
        )
        for name in WEIGHTINGS
    }
    ranges = [(280, 400), (280, 315), (315, 400), (390, 780), (500, 500), (600, 500)]
    bands = [
        Band(*bounds, weighting, rule)
        for bounds in ranges
        for weighting in WEIGHTINGS
        for rule in INTEGRATION_RULES
    ]
    bands_by_name = {f"b{index}": band for index, band in enumerate(bands)}

    def compute_reference_integral(spectrum, band):
        weight_by_wl, total = weights[band.weighting], 0.0
        for (a, a_ird), (b, b_ird) in pairwise(
            spectrum if include_last else spectrum[:-1]
        ):
            heights = [a_ird * weight_by_wl[a], b_ird * weight_by_wl[b]][
                : 1 if band.rule == "rect" else 2
            ]
            total += (
                (b - a)
                * np.mean(heights)
                * (band.left <= a < band.right and min(a_ird, b_ird) >= 0)
            )
        return float(total) if spectrum else None

    expected = [
        (row_id, *(compute_reference_integral(spectrum, band) for band in bands))
        for row_id, spectrum in enumerate(spectra)
    ]
    spectra_df = table(spark, enumerate(spectra), f"id int, spectrum {SPECTRUM_TYPE}")
    assert_same_rows(
        integrate_bands(spectra_df, bands_by_name, include_last=include_last), expected
    )
    integrals_df = spectra_df.withColumn(
        "sums",
        band_integrals(col("spectrum"), bands_by_name, include_last=include_last),
    )
    assert_same_rows(integrals_df.select("id", "sums.*"), expected)


def test_band_rejects_unknown_weighting_or_rule():
    with pytest.raises(ValueError, match="weighting"):
        Band(280, 400, weighting="tan")
    with pytest.raises(ValueError, match="rule"):
        Band(280, 400, rule="simpson")


def test_weighting_keeps_negative_points(spark):
    [weighted] = evaluate_column_function(
        spark,
        partial(weighted_spectrum, weighting="ery"),
        [[(290, -2), (500, 3)]],
        SPECTRUM_TYPE,
    )
    assert list(map(tuple, weighted)) == [(290, -2), (500, 0)]


def test_resampling_interpolates_and_never_extrapolates(spark):
    spectra = [*random_spectra(), [(300, 2)], [(-1e300, 1), (1e300, 1)]]
    grid = range(280, 781, 5)
    for spectrum, resampled in zip(
        spectra,
        evaluate_column_function(
            spark, lambda s: resample(s, grid), spectra, SPECTRUM_TYPE
        ),
    ):
        wl, ird = np.array(sorted(spectrum), dtype=float).reshape(-1, 2).T
        in_range_wls = [
            point for point in grid if spectrum and wl[0] <= point <= wl[-1]
        ]
        assert [point.wl for point in resampled] == in_range_wls
        assert [point.ird for point in resampled] == pytest.approx(
            [np.interp(x, wl, ird.clip(0)) for x in in_range_wls]
        )


def families_by_file(archive_dir: str) -> dict:
    def parse_value(value: str):
        try:
            return float(value) if np.isfinite(float(value)) else value
        except ValueError:
            return value

    files = defaultdict(lambda: defaultdict(dict))
    for cell in run_reference_sql(archive_dir, "measurement_cells"):
        key = (
            cell["key"].replace(".", "_") if cell["family"] == "sp_ird" else cell["key"]
        )
        files[cell["file_path"]][cell["family"]][key] = parse_value(cell["value"])
    return files


def test_large_file_is_parsed_without_truncation(spark):
    points = [(wl / 100, 1) for wl in range(100_000)] + [(0, 7)]
    files_df = table(
        spark,
        [("a", 1, None, measurement_text(points=points, Comment="x " * 100_000))],
        "spectro_files",
    )
    parsed_df = parse_measurements(files_df).selectExpr(
        "size(spectrum)", "spectrum[0].ird", "length(results.Comment)"
    )
    assert_same_rows(parsed_df, [(100_000, 7.0, 199_999)])


def test_lookup_without_derived_attributes(spark):
    files_df = table(
        spark, [("a", 1, None, measurement_text(CCT=5000))], "spectro_files"
    )
    expected = [
        ("a", "CCT", "results", 5000.0, None),
        ("a", "3.9e2", "sp_ird", 1.0, None),
    ]
    assert_same_rows(look_up_attributes(files_df, ["CCT", "3.9e2"]), expected)
