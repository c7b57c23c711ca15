"""Quantities derived from spectra: wavelength ratios, UV bands, weighted UV and the UV index."""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from daylume.functions.clock import MINUTES_PER_DAY, floor_div
from daylume.functions.integrals import INTEGRATION_RULES, Band
from daylume.functions.numbers import ratio, to_number
from daylume.functions.spectra import resample, weighted_spectrum
from daylume.functions.text import folder_of
from daylume.functions.weights import PUBLISHED_CURVES, WEIGHTINGS, ActionCurves
from daylume.operators.evaluation import compute_once
from daylume.operators.integration import integrate_bands
from daylume.operators.latest import get_latest_per_key
from daylume.operators.skew import salted_join
from daylume.operators.timeline import join_nearest
from daylume.sources.portable import parse_portable
from daylume.sources.spectrometer import (
    attribute,
    measurements,
    spectrum,
    get_timed_spectra,
)
from daylume.workspace import materialize

# Wavelength bands used to compute a summary, in nm.
SUMMARY_BANDS = {
    "visible": Band(380, 780),
    "short": Band(380, 480),
    "middle": Band(480, 560),
    "long": Band(560, 780),
    "narrow": Band(446, 477),
    "tuv": Band(280, 400),
    "uva": Band(315, 400),
    "uvb": Band(280, 315),
    "euv": Band(280, 400, "ery"),
    "euva": Band(315, 400, "ery"),
    "euvb": Band(280, 315, "ery"),
    "duv": Band(280, 400, "vitd"),
    "auv": Band(200, 400, "actinic_uv"),
}
# Quantities defined as the ratio of two bands, given as (numerator, denominator).
BAND_RATIOS = {
    "swr": ("short", "visible"),
    "mwr": ("middle", "visible"),
    "lwr": ("long", "visible"),
    "narr": ("narrow", "visible"),
    "euva_ratio": ("euva", "euv"),
    "euvb_ratio": ("euvb", "euv"),
}
UV_INDEX_PER_WATT = 40
# Quantities reported by the instrument, mapped to their keys in the results section.
REPORTED_QUANTITIES = {"illum": "Photometric", "cct": "CCT"}

VISIBLE_QUANTITIES = ("swr", "mwr", "lwr", "narr")
UV_QUANTITIES = (
    "tuv",
    "uva",
    "uvb",
    "euv",
    "euva",
    "euvb",
    "uvi",
    "duv",
    "euva_ratio",
    "euvb_ratio",
    "auv",
)
QUANTITIES = (*REPORTED_QUANTITIES, *VISIBLE_QUANTITIES, *UV_QUANTITIES)
SUMMARY_SCHEMA = "file_path string, station_code bigint, datetime string, " + ", ".join(
    f"{name} double" for name in QUANTITIES
)
SERIES_QUANTITIES = (
    *REPORTED_QUANTITIES,
    *VISIBLE_QUANTITIES,
    "tuv",
    "uva",
    "uvb",
    "euv",
    "uvi",
    "duv",
    "auv",
)

STANDARD_BANDS = {"uvb": (280, 315), "uva": (315, 400), "visible": (380, 780)}
COMMON_GRID = range(280, 781, 5)
VISIBLE_GRID = range(380, 781, 5)


def derive_quantity(name: str, get_integral: Callable[[str], Column]) -> Column:
    """Derive a quantity from the integrals over ``SUMMARY_BANDS``. A ratio with a zero denominator is 0."""
    if name == "uvi":
        return get_integral("euv") * UV_INDEX_PER_WATT
    if name in BAND_RATIOS:
        numerator, denominator = map(get_integral, BAND_RATIOS[name])
        return when(denominator == 0, 0.0).otherwise(numerator / denominator)
    return get_integral(name)


def get_required_bands(quantities: Sequence[str]) -> dict[str, Band]:
    """Return the bands that must be integrated to derive the quantities."""
    band_names = (
        band
        for name in quantities
        for band in BAND_RATIOS.get(name, ["euv" if name == "uvi" else name])
    )
    return {
        band: SUMMARY_BANDS[band]
        for band in band_names
        if band not in REPORTED_QUANTITIES
    }


def needs_curves(quantities: Sequence[str]) -> bool:
    """Return whether any of the quantities depends on a tabulated weighting curve."""
    return any(
        band.weighting not in ("none", "ery")
        for band in get_required_bands(quantities).values()
    )


def summarize(
    sections: DataFrame,
    id_columns: Sequence[str] = ("file_path", "station_code", "datetime"),
    quantities: Sequence[str] = QUANTITIES,
    curves: ActionCurves = PUBLISHED_CURVES,
) -> DataFrame:
    """Return ``id_columns``, which must uniquely identify the file, and the requested quantities per measurement.

    Only the bands required by those quantities are integrated. If none are required, the spectrum is not parsed.
    """
    reported = {
        name: to_number(attribute("results", REPORTED_QUANTITIES[name]))
        for name in quantities
        if name in REPORTED_QUANTITIES
    }
    derived = [name for name in quantities if name not in REPORTED_QUANTITIES]
    df = sections.withColumns(reported)
    if bands := get_required_bands(derived):
        df = integrate_bands(
            df.select(*id_columns, *reported, spectrum().alias("spectrum")),
            bands,
            curves,
        )
        df = df.withColumns(
            {name: derive_quantity(name, col) for name in derived if name not in bands}
        )
    return df.select(*id_columns, *quantities)


def build_minute_series(
    timestamped: DataFrame,
    quantities: Sequence[str] = (),
    curves: ActionCurves = PUBLISHED_CURVES,
) -> DataFrame:
    """Return one row per ``station_code`` and ``minute_no``, with the latest file's ``file_path`` and quantities."""
    id_columns = ["file_path", "station_code", "second_no", "landed_at"]
    return get_latest_per_minute(summarize(timestamped, id_columns, quantities, curves))


def get_latest_per_minute(timestamped: DataFrame) -> DataFrame:
    """Keep the latest file per station and minute by ``landed_at``, breaking ties by the greatest ``file_path``."""
    with_minute = timestamped.withColumn(
        "minute_no", floor_div(col("second_no"), 60)
    ).drop("second_no")
    return get_latest_per_key(
        with_minute, ["station_code", "minute_no"], ["landed_at", "file_path"]
    )


def build_band_table(
    files: DataFrame,
    bands: Mapping[str, tuple[float, float]] = STANDARD_BANDS,
    weightings: Sequence[str] = WEIGHTINGS,
    rules: Sequence[str] = INTEGRATION_RULES,
    curves: ActionCurves = PUBLISHED_CURVES,
    include_last: bool = False,
) -> DataFrame:
    """Compute each measurement's ``irradiance`` for every combination of ``band``, ``weighting`` and ``rule``."""
    combinations = list(product(bands, weightings, rules))
    band_specs = {
        f"band_{i}": Band(*bands[band], weighting, rule)
        for i, (band, weighting, rule) in enumerate(combinations)
    }
    spectra = measurements(files).select("file_path", spectrum().alias("spectrum"))
    labelled_integrals = arrays_zip(
        *(lit(list(column)) for column in zip(*combinations)), array(*band_specs)
    )
    return (
        integrate_bands(spectra, band_specs, curves, include_last)
        .select("file_path", inline(labelled_integrals))
        .toDF("file_path", "band", "weighting", "rule", "irradiance")
    )


def points(files: DataFrame) -> DataFrame:
    """Explode each spectrum into one row per point, with ``file_path``, ``position``, ``wl`` and ``ird``."""
    exploded = measurements(files).select(
        "file_path", posexplode(spectrum()).alias("position", "point")
    )
    return exploded.select("file_path", "position", "point.*")


def build_weight_table(
    files: DataFrame, curves: ActionCurves = PUBLISHED_CURVES
) -> DataFrame:
    """Evaluate each weighting at every distinct wavelength in the files."""
    wl = col("wl")
    return (
        points(files)
        .select("wl")
        .distinct()
        .select(
            "wl",
            curves.weight("ery", wl).alias("ery"),
            curves.weight("vitd", wl).alias("vitd"),
            curves.vitd.stepped(wl).alias("vitd_step"),
            curves.weight("actinic_uv", wl).alias("actinic_uv"),
        )
    )


def weighted_points(
    files: DataFrame, curves: ActionCurves = PUBLISHED_CURVES
) -> DataFrame:
    """Return every point with its irradiance under each weighting. Negative noise is not filtered out."""
    weighting_by_column = {
        "ery_ird": "ery",
        "vitd_ird": "vitd",
        "actinic_ird": "actinic_uv",
    }
    return points(files).withColumns(
        {
            name: col("ird") * curves.weight(weighting, col("wl"))
            for name, weighting in weighting_by_column.items()
        }
    )


def build_weighted_matrices(
    files: DataFrame, weighting: str = "ery", curves: ActionCurves = PUBLISHED_CURVES
) -> DataFrame:
    """Build one matrix per ``folder``: a row per ``wl``, whose ``cells`` map each timestamp to a weighted value.

    Files are deduplicated by folder and timestamp before their points are exploded, so a row has one cell per distinct
    timestamp in its folder. Timestamps whose spectrum lacks the wavelength map to null. ``is_first`` marks the row
    with the folder's lowest wavelength.
    """
    with_datetime = measurements(files).filter(isnotnull("datetime"))
    weighted = weighted_spectrum(spectrum(), weighting, curves).alias("points")
    spectra = with_datetime.select(
        folder_of(col("file_path")).alias("folder"), "datetime", "file_path", weighted
    )
    deduplicated = materialize(
        get_latest_per_key(spectra, ["folder", "datetime"], ["file_path"]),
        "weighted-spectra",
    )
    layouts = deduplicated.groupBy("folder").agg(
        collect_list("datetime").alias("times"),
        F.min(array_min("points.wl")).alias("top"),
        F.max(array_size("points.wl")).alias("lines"),
    )
    matrix_rows = (
        deduplicated.select("folder", "datetime", inline("points"))
        .groupBy("folder", "wl")
        .agg(collect_list(struct("datetime", "ird")).alias("present"))
    )
    missing_cells = transform(
        array_except("times", "present.datetime"),
        lambda time: struct(
            time.alias("datetime"), lit(None).cast("double").alias("ird")
        ),
    )
    is_complete = array_size("present") == array_size("times")
    cells = when(is_complete, col("present")).otherwise(
        concat("present", missing_cells)
    )
    # Salt the join by matrix size to balance tasks. The unit of size is one row with a cell for every minute of a day.
    layouts = layouts.withColumn(
        "weight", col("lines") * (array_size("times") / MINUTES_PER_DAY)
    )
    return salted_join(matrix_rows, layouts, ["folder"], "weight", "wl").select(
        "folder",
        "wl",
        map_from_entries(sort_array(cells)).alias("cells"),
        (col("wl") == col("top")).alias("is_first"),
    )


def resampled_points(files: DataFrame, grid: range = COMMON_GRID) -> DataFrame:
    """Resample every spectrum onto a common wavelength grid, returning ``file_path``, ``wl`` and ``ird``."""
    return measurements(files).select("file_path", inline(resample(spectrum(), grid)))


def build_visible_vectors(sections: DataFrame) -> DataFrame:
    """Keep the measurements that span the visible grid and add their resampled irradiances as the array ``vector``."""
    vectors = compute_once(sections, vector=resample(spectrum(), VISIBLE_GRID)["ird"])
    return vectors.filter(array_size("vector") == len(VISIBLE_GRID))


def compare_portable(files: DataFrame, tolerance_seconds: int = 120) -> DataFrame:
    """Compare each portable spectrum's visible irradiance with its station's main measurement nearest in time."""
    id_columns = ["file_path", "station_code", "second_no"]
    visible_band = SUMMARY_BANDS["visible"]
    portable = integrate_bands(
        parse_portable(files).select(*id_columns, "spectrum"),
        {"portable_vis": visible_band},
    )
    main = integrate_bands(
        get_timed_spectra(files).select(*id_columns, spectrum().alias("spectrum")),
        {"main_vis": visible_band},
    )
    main = get_latest_per_key(
        main.withColumnRenamed("file_path", "main_path"), id_columns[1:], ["main_path"]
    )
    return join_nearest(
        portable, main, "file_path", ["station_code"], "second_no", tolerance_seconds
    ).select(
        "file_path",
        "main_path",
        col("offset").cast("int").alias("offset_seconds"),
        "portable_vis",
        "main_vis",
        ratio(col("portable_vis"), col("main_vis")).alias("ratio"),
    )
