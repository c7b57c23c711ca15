"""Anomaly detection that flags faulty spectra for review by comparing each with the baseline for its solar zenith."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    col,
    count,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from daylume.functions import clock
from daylume.functions.arrays import array_literal, let, array_tail
from daylume.models.reports import load_json, save_json
from daylume.operators.evaluation import compute_once
from daylume.sources.spectrometer import spectrum
from daylume.workspace import materialize

# Lower bound on each feature's scale, so that small deviations are not flagged even when the light is very stable.
MIN_FEATURE_SCALES = {
    "spike": 0.03,
    "brightness": 0.25,
    "tilt": 0.05,
    "bend": 0.02,
    "uv_share": 0.05,
}
ZENITH_BIN_DEGREES = 10
TWILIGHT_ZENITH = 88
MIN_BIN_FILES = 20
ANOMALY_THRESHOLD = 5.0

_UNKNOWN_ZENITH_BIN = 180 // ZENITH_BIN_DEGREES + 1
_IQR_PER_STDDEV = 1.349


def spectrum_features(spectra_df: DataFrame) -> DataFrame:
    """Compute fault detection features for each file. They are null for a spectrum with no visible light.

    ``spike`` is the largest amount by which a raw point exceeds both neighbors, relative to the median visible
    irradiance. ``brightness`` is the log of that irradiance. ``tilt``, ``bend`` and ``uv_share`` are the log ratios of
    blue to red, green to both, and UVA to visible. Medians keep a single spike from distorting the other features.
    """

    def band_median(min_wavelength: int, max_wavelength: int) -> Column:
        values = sort_array(
            F.filter(
                "spectrum",
                lambda point: point["wl"].between(min_wavelength, max_wavelength),
            )["ird"]
        )
        return let(
            values,
            lambda sorted_values: get(
                sorted_values, (array_size(sorted_values) / 2).cast("int")
            ),
        )

    def max_spike_height(diffs: Column) -> Column:
        return array_max(
            zip_with(
                diffs,
                array_tail(diffs),
                lambda diff, next_diff: least(diff, -next_diff),
            )
        )

    diffs = let(
        sort_array("spectrum")["ird"],
        lambda ird: zip_with(array_tail(ird), ird, lambda curr, prev: curr - prev),
    )
    bands_df = compute_once(
        spectra_df.select(
            "file_path", "station_code", "second_no", spectrum().alias("spectrum")
        ),
        excess=let(diffs, max_spike_height),
        uva=log(band_median(330, 400)),
        blue=log(band_median(400, 500)),
        green=log(band_median(500, 600)),
        red=log(band_median(600, 750)),
    )
    blue = col("blue")
    green = col("green")
    red = col("red")
    brightness = (blue + green + red) / 3
    return bands_df.select(
        "file_path",
        "station_code",
        clock.floor_div(col("second_no"), 60).alias("minute_no"),
        try_divide("excess", exp(brightness)).alias("spike"),
        brightness.alias("brightness"),
        (blue - red).alias("tilt"),
        (green - (blue + red) / 2).alias("bend"),
        (col("uva") - brightness).alias("uv_share"),
    )


def detect_anomalies(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Compute and save baselines from the input files, then score the same files against them."""
    materialized_df = materialize(features_df, "spectrum-features")
    save_json(
        materialized_df.sparkSession,
        model_dir,
        "norms",
        compute_baselines(materialized_df),
    )
    return flag_anomalies(materialized_df, model_dir)


def compute_baselines(features_df: DataFrame) -> list[dict]:
    """Return each feature's quartiles per zenith bin, in bin order, with a final entry for an unknown zenith.

    Quartiles are robust to the faults being detected and can be computed from mergeable sketches. A bin with too few
    files falls back to the nearest bin that has enough. An unknown zenith uses the quartiles of all files.
    """
    quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
        for name in MIN_FEATURE_SCALES
    )
    bins_df = (
        features_df.withColumn(
            "zenith_bin",
            explode(array_distinct(array(_zenith_bin(), lit(_UNKNOWN_ZENITH_BIN)))),
        )
        .groupBy("zenith_bin")
        .agg(count("brightness").alias("files"), struct(*quartiles).alias("quartiles"))
        .filter(
            (col("files") >= MIN_BIN_FILES) | (col("zenith_bin") == _UNKNOWN_ZENITH_BIN)
        )
    )
    baselines = {row.zenith_bin: row.quartiles.asDict() for row in bins_df.collect()}
    global_baseline = baselines.pop(_UNKNOWN_ZENITH_BIN, {})
    nearest_bins = (
        min(sorted(baselines), key=lambda other: abs(other - bin_id), default=None)
        for bin_id in range(_UNKNOWN_ZENITH_BIN)
    )
    return [
        *(baselines.get(bin_id, global_baseline) for bin_id in nearest_bins),
        global_baseline,
    ]


def flag_anomalies(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Compute each file's ``score``, its largest robust z-score against the saved baselines.

    Above ``ANOMALY_THRESHOLD`` the file is ``flagged`` and ``fault`` gives the likely cause: ``spike``, ``shading``,
    ``glare``, ``drift`` in spectral shape, or ``dark`` for no visible light. Only spikes are detected at twilight,
    when the light is too weak and changes too quickly for the other checks.
    """
    baselines = array_literal(
        load_json(features_df.sparkSession, model_dir, "norms"),
        "array<map<string,array<double>>>",
    )

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (get(col("quartiles")[name], i) for i in range(3))
        return (col(name) - median) / greatest(
            (q3 - q1) / _IQR_PER_STDDEV, lit(MIN_FEATURE_SCALES[name])
        )

    daytime_scores = {
        "shading": -robust_z_score("brightness"),
        "glare": robust_z_score("brightness"),
        "drift": greatest(
            *(F.abs(robust_z_score(name)) for name in ("tilt", "bend", "uv_share"))
        ),
        "dark": when(
            isnull("brightness") & isnotnull("solar_zenith"), 2 * ANOMALY_THRESHOLD
        ).otherwise(0.0),
    }
    is_twilight = col("solar_zenith") >= TWILIGHT_ZENITH
    fault_scores = {
        name: when(is_twilight, 0.0).otherwise(score)
        for name, score in daytime_scores.items()
    }
    fault_scores["spike"] = robust_z_score("spike")
    worst_fault = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("fault"))
            for name, score in fault_scores.items()
        )
    )
    is_flagged = col("worst.score") > ANOMALY_THRESHOLD
    return (
        features_df.withColumn("quartiles", get(baselines, _zenith_bin()))
        .withColumn("worst", worst_fault)
        .select(
            "file_path",
            "station_code",
            clock.minute_column(),
            "solar_zenith",
            "worst.score",
            is_flagged.alias("flagged"),
            when(is_flagged, col("worst.fault")).alias("fault"),
        )
    )


def _zenith_bin() -> Column:
    zenith = col("solar_zenith")
    return when(
        zenith.between(0, 180), clock.floor_div(zenith, ZENITH_BIN_DEGREES).cast("int")
    ).otherwise(_UNKNOWN_ZENITH_BIN)
