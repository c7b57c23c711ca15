"""Queries that parse, integrate, weight and export individual spectra."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from daylume.analysis import monitoring, spectra
from daylume.archive import Archive
from daylume.functions.integrals import INTEGRATION_RULES
from daylume.functions.weights import WEIGHTINGS
from daylume.jobs import spectra as jobs
from daylume.operators.reshape import conform_to_schema
from daylume.sinks.csv_files import write_matrices
from daylume.workspace import materialize, new_scratch_path


def spectro_file_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each spectrometer file into attribute maps and a spectrum, flagging files that are not measurements."""
    input_path = Archive(spark, folder).path("spectro_files")
    return jobs.load_measurements(
        spark, input_path, new_scratch_path(spark, "measurements")
    )


def spectral_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each measurement's wavelength ratios, UV bands, erythemal, vitamin-D and actinic UV, and UV index."""
    get_path = Archive(spark, folder).path
    return jobs.summarize_spectra(
        spark,
        get_path("spectro_files"),
        new_scratch_path(spark, "summary"),
        get_path("action_curves"),
    )


def spectral_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a CSV report of illuminance, colour temperature and UV per day folder, and read its lines back."""
    get_path = Archive(spark, folder).path
    output_path = new_scratch_path(spark, "reports")
    return jobs.export_spectral_reports(
        spark, get_path("spectro_files"), output_path, get_path("action_curves")
    )


def weighted_spectrum_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export a wavelength-by-time matrix of erythemally weighted irradiance per day folder, and return its rows."""
    matrices_df = materialize(
        spectra.build_weighted_matrices(Archive(spark, folder).spectro_files()),
        "matrices",
    )
    write_matrices(matrices_df, new_scratch_path(spark, "matrix-export"))
    return matrices_df.drop("is_first")


def action_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the weighting curves at every wavelength the instruments use."""
    archive = Archive(spark, folder)
    return spectra.build_weight_table(archive.spectro_files(), archive.curves())


def band_irradiance(
    spark: SparkSession,
    folder: str,
    bands: Mapping[str, tuple[float, float]] = spectra.STANDARD_BANDS,
    weightings: Sequence[str] = WEIGHTINGS,
    rules: Sequence[str] = INTEGRATION_RULES,
) -> DataFrame:
    """Integrate every spectrum for each band (UVB, UVA and visible by default), weighting and integration rule."""
    archive = Archive(spark, folder)
    return spectra.build_band_table(
        archive.spectro_files(), bands, weightings, rules, archive.curves()
    )


def weighted_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the erythemal, vitamin-D and actinic irradiance at every point of every spectrum."""
    archive = Archive(spark, folder)
    return spectra.weighted_points(archive.spectro_files(), archive.curves())


def spectrum_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every spectrum onto a common 5 nm grid so that different instruments can be compared."""
    return spectra.resampled_points(Archive(spark, folder).spectro_files())


def portable_intercomparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each portable spectrum with the main instrument's nearest measurement within two minutes."""
    return spectra.compare_portable(Archive(spark, folder).spectro_files())


def instrument_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid files, detector temperature, noise and agreement with instrument-reported UVA per day folder."""
    return monitoring.compute_instrument_health(Archive(spark, folder).spectro_files())
