"""Spectrometer jobs. ``source`` is one or more folders of raw files, or a packed table with one row per file.

``curves`` is the path of a table of weighting curves and defaults to the published curves. Empty and unreadable
files in a source folder are recorded in ``OUTPUT.rejects``, unless the output itself has a row for them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from daylume.analysis import records, spectra
from daylume.analysis.stored_minutes import STORED_MINUTE_SCHEMA, rebuild_measurements
from daylume.functions.text import folder_of
from daylume.jobs.intake import record_rejected_files
from daylume.session import tuning
from daylume.sinks import documents
from daylume.sinks.csv_files import write_csv_per_folder, write_matrices
from daylume.sinks.minute_store import MinuteStore
from daylume.sinks.period_table import Grain
from daylume.sinks.tables import write_table
from daylume.sources.files import Source, is_packed, read_spectro_files
from daylume.sources.portable import PORTABLE_SCHEMA, parse_portable
from daylume.sources.spectrometer import (
    MEASUREMENT_SCHEMA,
    measurements,
    parse_measurements,
)
from daylume.sources.tables import read_action_curves, read_with_raw_schema
from daylume.storage import StoragePath
from daylume.workspace import materialize

REPORT_QUANTITIES = ("illum", "cct", "swr", "uva", "uvb", "euva", "euvb", "uvi", "auv")


def load_measurements(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Parse spectrometer files into the measurement table. Foreign and unreadable files get an invalid row."""
    files_df = read_spectro_files(spark, source)
    return write_table(parse_measurements(files_df), output, MEASUREMENT_SCHEMA)


def load_portable_spectra(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Parse the portable spectrometer's files into a table of spectra."""
    return write_table(
        parse_portable(_read_source_files(spark, source, output)),
        output,
        PORTABLE_SCHEMA,
    )


def summarize_spectra(
    spark: SparkSession, source: Source, output: str, curves: str | None = None
) -> DataFrame:
    """Write each measurement's wavelength ratios, UV irradiances and UV index."""
    summary_df = spectra.summarize(
        measurements(_read_source_files(spark, source, output)),
        curves=read_action_curves(spark, curves),
    )
    return write_table(summary_df, output, spectra.SUMMARY_SCHEMA)


def integrate_band(
    spark: SparkSession,
    source: Source,
    left: float,
    right: float,
    weighting: str = "none",
    rule: str = "rect",
    curves: str | None = None,
) -> DataFrame:
    """Integrate every spectrum from ``left`` to ``right`` nm using the given weighting and integration rule."""
    files_df = read_spectro_files(spark, source)
    band = {f"{left:g}-{right:g}": (left, right)}
    return spectra.build_band_table(
        files_df, band, [weighting], [rule], read_action_curves(spark, curves)
    )


def build_flat_records(
    spark: SparkSession, source: Source, output: str, curves: str | None = None
) -> DataFrame:
    """Write one wide row per measurement, with a typed column for every known attribute."""
    flat_df = records.flat_records(
        _read_source_files(spark, source, output), read_action_curves(spark, curves)
    )
    return write_table(flat_df, output, flat_df.schema.toDDL())


def export_spectral_reports(
    spark: SparkSession, source: Source, output: str, curves: str | None = None
) -> DataFrame:
    """Export a CSV report of light and UV values for each input folder, overwriting any previous export."""
    measurements_df = measurements(_read_source_files(spark, source, output))
    summary_df = spectra.summarize(
        measurements_df,
        ["file_path", "datetime"],
        REPORT_QUANTITIES,
        read_action_curves(spark, curves),
    )
    report_df = summary_df.select(
        folder_of(col("file_path")), "datetime", *REPORT_QUANTITIES
    )
    return write_csv_per_folder(
        report_df.toDF("folder", "time", *REPORT_QUANTITIES), output, order=["time"]
    )


def export_weighted_matrices(
    spark: SparkSession,
    source: Source,
    output: str,
    weighting: str = "ery",
    curves: str | None = None,
) -> None:
    """Export a wavelength-by-time matrix of weighted irradiance per input folder, overwriting any previous export."""
    matrices_df = spectra.build_weighted_matrices(
        _read_source_files(spark, source, output),
        weighting,
        read_action_curves(spark, curves),
    )
    write_matrices(materialize(matrices_df, "matrices"), output)


def append_measurement_documents(
    spark: SparkSession,
    source: Source,
    collections: str,
    categories: Sequence[str] = tuple(records.DOCUMENT_FAMILIES),
    curves: str | None = None,
) -> None:
    """Append each measurement as JSON to the collection of each category: all, basic, ird or a single family."""
    files_df = _read_source_files(spark, source, collections)
    documents.append_documents(
        records.documents(files_df, categories, read_action_curves(spark, curves)),
        collections,
    )


def find_measurement_documents(
    spark: SparkSession,
    collections: str,
    wanted: Mapping[documents.FieldPath, documents.Scalar],
    category: str = "basic",
) -> DataFrame:
    """Return the stored measurements whose nested fields match the values in ``wanted``."""
    return documents.find_documents(
        documents.read_collection(spark, collections, category), wanted
    ).select(
        documents.text_field("data.general_information.file_abs_path").alias(
            "file_path"
        ),
        documents.text_field("datetime").alias("datetime"),
        documents.number_field("data.results.Photometric").alias("illum"),
        documents.number_field("data.uv.uvi").alias("uvi"),
        to_json("document").alias("document"),
    )


def import_minute_cells(
    spark: SparkSession, cells: str, store: str, grain: Grain = "day"
) -> None:
    """Initialise a minute store from a Parquet table of versioned cells."""
    MinuteStore(spark, store, grain).import_cells(
        read_with_raw_schema(spark, cells, "minute_cells")
    )


def load_minute_store(
    spark: SparkSession, source: Source, store: str, curves: str | None = None
) -> DataFrame:
    """Load daily measurement folders into the minute store. Idempotent and safe to rerun after an interruption."""
    minute_store = MinuteStore(spark, store)
    action_curves = read_action_curves(spark, curves)
    latest_files_df = records.get_latest_files(_read_source_files(spark, source, store))
    minute_store.put(
        latest_files_df,
        lambda sections_df: records.with_families(sections_df, action_curves),
    )
    return minute_store.cells()


def purge_store_day(spark: SparkSession, store: str, date: str) -> DataFrame:
    """Delete one day's oversized spectra from the minute store and return all remaining versions."""
    minute_store = MinuteStore(spark, store)
    minute_store.delete_oversized_spectra(date)
    return minute_store.versions()


def export_minute_store(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Export a minute store or *.parquet table of versioned cells as one row per minute. The store is not modified."""
    if not StoragePath(spark, store).exists():
        raise FileNotFoundError(store)
    if StoragePath(spark, store).overlaps(StoragePath(spark, output)):
        raise ValueError("the export must lie apart from the store")
    versions_df = (
        read_with_raw_schema(spark, store, "minute_cells")
        if is_packed(store)
        else MinuteStore(spark, store).table.read()
    )
    # The cells reach the aggregation sorted, so with hash aggregation disabled a task collects one minute at a time.
    with tuning(spark, {"spark.sql.execution.useObjectHashAggregateExec": "false"}):
        return write_table(
            rebuild_measurements(versions_df), output, STORED_MINUTE_SCHEMA
        )


def look_up_minute(
    spark: SparkSession, store: str, rowkey: str, family: str = "sp_ird"
) -> DataFrame:
    """Fetch one column family from the minute store by row key (``yyyy-MM-dd HHmm``)."""
    return MinuteStore(spark, store).lookup(rowkey, family)


def _read_source_files(spark: SparkSession, source: Source, output: str) -> DataFrame:
    return record_rejected_files(read_spectro_files(spark, source), source, output)
