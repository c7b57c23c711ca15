"""Queries on measurement attributes, JSON documents and the keyed minute store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylume.analysis import records
from daylume.analysis.calendar import build_time_join_keys
from daylume.archive import Archive
from daylume.jobs import spectra as jobs
from daylume.operators.latest import get_latest_per_key
from daylume.sinks.documents import FieldPath, Scalar, append_documents
from daylume.sinks.minute_store import CELL_KEY, get_cell_versions
from daylume.sources.spectrometer import COLUMN_FAMILIES, measurements
from daylume.workspace import materialize, new_scratch_path

COMMON_ATTRIBUTES = (
    "CCT",
    "Photometric",
    "IntegrationTime",
    "Serial",
    "Comment",
    "UVA",
    "uva",
    "swr",
    "550",
    "Ozone",
)
MANUAL_THREE_AVERAGES_FILTER = {
    "data.general_information.Mode": "manual",
    "data.measurement_conditions.Averages": 3,
}


def attribute_lookup(
    spark: SparkSession, folder: str, names: Sequence[str] = COMMON_ATTRIBUTES
) -> DataFrame:
    """Look up the named attributes for every measurement, across all file sections and derived values."""
    archive = Archive(spark, folder)
    return records.look_up_attributes(archive.spectro_files(), names, archive.curves())


def spectral_flat_record(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each measurement into one wide row, with a typed column for every known attribute and derived value."""
    archive = Archive(spark, folder)
    return records.flat_records(archive.spectro_files(), archive.curves())


def measurement_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each timestamped measurement's minute, slot, hour and season keys for joining exports to other sources."""
    timestamped_df = measurements(Archive(spark, folder).spectro_files()).filter(
        "timed"
    )
    return timestamped_df.select(
        "file_path", "station_code", *build_time_join_keys(col("datetime"))
    )


def colour_rendering_row_stats(
    spark: SparkSession,
    folder: str,
    indices: Sequence[str] = records.STANDARD_RENDERING_INDICES,
) -> DataFrame:
    """Compute the sum, mean, maximum and minimum of each measurement's colour rendering indices."""
    return records.compute_result_statistics(
        Archive(spark, folder).spectro_files(), indices, "cri"
    )


def measurement_documents_append(spark: SparkSession, folder: str) -> DataFrame:
    """Build a JSON document per measurement and category, append them to their collections and return them."""
    archive = Archive(spark, folder)
    documents_df = materialize(
        records.documents(archive.spectro_files(), curves=archive.curves()), "documents"
    )
    append_documents(documents_df, new_scratch_path(spark, "collections"))
    return documents_df


def measurement_family_documents(
    spark: SparkSession, folder: str, families: Sequence[str] = COLUMN_FAMILIES
) -> DataFrame:
    """Return one flat JSON document per measurement and selected column family."""
    archive = Archive(spark, folder)
    documents_df = records.documents(
        archive.spectro_files(), families, archive.curves()
    )
    return documents_df.select(
        "file_path", col("category").alias("family"), "entries", "document"
    )


def measurement_documents_find(
    spark: SparkSession,
    folder: str,
    wanted: Mapping[FieldPath, Scalar] = MANUAL_THREE_AVERAGES_FILTER,
) -> DataFrame:
    """Find the measurements whose stored ``basic`` document matches the nested field values in ``wanted``."""
    get_path = Archive(spark, folder).path
    collections_path = new_scratch_path(spark, "collections")
    jobs.append_measurement_documents(
        spark,
        get_path("spectro_files"),
        collections_path,
        ["basic"],
        get_path("action_curves"),
    )
    return jobs.find_measurement_documents(spark, collections_path, wanted).drop(
        "document"
    )


def minute_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all measurements into a copy of the archive's minute store and return its current cells."""
    archive = Archive(spark, folder)
    store_path = _copy_minute_store(archive)
    cells_df = jobs.load_minute_store(
        spark, archive.path("spectro_files"), store_path, archive.path("action_curves")
    )
    return cells_df.select(
        *CELL_KEY,
        *records.split_number_and_text(col("cell_value")),
        (col("load_no") > 0).alias("from_file")
    )


def minute_store_delete_day(
    spark: SparkSession, folder: str, date: str = "2018-11-20"
) -> DataFrame:
    """Purge one day's oversized spectra from a copy of the archive's minute store and return the remaining data."""
    return jobs.purge_store_day(spark, _copy_minute_store(Archive(spark, folder)), date)


def minute_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive's minute store as a measurement table, rebuilding spectra and recomputing the UV index."""
    return jobs.export_minute_store(
        spark,
        Archive(spark, folder).path("minute_cells"),
        new_scratch_path(spark, "minutes"),
    )


def minute_store_lookup(
    spark: SparkSession,
    folder: str,
    rowkey: str = "2018-11-20 1200",
    family: str = "sp_ird",
) -> DataFrame:
    """Return the latest cell versions for one row key and column family. Both filters are pushed down to the scan."""
    versions_df = get_cell_versions(
        Archive(spark, folder).table("minute_cells"), rowkey, family
    ).drop("rowkey", "family")
    return get_latest_per_key(
        versions_df, ["station_code", "qualifier"], ["written_at"]
    )


def _copy_minute_store(archive: Archive) -> str:
    store_path = new_scratch_path(archive.spark, "minute-store")
    jobs.import_minute_cells(archive.spark, archive.path("minute_cells"), store_path)
    return store_path
