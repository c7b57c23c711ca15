"""File ingestion for jobs whose output would otherwise have no record of empty or unreadable input files."""

from pyspark.sql import DataFrame

from daylume.sinks.tables import append_new_rejects, rejects_path
from daylume.sources.files import Source, is_packed, validate_contents
from daylume.workspace import materialize


def record_rejected_files(
    files_df: DataFrame, source: Source, output: str
) -> DataFrame:
    """Record a source directory's empty and unreadable files in ``OUTPUT.rejects`` and return all of its files.

    Raw files are first materialized in the scratch directory, so each is read only once however often the job scans
    them. A packed table already records such files and is returned unchanged.
    """
    if is_packed(source):
        return files_df
    packed_df = materialize(files_df, "packed-files")
    append_new_rejects(validate_contents(packed_df), rejects_path(output), "file_path")
    return packed_df
