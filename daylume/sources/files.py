"""Read source files as rows of ``file_path``, ``station_code``, ``landed_at`` and ``content``.

A source is either a directory of raw files or, if its name ends in ``.parquet``, a packed table with one file per row.
Use packed tables for large archives, because listing and opening millions of small files costs more than parsing
them. Every file produces a row regardless of its name; unreadable files have null content.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    split,
    substring_index,
    try_element_at,
)

from daylume.functions.numbers import to_integer
from daylume.functions.text import decode_utf8, file_name
from daylume.operators.evaluation import compute_once, ensure_parallelism
from daylume.operators.reshape import conform_to_schema
from daylume.sources.folders import list_source_files, with_content
from daylume.sources.screening import ValidationResult
from daylume.sources.tables import SCHEMAS, read_with_raw_schema

Source = str | Sequence[str]

# Filters files by ``file_path`` before any of them is opened.
FileFilter = Callable[[DataFrame], DataFrame]


def read_spectro_files(
    spark: SparkSession, source: Source, file_filter: FileFilter = lambda df: df
) -> DataFrame:
    """Read spectrometer files as text, dropping undecodable bytes. The directory layout is ``STATION/yyyyMMdd/NAME``."""
    if is_packed(source):
        return ensure_parallelism(
            file_filter(read_with_raw_schema(spark, source, "spectro_files")),
            "file_path",
        )
    listing_df = list_source_files(spark, _normalise_paths(source)).withColumn(
        "file_path", col("location")
    )
    return read_listed_spectra(file_filter(listing_df))


def read_listed_spectra(listing_df: DataFrame) -> DataFrame:
    """Read and decode the spectrometer files in a listing, extracting the station code from each path."""
    station_code = to_integer(try_element_at(split("location", "/"), lit(-3)), "bigint")
    decoded_df = compute_once(
        with_content(listing_df),
        content=decode_utf8(col("content"), drop_undecodable=True),
    )
    return decoded_df.select(
        col("location").alias("file_path"),
        station_code.alias("station_code"),
        "landed_at",
        "content",
    )


def read_export_files(
    spark: SparkSession,
    source: Source,
    kind: str,
    file_filter: FileFilter = lambda df: df,
) -> DataFrame:
    """Read the binary content of export files of one kind: ``weather``, ``air``, ``uv`` or ``sky``.

    In directory sources, UV files are stored at ``STATION/YEAR/NAME`` and get the path ``uv/STATION/YEAR/NAME``
    regardless of the root directory's name. Weather and sky file names start with the station code.
    """
    if is_packed(source):
        return ensure_parallelism(
            file_filter(
                read_with_raw_schema(spark, source, "export_files").filter(
                    col("kind") == kind
                )
            ),
            "file_path",
        )
    path = col("location")
    station_code = to_integer(regexp_extract(file_name(path), r"\A\d+", 0), "bigint")
    listing_df = list_source_files(spark, _normalise_paths(source)).withColumns(
        {
            "file_path": (
                concat(lit("uv/"), substring_index(path, "/", -3))
                if kind == "uv"
                else path
            ),
            "kind": lit(kind),
            "station_code": lit(None).cast("bigint") if kind == "air" else station_code,
        }
    )
    return conform_to_schema(
        with_content(file_filter(listing_df)), SCHEMAS["export_files"]
    )


def validate_contents(files: DataFrame) -> ValidationResult:
    """Reject unreadable and empty files."""
    reject_rules = {
        "unreadable file": isnull("content"),
        "empty file": octet_length("content") == 0,
    }
    return ValidationResult.by(files, reject_rules, ["file_path"])


def is_packed(source: Source) -> bool:
    """Return whether a source refers to packed Parquet tables rather than directories of raw files."""
    return all(
        path.rstrip("/").endswith(".parquet") for path in _normalise_paths(source)
    )


def _normalise_paths(source: Source) -> list[str]:
    return [source] if isinstance(source, str) else list(source)
