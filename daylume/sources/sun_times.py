"""Read headerless CSV files of dates and their sunrise, culmination and sunset times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from daylume.functions.numbers import to_integer
from daylume.functions.text import BYTE_ORDER_MARK, decode_utf8, lines
from daylume.sources.files import validate_contents
from daylume.sources.folders import list_source_files, with_content
from daylume.sources.screening import ValidationResult

FIELDS = ("datetime", "rise", "culmination", "set")
PLAIN_TIMES_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# Output committer artefacts: the success marker of a completed job and temporary files from an interrupted one.
_COMMITTER_PATH_PATTERN = r"/_SUCCESS\z|/_temporary/\d+/"


def read_plain_times(spark: SparkSession, path: str) -> ValidationResult:
    """Read the first four fields of each line in a file or directory as raw strings, splitting on every comma.

    Files may have any name. Lines with fewer fields are rejected. Empty and unreadable files are rejected with a
    null ``line``.
    """
    listing_df = list_source_files(spark, [path]).filter(
        ~col("location").rlike(_COMMITTER_PATH_PATTERN)
    )
    files_df = validate_contents(
        with_content(listing_df).withColumnRenamed("location", "file_path")
    ).rows
    text = regexp_replace(
        decode_utf8(col("content")), rf"\A{BYTE_ORDER_MARK}|\r?\n\z", ""
    )
    line = explode_outer(when(isnull("reason"), lines(text))).alias("line")
    return _parse_and_validate_lines(files_df.select("file_path", "reason", line))


def read_exported_times(
    spark: SparkSession, path: str, station_code: int | None = None
) -> ValidationResult:
    """Read the same four fields from an export, along with the station code.

    The code comes from the ``station_code=CODE`` partition directory, falling back to the ``station_code`` argument.
    Exports are written by Spark, so names that start with ``_`` or ``.`` are skipped as metadata files.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line"), "_metadata.file_path"
    )
    partition_code = to_integer(
        regexp_extract("file_path", r"/station_code=([^/]+)/", 1), "bigint"
    )
    resolved_code = coalesce(partition_code, lit(station_code))
    return _parse_and_validate_lines(
        lines_df.withColumns({"station_code": resolved_code, "reason": lit(None)})
    )


def _parse_and_validate_lines(lines_df: DataFrame) -> ValidationResult:
    """Split each ``line`` into fields and reject short lines, preserving any file-level rejection ``reason``."""
    fields = {name: get(split("line", ","), i) for i, name in enumerate(FIELDS)}
    reason = coalesce("reason", when(isnull("set"), "fewer than four fields"))
    return ValidationResult(
        lines_df.withColumns(fields).withColumn("reason", reason), ["file_path", "line"]
    )
