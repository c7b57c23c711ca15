"""Generic jobs that convert a table or folder of files between storage formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daylume.operators.evaluation import disable_broadcast
from daylume.sinks.csv_files import write_csv
from daylume.sinks.sql import IfExists, SqlTable
from daylume.sinks.tables import read_log, write_table
from daylume.sources.files import Source, read_export_files, read_spectro_files
from daylume.sources.tables import SCHEMAS


def pack_files(spark: SparkSession, source: Source, table: str, kind: str) -> DataFrame:
    """Append raw files of one kind to a packed table, one row per file, skipping paths that are already loaded.

    Only new files are read. Each gets a row, with null content if the file is unreadable.
    """
    schema = SCHEMAS["spectro_files" if kind == "spectra" else "export_files"]

    def filter_new_files(listing_df: DataFrame) -> DataFrame:
        return listing_df.join(
            disable_broadcast(read_log(spark, table, schema)), "file_path", "left_anti"
        )

    files_df = (
        read_spectro_files(spark, source, filter_new_files)
        if kind == "spectra"
        else read_export_files(spark, source, kind, filter_new_files)
    )
    return write_table(files_df, table, schema, "append")


def export_csv(
    spark: SparkSession, table: str, output: str, columns: Sequence[str] = ("*",)
) -> None:
    """Export a Parquet table, or a subset of its columns, as CSV with a header."""
    write_csv(spark.read.parquet(table).select(*columns), output)


def publish_table(
    spark: SparkSession, table: str, sql_table: SqlTable, if_exists: IfExists = "append"
) -> None:
    """Write a Parquet table to a SQL table."""
    sql_table.write(spark.read.parquet(table), if_exists)
