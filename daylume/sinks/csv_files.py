"""CSV exports that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    left,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    right,
    sha2,
    transform,
    when,
)

from daylume.functions.delimited import csv_quote
from daylume.operators.evaluation import cached
from daylume.sinks.tables import write_table

# Use standard quoting and preserve whitespace. By default Spark trims fields and escapes with backslashes.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    file_per: str | None = None,
    order: Sequence[str] = (),
) -> None:
    """Overwrite the export at ``path``, sorting each file by ``order`` and writing nulls as empty fields.

    If ``file_per`` is set, the output is partitioned by that column. Each ``column=value`` directory gets one file,
    or several if the partition is too large for a single task.
    """
    partition_columns = [file_per] if file_per else []
    if file_per:
        df = df.hint("rebalance", file_per)
    if order:
        df = df.sortWithinPartitions(*partition_columns, *order)
    writer = df.write.partitionBy(*partition_columns).options(
        partitionOverwriteMode="static", header=header, **_CSV_OPTIONS
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: str, header: bool = True
) -> DataFrame:
    """Read an export with an explicit schema, which must include the ``file_per`` column if one was used."""
    return spark.read.schema(schema).options(header=header, **_CSV_OPTIONS).csv(path)


def folder_label(folder: Column) -> Column:
    """Build a filesystem-safe label for a folder from the sanitized ASCII suffix of its path and its hash."""
    slug = right(regexp_replace(folder, "[^A-Za-z0-9]+", "-"), lit(40))
    return concat(slug, lit("-"), left(sha2(folder, 256), lit(32)))


def write_folder_index(df: DataFrame, path: str) -> DataFrame:
    """Write each distinct ``folder`` and its ``label`` to the table ``PATH.folders`` and return that table."""
    index_df = (
        df.select("folder").distinct().withColumn("label", folder_label(col("folder")))
    )
    return write_table(
        index_df, f"{path.rstrip('/')}.folders", "label string, folder string"
    )


def write_csv_per_folder(
    df: DataFrame, path: str, order: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the export at ``path`` with one ``label=LABEL`` CSV partition per ``folder`` and read it back."""
    labelled_df = df.withColumn("label", folder_label(col("folder"))).drop("folder")
    with cached(df):
        index_df = write_folder_index(df, path)
        write_csv(labelled_df, path, file_per="label", order=order)
    return (
        read_csv(df.sparkSession, path, labelled_df.schema.toDDL())
        .join(index_df, "label")
        .select(*df.columns)
    )


def write_matrices(matrix_df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one CSV per ``folder``: a line per ``wl``, a column per ``cells`` key.

    Columns vary by folder, so lines are built as strings. All rows of a folder must have the same keys in the same
    order, with the first row flagged ``is_first``. The input is read twice, so it should be materialized.
    """
    column_names = transform(map_keys("cells"), csv_quote)
    header = concat_ws(",", lit("wl"), column_names)
    line = array_join(
        concat(array("wl"), map_values("cells")).cast("array<string>"), ",", ""
    )
    text = when(col("is_first"), concat_ws("\n", header, line)).otherwise(line)
    lines_df = matrix_df.select(
        folder_label(col("folder")).alias("label"), "wl", text.alias("text")
    )
    sorted_df = (
        lines_df.repartition("label").sortWithinPartitions("label", "wl").drop("wl")
    )
    write_folder_index(matrix_df, path)
    sorted_df.write.partitionBy("label").option(
        "partitionOverwriteMode", "static"
    ).mode("overwrite").text(path)
