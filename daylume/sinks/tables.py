"""Plain Parquet tables and logs."""

import secrets
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from daylume.operators.evaluation import cached
from daylume.operators.reshape import conform_to_schema, create_empty_df
from daylume.sources.screening import ValidationResult
from daylume.storage import StoragePath

WriteMode = Literal["append", "overwrite"]


def isolated_temp_dir_options() -> dict[str, str]:
    """Return the Hadoop option that gives a write its own temporary directory under the output path.

    By default all writes to a path share one directory, so an append would also commit the completed tasks of an
    earlier killed job, duplicating the rows it is retrying.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))}


def isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that commits only its own task output."""
    return df.write.options(**isolated_temp_dir_options())


def write_table(
    df: DataFrame, path: str, schema: str, mode: WriteMode = "overwrite"
) -> DataFrame:
    """Conform ``df`` to ``schema``, write it to ``path`` and return the resulting table."""
    isolated_writer(conform_to_schema(df, schema)).parquet(path, mode=mode)
    return df.sparkSession.read.schema(schema).parquet(path)


def write_log(
    df: DataFrame, path: str, schema: str, mode: WriteMode = "append"
) -> DataFrame:
    """Like :func:`write_table`, but skip the write if ``df`` is empty, so an empty fetch cannot truncate a log."""
    if df.isEmpty():
        return read_log(df.sparkSession, path, schema)
    return write_table(df, path, schema, mode)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a log with the given schema, or return an empty DataFrame if it does not exist yet."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def rejects_path(output_path: str) -> str:
    """Return the path of the rejected-rows table stored alongside a job's output."""
    return f"{output_path.rstrip('/')}.rejects"


def write_rejects(validation: ValidationResult, path: str) -> None:
    """Write the rejected rows with their rejection reasons."""
    validation.rejected.write.parquet(path, mode="overwrite")


def append_new_rejects(validation: ValidationResult, path: str, key: str) -> None:
    """Append the rejected rows whose ``key`` is not yet in the rejects table, preserving existing rows."""
    rejected_df = validation.rejected
    schema = rejected_df.schema.toNullable().toDDL()
    write_table(
        rejected_df.join(
            read_log(rejected_df.sparkSession, path, schema), key, "left_anti"
        ),
        path,
        schema,
        "append",
    )


def write_validated(
    validation: ValidationResult,
    write_fn: Callable[[DataFrame], DataFrame],
    rejected_path: str,
) -> DataFrame:
    """Write rejected rows to ``rejected_path`` and pass accepted rows to ``write_fn``, parsing the input only once."""
    with cached(validation.rows):
        write_rejects(validation, rejected_path)
        return write_fn(validation.accepted)


def append_idempotent(df: DataFrame, path: str, idempotency_key: str) -> None:
    """Append to a log so that retrying with the same ``idempotency_key`` after any failure adds no duplicates.

    Rows are staged in a hidden directory named after the key. Once marked complete, the batch is never rewritten,
    and each of its files is moved into the log exactly once.
    """
    log_path = StoragePath(df.sparkSession, path)
    batch_dir = log_path / "_batches" / idempotency_key
    marker = batch_dir / "_written"
    if not marker.exists():
        if df.isEmpty():
            return
        df.write.parquet(str(batch_dir), mode="overwrite")
        marker.write_text("")
    for name in batch_dir.names():
        if name.endswith(".parquet"):
            (batch_dir / name).rename(log_path / name)
