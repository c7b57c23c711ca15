"""Partition sizing, so that a larger archive needs more tasks instead of more memory per task.

Spark sizes partitions by compressed bytes and core count. A reading takes a few bytes in Parquet but up to 200 in an
aggregation or sort, so with the default settings a single task can end up holding gigabytes.
"""

import math
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from daylume.operators.skew import get_shuffle_partitions
from daylume.session import tuning
from daylume.storage import StoragePath

TASK_ROWS = 1_000_000
TASK_BYTES = 8 << 20


def num_partitions_for_rows(df: DataFrame, weight: int = 1) -> int:
    """Return a partition count, a multiple of the core count, giving at most about ``TASK_ROWS / weight`` rows each.

    Triggers a count, which reads only the footers of a plain Parquet table.
    """
    return num_partitions_for_count(df.sparkSession, df.count(), weight)


def num_partitions_for_count(spark: SparkSession, count: int, weight: int = 1) -> int:
    """Like :func:`num_partitions_for_rows`, for a known row count."""
    min_partitions = max(1, math.ceil(count * weight / TASK_ROWS))
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * math.ceil(min_partitions / num_cores)


def num_partitions_for_bytes(size: int) -> int:
    """Return the number of partitions that splits ``size`` bytes of files into at most about ``TASK_BYTES`` each."""
    return max(1, math.ceil(size / TASK_BYTES))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return sum(
        StoragePath(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles()
    )


def use_small_partitions(
    spark: SparkSession, size: int, weight: int = 1
) -> AbstractContextManager[None]:
    """Temporarily target scan and shuffle partitions of ``TASK_BYTES / weight`` for an input of ``size`` bytes."""
    settings = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES // weight,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES // weight,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), num_partitions_for_bytes(size * weight)
        ),
    }
    return tuning(spark, {key: str(value) for key, value in settings.items()})
