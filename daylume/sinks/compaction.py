"""Crash-safe, in-place compaction of Parquet logs."""

import logging
from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from daylume.operators.sizing import (
    use_small_partitions,
    num_partitions_for_bytes,
    num_partitions_for_rows,
)
from daylume.session import session_settings
from daylume.storage import StoragePath

_COMPACTED_MARKER = ".compacted-"
_REPLACED_MARKER = ".replaced-"
_STALE_METADATA_NAMES = (
    "_SUCCESS",
    "_temporary",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
)

_log = logging.getLogger(__name__)


def compact_log(
    spark: SparkSession,
    path: str,
    sort_columns: Sequence[str] = ("station", "datehour"),
) -> str:
    """Deduplicate and sort a Parquet log in place. Return the backup path of the original files.

    The compacted log is fully written to a sibling directory, then swapped in with two renames. Nothing is deleted:
    the original remains at ``PATH.replaced-ID`` until removed manually. A run interrupted between the renames is
    completed by the next run or by :func:`recover_log`. Writers must be stopped during compaction; if a concurrent
    write is detected, the swap is aborted.

    ``column=value`` partition directories are preserved, with partition values treated as strings.
    """
    recover_log(spark, path)
    log_path = StoragePath(spark, path)
    run_id = uuid4().hex[:12]
    compacted_path, backup_path = (
        StoragePath(spark, f"{log_path}{marker}{run_id}")
        for marker in (_COMPACTED_MARKER, _REPLACED_MARKER)
    )

    size_before = log_path.size()
    partition_columns = _infer_partition_columns(log_path)
    with session_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        df = spark.read.parquet(path, mergeSchema=True)
    # The remaining columns break ties, so a skewed sort key is split across tasks while duplicates stay co-located.
    sort_keys = dict.fromkeys([*partition_columns, *sort_columns, *df.columns])
    # Each task holds full rows for both deduplication and sorting. Byte size dominates when rows are few but large.
    num_partitions = max(
        num_partitions_for_rows(df, weight=2), num_partitions_for_bytes(size_before)
    )
    sorted_df = (
        df.repartitionByRange(num_partitions, *sort_keys)
        .distinct()
        .sortWithinPartitions(*sort_keys)
    )
    with use_small_partitions(spark, size_before):
        sorted_df.write.partitionBy(*partition_columns).parquet(str(compacted_path))
    if log_path.size() != size_before:
        raise RuntimeError(
            f"{log_path} was written to during compaction and is left as it is"
        )

    log_path.rename(backup_path)
    _swap_in_compacted_log(compacted_path, backup_path, log_path)
    _log.info("compacted %s; its old files are kept in %s", log_path, backup_path)
    return str(backup_path)


def recover_log(spark: SparkSession, path: str) -> None:
    """Complete the swap if a compaction was interrupted after renaming the original log."""
    log_path = StoragePath(spark, path)
    if log_path.exists():
        return
    siblings = log_path.parent.names()
    for name in siblings:
        run_id = name.removeprefix(log_path.name + _COMPACTED_MARKER)
        if run_id != name and f"{log_path.name}{_REPLACED_MARKER}{run_id}" in siblings:
            _swap_in_compacted_log(
                log_path.parent / name,
                log_path.parent / f"{log_path.name}{_REPLACED_MARKER}{run_id}",
                log_path,
            )
            return


def _infer_partition_columns(directory: StoragePath) -> list[str]:
    """Infer the partition columns by following one chain of ``column=value`` directories."""
    partition = next(
        (
            name
            for name in directory.names()
            if "=" in name and not name.startswith(".")
        ),
        None,
    )
    if partition is None or (directory / partition).is_file():
        return []
    return [
        unquote(partition.partition("=")[0]),
        *_infer_partition_columns(directory / partition),
    ]


def _swap_in_compacted_log(
    compacted_path: StoragePath, backup_path: StoragePath, log_path: StoragePath
) -> None:
    """Move the writers' hidden state entries into the compacted log, then rename it to ``log_path``."""
    for name in backup_path.names():
        if (
            name.startswith("_")
            and "=" not in name
            and name not in _STALE_METADATA_NAMES
        ):
            (backup_path / name).rename(compacted_path / name)
    compacted_path.rename(log_path)
