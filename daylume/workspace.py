"""Scratch storage shared by all executors, for intermediate tables and the outputs of archive queries."""

import atexit
import functools
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daylume.session import is_local, tuning
from daylume.storage import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created so far, keyed by (application ID, shared folder).
_run_folders: dict[tuple[str, str], ManagedFolder] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path not used before, in this run's own folder below ``spark.checkpoint.dir``."""
    key = spark.sparkContext.applicationId, _resolve_shared_folder(spark)
    if key not in _run_folders:
        _run_folders[key] = ManagedFolder(
            spark, f"{key[1]}/{_make_unique_name('daylume')}"
        )
    return f"{_run_folders[key]}/{_make_unique_name(prefix)}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this run. DataFrames that still read from them become unusable."""
    for key in [
        key for key in _run_folders if key[0] == spark.sparkContext.applicationId
    ]:
        _run_folders.pop(key).remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    The upstream shuffle files are no longer needed, so Spark can clean them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with tuning(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex[:12]}"


def _resolve_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder, falling back to a temp folder in local mode or a shared warehouse on a cluster."""
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if is_local(spark):
        return _get_local_folder()
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{warehouse}/_scratch"


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="daylume-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
