"""SparkSession setup with this library's recommended settings. All jobs also run on a caller-provided session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock, RLock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One micro-batch or wide join generates more than the default 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session settings are shared across threads, so only one thread at a time may temporarily override them.
_settings_lock = RLock()

# Per (session, setting): a reference count of active tuning blocks, and the original value to restore.
_tuning_lock = Lock()
_tuning_blocks = Counter()
_untuned = {}

_READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("daylume").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


@contextmanager
def tuning(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings that do not affect results. Unlike ``session_settings``, threads may overlap."""
    with _tuning_lock:
        for key in settings:
            _untuned.setdefault((spark, key), spark.conf.get(key, None))
            _tuning_blocks[spark, key] += 1
        _apply_settings(spark, settings)
    try:
        yield
    finally:
        with _tuning_lock:
            for key in settings:
                _tuning_blocks[spark, key] -= 1
                if not _tuning_blocks[spark, key]:
                    del _tuning_blocks[spark, key]
                    _apply_settings(spark, {key: _untuned.pop((spark, key))})


def configure_for_large_rows(spark: SparkSession) -> None:
    """Set the session's Parquet reader batch size to 512 rows, unless it is already configured.

    Rows hold entire files and responses of up to 400 KB, so Spark's default of 4,096 could use 1.6 GB per task.
    """
    if spark.conf.get(_READER_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_READER_BATCH_SIZE_SETTING, "512")


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
